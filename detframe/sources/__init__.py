"""Sources and sinks: tables, raw files, listings and written outputs."""
