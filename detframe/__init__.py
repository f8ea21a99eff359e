"""detframe: object-detection data work as Spark DataFrame jobs.

The package turns raw label files, image objects, prediction traffic, model
responses, operational metrics and training-run records into curated tables,
training datasets, evaluations and monitoring signals.  Every operator is a
plain ``DataFrame -> DataFrame`` function; the ``plans`` modules compose them
into the jobs a data team runs, and ``streaming`` runs the same operators as
Structured Streaming queries.
"""

__all__ = ["session", "schemas", "functions", "sources", "operators", "plans", "streaming"]
