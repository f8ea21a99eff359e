"""Map expressions: metric dimensions and HTTP headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_dimensions(dimensions: Column) -> Column:
    """'key=value' pairs sorted by key and joined by ','.

    An empty map gives '' and a NULL map stays NULL, so series with and without
    dimensions never collide.
    """
    entries = F.array_sort(F.map_entries(dimensions))
    pairs = F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit(""))))
    return F.when(dimensions.isNotNull(), F.array_join(pairs, ","))


def header_value(headers: Column, name: str) -> Column:
    """First value of a header whose name matches ``name`` case-insensitively."""
    wanted = name.lower()
    matches = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == F.lit(wanted))
    return F.get(matches, 0)["value"]
