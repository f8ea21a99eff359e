"""Loading image objects by key from an image store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_images(spark: SparkSession, root: str, prefix: str = "images/", glob: str = "*.png") -> DataFrame:
    """(image_id, key, size, content) of every image under ``root/prefix``.

    The image id is the file stem; ``key`` is the path below ``root``.  Select
    only ``image_id``, ``key`` and ``size`` to list the store without reading
    the bytes.
    """
    base = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .load(f"{base}/{prefix}"))
    name = base.rsplit("/", 1)[-1]
    key = F.regexp_extract("path", f"/{name}/(.*)$", 1)
    return files.select(
        F.regexp_extract("path", r"([^/]+)\.[^./]+$", 1).alias("image_id"), key.alias("key"),
        F.col("length").alias("size"), "content")
