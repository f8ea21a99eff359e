"""Reading the platform's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from detframe.schemas import ANNOTATION_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(root, name))


def annotations(spark: SparkSession, path: str) -> DataFrame:
    """The curated annotation table at ``path``; a table without rows is an error."""
    found = spark.read.schema(ANNOTATION_SCHEMA).parquet(path)
    if found.isEmpty():
        raise ValueError(f"no annotations in {path}")
    return found


def label_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw label lines."""
    return read_table(spark, root, "label_lines")


def image_objects(spark: SparkSession, root: str, bucket: str | None = None) -> DataFrame:
    """Image objects, one row per (bucket, key): repeated listings are copies.

    With ``bucket``, the bucket filter is applied before de-duplication so it
    reaches the Parquet scan.
    """
    objects = read_table(spark, root, "image_objects")
    if bucket is not None:
        objects = objects.where(objects["bucket"] == bucket)
    return objects.dropDuplicates(["bucket", "key"])
