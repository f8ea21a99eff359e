"""Curate label files as they land, appending annotations to the curated table.

The landing folder receives Parquet files of raw label lines (all lines of a
label file in one landing file).  Curation is a narrow, stateless transform,
and the Parquet file sink commits each micro-batch through its metadata log,
so a restarted query neither loses nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from detframe.operators.annotations import curate_annotations
from detframe.schemas import LABEL_LINE_SCHEMA
from detframe.streaming.common import file_stream, run_until_idle

STREAM_COLUMNS = ["image_id", "class_name", "x1", "y1", "x2", "y2", "bbox_area", "line_no"]


def start(spark: SparkSession, landing: str, table_path: str, checkpoint: str, files_per_trigger: int = 4,
          available_now: bool = True):
    lines = file_stream(spark, landing, LABEL_LINE_SCHEMA, files_per_trigger)
    curated = curate_annotations(lines).select(*STREAM_COLUMNS)
    writer = curated.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table_path)


def ingest_available(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                     files_per_trigger: int = 4) -> DataFrame:
    """Process every landed file once and return the curated table."""
    run_until_idle(start(spark, landing, table_path, checkpoint, files_per_trigger))
    return spark.read.parquet(table_path)
