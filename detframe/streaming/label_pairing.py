"""Pair label uploads with their images, whichever is stored first.

Label notices and image objects are two streams.  They are joined on bucket and key
with state that never expires on either side, so a label finds its image however
long it waits, also across restarts.  Every label is written when its notice comes,
without an image, and once more when both are there.  ``paired_labels`` reads these
rows as one per label.

Repeated deliveries of a notice and repeated listings of an image are dropped in the
stream, by event id and by bucket and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detframe.operators.retraining import with_image_key
from detframe.streaming.common import file_stream, run_until_idle
from detframe.streaming.retrain_trigger import ARRIVAL_SCHEMA

STORED_IMAGE_SCHEMA = "bucket string, key string, stored_at timestamp"


def label_and_image_rows(arrivals: DataFrame, images: DataFrame) -> DataFrame:
    """A row for each label notice, with null as ``stored_at``, and one more with its image's."""
    labels = with_image_key(arrivals).where(F.col("image_key").isNotNull()).dropDuplicates(["event_id"]).select(
        "event_id", "event_time", "bucket", "image_key")
    stored = images.dropDuplicates(["bucket", "key"]).select(
        F.col("bucket").alias("_bucket"), F.col("key").alias("_key"), "stored_at")
    paired = labels.join(stored, (F.col("bucket") == F.col("_bucket")) & (F.col("image_key") == F.col("_key")))
    waiting = labels.withColumn("stored_at", F.lit(None).cast("timestamp"))
    return waiting.unionByName(paired.drop("_bucket", "_key"))


def start(spark: SparkSession, label_landing: str, image_landing: str, out_dir: str, checkpoint: str,
          files_per_trigger: int = 4, available_now: bool = True):
    rows = label_and_image_rows(
        file_stream(spark, label_landing, ARRIVAL_SCHEMA, files_per_trigger),
        file_stream(spark, image_landing, STORED_IMAGE_SCHEMA, files_per_trigger))
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(out_dir)


def paired_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per label so far: ``on_time`` or ``late`` by when its image was stored, or ``no_image``."""
    labels = spark.read.parquet(out_dir).groupBy("event_id", "bucket", "image_key", "event_time").agg(
        F.max("stored_at").alias("stored_at"))
    status = (F.when(F.col("stored_at").isNull(), "no_image").when(F.col("stored_at") <= F.col("event_time"), "on_time")
              .otherwise("late"))
    ready = F.when(F.col("stored_at").isNotNull(), F.greatest("event_time", "stored_at"))
    return labels.select("event_id", "bucket", "image_key", status.alias("status"), ready.alias("ready_at"))


def pair_available(spark: SparkSession, label_landing: str, image_landing: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Process what has landed on both sides and return all labels so far."""
    run_until_idle(start(spark, label_landing, image_landing, out_dir, checkpoint))
    return paired_labels(spark, out_dir)
