"""Fire retraining signals from label uploads as they arrive.

Notices land as Parquet files in arrival (event id) order.  Every micro-batch looks
up the images stored by then, and carries the counters of the storage buckets on with
the same distributed search as the batch job, so no task sees all arrivals of a bucket.

Between batches the stream keeps one row per bucket: the labels since its last signal,
that signal's time and the last event id.  A notice whose event id is not above the
last one is a repeated delivery and is skipped.  Signals and counters go to files of
their batch and depend on the batch before only, so a repeated batch fires nothing twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detframe.operators import retraining as rt
from detframe.session import checkpoint as written_once
from detframe.sources.files import write_text_file
from detframe.streaming.common import file_stream, run_until_idle

ARRIVAL_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("bucket", T.StringType()), T.StructField("object_key", T.StringType()),
    T.StructField("size", T.LongType()),
])

COUNTER_SCHEMA = "bucket string, count long, last_fire_us long, last_event long"


def carry_on(batch: DataFrame, batch_id: int, objects: DataFrame, out_dir: str, threshold: int = 500, min_days: float = 3.0) -> None:
    """Take one batch of notices into the counters, and write the signals they fire."""
    spark = batch.sparkSession
    before = []
    if batch_id > 0:
        before = spark.read.schema(COUNTER_SCHEMA).json(f"{out_dir}/counters/{batch_id - 1}.json").collect()
    seen = spark.createDataFrame([(row["bucket"], row["last_event"]) for row in before], "bucket string, last_event long")
    # There is one counter per storage bucket.
    new = batch.join(F.broadcast(seen), "bucket", "left").where("last_event is null or event_id > last_event").drop("last_event")
    accepted = written_once(rt.admit_labels(new, objects).where("accepted").select("bucket", "event_id", "event_time"))
    fired, counters = rt.fold_labels(
        accepted, {row["bucket"]: (row["count"], row["last_fire_us"]) for row in before}, threshold, min_days)
    spark.createDataFrame(fired, rt.SIGNAL_SCHEMA).write.mode("overwrite").parquet(f"{out_dir}/signals/batch_id={batch_id}")

    last = {row["bucket"]: row["last_event"] for row in before}
    last.update({row["bucket"]: row["last"] for row in accepted.groupBy("bucket").agg(F.max("event_id").alias("last")).collect()})
    rows = [{"bucket": bucket, "count": count, "last_fire_us": micros, "last_event": last[bucket]}
            for bucket, (count, micros) in counters.items()]
    write_text_file(f"{out_dir}/counters/{batch_id}.json", "\n".join(map(json.dumps, rows)))


def start(spark: SparkSession, landing: str, objects: Callable[[], DataFrame], out_dir: str, checkpoint: str,
          threshold: int = 500, min_days: float = 3.0, files_per_trigger: int = 4, available_now: bool = True):
    """Start the stream; ``objects`` gives the images stored at the time of each batch."""
    arrivals = file_stream(spark, landing, ARRIVAL_SCHEMA, files_per_trigger)
    writer = arrivals.writeStream.foreachBatch(
        lambda batch, batch_id: carry_on(batch, batch_id, objects(), out_dir, threshold, min_days)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def trigger_available(spark: SparkSession, landing: str, objects: Callable[[], DataFrame], out_dir: str,
                      checkpoint: str, threshold: int = 500, min_days: float = 3.0) -> DataFrame:
    """Run over everything landed; return all signals so far."""
    run_until_idle(start(spark, landing, objects, out_dir, checkpoint, threshold, min_days))
    return spark.read.schema(rt.SIGNAL_SCHEMA).parquet(f"{out_dir}/signals").select("bucket", "fired_at", "event_id", "new_images")
