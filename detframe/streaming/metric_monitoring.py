"""Roll metric points into five-minute aggregates continuously, with alarms.

The stream keeps per-window aggregates in state under a watermark on ``ts``
(default lateness 10 minutes); points older than the watermark are dropped
and counted.  Each micro-batch writes the windows it changed, tagged with its
batch id (update mode), so the current value of a window is its row from the
latest batch; windows still open when the input ends are therefore complete
too.

Alarm transitions are the second output.  Between batches the stream keeps only
the error sums of windows that can still change, a few for each endpoint.  A
batch adds its own to them, writes the transitions that nothing can change any
more as settled, and the others as open; ``current_alarms`` puts both together.
No batch reads earlier windows.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detframe.functions.maps import render_dimensions
from detframe.operators import monitoring as mon
from detframe.session import checkpoint
from detframe.sources.files import write_text_file
from detframe.streaming.common import LateRowLog, dropped_rows, file_stream, run_until_idle

POINT_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("namespace", T.StringType()), T.StructField("metric_name", T.StringType()),
    T.StructField("dimensions", T.MapType(T.StringType(), T.StringType())), T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])

CLOCK_SCHEMA = "settled_before long, newest long, batch_id long"
KEY = ["window_start", "namespace", "metric_name", "dimensions"]


def start(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, lateness: str = "10 minutes",
          files_per_trigger: int = 4, available_now: bool = True, name: str | None = None):
    points = file_stream(spark, landing, POINT_SCHEMA, files_per_trigger).withColumn(
        "dims", render_dimensions(F.col("dimensions"))).withColumn(
        "endpoint_name", F.try_element_at("dimensions", F.lit("EndpointName")))
    unique = points.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(
        ["ts", "received_at", "namespace", "metric_name", "dims", "value", "unit"])
    aggs = unique.groupBy(F.window("ts", mon.PERIOD), "namespace", "metric_name", F.col("dims").alias("dimensions")).agg(
        F.sum("value").alias("_sum"), F.avg("value").alias("_avg"), F.max("value").alias("_max"),
        F.count(F.lit(1)).alias("n_points"), F.first("endpoint_name", ignorenulls=True).alias("endpoint_name"))

    lateness_seconds = spark.sql(f"SELECT unix_seconds(timestamp_seconds(0) + INTERVAL {lateness})").first()[0]

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("window.start").alias("window_start"), "namespace", "metric_name", "dimensions",
                     "_sum", "_avg", "_max", "n_points", "endpoint_name").write.mode("overwrite").parquet(
            f"{out_dir}/windows/batch_id={batch_id}")
        follow_alarms(batch.sparkSession, out_dir, batch_id, lateness_seconds)

    writer = aggs.writeStream.outputMode("update").foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.queryName(name) if name else writer
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_windows(spark: SparkSession, out_dir: str, metric: str | None = None) -> DataFrame:
    """Each window's aggregates from the latest batch that changed it."""
    written = spark.read.parquet(f"{out_dir}/windows")
    if metric:
        written = written.where(F.col("metric_name") == metric)
    latest = Window.partitionBy(*KEY).orderBy(F.desc("batch_id"))
    return written.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r", "batch_id")


def rollup_rows(windows: DataFrame) -> DataFrame:
    return mon.pick_statistic(windows)


def follow_alarms(spark: SparkSession, out_dir: str, batch_id: int, lateness_seconds: int, metric: str = "Invocation5XXErrors",
                  threshold: float = 1.0) -> None:
    """Take one batch's windows into the alarm state and write the transitions they lead to.

    Everything goes to folders of this batch and depends on the batch before
    only, so a batch that is repeated after a failure gives the same result.
    """
    changed = spark.read.parquet(f"{out_dir}/windows/batch_id={batch_id}")
    sums = changed.where(F.col("metric_name") == metric).select(*KEY, "endpoint_name", "_sum", F.lit(batch_id).alias("_from"))
    settled_before = newest = None
    if batch_id > 0:
        settled_before, newest, _ = spark.read.schema(CLOCK_SCHEMA).json(f"{out_dir}/alarm_clock/{batch_id - 1}.json").first()
        sums = sums.unionByName(spark.read.parquet(f"{out_dir}/alarm_state/batch_id={batch_id - 1}"))
    sums = checkpoint(sums.groupBy(*KEY, "endpoint_name").agg(
        F.max_by("_sum", "_from").alias("_sum"), F.max("_from").alias("_from")))

    # The next batch drops points by what was the newest window before this one.
    start = F.unix_seconds("window_start")
    settled = settled_before
    if newest is not None:
        settled = max(settled_before or 0, (newest - lateness_seconds) // mon.PERIOD_SECONDS * mon.PERIOD_SECONDS)
    latest = changed.agg(F.max(start)).first()[0]
    newest = max((time for time in (newest, latest) if time is not None), default=None)

    by_endpoint = sums.groupBy("endpoint_name", "window_start").agg(F.sum("_sum").alias("errors"))
    transitions = mon.alarm_transitions(by_endpoint, threshold).where(start >= F.lit(settled_before or 0))
    transitions.withColumn("settled", start < F.lit(settled or 0)).write.mode("overwrite").parquet(f"{out_dir}/alarms/batch_id={batch_id}")
    # One settled window more is kept, since a transition depends on the window before it.
    sums.where(start >= F.lit((settled or 0) - mon.PERIOD_SECONDS)).write.mode("overwrite").parquet(
        f"{out_dir}/alarm_state/batch_id={batch_id}")
    write_text_file(f"{out_dir}/alarm_clock/{batch_id}.json", json.dumps({"settled_before": settled, "newest": newest, "batch_id": batch_id}))


def current_alarms(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alarm transition so far: the settled ones, and those that the latest batch left open."""
    written = spark.read.parquet(f"{out_dir}/alarms")
    latest = spark.read.schema(CLOCK_SCHEMA).json(f"{out_dir}/alarm_clock").agg(F.max("batch_id")).first()[0]
    return written.where(F.col("settled") | (F.col("batch_id") == F.lit(latest))).select("endpoint_name", "window_start", "state")


def monitor_available(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                      lateness: str = "10 minutes") -> DataFrame:
    """Run over everything landed; write alarms and the dropped-point count; return the rollup."""
    late = LateRowLog(f"metric-monitoring-{uuid.uuid4().hex}", f"{out_dir}/late_points")
    spark.streams.addListener(late)
    try:
        run_until_idle(start(spark, landing, out_dir, checkpoint, lateness, name=late.query_name))
        late.finished.wait(60)
    finally:
        spark.streams.removeListener(late)
    windows = current_windows(spark, out_dir)
    write_text_file(f"{out_dir}/late_points.json", json.dumps({"dropped_late_points": dropped_rows(spark, late.folder)}))
    return rollup_rows(windows)
