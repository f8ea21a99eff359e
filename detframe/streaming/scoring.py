"""Score images arriving in the input zone, with a dead-letter output.

Each micro-batch of new images is scored by the detector (loaded once per
worker), its detections are assembled, kept at the 0.7 threshold and
summarized; images the detector could not handle go to the dead-letter
output.  Both outputs are written per batch id, so a replayed batch only
overwrites itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detframe.operators.detections import filter_confidence, summarize_detections
from detframe.operators.scoring import assemble_detections, score_images
from detframe.schemas import DEFAULT_THRESHOLD
from detframe.streaming.common import file_stream, run_until_idle

IMAGE_SCHEMA = T.StructType([
    T.StructField("bucket", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("last_modified", T.TimestampType()), T.StructField("content", T.BinaryType()),
])


def binary_image_stream(spark: SparkSession, folder: str, glob: str = "*.png") -> DataFrame:
    """New image files under ``folder`` as (bucket, key, last_modified, content)."""
    files = spark.readStream.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    return files.select(F.lit(folder).alias("bucket"), F.col("path").alias("key"),
                        F.col("modificationTime").alias("last_modified"), "content")


def score_batch(batch: DataFrame, load_model: Callable, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    scored = assemble_detections(score_images(batch.select("bucket", "key", "last_modified", "content"), load_model))
    kept = summarize_detections(filter_confidence(scored.withColumn("threshold", F.lit(threshold))))
    return kept.select("bucket", "key", "last_modified", "threshold", "error", F.col("kept").alias("detections"),
                       "count", "summary")


def start(spark: SparkSession, images: DataFrame, load_model: Callable, out_dir: str, checkpoint: str,
          threshold: float = DEFAULT_THRESHOLD, available_now: bool = True):
    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = score_batch(batch, load_model, threshold).persist()
        scored.where(F.col("error").isNull()).write.mode("overwrite").parquet(f"{out_dir}/results/batch_id={batch_id}")
        scored.where(F.col("error").isNotNull()).select("bucket", "key", "last_modified", "error").write.mode(
            "overwrite").parquet(f"{out_dir}/dead_letters/batch_id={batch_id}")
        scored.unpersist()

    writer = images.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def score_available(spark: SparkSession, images: DataFrame, load_model: Callable, out_dir: str, checkpoint: str) -> DataFrame:
    """Score everything available; results and dead letters as one frame."""
    run_until_idle(start(spark, images, load_model, out_dir, checkpoint))
    results = spark.read.parquet(f"{out_dir}/results").drop("batch_id")
    dead = spark.read.parquet(f"{out_dir}/dead_letters").drop("batch_id")
    return results.unionByName(dead, allowMissingColumns=True)
