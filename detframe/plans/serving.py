"""Prediction-serving jobs over recorded requests and model responses.

``score_requests`` answers every request: decode and validate the payload,
pick the recorded model response, normalize and threshold its detections
and render the summary.  The other jobs are views of the same steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detframe.operators import datasets as ds
from detframe.operators import detections as det
from detframe.operators import requests as req
from detframe.schemas import DETECTIONS_TYPE
from detframe.sources import tables

NO_RESPONSE = "no model response"
SCORED_COLUMNS = ["request_id", "status", "error", "source", "threshold", "count", "summary", "detections"]


def decoded_requests(requests: DataFrame) -> DataFrame:
    """Each request decoded once; repeated deliveries are identical copies.

    Copies are dropped after decoding, so that no request body is shuffled.
    """
    return req.decode_requests(requests).dropDuplicates(["request_id"])


def received_days(requests: DataFrame) -> DataFrame:
    """``(request_id, day)``: the UTC day each request was received."""
    return requests.select("request_id", F.to_date("received_at").alias("day")).dropDuplicates(["request_id"])


def chosen_responses(responses: DataFrame) -> DataFrame:
    """One response per request: the latest ``responded_at``, then the greatest text."""
    latest = responses.groupBy("request_id").agg(F.max(F.struct("responded_at", "response")).alias("_m"))
    return latest.select("request_id", F.col("_m.responded_at").alias("responded_at"), F.col("_m.response").alias("response"))


def score_requests(requests: DataFrame, objects: DataFrame, responses: DataFrame,
                   allowed_buckets: list[str] | None = None) -> DataFrame:
    """One answer per distinct request, with status, threshold and kept detections."""
    validated = req.validate_requests(decoded_requests(requests), objects, allowed_buckets)
    joined = validated.join(chosen_responses(responses), "request_id", "left").withColumn(
        "_parsed", det.parsed_response(F.col("response")))
    accepted = F.col("status") == 200
    missing = F.col("response").isNull()
    model_error = det.has_error_key(F.col("response"), F.col("_parsed"))
    status = F.when(accepted & missing, F.lit(500)).when(accepted & model_error, F.lit(500)).otherwise(F.col("status"))
    error = (F.when(accepted & missing, F.lit(NO_RESPONSE))
             .when(accepted & model_error, F.lit("model returned an error"))
             .otherwise(F.col("error")))
    answered = joined.withColumns({"status": status.cast("int"), "error": error})
    ok = F.col("status") == 200
    normalized = det.normalize_detections(answered.withColumn("_parsed", F.when(ok, F.col("_parsed"))), "response", "_parsed")
    kept = det.filter_confidence(normalized)
    summarized = det.summarize_detections(kept)
    return summarized.select(
        "request_id", "status", "error", "source", "threshold",
        F.when(ok, F.col("count")).cast("int").alias("count"),
        F.when(ok, F.col("summary")).alias("summary"),
        F.when(ok, F.col("kept")).cast(DETECTIONS_TYPE).alias("detections"),
        "s3_bucket", "s3_key", "response",
    )


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (tables.read_table(spark, root, "predict_requests"), tables.image_objects(spark, root),
            tables.read_table(spark, root, "model_responses"))


def scored(spark: SparkSession, root: str) -> DataFrame:
    return score_requests(*_inputs(spark, root))


def request_scoring(spark: SparkSession, root: str) -> DataFrame:
    return scored(spark, root).select(*SCORED_COLUMNS)


def decode_requests(spark: SparkSession, root: str) -> DataFrame:
    return decoded_requests(tables.read_table(spark, root, "predict_requests")).drop("body_kind")


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    decoded = decoded_requests(tables.read_table(spark, root, "predict_requests"))
    validated = req.validate_requests(decoded, tables.image_objects(spark, root))
    return validated.select("request_id", "status", "error", "source", "threshold")


def resolve_image_refs(spark: SparkSession, root: str) -> DataFrame:
    decoded = decoded_requests(tables.read_table(spark, root, "predict_requests"))
    return req.resolve_image_refs(decoded, tables.image_objects(spark, root))


def normalize_detections(spark: SparkSession, root: str) -> DataFrame:
    responses = tables.read_table(spark, root, "model_responses").select("request_id", "response").distinct()
    return det.normalize_detections(responses)


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    return scored(spark, root).where(F.col("status") == 200)


def filter_confidence(spark: SparkSession, root: str) -> DataFrame:
    return _accepted(spark, root).select("request_id", "threshold", F.col("detections").alias("kept"),
                                         F.size("detections").alias("n_kept"))


def summarize_detections(spark: SparkSession, root: str) -> DataFrame:
    return _accepted(spark, root).select("request_id", "summary", "count")


def _received(spark: SparkSession, root: str) -> DataFrame:
    return received_days(tables.read_table(spark, root, "predict_requests"))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    kept = _accepted(spark, root).select("request_id", F.col("detections").alias("kept")).join(_received(spark, root), "request_id")
    return det.class_counts(kept)


def canonical_boxes(spark: SparkSession, root: str) -> DataFrame:
    responses = tables.read_table(spark, root, "model_responses").select("request_id", "response").distinct()
    return det.canonical_boxes(responses).select("request_id", "response", "pos", "x1", "y1", "x2", "y2")


def to_pixel_boxes(spark: SparkSession, root: str) -> DataFrame:
    objects = tables.image_objects(spark, root)
    refs = _accepted(spark, root).where(F.col("source") == "s3-reference").select("request_id", "s3_bucket", "s3_key", "response")
    sizes = ds.image_sizes(objects).where("valid").select(
        F.col("bucket").alias("s3_bucket"), F.col("key").alias("s3_key"), "img_w", "img_h")
    sized = refs.join(sizes, ["s3_bucket", "s3_key"])
    return det.to_pixel_boxes(det.canonical_boxes(sized)).select(
        "request_id", "pos", "x1", "y1", "x2", "y2", "box_w", "box_h", "label")


def request_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    outcomes = scored(spark, root).select("request_id", "source", "status", "count").join(_received(spark, root), "request_id")
    return outcomes.groupBy("day", "source", "status").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n_detections"),
    )


def endpoint_latency_daily(spark: SparkSession, root: str) -> DataFrame:
    responses = tables.read_table(spark, root, "model_responses").distinct()
    return responses.groupBy("endpoint_name", F.to_date("responded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(det.has_error_key(F.col("response"))).alias("n_errors"),
        F.avg("latency_ms").alias("mean_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
