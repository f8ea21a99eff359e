"""Jobs that put recorded detections to use: label review, draft labels and endpoint comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detframe.operators import datasets as ds
from detframe.operators import detections as det
from detframe.operators import requests as req
from detframe.operators import review
from detframe.operators.annotations import parse_labels, with_image_id
from detframe.plans import evaluation, serving
from detframe.session import checkpoint, fresh_dir
from detframe.sources import files, tables

UNLABELLED_KEY = r"^incoming/([0-9]+)\.png$"


def _latest_answers(answered: DataFrame, requests: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Each image's answered request that was received last, then with the greatest id."""
    received = requests.select("request_id", "received_at").dropDuplicates(["request_id"])
    latest = answered.join(received, "request_id").groupBy("image_id").agg(
        F.max(F.struct("received_at", "request_id", *keep)).alias("_last"))
    return latest.select("image_id", "_last.request_id", *[f"_last.{name}" for name in keep])


def _sizes(objects: DataFrame) -> DataFrame:
    return ds.image_sizes(objects).where("valid").select("bucket", "key", "img_w", "img_h")


def label_review_list(spark: SparkSession, root: str, min_confidence: float = 0.7) -> DataFrame:
    """Wrong, missing and doubtful labels of the images that the detector has seen."""
    requests = tables.read_table(spark, root, "predict_requests")
    latest = checkpoint(_latest_answers(evaluation.items_of(serving.scored(spark, root)), requests, ("response",)))
    lines = with_image_id(tables.label_lines(spark, root)).join(latest.select("image_id"), "image_id", "left_semi")
    labels = evaluation.truth_of(parse_labels(lines)).where("class_name is not null")
    return review.label_findings(checkpoint(evaluation.detections_of(latest)), checkpoint(labels), min_confidence)


def endpoint_comparison(spark: SparkSession, root: str, current: str = "detector-endpoint-a",
                        candidate: str = "detector-endpoint-b", min_confidence: float = 0.7) -> DataFrame:
    """Per class, how far a candidate endpoint detects what the current one does."""
    objects = tables.image_objects(spark, root)
    decoded = serving.decoded_requests(tables.read_table(spark, root, "predict_requests"))
    accepted = req.validate_requests(decoded, objects).where("status = 200 and source = 's3-reference'").select(
        "request_id", F.col("s3_bucket").alias("bucket"), F.col("s3_key").alias("key"))
    responses = tables.read_table(spark, root, "model_responses").where(F.col("endpoint_name").isin(current, candidate))
    answers = responses.where(~det.has_error_key(F.col("response"))).join(accepted, "request_id").join(
        _sizes(objects), ["bucket", "key"])
    return review.endpoint_agreement(answers, current, candidate, min_confidence)


def draft_label_files(spark: SparkSession, root: str, labelled: DataFrame, dest: str | None = None,
                      min_confidence: float = 0.7) -> DataFrame:
    """Write a draft label file for every requested image that is not ``labelled`` (image_id).

    Drafts go to ``<dest>/drafts/<image_id>.txt``, by default in a new working folder.
    They stay out of the folder of uploaded labels, where they would count toward
    retraining.  A draft that could not be written is not returned.
    """
    answered = serving.scored(spark, root).where("status = 200 and source = 's3-reference'").withColumn(
        "image_id", F.regexp_extract("s3_key", UNLABELLED_KEY, 1)).where("image_id <> ''")
    open_images = answered.join(labelled.select("image_id"), "image_id", "left_anti")
    latest = _latest_answers(open_images, tables.read_table(spark, root, "predict_requests"), ("s3_bucket", "s3_key", "response"))
    sized = latest.withColumnsRenamed({"s3_bucket": "bucket", "s3_key": "key"}).join(
        _sizes(tables.image_objects(spark, root)), ["bucket", "key"])
    drafts = checkpoint(review.draft_label_bodies(sized, min_confidence))
    folder = f"{(dest or fresh_dir(spark, 'draft_labels')).rstrip('/')}/drafts/"
    written = checkpoint(files.write_named_files(
        drafts.select("image_id", F.concat(F.lit(folder), "image_id", F.lit(".txt")).alias("path"),
                      F.encode("body", "UTF-8").alias("content")), keep=("image_id",)))
    return drafts.join(written.where("ok").select("image_id"), "image_id", "left_semi")
