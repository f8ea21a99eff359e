"""Evaluation jobs: recorded detections against curated ground truth.

Items are answered requests (status 200) that reference a stored input image
``incoming/<stem>.png``; their truth is the distinct curated boxes of image
``<stem>``, and their detections are every normalized detection of the chosen
response that has a four-number pixel box and a detection class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from detframe.operators import detections as det
from detframe.operators import evaluation as ev
from detframe.operators.annotations import curate_annotations, with_image_id
from detframe.plans import serving
from detframe.plans.curation import curated
from detframe.schemas import DETECTION_CLASSES
from detframe.session import checkpoint
from detframe.sources import tables

ITEM_KEY = r"^incoming/([^/]+)\.png$"


def items_of(scored: DataFrame) -> DataFrame:
    ok = scored.where((F.col("status") == 200) & (F.col("source") == "s3-reference") & F.col("s3_key").rlike(ITEM_KEY))
    return ok.select("request_id", F.regexp_extract("s3_key", ITEM_KEY, 1).alias("image_id"), "response", "threshold")


def detections_of(items: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """Every evaluable detection of the items: one row per (request_id, pos)."""
    normalized = det.normalize_detections(items.select("request_id", "image_id", "response"))
    flat = normalized.select("request_id", "image_id", F.posexplode("detections").alias("pos", "d"))
    box = [F.get(F.col("d.bbox"), i) for i in range(4)]
    usable = (F.size("d.bbox") == 4) & ev.finite_box(*box) & F.col("d.class_name").isin(classes or DETECTION_CLASSES)
    return flat.where(usable).select(
        "request_id", F.col("pos").cast("int").alias("pos"), "image_id", F.col("d.class_name").alias("class_name"),
        F.col("d.confidence").alias("confidence"),
        box[0].alias("x1"), box[1].alias("y1"), box[2].alias("x2"), box[3].alias("y2"))


def truth_of(annotations: DataFrame) -> DataFrame:
    """Distinct curated boxes per image and class, with an occlusion level.

    Boxes with a missing coordinate are dropped after grouping, on an
    aggregate flag, so the parse of the raw lines is not pulled into the scan.
    """
    missing = F.col("x1").isNull() | F.col("y1").isNull() | F.col("x2").isNull() | F.col("y2").isNull()
    grouped = annotations.groupBy(
        "image_id", "class_name",
        F.col("x1").cast("double").alias("t_x1"), F.col("y1").cast("double").alias("t_y1"),
        F.col("x2").cast("double").alias("t_x2"), F.col("y2").cast("double").alias("t_y2"),
    ).agg(F.min("occluded").alias("occluded"), F.max(missing).alias("_missing"))
    return grouped.where(~F.col("_missing")).drop("_missing")


class Inputs:
    """Items, detections and truth of one evaluation.

    Each is reused by several branches of the matching plan (both sides of the
    grid join, the join back to boxes, the per-class counts), so each is
    materialized once in the checkpoint folder instead of being recomputed
    from the raw tables by every branch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.items = checkpoint(items_of(serving.scored(spark, root)))
        self.dets = checkpoint(detections_of(self.items))
        # Only the images that requests refer to are parsed and matched.
        lines = with_image_id(tables.label_lines(spark, root))
        wanted = lines.join(self.items.select("image_id").distinct(), "image_id", "left_semi")
        self.truth = checkpoint(truth_of(curate_annotations(wanted.drop("image_id"))))
        self.item_truth = checkpoint(self.items.select("request_id", "image_id").join(self.truth, "image_id"))
        self.truth_counts = self.item_truth.groupBy("class_name").agg(F.count(F.lit(1)).alias("n_truth"))
        self._matched = None

    def matched(self) -> DataFrame:
        if self._matched is None:
            self._matched = checkpoint(ev.match_detections(self.dets, self.truth))
        return self._matched


def match_detections(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).matched().select("request_id", "pos", "class_name", "confidence", "iou", "is_tp50")


def precision_recall_curve(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return ev.precision_recall_curve(inputs.matched(), inputs.truth_counts)


def detection_evaluation(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return ev.detection_evaluation(inputs.matched(), inputs.truth_counts)


def detection_evaluation_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The evaluation per UTC day the requests were received, with an 'all' row per day."""
    inputs = Inputs(spark, root)
    days = serving.received_days(tables.read_table(spark, root, "predict_requests"))
    matched = inputs.matched().join(days, "request_id")
    counts = inputs.item_truth.join(days, "request_id").groupBy("day", "class_name").agg(F.count(F.lit(1)).alias("n_truth"))
    return ev.detection_evaluation(matched, counts, ("day", "class_name"))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return ev.threshold_sweep(inputs.matched(), inputs.truth_counts)


def confidence_calibration(spark: SparkSession, root: str) -> DataFrame:
    return ev.confidence_calibration(Inputs(spark, root).matched())


def missed_objects(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return ev.missed_objects(inputs.matched(), inputs.item_truth)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return ev.confusion_matrix(inputs.dets, inputs.item_truth, inputs.truth)


def detection_drift(spark: SparkSession, root: str, classes: list[str] | None = None) -> DataFrame:
    """Daily class mix of kept detections against the curated training mix."""
    classes = classes or DETECTION_CLASSES
    annotations = curated(spark, root)
    training = annotations.groupBy("class_name").agg(F.count(F.lit(1)).alias("_n")).select(
        "class_name", (F.col("_n") / F.sum("_n").over(Window.partitionBy())).alias("share_training"))
    requests = serving.received_days(tables.read_table(spark, root, "predict_requests"))
    kept = serving.scored(spark, root).where(F.col("status") == 200).select("request_id", F.explode("detections").alias("d"))
    daily = kept.where(F.col("d.class_name").isin(classes)).join(requests, "request_id").groupBy(
        "day", F.col("d.class_name").alias("class_name")).agg(F.count(F.lit(1)).alias("n"))
    days = daily.groupBy("day").agg(F.sum("n").alias("day_total"))
    grid = days.select("day", "day_total", F.explode(F.array(*[F.lit(c) for c in classes])).alias("class_name"))
    joined = grid.join(daily, ["day", "class_name"], "left").join(training, "class_name", "left")
    share = F.coalesce(F.col("n"), F.lit(0)) / F.col("day_total")
    return joined.select("day", "class_name", share.alias("share_detections"),
                         F.coalesce("share_training", F.lit(0.0)).alias("share_training")).withColumn(
        "difference", F.col("share_detections") - F.col("share_training"))
