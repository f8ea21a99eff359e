"""What recorded detections say about an image's labels, and about another detector.

Boxes are paired through the grid join of ``spatial``, so no image pairs all its
boxes.  Each image counts with one response per detector, whose list of detections
bounds what a single step sees.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detframe.operators import detections as det
from detframe.operators.evaluation import DET_ID, TRUTH_ID, candidate_pairs
from detframe.operators.spatial import iou, overlap_candidates
from detframe.schemas import CLASS_IDS, DETECTION_CLASSES
from detframe.session import checkpoint

BOX = ["x1", "y1", "x2", "y2"]
IMAGE = ["bucket", "key"]


def label_findings(dets: DataFrame, labels: DataFrame, min_confidence: float = 0.7, min_iou: float = 0.5,
                   classes: list[str] | None = None) -> DataFrame:
    """Where the detections and the labels of an image contradict each other.

    ``dets`` are one response's detections per image and ``labels`` the images'
    distinct boxes of all classes, as ``candidate_pairs`` takes them.  A confident
    detection without a label is a 'missing_label', and one whose labels all have
    other detection classes a 'wrong_class'.  A label that no detection touches is
    'unconfirmed'.
    """
    classes = classes or DETECTION_CLASSES
    touching = checkpoint(candidate_pairs(dets, labels, by_class=False).where(F.col("iou") >= min_iou))
    contradicts = F.col("t_class").isin(classes) & (F.col("t_class") != F.col("class_name"))
    nearest = F.min(F.struct((-F.col("iou")).alias("_far"), "t_class"))
    touched = touching.groupBy(*DET_ID).agg(F.bool_and(contradicts).alias("_wrong"), nearest.alias("_nearest"))
    doubted = dets.where(F.col("confidence") >= min_confidence).join(touched, DET_ID, "left").where("coalesce(_wrong, true)")
    detected = doubted.select(
        "image_id", F.when(F.col("_wrong"), "wrong_class").otherwise("missing_label").alias("issue"), "pos",
        F.col("class_name").alias("detected_class"), "confidence", F.col("_nearest.t_class").alias("label_class"), *BOX)
    confirmed = touching.select("image_id", F.col("t_class").alias("class_name"), *TRUTH_ID)
    unconfirmed = labels.where(F.col("class_name").isin(classes)).join(
        confirmed, ["image_id", "class_name", *TRUTH_ID], "left_anti").select(
        "image_id", F.lit("unconfirmed").alias("issue"), F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("detected_class"), F.lit(None).cast("double").alias("confidence"),
        F.col("class_name").alias("label_class"), *[F.col(f"t_{side}").alias(side) for side in BOX])
    return detected.unionByName(unconfirmed)


def _claim_in_turn(batches: Iterator) -> Iterator:
    """Let each detection claim its best free counterpart.

    Pairs come sorted by image and class, then by the order in which detections
    choose, then by preference.  Only the claims of the current image and class are held.
    """
    group, chosen, taken = None, set(), set()
    for pairs in batches:
        keep = []
        for bucket, key, class_name, pos, other in zip(
                *(pairs[name] for name in (*IMAGE, "class_name", "pos", "other_pos")), strict=True):
            if (bucket, key, class_name) != group:
                group, chosen, taken = (bucket, key, class_name), set(), set()
            keep.append(pos not in chosen and other not in taken)
            if keep[-1]:
                chosen.add(pos)
                taken.add(other)
        yield pairs.loc[keep, ["class_name"]]


def endpoint_agreement(answers: DataFrame, current: str, candidate: str, min_confidence: float = 0.7,
                       min_iou: float = 0.5) -> DataFrame:
    """Per class, how far two endpoints detect the same objects on the images both have answered.

    ``answers`` has bucket, key, img_w, img_h, endpoint_name, responded_at and
    response; an endpoint's latest answer for an image counts.
    """
    def latest(endpoint: str):
        return F.max(F.when(F.col("endpoint_name") == endpoint, F.struct("responded_at", "response")))["response"]

    both = checkpoint(answers.groupBy(*IMAGE, "img_w", "img_h").agg(
        latest(current).alias("current"), latest(candidate).alias("candidate")).where("current is not null and candidate is not null"))

    def boxes(name: str) -> DataFrame:
        found = det.confident_boxes(both.select(*IMAGE, "img_w", "img_h", F.col(name).alias("response")), min_confidence)
        return checkpoint(found.where("x2 > x1 and y2 > y1").select(*IMAGE, "class_name", "pos", "confidence", *BOX))

    old, new = boxes("current"), boxes("candidate")
    group, corners = [*IMAGE, "class_name"], [F.col(side).alias(f"b{side}") for side in BOX]
    pairs = overlap_candidates(new.select(*group, "pos", *corners), old.select(*group, F.col("pos").alias("other_pos"), *corners),
                               group, ["pos"], ["other_pos"])
    others = old.select(*group, F.col("pos").alias("other_pos"), *[F.col(side).alias(f"o_{side}") for side in BOX])
    measured = pairs.join(new, [*group, "pos"]).join(others, [*group, "other_pos"]).withColumn(
        "iou", iou(*[F.col(side) for side in BOX], *[F.col(f"o_{side}") for side in BOX]))
    ordered = measured.where(F.col("iou") >= min_iou).select(*group, "pos", "other_pos", "confidence", "iou").repartition(
        *group).sortWithinPartitions(*group, F.desc("confidence"), "pos", F.desc("iou"), "other_pos")
    agreed = ordered.mapInPandas(_claim_in_turn, "class_name string").groupBy("class_name").agg(F.count(F.lit(1)).alias("n_agreed"))

    sides = old.select(*group, F.lit(0).alias("new")).unionByName(new.select(*group, F.lit(1).alias("new")))
    per_image = sides.groupBy(*group).agg(F.sum("new").alias("_new"), F.count(F.lit(1)).alias("_all"))
    counts = per_image.groupBy("class_name").agg(
        F.count(F.lit(1)).alias("n_images"), F.sum(F.col("_all") - F.col("_new")).alias("n_current"), F.sum("_new").alias("n_candidate"))
    result = counts.join(agreed, "class_name", "left").fillna(0, ["n_agreed"])
    return result.withColumn("agreement", F.col("n_agreed") / (F.col("n_current") + F.col("n_candidate") - F.col("n_agreed")))


def _hundredths(value):
    """A number with two decimals, rounded half to even; null beyond 34 digits."""
    return (F.rint(value * 100).try_cast("decimal(36,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("string")


def draft_label_bodies(answers: DataFrame, min_confidence: float = 0.7, class_ids: dict[str, int] | None = None) -> DataFrame:
    """(image_id, request_id, n_boxes, body): a label file of every image's confident detections.

    ``answers`` has one response per image, with image_id, request_id, img_w and img_h.
    The fields that a detector does not know hold the values for unknown.  Images
    without a usable detection get no draft.
    """
    boxes = det.confident_boxes(answers, min_confidence, class_ids or CLASS_IDS)
    line = F.concat(F.col("class_name"), F.lit(" -1 -1 -10 "), F.concat_ws(" ", "x1", "y1", "x2", "y2"),
                    F.lit(" -1 -1 -1 -1000 -1000 -1000 -10"))
    written = boxes.withColumns({side: _hundredths(F.col(side)) for side in BOX}).dropna(subset=BOX)
    lines = F.array_sort(F.collect_list(F.struct("pos", line.alias("line"))))
    return written.groupBy("image_id", "request_id").agg(lines.alias("lines")).select(
        "image_id", "request_id", F.size("lines").alias("n_boxes"), F.array_join("lines.line", "\n").alias("body"))
