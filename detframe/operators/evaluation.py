"""Detection evaluation: matching, precision-recall, AP, confusion, calibration.

Matching follows the PASCAL VOC rule: within an item (a scored request) and
class, detections are taken by confidence (then list position); each claims
its highest-IoU truth box, and a claimant at or above the IoU threshold is a
true positive when no earlier claimant at or above the threshold took that
box.  With the claimants of one box ordered, a detection is a true positive at
threshold t exactly when ``max IoU of earlier claimants < t <= its IoU``, so
a single running maximum per truth box answers every threshold at once.

AP is 101-point interpolated (COCO): the mean over recall levels 0, 0.01,
..., 1 of the highest precision at a recall at least that level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detframe.operators.spatial import iou, overlap_candidates
from detframe.session import checkpoint

IOU_THRESHOLDS = [round(0.5 + 0.05 * i, 2) for i in range(10)]
SWEEP_THRESHOLDS = [(25 + 5 * i) / 100 for i in range(15)]
RECALL_LEVELS = 101
PREFIX_BUCKETS = 1024

TRUTH_ID = ["t_x1", "t_y1", "t_x2", "t_y2"]
DET_ID = ["request_id", "pos"]


def finite_box(x1, y1, x2, y2):
    cond = F.lit(True)
    for c in (x1, y1, x2, y2):
        cond = cond & c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return cond


def candidate_pairs(dets: DataFrame, truth: DataFrame, by_class: bool = True) -> DataFrame:
    """Detection-truth pairs that overlap, with their IoU.

    ``dets``: request_id, pos, image_id, class_name, confidence, x1..y2.
    ``truth``: image_id, class_name, t_x1..t_y2.
    """
    keys = ["image_id", "class_name"] if by_class else ["image_id"]
    d = dets.where((F.col("x2") > F.col("x1")) & (F.col("y2") > F.col("y1"))).select(
        *keys, *DET_ID, F.col("x1").alias("bx1"), F.col("y1").alias("by1"), F.col("x2").alias("bx2"), F.col("y2").alias("by2"))
    t = truth.where((F.col("t_x2") > F.col("t_x1")) & (F.col("t_y2") > F.col("t_y1"))).select(
        *keys, *TRUTH_ID, F.col("t_x1").alias("bx1"), F.col("t_y1").alias("by1"), F.col("t_x2").alias("bx2"), F.col("t_y2").alias("by2"))
    tid = TRUTH_ID + ([] if by_class else ["t_class"])
    if not by_class:
        t = truth.where((F.col("t_x2") > F.col("t_x1")) & (F.col("t_y2") > F.col("t_y1"))).select(
            "image_id", *TRUTH_ID, F.col("class_name").alias("t_class"), F.col("t_x1").alias("bx1"), F.col("t_y1").alias("by1"),
            F.col("t_x2").alias("bx2"), F.col("t_y2").alias("by2"))
    pairs = overlap_candidates(d, t, keys, DET_ID, tid)
    det_boxes = dets.select(*DET_ID, *(["class_name"] if not by_class else []), "x1", "y1", "x2", "y2", "confidence")
    with_det = pairs.join(det_boxes, DET_ID)
    return with_det.withColumn("iou", iou(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"),
                                          F.col("t_x1"), F.col("t_y1"), F.col("t_x2"), F.col("t_y2")))


def match_detections(dets: DataFrame, truth: DataFrame) -> DataFrame:
    """Per detection: best IoU with a same-class truth box, the box it claims,
    ``prev_iou`` (best IoU of earlier claimants of that box) and ``is_tp50``."""
    pairs = candidate_pairs(dets, truth).where(F.col("iou") > 0)
    best = pairs.groupBy(*DET_ID).agg(
        F.max(F.struct("iou", (-F.col("t_x1")).alias("n1"), (-F.col("t_y1")).alias("n2"),
                       (-F.col("t_x2")).alias("n3"), (-F.col("t_y2")).alias("n4"))).alias("_b"))
    claimed = best.select(*DET_ID, F.col("_b.iou").alias("iou"), (-F.col("_b.n1")).alias("t_x1"),
                          (-F.col("_b.n2")).alias("t_y1"), (-F.col("_b.n3")).alias("t_x2"), (-F.col("_b.n4")).alias("t_y2"))
    matched = dets.join(claimed, DET_ID, "left").withColumn("iou", F.coalesce("iou", F.lit(0.0)))
    earlier = Window.partitionBy("request_id", "class_name", *TRUTH_ID).orderBy(
        F.desc("confidence"), F.asc("pos")).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.when(F.col("t_x1").isNull(), F.lit(None)).otherwise(F.max("iou").over(earlier))
    with_prev = matched.withColumn("prev_iou", F.coalesce(prev, F.lit(-1.0)))
    return with_prev.withColumn("is_tp50", tp_at(0.5))


def tp_at(threshold: float):
    return (F.col("t_x1").isNotNull() & (F.col("iou") >= F.lit(threshold)) & (F.col("prev_iou") < F.lit(threshold)))


def running_totals(points: DataFrame, part, order: str, values: list[str], buckets: int = PREFIX_BUCKETS) -> DataFrame:
    """Add ``cum_<v>``: sums over rows of the same ``part`` with ``order`` >= this row's.

    Rows are cut into ``buckets`` ordered value ranges per part; each range is
    summed in its own task and a table of range totals (at most parts x
    buckets rows) supplies the offsets.
    ``part`` is a column name or a list of them.
    """
    parts = [part] if isinstance(part, str) else list(part)
    stats = points.groupBy(*parts).agg(F.max(order).alias("_hi"), F.min(order).alias("_lo"))
    spread = F.col("_hi") - F.col("_lo")
    bucket = F.when(spread > 0, F.least(F.lit(buckets - 1), F.floor((F.col("_hi") - F.col(order)) / spread * buckets))).otherwise(0)
    tagged = points.join(stats, parts).withColumn("_bucket", bucket.cast("int")).drop("_hi", "_lo")
    totals = tagged.groupBy(*parts, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_bucket", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values])
    within = Window.partitionBy(*parts, "_bucket").orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = tagged.join(offsets, [*parts, "_bucket"])
    return summed.select(*points.columns, *[(F.col(f"_o_{v}") + F.sum(v).over(within)).alias(f"cum_{v}") for v in values])


def confidence_points(matched: DataFrame, thresholds: list[float] = IOU_THRESHOLDS, keys: tuple = ("class_name",)) -> DataFrame:
    """Per key and distinct confidence: detections and true positives per IoU threshold."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.count_if(tp_at(t)).alias(f"tp{i}") for i, t in enumerate(thresholds)]
    return matched.groupBy(*keys, "confidence").agg(*aggs)


def precision_recall_points(matched: DataFrame, truth_counts: DataFrame, thresholds: list[float] = IOU_THRESHOLDS,
                            keys: tuple = ("class_name",)) -> DataFrame:
    points = confidence_points(matched, thresholds, keys)
    values = ["n"] + [f"tp{i}" for i in range(len(thresholds))]
    cum = running_totals(points, list(keys), "confidence", values)
    return cum.join(truth_counts, list(keys), "left").withColumn("n_truth", F.coalesce("n_truth", F.lit(0)))


def precision_recall_curve(matched: DataFrame, truth_counts: DataFrame) -> DataFrame:
    """Per class and distinct confidence: tp, fp, precision and recall at IoU 0.5."""
    pts = precision_recall_points(matched, truth_counts, [0.5])
    tp, fp = F.col("cum_tp0"), F.col("cum_n") - F.col("cum_tp0")
    return pts.select(
        "class_name", "confidence", tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        F.when(F.col("n_truth") > 0, tp / F.col("n_truth")).alias("recall"),
    )


def average_precision(pts: DataFrame, n_thresholds: int, keys: tuple = ("class_name",)) -> DataFrame:
    """(keys, threshold index, ap) from cumulative precision-recall points."""
    keys = list(keys)
    rows = pts.where(F.col("n_truth") > 0).select(
        *keys, "n_truth", "cum_n",
        F.posexplode(F.array(*[F.col(f"cum_tp{i}") for i in range(n_thresholds)])).alias("j", "tp"))
    levels = rows.select(
        *keys, "j",
        F.floor(F.col("tp") * (RECALL_LEVELS - 1) / F.col("n_truth")).cast("int").alias("k"),
        (F.col("tp") / F.col("cum_n")).alias("p"),
    ).groupBy(*keys, "j", "k").agg(F.max("p").alias("p"))
    curve = Window.partitionBy(*keys, "j").orderBy(F.desc("k"))
    envelope = curve.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stepped = levels.withColumn("env", F.max("p").over(envelope)).withColumn("next_k", F.lead("k").over(curve))
    # Recall levels next_k+1 .. k share this envelope value.
    width = F.least(F.col("k"), F.lit(RECALL_LEVELS - 1)) - F.coalesce(F.col("next_k"), F.lit(-1))
    return stepped.groupBy(*keys, "j").agg((F.sum(F.col("env") * width) / RECALL_LEVELS).alias("ap"))


def detection_evaluation(matched: DataFrame, truth_counts: DataFrame, keys: tuple = ("class_name",)) -> DataFrame:
    """Per class with truth, and overall ('all'): precision, recall, AP50, AP50-95.

    ``keys`` ends with ``class_name``; leading keys (such as a day) evaluate
    each of their groups separately, with an 'all' row per group.
    """
    keys = list(keys)
    outer = keys[:-1]
    pts = precision_recall_points(matched, truth_counts, keys=tuple(keys))
    aps = average_precision(pts, len(IOU_THRESHOLDS), tuple(keys)).groupBy(*keys).agg(
        F.max(F.when(F.col("j") == 0, F.col("ap"))).alias("ap50"),
        (F.sum("ap") / len(IOU_THRESHOLDS)).alias("ap50_95"),
    )
    counts = matched.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_detections"), F.count_if("is_tp50").alias("tp"))
    per_class = truth_counts.where(F.col("n_truth") > 0).join(counts, keys, "left").join(aps, keys, "left")
    per_class = per_class.select(
        *keys, F.col("n_truth").cast("bigint").alias("n_truth"),
        F.coalesce("n_detections", F.lit(0)).cast("bigint").alias("n_detections"),
        F.try_divide(F.col("tp"), F.col("n_detections")).cast("double").alias("precision"),
        (F.coalesce("tp", F.lit(0)) / F.col("n_truth")).alias("recall"),
        F.coalesce("ap50", F.lit(0.0)).alias("ap50"), F.coalesce("ap50_95", F.lit(0.0)).alias("ap50_95"),
    )
    overall = per_class.groupBy(*outer).agg(
        F.lit("all").alias("class_name"), F.sum("n_truth").cast("bigint").alias("n_truth"),
        F.sum("n_detections").cast("bigint").alias("n_detections"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("ap50").alias("ap50"), F.avg("ap50_95").alias("ap50_95"),
    )
    return per_class.unionByName(overall)


def threshold_sweep(matched: DataFrame, truth_counts: DataFrame, thresholds: list[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Precision, recall and F1 per class at each confidence threshold, with the best F1 flagged."""
    sums = matched.groupBy("class_name").agg(*[
        F.struct(F.lit(t).alias("threshold"),
                 F.count_if((F.col("confidence") >= t) & F.col("is_tp50")).alias("tp"),
                 F.count_if((F.col("confidence") >= t) & ~F.col("is_tp50")).alias("fp")).alias(f"s{i}")
        for i, t in enumerate(thresholds)])
    empty = F.array(*[F.struct(F.lit(t).alias("threshold"), F.lit(0).cast("bigint").alias("tp"),
                               F.lit(0).cast("bigint").alias("fp")) for t in thresholds])
    base = truth_counts.where(F.col("n_truth") > 0).join(sums, "class_name", "left")
    rows = base.select("class_name", "n_truth", F.explode(
        F.when(F.col("s0").isNotNull(), F.array(*[F.col(f"s{i}") for i in range(len(thresholds))])).otherwise(empty)).alias("s"))
    tp, fp = F.col("s.tp"), F.col("s.fp")
    out = rows.select("class_name", F.col("s.threshold").alias("threshold"), tp.alias("tp"), fp.alias("fp"),
                      F.try_divide(tp, tp + fp).cast("double").alias("precision"), (tp / F.col("n_truth")).alias("recall"))
    p, r = F.col("precision"), F.col("recall")
    out = out.withColumn("f1", F.coalesce(F.when((p + r) > 0, 2 * p * r / (p + r)), F.lit(0.0)))
    best = Window.partitionBy("class_name").orderBy(F.desc("f1"), F.asc("threshold"))
    return out.withColumn("is_best", F.row_number().over(best) == 1)


def confidence_calibration(matched: DataFrame) -> DataFrame:
    """Per class and 0.1-wide confidence bin: count, mean confidence, hit rate."""
    bin_low = F.least(F.floor(F.col("confidence") * 10), F.lit(9)) / 10
    return matched.withColumn("bin_low", bin_low.cast("double")).groupBy("class_name", "bin_low").agg(
        F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence"),
        F.avg(F.col("is_tp50").cast("double")).alias("hit_rate"))


def missed_objects(matched: DataFrame, item_truth: DataFrame) -> DataFrame:
    """Per class and occlusion level: truth boxes, misses and miss rate at IoU 0.5."""
    found = matched.where("is_tp50").select("request_id", "class_name", *TRUTH_ID, F.lit(True).alias("found")).distinct()
    joined = item_truth.join(found, ["request_id", "class_name", *TRUTH_ID], "left")
    return joined.groupBy("class_name", "occluded").agg(
        F.count(F.lit(1)).alias("n_truth"),
        F.count_if(F.col("found").isNull()).alias("n_missed"),
    ).withColumn("miss_rate", F.col("n_missed") / F.col("n_truth"))


CLAIM_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("pos", T.IntegerType()),
    T.StructField("t_x1", T.DoubleType()), T.StructField("t_y1", T.DoubleType()),
    T.StructField("t_x2", T.DoubleType()), T.StructField("t_y2", T.DoubleType()),
    T.StructField("t_class", T.StringType()), T.StructField("class_name", T.StringType()),
])


def _greedy_claims(batches):
    """Greedy claims over candidate pairs sorted by (request, confidence desc, pos, IoU desc, box).

    Rows of one request arrive together and in that order, so walking them
    once gives each detection, in confidence order, its best box not yet
    taken; only the current request's taken boxes are held in memory.
    """
    import pandas as pd

    current, taken, done = None, set(), set()
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            if row.request_id != current:
                current, taken, done = row.request_id, set(), set()
            if row.pos in done:
                continue
            box = (row.t_x1, row.t_y1, row.t_x2, row.t_y2, row.t_class)
            if box in taken:
                continue
            taken.add(box)
            done.add(row.pos)
            out.append((row.request_id, row.pos, *box, row.class_name))
        yield pd.DataFrame(out, columns=[f.name for f in CLAIM_SCHEMA.fields])


def confusion_matrix(dets: DataFrame, item_truth_boxes: DataFrame, truth: DataFrame, iou_threshold: float = 0.5) -> DataFrame:
    """(true class, predicted class) counts with 'background' for misses and spurious detections.

    Matching ignores class and is greedy per item: each detection, by
    confidence, takes its highest-IoU box not yet taken.  Only pairs at or
    above the IoU threshold enter the greedy step, which streams through each
    partition sorted by request, holding one request's taken boxes at a time.
    """
    pairs = candidate_pairs(dets, truth, by_class=False).where(F.col("iou") >= iou_threshold)
    ordered = pairs.select("request_id", "pos", "confidence", "iou", *TRUTH_ID, "t_class", "class_name").repartition(
        "request_id").sortWithinPartitions("request_id", F.desc("confidence"), "pos", F.desc("iou"), *TRUTH_ID, "t_class")
    claims = checkpoint(ordered.mapInPandas(_greedy_claims, CLAIM_SCHEMA))
    matched = claims.groupBy(F.col("t_class").alias("true_class"), F.col("class_name").alias("predicted_class")).agg(
        F.count(F.lit(1)).alias("n"))
    unclaimed = item_truth_boxes.join(claims.select("request_id", *TRUTH_ID, F.col("t_class").alias("class_name")),
                                      ["request_id", "class_name", *TRUTH_ID], "left_anti")
    missed = unclaimed.groupBy(F.col("class_name").alias("true_class")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "predicted_class", F.lit("background"))
    spurious = dets.join(claims.select(*DET_ID), DET_ID, "left_anti").groupBy(F.col("class_name").alias("predicted_class")).agg(
        F.count(F.lit(1)).alias("n")).withColumn("true_class", F.lit("background"))
    return matched.unionByName(missed).unionByName(spurious).groupBy("true_class", "predicted_class").agg(
        F.sum("n").cast("bigint").alias("n"))
