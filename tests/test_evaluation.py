import itertools

import pytest
from pyspark.sql import functions as F

from detframe.operators import evaluation as ev
from detframe.operators.spatial import overlap_candidates
from detframe.plans import evaluation, evaluation_sql
from tests.oracle import assert_matches, duck

CASES = [
    ("match_detections", evaluation.match_detections, evaluation_sql.MATCH_DETECTIONS),
    ("precision_recall_curve", evaluation.precision_recall_curve, evaluation_sql.PRECISION_RECALL_CURVE),
    ("detection_evaluation", evaluation.detection_evaluation, evaluation_sql.DETECTION_EVALUATION),
    ("threshold_sweep", evaluation.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP),
    ("confidence_calibration", evaluation.confidence_calibration, evaluation_sql.CONFIDENCE_CALIBRATION),
    ("missed_objects", evaluation.missed_objects, evaluation_sql.MISSED_OBJECTS),
    ("detection_drift", evaluation.detection_drift, evaluation_sql.DETECTION_DRIFT),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, query):
    root = request.getfixturevalue(folder)
    assert_matches(job(spark, root), duck(root), query, rel=1e-9)


DET_SCHEMA = "request_id string, pos int, image_id string, class_name string, confidence double, x1 double, y1 double, x2 double, y2 double"
TRUTH_SCHEMA = "image_id string, class_name string, t_x1 double, t_y1 double, t_x2 double, t_y2 double, occluded int"


def test_two_exact_detections_one_truth(spark):
    dets = spark.createDataFrame([("r", 0, "i", "Car", 0.9, 10.0, 10.0, 50.0, 50.0), ("r", 1, "i", "Car", 0.8, 10.0, 10.0, 50.0, 50.0)], DET_SCHEMA)
    truth = spark.createDataFrame([("i", "Car", 10.0, 10.0, 50.0, 50.0, 0)], TRUTH_SCHEMA)
    matched = ev.match_detections(dets, truth)
    assert sorted((r.pos, r.is_tp50) for r in matched.collect()) == [(0, True), (1, False)]
    counts = spark.createDataFrame([("Car", 1)], "class_name string, n_truth long")
    rows = {r.class_name: r for r in ev.detection_evaluation(matched, counts).collect()}
    assert rows["Car"].ap50 == pytest.approx(1.0) and rows["Car"].ap50_95 == pytest.approx(1.0)
    assert rows["Car"].precision == 0.5 and rows["Car"].recall == 1.0


def _brute_pairs(left, right):
    out = set()
    for (lid, a), (rid, b) in itertools.product(left, right):
        if min(a[2], b[2]) > max(a[0], b[0]) and min(a[3], b[3]) > max(a[1], b[1]):
            out.add((lid, rid))
    return out


def test_grid_join_finds_every_overlap(spark):
    import random
    rnd = random.Random(7)

    def box():
        x, y = rnd.uniform(-50, 1300), rnd.uniform(-50, 400)
        w, h = rnd.choice([rnd.uniform(1, 20), rnd.uniform(20, 300), rnd.uniform(300, 3000)]), rnd.uniform(1, 400)
        return (x, y, x + w, y + h)

    left = [(i, box()) for i in range(150)]
    right = [(i, box()) for i in range(150)]
    ldf = spark.createDataFrame([("g", i, *b) for i, b in left], "g string, lid int, bx1 double, by1 double, bx2 double, by2 double")
    rdf = spark.createDataFrame([("g", i, *b) for i, b in right], "g string, rid int, bx1 double, by1 double, bx2 double, by2 double")
    got = {(r.lid, r.rid) for r in overlap_candidates(ldf, rdf, ["g"], ["lid"], ["rid"]).collect()}
    want = _brute_pairs(left, right)
    assert want <= got
    assert len(got) < len(left) * len(right)


def _greedy(dets, truth, thr=0.5):
    def iou(a, b):
        iw = max(0.0, min(a[2], b[2]) - max(a[0], b[0]))
        ih = max(0.0, min(a[3], b[3]) - max(a[1], b[1]))
        inter = iw * ih
        return inter / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inter)

    taken, counts = set(), {}
    for d in sorted(dets, key=lambda d: (-d[4], d[1])):
        cands = [(iou(d[5:], t[2:6]), t) for t in truth if t not in taken]
        cands = [c for c in cands if c[0] >= thr]
        if cands:
            best = sorted(cands, key=lambda c: (-c[0], c[1][2:6], c[1][1]))[0][1]
            taken.add(best)
            counts[(best[1], d[3])] = counts.get((best[1], d[3]), 0) + 1
        else:
            counts[("background", d[3])] = counts.get(("background", d[3]), 0) + 1
    for t in truth:
        if t not in taken:
            counts[(t[1], "background")] = counts.get((t[1], "background"), 0) + 1
    return counts


def test_confusion_matches_greedy(spark):
    # Made-up detections over one image: overlapping boxes of several classes.
    dets = [("r", 0, "i", "Car", 0.9, 10.0, 10.0, 50.0, 50.0), ("r", 1, "i", "Van", 0.85, 12.0, 10.0, 52.0, 50.0),
            ("r", 2, "i", "Car", 0.6, 100.0, 100.0, 140.0, 160.0), ("r", 3, "i", "Truck", 0.6, 300.0, 10.0, 320.0, 30.0),
            ("r", 4, "i", "Car", 0.55, 14.0, 10.0, 54.0, 50.0)]
    truth = [("i", "Car", 10.0, 10.0, 50.0, 50.0, 0), ("i", "Van", 11.0, 10.0, 51.0, 50.0, 1),
             ("i", "Pedestrian", 100.0, 100.0, 140.0, 150.0, 0), ("i", "Cyclist", 600.0, 100.0, 640.0, 150.0, 2)]
    ddf = spark.createDataFrame(dets, DET_SCHEMA)
    tdf = spark.createDataFrame(truth, TRUTH_SCHEMA)
    item_truth = tdf.withColumn("request_id", F.lit("r"))
    got = {(r.true_class, r.predicted_class): r.n for r in ev.confusion_matrix(ddf, item_truth, tdf).collect()}
    assert got == _greedy(dets, truth)


def test_evaluation_by_day_matches_single_day_runs(spark, sf001):
    by_day = evaluation.detection_evaluation_by_day(spark, sf001)
    day = by_day.where("class_name = 'all'").orderBy("day").first().day
    inputs = evaluation.Inputs(spark, sf001)
    from detframe.plans import serving
    from detframe.sources import tables
    ids = tables.read_table(spark, sf001, "predict_requests").dropDuplicates(["request_id"]).where(
        F.to_date("received_at") == F.lit(day)).select("request_id")
    matched = inputs.matched().join(ids, "request_id", "left_semi")
    counts = inputs.item_truth.join(ids, "request_id", "left_semi").groupBy("class_name").agg(F.count(F.lit(1)).alias("n_truth"))
    want = {r.class_name: r for r in ev.detection_evaluation(matched, counts).collect()}
    got = {r.class_name: r for r in by_day.where(F.col("day") == F.lit(day)).collect()}
    assert want.keys() == got.keys()
    for name, w in want.items():
        g = got[name]
        assert (g.n_truth, g.n_detections) == (w.n_truth, w.n_detections)
        for c in ("precision", "recall", "ap50", "ap50_95"):
            assert (g[c] is None and w[c] is None) or g[c] == pytest.approx(w[c])


def test_boxes_that_share_many_cells_are_paired_once(spark, monkeypatch):
    """Pairs are already distinct before the last step, so that none is shuffled several times."""
    boxes = [(i, 40.0 * i, 25.0 * i, 40.0 * i + size, 25.0 * i + size) for i, size in enumerate((130.0, 60.0, 900.0, 130.0, 64.0, 300.0))]
    left = spark.createDataFrame([("a", *box) for box in boxes], "g string, l long, bx1 double, by1 double, bx2 double, by2 double")
    right = left.withColumnRenamed("l", "r")
    monkeypatch.setattr(type(left), "distinct", lambda frame: frame)
    pairs = [(row.l, row.r) for row in overlap_candidates(left, right, ["g"], ["l"], ["r"]).collect()]
    overlapping = {(a[0], b[0]) for a in boxes for b in boxes if a[1] < b[3] and b[1] < a[3] and a[2] < b[4] and b[2] < a[4]}
    assert len(pairs) == len(set(pairs)) and overlapping <= set(pairs)
