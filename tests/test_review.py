import json
import random

from detframe.operators import review
from detframe.operators.annotations import curate_annotations
from detframe.schemas import DETECTION_CLASSES

DETECTIONS = ("request_id string, pos int, image_id string, class_name string, confidence double, "
              "x1 double, y1 double, x2 double, y2 double")
LABELS = "image_id string, class_name string, t_x1 double, t_y1 double, t_x2 double, t_y2 double, occluded int"
ANSWERS = "bucket string, key string, img_w int, img_h int, endpoint_name string, responded_at timestamp, response string"


def _iou(a, b):
    width, height = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
    if width <= 0 or height <= 0:
        return 0.0
    inside = width * height
    return inside / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - inside)


def _box(rnd):
    x, y = 40.0 * rnd.randrange(4) + rnd.randrange(12), 30.0 * rnd.randrange(3)
    return x, y, x + 40.0, y + 30.0


def test_findings_equal_a_comparison_of_all_boxes(spark):
    rnd = random.Random(3)
    images = [f"i{n}" for n in range(30)]
    # The last image has labels but no detection.
    dets = [(f"r-{image}", pos, image, rnd.choice(DETECTION_CLASSES[:3]), rnd.choice([0.3, 0.7, 0.9]), *_box(rnd))
            for image in images[:-1] for pos in range(4)]
    labels = list({(image, rnd.choice([*DETECTION_CLASSES[:3], "DontCare"]), *_box(rnd)) for image in images for _ in range(4)})
    want = []
    for _, pos, image, name, confidence, *box in dets:
        near = sorted((-_iou(box, label[2:]), label[1]) for label in labels if label[0] == image and _iou(box, label[2:]) >= 0.5)
        if confidence >= 0.7 and not near:
            want.append((image, "missing_label", pos, name, confidence, None, *box))
        elif confidence >= 0.7 and all(label in DETECTION_CLASSES and label != name for _, label in near):
            want.append((image, "wrong_class", pos, name, confidence, near[0][1], *box))
    for image, name, *box in labels:
        if name in DETECTION_CLASSES and not any(d[2] == image and _iou(box, d[5:]) >= 0.5 for d in dets):
            want.append((image, "unconfirmed", None, None, None, name, *box))
    found = review.label_findings(spark.createDataFrame(dets, DETECTIONS), spark.createDataFrame([(*label, 0) for label in labels], LABELS))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert {row[1] for row in want} == {"missing_label", "wrong_class", "unconfirmed"}


def _answer(boxes):
    return json.dumps([{"class_name": name, "confidence": confidence, "bbox": box} for name, confidence, box in boxes])


def _answers(spark, rows):
    import datetime as dt

    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([("b", key, 1000, 500, endpoint, start + dt.timedelta(hours=hour), text)
                                  for key, endpoint, hour, text in rows], ANSWERS)


def test_agreement_equals_claims_made_one_by_one(spark):
    rnd = random.Random(5)
    answered = {(f"k{n}", endpoint): [(rnd.choice(["Car", "Van"]), rnd.choice([0.5, 0.7, 0.8, 0.9]), _box(rnd)) for _ in range(9)]
                for n in range(25) for endpoint in "ab"}
    counts = {name: [0, 0, 0, 0] for name in ("Car", "Van")}
    for n in range(25):
        for name, total in counts.items():
            old, new = ([(-c, pos, box) for pos, (cls, c, box) in enumerate(answered[f"k{n}", endpoint]) if cls == name and c >= 0.7]
                        for endpoint in "ab")
            free, agreed = {pos: box for _, pos, box in old}, 0
            for _, _, box in sorted(new):
                best = min(((-_iou(box, other), pos) for pos, other in free.items()), default=(0, 0))
                if -best[0] >= 0.5:
                    agreed += 1
                    del free[best[1]]
            for place, value in enumerate((bool(old or new), len(old), len(new), agreed)):
                total[place] += value
    rows = [(key, endpoint, 5, _answer(boxes)) for (key, endpoint), boxes in answered.items()]
    # An earlier answer doesn't count, nor does an image that one endpoint has not answered.
    rows += [("k0", "a", 1, "[]"), ("alone", "a", 5, _answer([("Car", 0.9, _box(rnd))]))]
    found = {row.class_name: row for row in review.endpoint_agreement(_answers(spark, rows), "a", "b").collect()}
    assert {name: [row.n_images, row.n_current, row.n_candidate, row.n_agreed] for name, row in found.items()} == counts
    itself = review.endpoint_agreement(_answers(spark, rows), "a", "a").collect()
    assert len(itself) == 2 and all(row.agreement == 1.0 for row in itself)


def test_drafts_are_read_back_as_labels(spark):
    detections = [
        {"class_name": "Car", "confidence": 0.9, "bbox": [0.125, -0.0001, 10.375, 20]},
        {"class": 4, "score": 0.7, "box": {"left": 1, "top": 2, "right": 3, "bottom": 4}},
        {"class_name": "Van", "confidence": 0.69, "bbox": [1, 2, 3, 4]},
        {"class_name": "Tree", "confidence": 0.9, "bbox": [1, 2, 3, 4]},
        "not a detection",
        {"class_name": "Tree", "class_id": 1, "confidence": 0.8, "bbox": [0.5, 1e300, 2, 3]},
        {"class_name": "Tree", "class_id": 1, "confidence": 0.8, "bbox": [5, 6, 7, 8]},
    ]
    answers = spark.createDataFrame([("0007", "r", 100, 100, json.dumps(detections)), ("0008", "s", 100, 100, "[]")],
                                    "image_id string, request_id string, img_w int, img_h int, response string")
    draft, = review.draft_label_bodies(answers).collect()
    lines = draft.body.split("\n")
    assert (draft.image_id, draft.request_id, draft.n_boxes) == ("0007", "r", 3)
    assert [" ".join(line.split()[:1] + line.split()[4:8]) for line in lines] == [
        "Car 0.12 0.00 10.38 20.00", "Truck 1.00 2.00 3.00 4.00", "Pedestrian 5.00 6.00 7.00 8.00"]
    raw = spark.createDataFrame([("labels/0007.txt", n, line) for n, line in enumerate(lines)], "file_path string, line_no int, value string")
    assert [(row.image_id, row.class_name) for row in curate_annotations(raw).orderBy("line_no").collect()] == [
        ("0007", "Car"), ("0007", "Truck"), ("0007", "Pedestrian")]
