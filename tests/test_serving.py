import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from detframe.functions.formatting import one_decimal_exact
from detframe.operators import detections as det
from detframe.operators import requests as req
from detframe.plans import serving, serving_sql
from tests.oracle import assert_matches, duck

CASES = [
    ("decode_requests", serving.decode_requests, serving_sql.DECODE_REQUESTS, ()),
    ("validate_requests", serving.validate_requests, serving_sql.VALIDATE_REQUESTS, ("error",)),
    ("resolve_image_refs", serving.resolve_image_refs, serving_sql.RESOLVE_IMAGE_REFS, ()),
    ("normalize_detections", serving.normalize_detections, serving_sql.NORMALIZE_DETECTIONS, ()),
    ("request_scoring", serving.request_scoring, serving_sql.REQUEST_SCORING, ("error",)),
    ("filter_confidence", serving.filter_confidence, serving_sql.FILTER_CONFIDENCE, ()),
    ("summarize_detections", serving.summarize_detections, serving_sql.SUMMARIZE_DETECTIONS, ()),
    ("class_counts", serving.class_counts, serving_sql.CLASS_COUNTS, ()),
    ("request_outcomes_daily", serving.request_outcomes_daily, serving_sql.REQUEST_OUTCOMES_DAILY, ()),
    ("endpoint_latency_daily", serving.endpoint_latency_daily, serving_sql.ENDPOINT_LATENCY_DAILY, ()),
]


@pytest.mark.parametrize("name,job,query,ignore", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, query, ignore):
    root = request.getfixturevalue(folder)
    assert_matches(job(spark, root), duck(root), query, ignore=ignore)


def test_error_set_exactly_when_not_200(spark, sf001):
    rows = serving.request_scoring(spark, sf001).collect()
    assert all((r.error is None) == (r.status == 200) for r in rows)
    assert all((r.detections is None) == (r.status != 200) for r in rows)


def _requests(spark, rows):
    now = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    data = [(f"r{i}", now, headers, is_b64, body) for i, (headers, is_b64, body) in enumerate(rows)]
    return spark.createDataFrame(data, "request_id string, received_at timestamp, headers map<string,string>, is_base64 boolean, body string")


def test_request_rules(spark):
    png = base64.b64encode(b"\x89PNG" + b"x" * 20).decode()
    json_ct = {"Content-Type": "application/json"}
    rows = [
        ({"CONTENT-TYPE": "image/png"}, True, png),
        (json_ct, False, json.dumps({"s3_bucket": "detector-input", "s3_key": "incoming/1.png", "image_base64": png})),
        (json_ct, False, json.dumps({"image_base64": png, "confidence_threshold": "0.5"})),
        (json_ct, False, json.dumps({"image_base64": png, "confidence_threshold": None})),
        (json_ct, False, json.dumps({"image_base64": png, "confidence_threshold": 1.5})),
        (json_ct, False, "[]"),
        (json_ct, False, "{}"),
        (json_ct, False, json.dumps({"image_base64": "aGk"})),
        (json_ct, False, json.dumps({"image_base64": base64.b64encode(b"x" * 6_000_001).decode()})),
        (json_ct, False, json.dumps({"image_base64": base64.b64encode(b"x" * 6_000_000).decode()})),
        (json_ct, False, json.dumps({"s3_bucket": "other", "s3_key": "incoming/1.png"})),
        (json_ct, False, json.dumps({"s3_bucket": "detector-input", "s3_key": "incoming/2.png"})),
        ({"content-type": "application/octet-stream"}, True, png),
        (None, False, "  {\"image_base64\": \"" + png + "\", \"confidence_threshold\": \"NaN\"}  "),
    ]
    objects = spark.createDataFrame([("detector-input", "incoming/1.png", 10)], "bucket string, key string, size bigint")
    out = {r.request_id: r for r in req.validate_requests(req.decode_requests(_requests(spark, rows)), objects).collect()}
    got = [(out[f"r{i}"].source, out[f"r{i}"].threshold, out[f"r{i}"].status) for i in range(len(rows))]
    assert got == [
        ("binary-body", 0.7, 200),
        ("s3-reference", 0.7, 200),
        ("json-base64", 0.5, 200),
        ("json-base64", None, 400),
        ("json-base64", 1.5, 400),
        (None, None, 400),
        (None, 0.7, 400),
        ("json-base64", 0.7, 400),
        ("json-base64", 0.7, 400),
        ("json-base64", 0.7, 200),
        ("s3-reference", 0.7, 400),
        ("s3-reference", 0.7, 500),
        (None, None, 400),
        ("json-base64", None, 400),
    ]
    assert out["r0"].decoded_bytes == 24 and out["r9"].decoded_bytes == 6_000_000


def test_normalize_shapes(spark):
    responses = [
        ("a", '{"predictions":[{"class":2,"score":0.8}]}'),
        ("b", '{"detections":5}'),
        ("c", "[{}]"),
        ("d", "not json"),
        ("e", '[{"class_id":1,"class_name":null,"confidence":0.5,"bbox":[1,"NaN",3,4]}]'),
    ]
    df = spark.createDataFrame(responses, "request_id string, response string")
    got = {r.request_id: r.detections for r in det.normalize_detections(df).collect()}
    assert [(d.class_id, d.class_name, d.confidence, d.bbox) for d in got["a"]] == [(2, "2", 0.8, None)]
    assert got["b"] == [] and got["d"] == []
    assert [(d.class_id, d.class_name, d.confidence) for d in got["c"]] == [(None, "Unknown", 0.0)]
    e = got["e"][0]
    assert e.class_name == "Unknown" and e.bbox[0] == 1.0 and e.bbox[1] != e.bbox[1]


def test_summary_and_threshold_text(spark):
    kept = [
        {"class_id": 0, "class_name": "Car", "confidence": 0.91, "bbox": None},
        {"class_id": 0, "class_name": "Car", "confidence": 0.7, "bbox": None},
        {"class_id": 0, "class_name": "Car", "confidence": 0.69, "bbox": None},
        {"class_id": 3, "class_name": "Van", "confidence": 0.8, "bbox": None},
    ]
    df = spark.createDataFrame([("x", 0.7, kept), ("y", 0.35, [])],
                               "request_id string, threshold double, detections array<struct<class_id:int,class_name:string,confidence:double,bbox:array<double>>>")
    out = {r.request_id: r for r in det.summarize_detections(det.filter_confidence(df)).collect()}
    assert out["x"].summary == "Detectados: 2 Car, 1 Van con confianza >0.7" and out["x"]["count"] == 3
    assert out["y"].summary == "Detectados: 0 objetos con confianza >0.3"
    values = [0.05, 0.15, 0.25, 0.35, 0.45, 0.55, 0.65, 0.75, 0.85, 0.95, 0.7, 0.0, 1.0, 0.333, 0.96]
    got = [r.t for r in spark.createDataFrame([(v,) for v in values], "v double").select(one_decimal_exact(F.col("v")).alias("t")).collect()]
    assert got == ["%.1f" % v for v in values]


def test_canonical_and_pixel_boxes(spark):
    responses = spark.createDataFrame([
        ("a", '{"predictions":[{"class":"car","score":0.456,"box":{"left":0.25,"top":0.5,"right":0.5,"bottom":1}}]}'),
        ("b", '[{"bbox":[1,2,3]},{"bbox":[10,20,30,25,99],"class_name":"Car","confidence":0.915},{"bounding_box":{"x_min":1,"ymin":2,"x2":3}}]'),
        ("c", '[{"bbox":[1,"NaN",3,4]}]'),
    ], "request_id string, response string")
    boxes = det.canonical_boxes(responses)
    got = sorted((r.request_id, r.pos, r.x1, r.y1, r.x2, r.y2) for r in boxes.collect())
    assert got == [("a", 0, 0.25, 0.5, 0.5, 1.0), ("b", 1, 10.0, 20.0, 30.0, 25.0)]
    sized = boxes.withColumn("img_w", F.lit(1280)).withColumn("img_h", F.lit(720))
    pix = {r.request_id: r for r in det.to_pixel_boxes(sized).collect()}
    assert (pix["a"].x1, pix["a"].y1, pix["a"].x2, pix["a"].y2) == (320.0, 360.0, 640.0, 720.0)
    assert pix["a"].label == "car 46%"
    assert pix["b"].label == "Car 92%" and pix["b"].box_h == 5.0


def test_detector_loaded_once_per_worker(spark, tmp_path):
    from detframe.operators.scoring import assemble_detections, score_images
    marker = str(tmp_path)

    def load_counting_model():
        import os
        import uuid as _uuid
        open(os.path.join(marker, _uuid.uuid4().hex), "w").close()

        def predict(images):
            if any(i == b"bad" for i in images):
                raise ValueError("made-up failure for the test")
            return [{"boxes": [[1.005, 2.0, 3.0, 4.0], [0, 0, 1, 1]], "scores": [0.9, 0.1], "class_ids": [3, 9]} for _ in images]
        return predict

    images = spark.createDataFrame([(f"k{i}", b"bad" if i == 3 else b"ok") for i in range(40)], "key string, content binary").repartition(8)
    rows = {r.key: r for r in assemble_detections(score_images(images, load_counting_model)).collect()}
    assert rows["k3"].error and rows["k3"].detections is None
    ok = rows["k0"].detections
    assert [(d.class_id, d.class_name, d.confidence, d.bbox) for d in ok] == [(3, "Van", 0.9, [1.0, 2.0, 3.0, 4.0])]
    import os
    assert len(os.listdir(marker)) <= 8
