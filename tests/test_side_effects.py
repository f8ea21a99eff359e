"""What jobs leave behind: files, metrics and reports, also when something fails."""

import datetime as dt
import io
import tarfile

import pytest
from pyspark.sql import functions as F

from detframe.operators import evaluation
from detframe.operators.requests import decode_requests
from detframe.operators.scoring import score_images
from detframe.plans import curation


def archive(members):
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as tar:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return out.getvalue()


def test_unreadable_source_still_reports_metrics(spark, tmp_path):
    def unreadable():
        return spark.read.parquet(str(tmp_path / "nowhere"))

    with pytest.raises(Exception, match="nowhere"):
        curation.run_label_etl(spark, unreadable, str(tmp_path / "table"), str(tmp_path / "etl"))
    with pytest.raises(Exception, match="nowhere"):
        curation.write_metrics(spark, str(tmp_path / "nowhere"), metrics_path=str(tmp_path / "own"))
    for folder in ("etl", "own"):
        found = {r["metric_name"]: r["value"] for r in spark.read.parquet(str(tmp_path / folder)).collect()}
        assert found == {"ProcessedImages": 0, "ProcessedAnnotations": 0, "AvgFileSize": 0, "FailedImages": 1}


def test_header_type_and_strict_base64(spark):
    headers = {"Content-Type": "application/json"}
    rows = [("1", headers, False, "{}"), ("2", headers, False, '{"image_base64": "AAAA"}'), ("3", {"content-type": "image/png"}, True, "AAA\n")]
    found = {r["request_id"]: r for r in decode_requests(
        spark.createDataFrame(rows, "request_id string, headers map<string,string>, is_base64 boolean, body string")).collect()}
    assert [found[i]["content_type"] for i in "123"] == ["application/json", "image/png", "image/png"]
    assert [found[i]["decoded_bytes"] for i in "123"] == [None, 3, None]


def detector(score):
    def load():
        def predict(images):
            return [{"boxes": [[0, 0, 1, 1]], "scores": [score] * (2 if image == b"bad" else 1), "class_ids": [0]} for image in images]
        return predict
    return load


def test_models_of_one_factory_stay_apart(spark):
    images = spark.createDataFrame([(b"good",), (b"bad",)], "content binary").coalesce(1)
    for score in (0.5, 0.75):
        found = {bytes(r["content"]): r for r in score_images(images, detector(score)).collect()}
        assert found[b"good"]["scores"] == [score]
        assert found[b"bad"]["scores"] is None and "differ" in found[b"bad"]["error"]


def test_detections_far_outside_the_frame_are_evaluated(spark):
    dets = spark.createDataFrame(
        [("r", 0, "i", "Car", 0.9, 0.0, 0.0, 10.0, 10.0), ("r", 1, "i", "Car", 0.8, 1e15, 1e15, 1e300, 1e300)],
        "request_id string, pos int, image_id string, class_name string, confidence double, x1 double, y1 double, x2 double, y2 double")
    box = [F.col(c) for c in ("x1", "y1", "x2", "y2")]
    assert dets.where(evaluation.finite_box(*box)).count() == 2
    truth = spark.createDataFrame([("i", "Car", 0.0, 0.0, 10.0, 10.0)], "image_id string, class_name string, t_x1 double, t_y1 double, t_x2 double, t_y2 double")
    assert {r["pos"]: r["iou"] for r in evaluation.match_detections(dets, truth).collect()} == {0: 1.0, 1: 0.0}
