import pytest

from detframe.plans import curation, curation_sql
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches(curation.label_etl_runs(spark, root), duck(root), curation_sql.LABEL_ETL_RUNS)


def test_a_missing_folder_stops_no_other_run(spark, tmp_path):
    lines = spark.createDataFrame([
        ("s/labels/1.txt", 0, "Car 0 0 0 1 1 2 2 1 1 1 0 0 0 0"), ("s/labels_backup/1.txt", 0, "DontCare -1"),
        ("2.txt", 0, "Van 0 0 0 1 1 2 2 1 1 1 0 0 0 0"), ("other/3.txt", 0, "Car")], "file_path string, line_no int, value string")
    folders = spark.createDataFrame([("s/labels",), ("s/labels_backup",), ("",), ("gone",), ("gone",)], "folder string")
    table, metrics = str(tmp_path / "annotations"), str(tmp_path / "metrics")
    found = {}
    for r in curation.run_label_etl_by_folder(spark, lines, folders, table, metrics).collect():
        found.setdefault(r.folder, {})[r.metric_name] = r.value
    counts = {folder: (m["ProcessedImages"], m["ProcessedAnnotations"], m["FailedImages"]) for folder, m in found.items()}
    assert counts == {"s/labels": (1, 1, 0), "s/labels_backup": (0, 0, 0), "": (1, 1, 0), "gone": (0, 0, 1)}
    assert sorted((r.run, r.image_id) for r in spark.read.parquet(table).collect()) == [(".", "2"), ("s/labels", "1")]
    assert spark.read.parquet(metrics).count() == 16


def test_one_large_folder_is_written_by_many_tasks(spark, tmp_path):
    lines = spark.range(0, 800, 1, 8).selectExpr(
        "concat('store://a/', id, '.txt') AS file_path", "0 AS line_no", "'Car 0 0 0 1 1 2 2 1 1 1 1 1 1 1' AS value")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        curation.run_label_etl_by_folder(spark, lines, spark.createDataFrame([("store://a",)], "folder string"),
                                         f"{tmp_path}/table", f"{tmp_path}/metrics")
    finally:
        spark.conf.set(threshold, before)
    assert spark.read.parquet(f"{tmp_path}/table").count() == 800
    assert len(list((tmp_path / "table").glob("run=*/*.parquet"))) == 8
