import pytest
from pyspark.sql import functions as F

from detframe.operators import annotations as ann
from detframe.plans import curation, curation_sql
from tests.oracle import assert_matches, duck

CASES = [
    ("with_image_id", curation.with_image_id, curation_sql.WITH_IMAGE_ID),
    ("parse_labels", curation.parse_labels, curation_sql.PARSE_LABELS),
    ("filter_classes", curation.filter_classes, curation_sql.FILTER_CLASSES),
    ("box_geometry", curation.box_geometry, curation_sql.BOX_GEOMETRY),
    ("etl_metrics", curation.etl_metrics, curation_sql.ETL_METRICS),
    ("class_statistics", curation.class_statistics, curation_sql.CLASS_STATISTICS),
    ("malformed_label_report", curation.malformed_label_report, curation_sql.MALFORMED_LABEL_REPORT),
    ("duplicate_label_files", curation.duplicate_label_files, curation_sql.DUPLICATE_LABEL_FILES),
    ("label_file_inventory", curation.label_file_inventory, curation_sql.LABEL_FILE_INVENTORY),
    ("distinct_images", curation.distinct_images, curation_sql.DISTINCT_IMAGES),
    ("crowded_images", curation.crowded_images, curation_sql.CROWDED_IMAGES),
    ("objects_per_image_histogram", curation.objects_per_image_histogram, curation_sql.OBJECTS_PER_IMAGE_HISTOGRAM),
    ("label_etl", curation.label_etl, curation_sql.LABEL_ETL),
    ("label_file_quarantine", curation.label_file_quarantine, curation_sql.LABEL_FILE_QUARANTINE),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    root = request.getfixturevalue(folder)
    assert_matches(job(spark, root), duck(root), sql)


def test_write_metrics_values(spark, sf001):
    df = curation.write_metrics(spark, sf001).drop("ts", "namespace")
    assert_matches(df, duck(sf001), curation_sql.WRITE_METRICS_VALUES)


def test_approx_images_within_five_percent(spark, odd):
    got = {r.class_name: r for r in curation.approx_images_per_class(spark, odd).collect()}
    exact = {r.class_name: r for r in curation.class_statistics(spark, odd).collect()}
    assert got.keys() == exact.keys()
    for name, r in got.items():
        assert r.n_annotations == exact[name].n_annotations
        assert abs(r.n_images - exact[name].n_images) <= 0.05 * exact[name].n_images


def test_area_quantiles_within_rank_error(spark, sf001):
    got = {r.class_name: r for r in curation.box_area_quantiles(spark, sf001).collect()}
    areas = (curation.curated(spark, sf001).where(F.col("bbox_area").isNotNull())
             .groupBy("class_name").agg(F.sort_array(F.collect_list(F.col("bbox_area").cast("double"))).alias("a")))
    for r in areas.collect():
        a, n = r.a, len(r.a)
        assert got[r.class_name].n == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            import math
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert a[lo - 1] <= got[r.class_name][col] <= a[hi - 1]


def test_edge_lines(spark):
    # Hand-written label lines covering the malformed shapes the parser must tolerate.
    rows = [
        ("labels/000001.txt", 0, "Car 0.00 0 -1.57 100.00 100.00 300.00 200.00 1.50 1.60 3.90 1.00 1.70 20.00 -1.50"),
        ("labels/000001.txt", 1, "Car 0.00 0"),
        ("labels/000001.txt", 2, "Car 0.00 1.7 -1.57 abc 100.00 300.00 200.00 1.50 1.60 3.90 1.00 1.70 20.00 -1.50 extra"),
        ("labels/000001.txt", 3, " Car 0.00 0 -1.57 1 1 2 2 1 1 1 1 1 1 1"),
        ("labels/000001.txt", 4, ""),
        ("labels/000001.txt", 5, "car 0.00 0 -1.57 1 1 2 2 1 1 1 1 1 1 1"),
        ("labels/000001.txt", 6, "Van 0.00 0 -1.57 300 100 100 200 1 1 1 1 1 1 1"),
        ("labels/1234567.txt", 0, "Truck 0 0 0 0 0 1 1 0 0 0 0 0 0 0"),
        ("labels/12.TXT", 0, "Truck 0 0 0 0 0 1 1 0 0 0 0 0 0 0"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, value string")
    out = {(r.image_id, r.line_no): r for r in ann.curate_annotations(lines).collect()}
    assert set(out) == {("000001", 0), ("000001", 1), ("000001", 2), ("000001", 6), ("1234567", 0), ("", 0)}
    base = out[("000001", 0)]
    assert (base.bbox_width, base.bbox_height, base.bbox_area) == (200.0, 100.0, 20000.0)
    assert (base.center_x_pixels, base.center_y_pixels) == (200.0, 150.0)
    assert out[("000001", 1)].x1 is None and out[("000001", 1)].bbox_area is None
    odd_line = out[("000001", 2)]
    assert odd_line.occluded == 1 and odd_line.x1 is None and odd_line.rotation_y == -1.5
    assert out[("000001", 6)].bbox_width == -200.0
    reasons = {r.line_no: r.reason for r in ann.line_problem(lines).where("file_path = 'labels/000001.txt'").collect()}
    assert reasons == {0: "ok", 1: "short", 2: "bad_number", 3: "leading_space", 4: "blank", 5: "other_class", 6: "inverted_box"}


def test_etl_metrics_empty_input(spark):
    empty = spark.createDataFrame([], "file_path string, line_no int, value string")
    r = ann.etl_metrics(empty).collect()[0]
    assert (r.processed_images, r.processed_annotations, r.avg_file_size, r.failed_images) == (0, 0, 0.0, 0)
    failed = ann.etl_metrics(empty, failed=True).collect()[0]
    assert failed.failed_images == 1 and failed.processed_annotations == 0


def test_label_text_files_round_trip(spark, tmp_path):
    # Made-up label files written for the test, with CRLF endings and an empty file.
    (tmp_path / "0000000001.txt").write_text("Car 0 0 0 1 1 3 3 0 0 0 0 0 0 0\nVan 0 0 0 1 1 2 2 0 0 0 0 0 0 0\n")
    (tmp_path / "0000000002.txt").write_bytes(b"Truck 0 0 0 1 1 3 3 0 0 0 0 0 0 0\r\n")
    (tmp_path / "0000000003.txt").write_text("")
    from detframe.sources.labels import scan_label_lines
    lines = scan_label_lines(spark, str(tmp_path))
    got = sorted((r.file_path.rsplit("/", 1)[1], r.line_no, r.value) for r in lines.collect())
    assert got == [
        ("0000000001.txt", 0, "Car 0 0 0 1 1 3 3 0 0 0 0 0 0 0"),
        ("0000000001.txt", 1, "Van 0 0 0 1 1 2 2 0 0 0 0 0 0 0"),
        ("0000000002.txt", 0, "Truck 0 0 0 1 1 3 3 0 0 0 0 0 0 0\r"),
    ]
    table = str(tmp_path / "out" / "annotations")
    written, metrics = curation.run_label_etl(spark, lines, table, str(tmp_path / "out" / "metrics"))
    assert written.count() == 3
    m = metrics.collect()[0]
    assert (m.processed_images, m.processed_annotations, m.failed_images) == (2, 3, 0)
    assert spark.table("annotations").count() == 3
    again, _ = curation.run_label_etl(spark, lines, table, str(tmp_path / "out" / "metrics"))
    assert again.count() == 3
    assert spark.read.parquet(str(tmp_path / "out" / "metrics")).count() == 8
