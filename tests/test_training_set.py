import os

import pytest
from pyspark.sql import functions as F

from detframe.operators import datasets as ds
from detframe.operators.ranking import sample_ids, split_ids
from detframe.plans import training_set as ts
from detframe.plans import training_set_sql as sql
from detframe.schemas import ANNOTATION_SCHEMA
from detframe.sources import tables
from tests.oracle import assert_matches, duck

CASES = [
    ("crowded_image_split_audit", ts.crowded_image_split_audit, sql.CROWDED_IMAGE_SPLIT_AUDIT),
    ("cold_storage_forecast", ts.cold_storage_forecast, sql.COLD_STORAGE_FORECAST),
    ("sample_images", ts.sample_images, sql.SAMPLE_IMAGES),
    ("split_train_val", ts.split_train_val, sql.SPLIT_TRAIN_VAL),
    ("image_sizes", ts.image_sizes, sql.IMAGE_SIZES),
    ("attach_images", ts.attach_images, sql.ATTACH_IMAGES),
    ("encode_classes", ts.encode_classes, sql.ENCODE_CLASSES),
    ("normalize_boxes", ts.normalize_boxes, sql.NORMALIZE_BOXES),
    ("build_label_files", ts.build_label_files, sql.BUILD_LABEL_FILES),
    ("export_dataset", ts.export_dataset, sql.EXPORT_DATASET),
    ("dataset_preparation", ts.dataset_preparation, sql.DATASET_PREPARATION),
    ("dataset_inventory", ts.dataset_inventory, sql.DATASET_INVENTORY),
    ("validate_dataset", ts.validate_dataset, sql.VALIDATE_DATASET),
    ("class_balance_by_split", ts.class_balance_by_split, sql.CLASS_BALANCE_BY_SPLIT),
    ("image_label_coverage", ts.image_label_coverage, sql.IMAGE_LABEL_COVERAGE),
    ("out_of_frame_boxes", ts.out_of_frame_boxes, sql.OUT_OF_FRAME_BOXES),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, query):
    root = request.getfixturevalue(folder)
    assert_matches(job(spark, root), duck(root), query)


@pytest.mark.parametrize("n,train", [(1, 0), (5, 4), (100, 80), (7481, 5984)])
def test_split_sizes_exact(spark, n, train):
    ids = spark.range(n).select(F.format_string("%010d", "id").alias("image_id"))
    got = split_ids(ids).groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in got}
    assert counts.get("train", 0) == train and counts.get("val", 0) == n - train


def test_split_independent_of_partitioning(spark):
    ids = spark.range(2000).select(F.format_string("%010d", "id").alias("image_id"))
    a = {(r.image_id, r.split) for r in split_ids(ids.repartition(7)).collect()}
    b = {(r.image_id, r.split) for r in split_ids(ids.coalesce(1).orderBy(F.desc("image_id"))).collect()}
    assert a == b and len(a) == 2000


def test_sample_sizes(spark):
    ids = spark.range(50).select(F.col("id").cast("string").alias("image_id"))
    assert sample_ids(ids, n=0).count() == 50
    assert sample_ids(ids, n=500).count() == 50
    assert sample_ids(ids, n=7).count() == 7
    ranks = sorted(r["rank"] for r in sample_ids(ids, n=7).collect())
    assert ranks == list(range(1, 8))


def test_base_line_label_text(spark):
    # One hand-made annotation: box 100,100,300,200 in a 1242x375 image.
    row = spark.createDataFrame(
        [("000001", 0, "Car", 100.0, 100.0, 300.0, 200.0, 1242, 375)],
        "image_id string, line_no int, class_name string, x1 float, y1 float, x2 float, y2 float, img_w bigint, img_h bigint",
    )
    from detframe.operators.annotations import with_box_geometry
    lines = ds.label_lines_text(ds.encode_classes(ds.normalize_boxes(with_box_geometry(row))))
    assert lines.collect()[0].text == "0 0.161031 0.400000 0.161031 0.266667"


def test_label_files_keep_order_across_partitions(spark):
    rows = [("a", "train", i, f"line{i:03d}") for i in (2, 0, 1, 9000, 4097, 4095)]
    df = spark.createDataFrame(rows, "image_id string, split string, line_no int, text string").repartition(5)
    body = ds.build_label_files(df).collect()[0].body
    assert body == "\n".join(f"line{i:03d}" for i in (0, 1, 2, 4095, 4097, 9000))


def _png(width: int, height: int) -> bytes:
    return bytes.fromhex("89504E470D0A1A0A0000000D49484452") + width.to_bytes(4, "big") + height.to_bytes(4, "big") + b"\x08\x02\x00\x00\x00"


def _objects(spark, ids):
    return spark.createDataFrame(
        [("lake-raw", f"images/{i}.png", 100, None, _png(1280, 384)) for i in ids],
        "bucket string, key string, size bigint, last_modified timestamp, head binary",
    )


def _annotations(spark, ids):
    from detframe.operators.annotations import curate_annotations
    lines = spark.createDataFrame(
        [(f"labels/{i}.txt", 0, "Car 0 0 0 10 10 50 50 0 0 0 0 0 0 0") for i in ids],
        "file_path string, line_no int, value string",
    )
    return curate_annotations(lines)


def _counted(df):
    """The frame and a counter of the rows that are read from it."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), seen


def test_image_bytes_are_read_once(spark):
    objects, seen = _counted(_objects(spark, ["000001", "000002"]))
    assert {row.image_id: row.content for row in ts.head_bytes(objects).collect()} == dict.fromkeys(["000001", "000002"], _png(1280, 384))
    assert seen.value == 2


def test_export_parses_the_lines_once(spark, sf0001, monkeypatch):
    annotations = ts.curated(spark, sf0001)
    counted, seen = _counted(annotations)
    monkeypatch.setattr(ts, "curated", lambda spark, root: counted)
    assert ts.validate_dataset(spark, sf0001).count() == 1
    assert seen.value == annotations.count() > 0


def test_preparation_renders_label_files_once(spark, tmp_path, monkeypatch):
    counters, label_bodies = [], ts.label_bodies

    def counted_bodies(*args):
        bodies, seen = _counted(label_bodies(*args))
        counters.append(seen)
        return bodies

    monkeypatch.setattr(ts, "label_bodies", counted_bodies)
    objects = _objects(spark, ["000001", "000002", "000003"])
    result, _ = ts.prepare_dataset(spark, _annotations(spark, ["000001", "000002", "000003"]), objects, str(tmp_path),
                                   content=ts.head_bytes(objects))
    assert result.status.where("ok and body is not null").count() == 3
    assert [seen.value for seen in counters] == [3]


def test_export_writes_files_and_manifest(spark, tmp_path):
    ids = [f"{i:06d}" for i in range(5)]
    objects = _objects(spark, ids)
    content = ds.sizes_by_image(objects).join(objects.select("key", F.col("head").alias("content")), "key")
    result, verdict = ts.prepare_dataset(spark, _annotations(spark, ids), objects, str(tmp_path),
                                         content=content.select("image_id", "content"))
    assert result.manifest_written and verdict == {"ok": True, "reason": None}
    status = result.status.collect()
    assert all(r.ok for r in status) and len(status) == 5
    for r in status:
        assert os.path.exists(f"{result.version_path}/images/{r.split}/{r.image_id}.png")
        with open(f"{result.version_path}/labels/{r.split}/{r.image_id}.txt") as fh:
            assert fh.read() == r.body
    assert os.path.exists(f"{result.version_path}/data.yaml")
    inv = ts.dataset_inventory_of(ts.listing(spark, result.version_path)).collect()[0]
    assert inv == ts.dataset_inventory_of(ts.exported_files(spark, result)).collect()[0]
    assert (inv.train_images, inv.val_images, inv.train_labels, inv.val_labels, inv.has_manifest, inv.total_objects) == (4, 1, 4, 1, True, 11)


def test_export_missing_image_withholds_manifest(spark, tmp_path):
    ids = [f"{i:06d}" for i in range(5)]
    objects = _objects(spark, ids[:4])
    result, verdict = ts.prepare_dataset(spark, _annotations(spark, ids), objects, str(tmp_path),
                                         content=ds.sizes_by_image(objects).select("image_id", F.col("key").cast("binary").alias("content")))
    failed = [r for r in result.status.collect() if not r.ok]
    assert [(r.image_id, r.error) for r in failed] == [("000004", "missing image")]
    assert not result.manifest_written and verdict["reason"] == "missing manifest"
    assert not os.path.exists(f"{result.version_path}/data.yaml")


def test_validate_dataset_reasons(spark):
    inv = spark.createDataFrame([(True, 4, 0), (False, 4, 1), (True, 0, 1)], "has_manifest boolean, train_images long, val_images long")
    got = [r.reason for r in ts.validate_dataset_of(inv).collect()]
    assert got == ["no val images", "missing manifest", "no train images"]


def test_no_annotations_is_an_error(spark, tmp_path):
    path = str(tmp_path / "annotations")
    spark.createDataFrame([], ANNOTATION_SCHEMA).write.parquet(path)
    with pytest.raises(ValueError, match="no annotations"):
        tables.annotations(spark, path)


@pytest.mark.parametrize("counts,typical", [([1, 2, 9, 40], 5.5), ([1, 2, 9, 9, 40], 9.0), ([3], 3.0)])
def test_crowded_images_by_exact_median(spark, counts, typical):
    from detframe.operators.profiling import crowded_by_split

    annotations = spark.createDataFrame([(str(i),) for i, n in enumerate(counts) for _ in range(n)], "image_id string")
    splits = spark.createDataFrame([(str(i), "val") for i in range(len(counts))], "image_id string, split string")
    found = crowded_by_split(annotations, splits, factor=counts[-1] / typical - 0.01).collect()
    assert [(r.n_annotations, r.typical_count) for r in found] == [(counts[-1], typical)]
    # Exactly so many times the median is not above it.
    assert crowded_by_split(annotations, splits, factor=counts[-1] / typical).isEmpty()


def test_one_export_serves_the_manifest_inventory_and_gate(spark, sf0001, monkeypatch):
    export = ts.export_tables(spark, sf0001)
    monkeypatch.setattr(ts, "run_export", None)
    inventory = ts.dataset_inventory(spark, sf0001, export).first()
    assert inventory.train_images == export.status.where("ok and split = 'train'").count() > 0
    assert inventory.has_manifest == export.manifest_written == ts.validate_dataset(spark, sf0001, export).first().ok
    assert ts.dataset_manifest(spark, sf0001, export).count() == int(export.manifest_written)
