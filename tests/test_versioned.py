import os

import pytest
from pyspark.sql import types as T

from detframe.sources import versioned

SCHEMA = T.StructType([T.StructField("image_id", T.StringType()), T.StructField("line_no", T.IntegerType()),
                       T.StructField("class_name", T.StringType())])


@pytest.fixture
def table(spark, tmp_path):
    root = str(tmp_path / "table")
    rows = [("a", 0, "Car"), ("a", 1, "Van"), ("b", 0, "Car"), ("c", 0, "Truck"), (None, 0, "Car")]
    versioned.create(spark.createDataFrame(rows, SCHEMA), root)
    return root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_replaces_images_and_writes_only_the_increment(spark, table):
    _, before = versioned.newest_version(table)
    increment = spark.createDataFrame([("a", 5, "Cyclist"), ("d", 0, "Car")], SCHEMA)
    got = _rows(versioned.replace_images(spark, table, increment, SCHEMA))
    assert got == sorted([("a", 5, "Cyclist"), ("b", 0, "Car"), ("c", 0, "Truck"), ("d", 0, "Car"), (None, 0, "Car")], key=str)
    version, layers = versioned.newest_version(table)
    assert version == 2 and layers[:-1] == before
    assert _rows(spark.read.schema(SCHEMA).parquet(f"{layers[-1]}/rows")) == _rows(increment)


def test_later_merges_win(spark, table):
    for n in (7, 8):
        merged = versioned.replace_images(spark, table, spark.createDataFrame([("a", n, "Van")] * 2, SCHEMA), SCHEMA)
    assert [r for r in _rows(merged) if r[0] == "a"] == [("a", 8, "Van")] * 2


def test_merges_at_the_same_time_both_count(spark, table, monkeypatch):
    stale, newest = versioned.newest_version(table), versioned.newest_version
    versioned.replace_images(spark, table, spark.createDataFrame([("b", 9, "Van")], SCHEMA), SCHEMA)
    seen = [stale]  # the second merge first sees the version from before the other one
    monkeypatch.setattr(versioned, "newest_version", lambda root: seen.pop() if seen else newest(root))
    merged = versioned.replace_images(spark, table, spark.createDataFrame([("c", 9, "Van")], SCHEMA), SCHEMA)
    assert {r for r in _rows(merged) if r[0] in ("b", "c")} == {("b", 9, "Van"), ("c", 9, "Van")}


def test_a_table_is_not_created_twice(spark, table):
    with pytest.raises(FileExistsError):
        versioned.create(spark.createDataFrame([], SCHEMA), table)
    assert versioned.newest_version(table)[0] == 1
    assert versioned.newest_version(os.path.join(table, "none")) == (0, [])
