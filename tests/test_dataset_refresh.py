import os

import pytest

from detframe.plans import dataset_refresh as refresh
from detframe.schemas import ANNOTATION_SCHEMA


def _annotations(spark, boxes):
    """Annotations of cars, from image ids and left edges."""
    rows = []
    for line, (image, x) in enumerate(boxes):
        row = dict.fromkeys(ANNOTATION_SCHEMA.fieldNames())
        row.update(image_id=image, class_name="Car", x1=x, y1=0.0, x2=x + 10, y2=10.0, bbox_width=10.0, bbox_height=10.0,
                   center_x_pixels=x + 5, center_y_pixels=5.0, line_no=line)
        rows.append(row)
    return spark.createDataFrame(rows, ANNOTATION_SCHEMA)


def _files(folder):
    return {os.path.join(at, name).removeprefix(f"{folder}/"): os.stat(os.path.join(at, name)).st_mtime_ns
            for kind in ("images", "labels") for at, _, names in os.walk(f"{folder}/{kind}") for name in names}


@pytest.fixture
def store(spark, tmp_path):
    """A made-up image store: real files with a PNG header, larger than the header."""
    import datetime as dt

    header = bytes.fromhex("89504e470d0a1a0a0000000d49484452") + (100).to_bytes(4, "big") * 2 + bytes(9)
    (tmp_path / "store/images").mkdir(parents=True)
    rows = []
    for image in "abcdef":
        (tmp_path / f"store/images/{image}.png").write_bytes(header + image.encode() * 1000)
        rows.append(("lake-raw", f"images/{image}.png", 1033, dt.datetime(2026, 3, 1), header))
    return str(tmp_path / "store"), spark.createDataFrame(
        rows, "bucket string, key string, size long, last_modified timestamp, head binary")


def test_refresh_writes_only_differences(spark, tmp_path, store):
    root, objects = store
    dest = str(tmp_path / "dataset")
    before = [("a", 1.0), ("b", 1.0), ("c", 1.0), ("d", 1.0)]
    first = refresh.refresh_dataset(spark, _annotations(spark, before), objects, dest, image_root=root)
    splits = {r["image_id"]: r["split"] for r in first.plan.collect()}
    written = _files(dest)
    assert len(written) == 8
    assert open(f"{dest}/images/{splits['a']}/a.png", "rb").read() == open(f"{root}/images/a.png", "rb").read()

    # b moves, c goes, e comes, and z has no image.
    after = [("a", 1.0), ("b", 2.0), ("d", 1.0), ("e", 1.0), ("z", 1.0)]
    second = refresh.refresh_dataset(spark, _annotations(spark, after), objects, dest, image_root=root)
    found = {r["image_id"]: (r["action"], r["split"]) for r in second.plan.collect()}
    assert {image: action for image, (action, _) in found.items()} == {
        "a": "keep", "b": "update", "c": "remove", "d": "keep", "e": "add", "z": "fail"}
    assert all(found[image][1] == split for image, split in splits.items())
    now = _files(dest)
    changed = {name for name in now if now[name] != written.get(name)}
    assert changed == {f"labels/{splits['b']}/b.txt", f"images/{found['e'][1]}/e.png", f"labels/{found['e'][1]}/e.txt"}
    assert {r["path"] for r in refresh.obsolete_files(second, dest).collect()} == {
        f"{dest}/images/{splits['c']}/c.png", f"{dest}/labels/{splits['c']}/c.txt"}
    listed = [line for name in open(f"{dest}/data.yaml").read().split() if name.endswith(".txt") for line in open(f"{dest}/{name}")]
    assert sorted(os.path.basename(line.strip()) for line in listed) == ["a.png", "b.png", "d.png", "e.png"]

    third = refresh.refresh_dataset(spark, _annotations(spark, after), objects, dest, image_root=root)
    assert {r["action"] for r in third.plan.collect()} == {"keep", "fail"}
    assert _files(dest) == now


def test_refresh_tries_unwritten_images_again(spark, tmp_path, store):
    root, objects = store
    dest = str(tmp_path / "dataset")
    os.rename(f"{root}/images/b.png", f"{root}/images/b.later")
    rows = _annotations(spark, [("a", 1.0), ("b", 1.0)])
    first = refresh.refresh_dataset(spark, rows, objects, dest, image_root=root)
    assert first.written.where("not ok").count() == 1
    assert [r["image_id"] for r in refresh.exported_images(spark, dest).collect()] == ["a"]
    os.rename(f"{root}/images/b.later", f"{root}/images/b.png")
    second = refresh.refresh_dataset(spark, rows, objects, dest, image_root=root)
    assert {r["image_id"]: r["action"] for r in second.plan.collect()} == {"a": "keep", "b": "add"}
    assert refresh.exported_images(spark, dest).count() == 2
