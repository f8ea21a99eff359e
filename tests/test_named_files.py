"""Named files that tasks write into, and list from, large folders."""

import tracemalloc

from detframe.sources import files


def test_large_folder_is_listed_bit_by_bit(tmp_path):
    for number in range(20_000):
        (tmp_path / f"{number}.txt").touch()
    (tmp_path / "inner").mkdir()
    entries = files._entries(str(tmp_path))
    first = next(entries)
    tracemalloc.start()
    found = sum(1 for _ in entries)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(first) == 3 and found == 20_000 and peak < 200_000
    assert list(files._entries(f"{tmp_path}/absent")) == []


def test_files_are_prepared_apart_from_a_shared_folder(tmp_path):
    target, made = tmp_path / "images" / "1.png", {}
    for content in (b"old", b"new"):
        files._put(str(target), content, None, made)
        assert target.read_bytes() == content
    own = made[str(target.parent)]
    assert {str(path) for path in target.parent.iterdir()} == {str(target), own}
    files._remove_own_folders(made)
    assert list(target.parent.iterdir()) == [target]


def test_written_files_leave_nothing_else(spark, tmp_path):
    rows = spark.createDataFrame([(f"{tmp_path}/out/{n}.txt", str(n)) for n in range(50)], "path string, content string")
    assert files.write_named_files(rows).where("ok").count() == 50
    assert {path.name: path.read_text() for path in (tmp_path / "out").iterdir()} == {f"{n}.txt": str(n) for n in range(50)}
