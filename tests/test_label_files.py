import pytest

from detframe.sources.labels import scan_label_lines


@pytest.fixture
def small_splits(spark):
    """Files are cut every 1,000 bytes, so that a small file has many splits."""
    names = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "100"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_large_files_keep_their_line_numbers(spark, tmp_path, small_splits):
    texts = {
        "long.txt": "".join(f"Car {n} {'x' * (n % 90)}\n" for n in range(2000)),
        "open_end.txt": "\n".join(f"Van {n}\r" for n in range(700)),
        "blank_lines.txt": "\n\nCar 1\n\n" * 300,
        "one_line.txt": "Truck " + "y" * 5000,
        "small.txt": "Car 1\nCar 2\n",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    want = {(name, number, line) for name, text in texts.items()
            for number, line in enumerate(text.removesuffix("\n").split("\n"))}
    found = scan_label_lines(spark, str(tmp_path), whole_file_bytes=500)
    rows = [(row.file_path.rsplit("/", 1)[1], row.line_no, row.value) for row in found.collect()]
    assert len(rows) == len(want) and set(rows) == want
    whole = scan_label_lines(spark, str(tmp_path)).collect()
    assert sorted(whole) == sorted(found.collect())
