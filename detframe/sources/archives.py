"""Expanding run archives (``.tar`` / ``.tar.gz``) into member rows on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER_SCHEMA = "run_name string, member_no int, member string, is_file boolean, size bigint, content binary, error string"

# The members whose bytes are read, whatever their size; others, such as model weights, keep only their size.
WANTED_MEMBERS = ("results.csv", "results.png")


def expand_archives(archives: DataFrame, wanted: tuple[str, ...] = WANTED_MEMBERS) -> DataFrame:
    """(run_name, content) archive rows -> one row per archive member, in archive order.

    An archive that cannot be read to its end adds a row with only the run and
    an ``error``.
    """

    def members(batches):
        import io
        import tarfile
        import zlib

        import pyarrow as pa

        for batch in batches:
            for run, blob in zip(batch.column("run_name").to_pylist(), batch.column("content").to_pylist()):
                out = []
                try:
                    with tarfile.open(fileobj=io.BytesIO(blob or b""), mode="r:*") as tar:
                        for i, m in enumerate(tar):
                            read = m.isfile() and m.name.rsplit("/", 1)[-1] in wanted
                            out.append({"run_name": run, "member_no": i, "member": m.name, "is_file": m.isfile(),
                                        "size": m.size, "content": tar.extractfile(m).read() if read else None})
                except (tarfile.TarError, OSError, EOFError, zlib.error) as exc:
                    out.append({"run_name": run, "error": f"{type(exc).__name__}: {exc}"})
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                    ("run_name", pa.string()), ("member_no", pa.int32()), ("member", pa.string()), ("is_file", pa.bool_()),
                    ("size", pa.int64()), ("content", pa.binary()), ("error", pa.string())]))

    return archives.select("run_name", "content").mapInArrow(members, MEMBER_SCHEMA)


def scan_archive_files(spark: SparkSession, root: str, glob: str = "model.tar.gz") -> DataFrame:
    """Archives under ``root/<run_name>/.../<glob>``, expanded; the run is the first folder below root."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .load(root))
    base = root.rstrip("/").rsplit("/", 1)[-1]
    runs = files.select(F.regexp_extract("path", f"/{base}/([^/]+)/", 1).alias("run_name"), "content")
    return expand_archives(runs)
