"""Writing and listing named files from executors.

Spark's writers pick their own file names, so exports that need one named
file per image write from Python tasks through Arrow's filesystem layer
(local paths, or any URI scheme pyarrow supports).  Each file is written under
a temporary name and then put into place, so a retried task rewrites the
same file instead of leaving partial output.  Failures are returned as rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = "path string, ok boolean, error string"


def _filesystem(path: str):
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    if path.startswith("dbfs:/"):
        return pafs.LocalFileSystem(), "/dbfs/" + path[len("dbfs:/"):].lstrip("/")
    if path.startswith(("s3a://", "s3n://")):
        path = "s3" + path[3:]
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _is_local(fs) -> bool:
    import pyarrow.fs as pafs

    return isinstance(fs, pafs.LocalFileSystem)


def _link(temp: str, target: str) -> None:
    """Give a finished file its name, in place of any file that has it."""
    try:
        os.link(temp, target)
    except OSError:  # the name is taken, or the disk has no links
        os.replace(temp, target)
    else:
        os.unlink(temp)


def _put(path: str, payload: bytes | None, source: str | None, made: dict[str, str | None] | None = None) -> None:
    """Write one file.

    ``made`` holds the folders that a task has written to.  On a disk, the task prepares
    its files in a folder of its own inside each, since tasks that create and rename files
    in one large folder mostly wait for each other.
    """
    fs, target = _filesystem(path)
    parent, own = target.rsplit("/", 1)[0], None
    if parent and (made is None or parent not in made):
        fs.create_dir(parent, recursive=True)
        if made is not None:
            made[parent] = f"{parent}/.tmp-{uuid.uuid4().hex}" if _is_local(fs) else None
            if made[parent]:
                fs.create_dir(made[parent])
    if made is not None:
        own = made.get(parent)
    temp = f"{own}/{uuid.uuid4().hex}" if own else f"{target}.tmp-{uuid.uuid4().hex}"
    if source is not None:
        src_fs, src_path = _filesystem(source)
        with src_fs.open_input_stream(src_path) as reader, fs.open_output_stream(temp) as writer:
            while True:
                chunk = reader.read(8 << 20)
                if not chunk:
                    break
                writer.write(chunk)
    else:
        with fs.open_output_stream(temp) as writer:
            writer.write(payload or b"")
    if own:
        _link(temp, target)
    else:
        fs.move(temp, target)


def _remove_own_folders(made: dict[str, str | None]) -> None:
    """Remove the folders in which a task has prepared its files."""
    import pyarrow.fs as pafs

    for own in filter(None, made.values()):
        pafs.LocalFileSystem().delete_dir(own)


def write_named_files(df: DataFrame, path_col: str = "path", content_col: str | None = "content",
                      source_col: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Write one file per row; returns (``keep`` columns, path, ok, error) rows.

    Rows carry either small ``content`` bytes or a ``source`` path to copy
    from, so large objects stream from storage inside the task instead of
    travelling through a shuffle or an Arrow batch.  ``keep`` names string
    columns passed through to the result, such as the row's id.
    """
    keep = tuple(keep)
    cols = [F.col(k).cast("string").alias(k) for k in keep] + [F.col(path_col).alias("path")]
    cols.append((F.col(content_col).cast("binary") if content_col else F.lit(None).cast("binary")).alias("content"))
    cols.append((F.col(source_col) if source_col else F.lit(None).cast("string")).alias("source"))

    def write_batch(batch, made):
        import pyarrow as pa

        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        sources = batch.column("source").to_pylist()
        oks, errors = [], []
        for path, content, source in zip(paths, contents, sources):
            try:
                if path is None:
                    raise ValueError("no target path")
                if content is None and source is None:
                    raise ValueError("no content")
                _put(path, content, source, made)
                oks.append(True)
                errors.append(None)
            except Exception as exc:
                oks.append(False)
                errors.append(f"{type(exc).__name__}: {exc}")
        return pa.RecordBatch.from_arrays(
            [batch.column(k) for k in keep]
            + [pa.array(paths, pa.string()), pa.array(oks, pa.bool_()), pa.array(errors, pa.string())],
            names=[*keep, "path", "ok", "error"],
        )

    def write_batches(batches):
        made: dict[str, str | None] = {}
        try:
            for batch in batches:
                yield write_batch(batch, made)
        finally:
            _remove_own_folders(made)

    schema = ", ".join([f"{k} string" for k in keep] + [RESULT_SCHEMA])
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # An explicit count keeps adaptive execution from folding the writes into a few tasks.
    return df.select(*cols).repartition(tasks, "path").mapInArrow(write_batches, schema)


def _entries(folder: str) -> Iterator[tuple[str, int, bool]]:
    """(name, size, is folder) of everything directly inside a folder, which on a disk is read bit by bit."""
    import pyarrow.fs as pafs

    fs, target = _filesystem(folder)
    if not _is_local(fs):
        for info in fs.get_file_info(pafs.FileSelector(target, allow_not_found=True)):
            yield info.base_name, info.size or 0, info.type == pafs.FileType.Directory
        return
    if not os.path.exists(target):
        return
    with os.scandir(target) as found:
        for entry in found:
            is_folder = entry.is_dir()
            try:
                yield entry.name, 0 if is_folder else entry.stat().st_size, is_folder
            except FileNotFoundError:  # removed since, or a link to nothing
                continue


def list_folders(folders: DataFrame) -> DataFrame:
    """``(path, size, is_folder)`` of everything directly inside the folders in column ``path``.

    Each folder is read by one task; folders that do not exist hold nothing.
    """
    def list_batches(batches):
        import pyarrow as pa

        for batch in batches:
            for folder in batch.column("path").to_pylist():
                entries = _entries(folder)
                while part := list(islice(entries, 10_000)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f"{folder}/{name}" for name, _, _ in part], pa.string()),
                         pa.array([size for _, size, _ in part], pa.int64()),
                         pa.array([is_folder for _, _, is_folder in part], pa.bool_())],
                        names=["path", "size", "is_folder"],
                    )

    tasks = folders.sparkSession.sparkContext.defaultParallelism
    return folders.select("path").repartition(tasks, "path").mapInArrow(
        list_batches, "path string, size long, is_folder boolean")


def write_text_file(path: str, text: str) -> None:
    """Write one small file from the driver (manifests, markers)."""
    _put(path, text.encode("utf-8"), None)


def exists(path: str) -> bool:
    import pyarrow.fs as pafs

    fs, target = _filesystem(path)
    return fs.get_file_info(target).type != pafs.FileType.NotFound


def list_folder(path: str) -> list[str]:
    """The names in one folder, none if it does not exist."""
    import pyarrow.fs as pafs

    fs, target = _filesystem(path)
    return [info.base_name for info in fs.get_file_info(pafs.FileSelector(target, allow_not_found=True))]
