"""Scanning raw label text files into (file_path, line_no, value) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from detframe.session import checkpoint

# Files up to this size are read whole, one row per file; larger ones in splits.
WHOLE_FILE_BYTES = 64 << 20


def scan_label_lines(spark: SparkSession, path: str, glob: str = "*.txt", whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Every label file under ``path`` as lines tagged with file and position.

    Lines end at a newline only, and keep their 0-based position.  The empty piece
    after a final newline is not a line.  A label file is normally a few kilobytes;
    concatenated files of any size are read in splits by many tasks.
    """
    reader = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").option("lineSep", "\n")
    size = F.col("_metadata.file_size")
    small = _whole_files(reader.text(path, wholetext=True).where(size <= whole_file_bytes))
    large = reader.text(path).where(size > whole_file_bytes)
    return small if large.isEmpty() else small.unionByName(_numbered_splits(large))


def _whole_files(files: DataFrame) -> DataFrame:
    raw = files.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text"))
    pieces = raw.select("file_path", F.posexplode(F.split("text", "\n")).alias("line_no", "value"), "text")
    ends_with_newline = F.col("text").endswith("\n")
    last_piece = F.col("line_no") == F.size(F.split("text", "\n")) - 1
    return pieces.where(~(ends_with_newline & last_piece)).select(
        "file_path", F.col("line_no").cast("int").alias("line_no"), "value"
    )


def _numbered_splits(lines: DataFrame) -> DataFrame:
    """Number the lines of files that are read in splits.

    Within a split the row ids count up by one, so a line's place follows from the
    split's first id, and its number from the lines of the splits before.  The lines are
    written once, since another scan could cut the files elsewhere.
    """
    read = checkpoint(lines.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row"), "value"))
    splits = read.groupBy("file_path", "split_start").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    numbered = splits.withColumn("before", F.coalesce(F.sum("lines").over(before), F.lit(0)))
    return read.join(numbered, ["file_path", "split_start"]).select(
        "file_path", (F.col("before") + F.col("row") - F.col("first")).cast("int").alias("line_no"), "value")
