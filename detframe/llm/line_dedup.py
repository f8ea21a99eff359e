"""Removing lines that many documents share.

Lines are exploded, normalised and hashed; a grouping by hash counts the
documents that hold each line; lines over the threshold are dropped from all
documents but the first; and the remaining ones are put back together by
position.  Only hashes and positions are shuffled before that last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detframe.llm.text import WHITE_SPACE, ascii_lower
from detframe.session import checkpoint


def line_key(line: Column) -> Column:
    """A line without the white space at its ends, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted positions ``dropped``: the runs between them, joined."""
    ends = F.concat(dropped, F.array(F.size(lines)))
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda position: position + 1))
    runs = F.transform(
        F.arrays_zip(starts.alias("start"), ends.alias("end")),
        lambda run: F.slice(lines, run["start"] + 1, run["end"] - run["start"]),
    )
    return F.flatten(runs)


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    min_docs: int = 2,
) -> DataFrame:
    """``(id_col, n_lines, n_dropped, text)``: every document without the lines it shares with an earlier one.

    Lines whose key has at least ``min_chars`` characters and that at least
    ``min_docs`` documents hold stay only in the document with the smallest id,
    where all their repeats stay too.  ``n_lines`` counts before dropping.  A
    null or empty text is one empty line.  Repeated rows of one id count as one
    document and each get a row; a row with a null id counts as no document and
    loses no line; other columns are ignored; an empty table gives an empty
    result.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    keys = named.select("id", F.posexplode(_lines(F.col("body"))).alias("position", "line")).select(
        "id", "position", line_key(F.col("line")).alias("key")
    )
    # Two independent 64-bit hashes, so that lines of a very large corpus do not collide.
    hashed = keys.where((F.char_length("key") >= min_chars) & F.col("id").isNotNull()).select(
        "id", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2")
    )
    lines = checkpoint(hashed)
    # Written down, so that the join has a shuffle of its own, in which a very common line can be split.
    shared = checkpoint(
        lines.select("h1", "h2", "id")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"), F.min("id").alias("first_id"))
        .where(F.col("n_docs") >= min_docs)
    )
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .where(F.col("id") != F.col("first_id"))
        .groupBy(F.col("id").alias("_id"))
        .agg(F.array_sort(F.collect_set("position")).alias("dropped"))
    )
    none = F.array().cast("array<int>")
    # A one-element transform holds the split lines, so that they are not split again for each run.
    kept = F.transform(F.array(_lines(F.col("body"))), lambda lines: F.struct(
        F.size(lines).cast("long").alias("n_lines"), F.array_join(_without(lines, F.col("dropped")), "\n").alias("text")
    ))[0]
    # The list of dropped lines grows with the corpus, so the join is the same at every size.
    return (
        named.join(checkpoint(dropped).hint("merge"), F.col("id") == F.col("_id"), "left")
        .withColumn("dropped", F.coalesce("dropped", none))
        .withColumn("kept", kept)
        .select(
            F.col("id").alias(id_col),
            "kept.n_lines",
            F.size("dropped").cast("long").alias("n_dropped"),
            F.col("kept.text").alias("text"),
        )
    )
