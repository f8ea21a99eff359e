"""Exact deduplication that a huge group of copies cannot slow down.

Copies are combined three times: inside each input partition before anything is
shuffled, then among the rows of one digest and salt, then among the winners of
a digest's salts.  A text with a billion copies so reaches any task as a few
rows.  Every stage groups by the whole content beside its digest, so texts whose
digests collide stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detframe.llm.text import single_spaced
from detframe.session import checkpoint

SALTS = 16


def sha256_hex(content: Column) -> Column:
    return F.sha2(content, 256)


def _keyed(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    spaced = docs.select(F.col(id_col).alias("id"), single_spaced(F.col(text_col)).alias("content"))
    return spaced.withColumn("digest", digest(F.col("content")))


def _combined(keyed: DataFrame) -> DataFrame:
    """One row per distinct content: ``(digest, content, keep_id, group_size)``."""
    salted = (
        keyed.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
        .groupBy("digest", "salt", "content")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return salted.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _groups(keyed: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Groups by digest, and by content for the digests that several contents share, if there are any."""
    by_digest = checkpoint(
        _combined(keyed)
        .groupBy("digest")
        .agg(
            F.count("*").alias("contents"),
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        )
    )
    shared = by_digest.where("contents > 1").select("digest")
    plain = by_digest.where("contents = 1").drop("contents")
    if shared.isEmpty():
        return plain, None
    return plain, checkpoint(_combined(keyed.join(shared, "digest", "left_semi")))


def copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """``(id_col, keep_id, group_size, kept, digest)`` for every row of ``docs``.

    Texts are equal when they are identical after each run of white space became
    one space; a null text counts as empty.  ``keep_id`` is the smallest id of
    the equal texts.  Repeated rows of that id are all marked as kept.  A row
    with a null id counts in its group and is not kept, unless no row of the
    group has an id.  Other columns are ignored; an empty table gives an empty
    result.
    """
    keyed = _keyed(docs, id_col, text_col, digest)
    plain, colliding = _groups(keyed)
    found = keyed.drop("content").join(plain, "digest")
    if colliding is not None:
        found = found.unionByName(keyed.join(colliding, ["digest", "content"]).drop("content"))
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def drop_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """The row with the smallest id of every group of equal texts, all columns as they were.

    Rows with a null id, which no group can name, stay.
    """
    plain, colliding = _groups(_keyed(docs, id_col, text_col, digest))
    winners = plain.select(F.col("keep_id").alias("_keep_id"))
    if colliding is not None:
        winners = winners.union(colliding.select("keep_id"))
    kept = docs.join(winners, docs[id_col] == winners["_keep_id"], "left_semi")
    return kept.union(docs.where(docs[id_col].isNull()))
