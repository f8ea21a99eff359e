"""Exact, seeded, order-independent ranks without a single-partition sort.

Ids are ordered by the MD5 hex digest of ``salt || id`` (then by id).  The
digest's leading hex characters cut the order into up to 16**k ordered
buckets of near-equal size.  Each bucket is ranked in its own task, and a
small table of per-bucket counts turns local ranks into global ones through a
running sum.  That table has at most 16**k rows, so broadcasting it is safe
at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_HEX_CHARS = 4


def seeded_rank(ids: DataFrame, id_col: str, salt: str, hex_chars: int = BUCKET_HEX_CHARS, within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rank`` (1-based) and ``total`` to a frame of distinct ids.

    With ``within`` columns, the ids of each of their groups are ranked by themselves.
    """
    digest = F.md5(F.concat(F.lit(salt), F.col(id_col)))
    hashed = ids.withColumn("_digest", digest).withColumn("_bucket", F.substring("_digest", 1, hex_chars))
    counts = hashed.groupBy(*within, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *within, "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*within)).alias("total"),
    )
    local = F.row_number().over(Window.partitionBy(*within, "_bucket").orderBy("_digest", id_col))
    # Without groups there are at most 16**k offsets; the number of groups has no such bound.
    ranked = hashed.withColumn("_local", local).join(offsets if within else F.broadcast(offsets), [*within, "_bucket"])
    return ranked.withColumn("rank", (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_digest", "_bucket", "_local", "_offset"
    )


def sample_ids(ids: DataFrame, id_col: str = "image_id", n: int | None = None, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, total)`` ids without replacement; ``None`` or 0 keeps all."""
    ranked = seeded_rank(ids, id_col, f"sample:{seed}:")
    if n:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked.select(id_col, "rank")


def split_ids(ids: DataFrame, id_col: str = "image_id", fraction: float = 0.8, seed: int = 42, within: tuple[str, ...] = ()) -> DataFrame:
    """The first ``floor(fraction * count)`` ids by seeded order are 'train', in each group of the ``within`` columns."""
    ranked = seeded_rank(ids, id_col, f"{seed}:", within=within)
    n_train = F.floor(F.col("total") * F.lit(fraction))
    return ranked.select(*within, id_col, F.when(F.col("rank") <= n_train, "train").otherwise("val").alias("split"))


def ordered_rank(df: DataFrame, part: str, order: str, buckets: int = 4096) -> DataFrame:
    """Add ``rank``: 1-based position by a numeric ``order`` within each ``part``.

    Values are cut into ``buckets`` equal-width ranges per part; each range is
    ranked in its own task, and per-range counts (at most parts x buckets
    rows) give the offsets, so no part is sorted in a single task.
    """
    stats = df.groupBy(part).agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    span = (F.col("_hi") - F.col("_lo")).cast("double")
    bucket = F.when(span > 0, F.least(F.lit(buckets - 1), F.floor((F.col(order) - F.col("_lo")).cast("double") / span * buckets)))
    tagged = df.join(stats, part).withColumn("_bucket", F.coalesce(bucket, F.lit(0)).cast("int")).drop("_lo", "_hi")
    counts = tagged.groupBy(part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(part, "_bucket").orderBy(order))
    ranked = tagged.withColumn("_local", local).join(offsets, [part, "_bucket"])
    return ranked.withColumn("rank", (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_bucket", "_local", "_offset")
