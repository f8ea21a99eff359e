"""Mixing sources to target weights with nested hash thresholds.

Every source has a budget of words.  Whole repeats of the source are taken
first; for what remains, each document has a fixed hash, and the source takes
the documents below a threshold.  The threshold comes from histograms: words are
summed by source and hash bucket, the bucket in which the budget runs out is
found, and only that bucket is split further.  Nothing is sorted, the same
documents are taken on every run, and a larger budget takes a superset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from detframe.llm.text import word_count
from detframe.session import checkpoint

LEVEL_BITS = 12
LEVELS = 5
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)``: the total size shared out by weight.

    ``sizes`` has ``(source, source_size)``, ``weights`` has ``(source, weight)``,
    one row per source each; null is a source of its own.  No target exceeds
    ``max_repeats`` times its source's size; what a source cannot take goes to
    the others by weight.  Sources are taken in the order in which they reach
    their limit, so one pass finds which of them do.  The only window without a
    key runs over one row per source.
    """
    limited = (
        sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(rest)
    # From the first source that does not reach its limit on, all have the same share per unit of weight.
    shared = limited.withColumn("share", share)
    level = F.max(F.when(F.col("share") <= F.col("full_at"), F.col("share"))).over(everything)
    return shared.withColumn("level", level).select(
        "source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")
    )


def _boundaries(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(source, threshold)``: documents with a hash prefix below it use up the source's budget best."""
    open_budgets = budgets.select("source", F.lit(0).cast("long").alias("prefix"), F.col("rest").alias("budget"))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        inside = sized.join(open_budgets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        inside = inside.where(F.shiftright("hash", shift + LEVEL_BITS) == F.col("prefix"))
        histogram = inside.groupBy("source", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.first("budget").alias("budget")
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        full = histogram.withColumn("upto", upto).where(F.col("upto") > F.col("budget"))
        at = F.min_by(F.struct("bucket", "words", "upto", "budget"), "bucket")
        open_budgets = checkpoint(
            full.groupBy("source")
            .agg(at.alias("at"))
            .select(
                "source",
                F.col("at.bucket").alias("prefix"),
                (F.col("at.budget") - F.col("at.upto") + F.col("at.words")).alias("budget"),
                F.col("at.words").alias("words"),
            )
        )
    # The last bucket holds one document, or a few with the same hash: it is in if that comes closer.
    closer = F.col("words") - F.col("budget") < F.col("budget")
    return open_budgets.select("source", (F.col("prefix") + closer.cast("long")).alias("threshold"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """``(id_col, source, size, source_size, target, copies)`` for every row of ``docs``.

    ``copies`` is how often the mix repeats the document, 0 to ``max_repeats``;
    the words of a source's copies come within half a document of its
    ``target``.  A null source is a source of its own, a null text has size 0.
    Repeated rows have the same hash and are taken or left together.  Other
    columns are ignored; an empty table gives an empty result.  ``weights`` has
    ``(source, weight)`` with a positive weight for every source.
    """
    sized = checkpoint(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.col(id_col).cast("string")), 64 - LEVEL_BITS * LEVELS).alias("hash"),
        )
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = checkpoint(
        targets.withColumn("repeats", whole.cast("int")).withColumn(
            "rest", F.col("target") - F.col("repeats") * F.col("source_size")
        )
    )
    thresholds = _boundaries(sized, budgets)
    plan = checkpoint(
        budgets.join(
            thresholds.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left"
        ).select(F.col("source").alias("_source"), "source_size", "target", "repeats", "threshold")
    )
    extra = F.coalesce((F.col("hash") < F.col("threshold")) & (F.col("repeats") < max_repeats), F.lit(False))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("id").alias(id_col),
        "source",
        "size",
        "source_size",
        "target",
        (F.col("repeats") + extra.cast("int")).alias("copies"),
    )


def weights_in_turn(docs: DataFrame, turn: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """``(source, weight)``: the weights of ``turn``, over and over, for the sources in code-point order, null last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choice = F.array(*map(F.lit, turn))
    return sources.select("source", F.get(choice, F.pmod(place, F.lit(len(turn)))).cast("double").alias("weight"))


def take_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of a mix, each row as often as the mix takes it, all columns as they were.

    Rows with a null id, which no mix can name, are left out.
    """
    copies = mix.where("copies > 0").groupBy(F.col(id_col).alias("_mix_id")).agg(F.max("copies").alias("_copies"))
    repeated = docs.join(copies, docs[id_col] == copies["_mix_id"]).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))
    )
    return repeated.drop("_mix_id", "_copies", "_copy")
