"""Finding benchmark items inside training documents.

An item is found in a document if the document contains at least a given share
of the item's word shingles.  Documents can be thousands of times longer than
items, so the similarity of the two sets says nothing; what counts is how much
of the item is contained.

Items are partitioned by their number of shingles.  An item's MinHash sketch is
its shingles with the smallest hashes, and the partition sets how many: one more
than an item of that size can lack and still count as found.  So a document that
contains the item has at least one shingle of the sketch, and none is missed.
The documents' shingles are looked up in the sketches, and the few pairs found
are verified by comparing the shingles themselves.

Most shingles of a corpus are in no sketch.  A bitmap of the sketched hashes, of
a fixed largest size, drops them where they are read, so that only the few left
are ever moved to meet the sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from detframe.session import checkpoint

BITMAP_WORDS = 1 << 20  # of 64 bits each: a row of two numbers per word, so at most some 40 MB to broadcast
NOT_A_WORD_CHARACTER = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NOT_A_WORD_CHARACTER, " ")
    return F.filter(F.split(spaced, " "), lambda word: word != "")


def _windows(split: str, size: int, combine) -> Column:
    """``combine`` of every ``size`` neighbouring words; none if there are fewer words."""
    last = F.size(split) - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: combine(*(F.get(F.col(split), i + step) for step in range(size))))


def _text_windows(split: str, size: int) -> Column:
    return F.array_distinct(_windows(split, size, lambda *found: F.concat_ws(" ", *found)))


def _item_shingles(benchmark: DataFrame, item_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(item, size, shingle, n)``: an item of fewer words than a shingle is one shingle of its own size."""
    split = benchmark.select(F.col(item_col).alias("item"), words(F.col(text_col)).alias("split")).where(
        F.size("split") > 0
    )
    parts = []
    for size in range(1, shingle_words + 1):
        fits = F.size("split") == size if size < shingle_words else F.size("split") >= size
        parts.append(split.where(fits).select("item", F.lit(size).alias("size"), _text_windows("split", size).alias("all")))
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    # Rows that repeat an item id are one item with the shingles of all of them.
    distinct = together.select("item", "size", F.explode("all").alias("shingle")).distinct()
    return distinct.withColumn("n", F.count("*").over(Window.partitionBy("item")))


def _sketches(shingles: DataFrame, min_containment: float) -> DataFrame:
    """``(item, size, hash)``: the smallest hashes of each item, as many as its size partition needs.

    A partition holds the sizes from a power of two to the next, and its largest
    size sets the number of hashes.
    """
    hashed = shingles.withColumn("hash", F.xxhash64("shingle"))
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.col("n").cast("double"))) + 1) - 1
    may_lack = F.floor(largest * F.lit(1 - min_containment) + F.lit(1e-9))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("hash", "shingle"))
    return hashed.withColumn("rank", rank).where(F.col("rank") <= may_lack + 1).select("item", "size", "hash")


def _in_bitmap(hashed: DataFrame, sketches: DataFrame) -> DataFrame:
    """The rows whose ``hash`` may be one of the sketches'; all that are, and few others.

    The bitmap has one bit for every value of the hash's lowest bits, whatever
    the number of items, so it can always be broadcast.
    """
    word = F.shiftrightunsigned("hash", 6).bitwiseAND(F.lit(BITMAP_WORDS - 1))
    bit = F.col("hash").bitwiseAND(F.lit(63)).cast("int")
    bitmap = sketches.groupBy(word.alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("held")
    )
    is_held = F.call_function("shiftrightunsigned", F.col("held"), bit).bitwiseAND(F.lit(1)) == 1
    return hashed.withColumn("word", word).join(F.broadcast(bitmap), "word").where(is_held).drop("word", "held")


def short_items(benchmark: DataFrame, min_item_words: int = 2, text_col: str = "text") -> DataFrame:
    """The benchmark rows with too few words to be looked for in documents."""
    return benchmark.where(F.size(words(F.col(text_col))) < min_item_words)


def contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    min_containment: float = 0.8,
    min_item_words: int = 2,
) -> DataFrame:
    """``(id_col, item_col, shared, item_shingles, containment)``: each item found in each document.

    Case and punctuation do not matter.  Null and empty texts contain nothing
    and are found nowhere; repeated rows count once; rows with a null id are
    ignored, as are other columns; empty tables give an empty result.  An item
    with fewer than ``shingle_words`` words is found where all its words follow
    each other.  Items of fewer than ``min_item_words`` words say nothing about a
    document and are not looked for; ``short_items`` lists them.
    """
    long_enough = F.size(words(F.col(item_text_col))) >= min_item_words
    benchmark = benchmark.where(F.col(item_col).isNotNull() & long_enough)
    shingles = checkpoint(_item_shingles(benchmark, item_col, item_text_col, shingle_words))
    sketches = checkpoint(_sketches(shingles, min_containment))
    sizes = [row["size"] for row in shingles.select("size").distinct().collect()]  # at most shingle_words numbers
    split = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("split"))

    found = sketches.select(F.col("item"), F.lit(None).cast(docs.schema[id_col].dataType).alias("id")).limit(0)
    for size in sizes:
        hashes = _windows("split", size, lambda *found: F.xxhash64(F.concat_ws(" ", *found)))
        sketched = sketches.where(F.col("size") == size).select("item", "hash")
        looked_up = _in_bitmap(split.select("id", F.explode(hashes).alias("hash")), sketched).join(sketched, "hash")
        found = found.unionByName(looked_up.select("item", "id"))
    candidates = checkpoint(found.distinct())

    exact = None
    documents = split.join(candidates.select("id").distinct(), "id", "left_semi")
    for size in sizes or [shingle_words]:
        shared = documents.select("id", F.explode(_text_windows("split", size)).alias("shingle")).join(
            shingles.where(F.col("size") == size), "shingle"
        )
        exact = shared if exact is None else exact.unionByName(shared)
    return (
        exact.join(candidates, ["id", "item"], "left_semi")
        .groupBy("id", "item")
        .agg(F.count_distinct("shingle").alias("shared"), F.first("n").alias("item_shingles"))
        .withColumn("containment", F.col("shared") / F.col("item_shingles"))
        .where(F.col("containment") >= min_containment)
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "shared", "item_shingles", "containment")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """The documents that contain no benchmark item, all columns as they were."""
    found = contained_items(docs, benchmark, id_col, text_col, **options)
    leaked = checkpoint(found.select(F.col(id_col).alias("_leaked")).distinct())
    return docs.join(leaked, docs[id_col] == leaked["_leaked"], "left_anti")
