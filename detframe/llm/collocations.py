"""Phrases whose words occur together more often than their parts suggest.

Per language, every phrase of two to four words that occurs often enough is scored
by how much of its parts it accounts for.  Phrases never cross punctuation or line
ends.

Counting works on pairs of adjacent units.  Units are first the frequent words, then
the frequent phrases found last: two phrases of m words that overlap in m - 1 words
make one of m + 1.  A phrase can only be frequent if both its parts are, so the work
shrinks with each round.  Each round ranks the frequent units anew by frequency.

Texts are held as blocks of unit numbers.  In a block, the pairs are split into
square tiles by the ranks of their two units.  Tiles with many pairs are counted
directly in a dense array with one cell per possible pair; all others as sorted
coordinates.  Spark then adds up the counts of all blocks.  A block gets only the ids
of its own units, so no vocabulary is ever sent to every task.

Odd rows: a null or empty text has no words, and a null language counts as ``und``.
Each row counts, repeated ones too.  A very long text is a block of its own.  Ties in
score and count go by the phrase's bytes.  An empty table gives an empty result.
Other columns of the input are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from detframe.session import StageTables, checkpoint

UNKNOWN_LANGUAGE = "und"
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
# Bytes of text in a block, which bound the memory of a task.
BLOCK_BYTES = 4_000_000
# Pairs handed to Spark at once.
ROWS_OUT = 50_000
# Units along a side of a tile, and the share of its cells from which a tile is counted densely.
TILE_UNITS = 1024
DENSE_SHARE = 1 / 8
SCORE_SCALE = 2_000_000
# Parts in which each language's best phrases are found before the parts' best are compared.
RANKING_PARTS = 64


def encode_block(lang: str, texts: pa.Array) -> dict:
    """The distinct words of texts, their counts and the texts as word numbers, with -1 at each line end."""
    spaced = pc.replace_substring(texts, "\n", " \n ")
    tokens = pc.split_pattern(spaced, " ").flatten().dictionary_encode()
    words, codes = tokens.dictionary.to_pylist(), tokens.indices.to_numpy()
    real = np.array([word not in ("", "\n") for word in words], bool)
    number = np.where(real, np.cumsum(real) - 1, -1).astype(np.int32)
    if "" in words:
        codes = codes[codes != words.index("")]
    codes = number[codes]
    return {
        "lang": lang, "words": [word for word, kept in zip(words, real, strict=True) if kept],
        "counts": np.bincount(codes[codes >= 0], minlength=int(real.sum())), "codes": codes.tobytes(),
    }


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())),
                        ("codes", pa.binary())])
    for batch in batches:
        langs, texts = batch.column("lang").dictionary_encode(), batch.column("text").cast(pa.large_string())
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            of_lang = texts.filter(pc.equal(langs.indices, number))
            ends = np.cumsum(pc.binary_length(of_lang).to_numpy()) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(of_lang)]
            for start, end in zip(cuts, cuts[1:]):
                yield pa.RecordBatch.from_pylist([encode_block(lang, of_lang.slice(start, end - start))], schema)


def count_pairs(ranks: np.ndarray, units: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count the pairs of neighbours in a row of ranks below ``units``, where -1 stands for no unit.

    Returns the left and right ranks of the distinct pairs, their counts, and for
    each place the number of the pair that begins there, or -1.
    """
    places = np.flatnonzero((ranks[:-1] >= 0) & (ranks[1:] >= 0))
    left, right = ranks[places].astype(np.int64), ranks[places + 1].astype(np.int64)
    side = -(-units // TILE_UNITS)
    tile = left // TILE_UNITS * side + right // TILE_UNITS
    tiles, sizes = np.unique(tile, return_counts=True)
    sparse = np.ones(len(places), bool)
    begins = np.full(len(ranks), -1, np.int32)
    found, counted, total = [], [], 0

    def add(keys, counts, at, numbers):
        nonlocal total
        found.append(keys)
        counted.append(counts)
        begins[at] = numbers + total
        total += len(keys)

    for number in tiles[sizes >= TILE_UNITS**2 * DENSE_SHARE]:
        inside = tile == number
        sparse &= ~inside
        cell = left[inside] % TILE_UNITS * TILE_UNITS + right[inside] % TILE_UNITS
        cells = np.bincount(cell, minlength=TILE_UNITS**2)
        used = np.flatnonzero(cells)
        corner = number // side * TILE_UNITS * units + number % side * TILE_UNITS
        keys = corner + used // TILE_UNITS * units + used % TILE_UNITS
        add(keys, cells[used], places[inside], np.searchsorted(used, cell))
    keys, numbers, counts = np.unique(left[sparse] * units + right[sparse], return_inverse=True, return_counts=True)
    add(keys, counts, places[sparse], numbers)
    pairs = np.concatenate(found)
    return pairs // max(units, 1), pairs % max(units, 1), np.concatenate(counted), begins


def _values(column: pa.Array, dtype: type) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_buffer(), dtype) for value in column)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of each block: their number in the block, the ids of both units and the count."""
    for batch in batches:
        for block, ranks, ids in zip(
                batch.column("block").to_pylist(), _values(batch.column("ranks"), np.int32), _values(batch.column("ids"), np.int64)):
            left, right, counts, _ = count_pairs(ranks, len(ids))
            for start in range(0, len(left), ROWS_OUT):
                part = slice(start, start + ROWS_OUT)
                number = np.arange(start, start + len(left[part]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in (np.full(len(number), block), number, ids[left[part]], ids[right[part]], counts[part])],
                    names=["block", "code", "left", "right", "count"])


def _advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks as ranks of their frequent units, from word numbers or from the ranks of the units before."""
    for batch in batches:
        for place, (block, known) in enumerate(zip(batch.column("block").to_pylist(), batch.column("known"), strict=True)):
            if "codes" in batch.schema.names:
                codes = np.frombuffer(batch.column("codes")[place].as_buffer(), np.int32)
            else:
                ranks = np.frombuffer(batch.column("ranks")[place].as_buffer(), np.int32)
                codes = count_pairs(ranks, len(batch.column("ids")[place].as_buffer()) // 8)[3]
            ids, numbers, totals = (known.values.field(name).to_numpy() for name in ("id", "code", "n"))
            by_frequency = np.lexsort((ids, -totals))
            # The last entry stands for -1, no unit.
            rank = np.full(codes.max(initial=-1) + 2, -1, np.int32)
            rank[numbers[by_frequency]] = np.arange(len(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array([value]) for value in (block, rank[codes].tobytes(), ids[by_frequency].tobytes())],
                names=["block", "ranks", "ids"])


def _frequent(counted: DataFrame, keys: list[str], min_count: int, stages: StageTables) -> DataFrame:
    """The places of units that occur often enough, with the unit's id and count in all blocks.

    A block has one row per unit, so even the most frequent unit has few of all rows.
    The row whose ``row`` is the ``id`` stands for the unit.
    """
    same = Window.partitionBy(*keys)
    # Unit number and count in a block are below 2**31, and travel as one number to keep the shuffle small.
    packed = counted.select("block", *keys, F.shiftleft("code", 32).bitwiseOR(F.col("count")).alias("_packed"))
    numbered = packed.repartition(*keys).select(
        "block", F.shiftright("_packed", 32).alias("code"), *keys, F.col("_packed").bitwiseAND(F.lit(2**32 - 1)).alias("count"),
        F.monotonically_increasing_id().alias("row"))
    totals = numbered.withColumns({"n": F.sum("count").over(same), "id": F.min("row").over(same)})
    return stages.write(totals.where(F.col("n") >= min_count).drop("count"))


def _with_known(blocks: DataFrame, frequent: DataFrame, stages: StageTables) -> DataFrame:
    """Blocks as rows of their frequent units only."""
    known = frequent.groupBy("block").agg(F.collect_list(F.struct("code", "id", "n")).alias("known"))
    return stages.write(blocks.join(known, "block").mapInArrow(_advance, "block long, ranks binary, ids binary"))


def frequent_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4) -> tuple[DataFrame, list[DataFrame]]:
    """Words per language, and the frequent phrases of 1, 2, ... ``max_words`` words.

    A phrase has its ``id``, ``lang``, ``words``, count ``n``, the ids ``left`` and
    ``right`` of its two parts without the last and without the first word, and the
    counts of what lies before (``heads``) and after (``tails``) each cut.
    """
    plain = string.ascii_lowercase + "\n" * len(PIECE_ENDS) + " "
    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.concat(F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase + PIECE_ENDS + "\t", plain),
                 F.lit("\n")).alias("text"))
    blocks = texts.mapInArrow(_encode, "lang string, words array<string>, counts array<long>, codes binary")
    stages = StageTables()
    blocks = stages.write(blocks.withColumn("block", F.monotonically_increasing_id()))
    sizes = checkpoint(blocks.groupBy("lang").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n_words")))

    counted = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "w")).select(
        "block", "lang", F.col("code").cast("long").alias("code"), F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
    frequent = _frequent(counted, ["lang", "word"], min_count, stages)
    none = F.array().cast("array<long>")
    levels = [checkpoint(frequent.where("row = id").select(
        "id", "lang", F.array("word").alias("words"), "n", none.alias("heads"), none.alias("tails")))]
    for _ in range(max_words - 1):
        # Each round reads only what the last one wrote.
        read, blocks = (blocks, frequent), _with_known(blocks.drop("lang", "words", "counts"), frequent, stages)
        stages.drop(*read)
        pairs = blocks.mapInArrow(_pairs, "block long, code long, left long, right long, count long")
        frequent = _frequent(pairs, ["left", "right"], min_count, stages)
        levels.append(checkpoint(_named_phrases(frequent.where("row = id"), levels[-1])))
    stages.drop(blocks, frequent)
    return sizes, levels


def _named_phrases(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Frequent pairs with their words and the counts on both sides of each cut."""
    first = parts.select(F.col("id").alias("left"), "lang", F.col("words").alias("_first"),
                         F.array_append("heads", F.col("n")).alias("heads"))
    last = parts.select(F.col("id").alias("right"), F.element_at("words", -1).alias("_last"),
                        F.array_prepend("tails", F.col("n")).alias("tails"))
    return pairs.join(first, "left").join(last, "right").select(
        "id", "lang", F.array_append("_first", F.col("_last")).alias("words"), "n", "heads", "tails", "left", "right")


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases with their lowest score over all cuts; of equal scores the first cut counts."""
    scale = F.lit(SCORE_SCALE).cast("decimal(10,0)")
    whole = F.col("n").cast("decimal(20,0)") * scale
    cuts = F.transform(F.sequence(F.lit(1), F.size("heads")), lambda k: F.struct(
        k.alias("cut"), F.get("heads", k - 1).alias("l"), F.get("tails", k - 1).alias("r")))
    scores = F.transform(cuts, lambda c: F.struct(
        F.call_function("div", whole, c["l"].cast("decimal(20,0)") + c["r"].cast("decimal(20,0)")).alias("score"),
        c["cut"].alias("cut"), c["l"].alias("l"), c["r"].alias("r")))
    return phrases.withColumn("_lowest", F.array_min(scores))


def mine_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4, absorbed_percent: int = 80,
                 top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut with the lowest
    score, ``n`` all words of the language.  The score is the share of the parts'
    occurrences that belong to the phrase, in millionths.  A phrase is left out if a
    longer one around it accounts for ``absorbed_percent`` of its occurrences.
    """
    sizes, levels = frequent_phrases(docs, min_count, max_words)
    found = None
    for number, phrases in enumerate(levels[1:], start=2):
        if number < max_words:
            # A phrase two words longer never occurs more often than the one between, so the next length decides.
            around = levels[number].select("n", F.explode(F.array("left", "right")).alias("id")).groupBy("id").agg(
                F.max("n").alias("_around"))
            share = F.col("_around").cast("decimal(20,0)") * 100 >= F.col("n").cast("decimal(20,0)") * absorbed_percent
            phrases = phrases.join(around, "id", "left").where(~F.coalesce(share, F.lit(False)))
        scored = _scored(phrases).select(
            "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "_lowest.l", "_lowest.r", "_lowest.score")
        found = scored if found is None else found.unionByName(scored)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    best = found.withColumn("_part", part).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(sizes, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
