"""Near-duplicate detection with SimHash fingerprints and a pigeonring filter.

A fingerprint is cut into six segments that form a ring.  If two fingerprints
differ in at most two bits, the ring has a start from which the differences stay
within their proportional budget of a third of a bit a segment: none in the
first two segments, at most one in the first five, at most two in all six.  So
a chain has two equal segments, then three of which one may differ, and the
segment before its start is free.  What two fingerprints of a chain share is at
least 42 equal bits, which unrelated ones hardly ever do, even among billions.

The chains also say where two fingerprints can differ: only in the two segments
that their chain leaves free.  They are not compared pair by pair, since a large
family of near copies would make a number of pairs that grows with its square.
Two fingerprints at most two bits apart have a midpoint at most one bit from
both, so each proposes itself and its neighbours in the free segments as
midpoints, and links to the lowest one that proposes the same.  A midpoint is
shared by 65 fingerprints at most, whatever the corpus holds.  The links pass a
full bit-distance check and join the same documents as all pairs would.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detframe.llm.components import connected_components
from detframe.session import checkpoint

SEGMENT_BITS = (11, 11, 11, 11, 10, 10)
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text: a bit is set if more than half the shingle hashes set it.

    Words are lower-cased (A-Z only) and split at white space.  A text shorter
    than a shingle is hashed as a whole; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[start:end], HASH_SEED) for start, end in zip(starts, ends[size - 1 :].tolist(), strict=True)),
        np.uint64,
        len(starts),
    )
    counts = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(prints.view(np.int64))], names=[batch.schema.names[0], "bits"]
        )


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """``(id_col, bits)``: every document's fingerprint as a signed 64-bit number."""
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary").alias("_text")).mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words), f"`{id_col}` {id_type}, bits long"
    )


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def free_bits() -> list[int]:
    """For each ring chain, a mask of the bits that may differ inside it."""
    ring = len(SEGMENT_BITS)
    masks = [((1 << size) - 1) << sum(SEGMENT_BITS[:i]) for i, size in enumerate(SEGMENT_BITS)]
    # From each start: two equal segments, one loose segment among the next three, one left over.
    free = {frozenset(((start + loose) % ring, (start + 5) % ring)) for start in range(ring) for loose in (2, 3, 4)}
    return [_signed(sum(masks[i] for i in pair)) for pair in sorted(free, key=sorted)]


def chain_partners(prints: DataFrame) -> DataFrame:
    """``(bits, free)``: the distinct ``bits`` that share a chain with another, and where they may differ from it."""
    masks = free_bits()
    fixed = F.array(*(F.col("bits").bitwiseAND(F.lit(~mask)) for mask in masks))
    chained = prints.select("bits", F.posexplode(fixed).alias("chain", "fixed"))
    shared = chained.groupBy("chain", "fixed").agg(F.count("*").alias("n")).where("n > 1")
    free = F.get(F.array(*map(F.lit, masks)), F.col("chain"))
    return chained.join(shared, ["chain", "fixed"]).groupBy("bits").agg(F.bit_or(free).alias("free"))


def _midpoints(bits: Column) -> Column:
    """The fingerprint itself and every one that differs from it in one bit."""
    return F.array(bits, *(bits.bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)))


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct ``bits`` at most ``max_bits`` (0, 1 or 2) apart.

    Fingerprints further apart are never linked.  Of a family of close ones,
    the links connect all members without listing all pairs.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    candidates = checkpoint(chain_partners(prints))
    flipped = F.col("bits").bitwiseXOR(F.col("midpoint"))
    proposed = (
        candidates.select("bits", "free", F.explode(_midpoints(F.col("bits"))).alias("midpoint"))
        .where(flipped.bitwiseAND(F.col("free")) == flipped)
        .select("bits", "midpoint")
    )
    own = F.when(F.col("bits") == F.col("midpoint"), F.col("bits"))
    # Two bits apart: any two that share a midpoint.  One bit: the midpoint must be one of them.
    hub = F.min("bits") if max_bits == 2 else F.min(own)
    hubs = proposed.groupBy("midpoint").agg(hub.alias("hub"), F.count("*").alias("n")).where("n > 1")
    return (
        proposed.join(hubs, "midpoint")
        .where(F.col("bits") != F.col("hub"))
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("hub"))) <= max_bits)
        .select(F.col("bits").alias("a"), F.col("hub").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``(id_col, bits, component_id)``: documents linked by close fingerprints share a component.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits reach, the document itself included.  Null and empty texts
    have fingerprint 0 and are linked like any other; repeated rows each get a
    row; other columns are ignored; an empty table gives an empty result.  A row
    with a null id gets the component of the documents near it, or null.
    """
    prints = checkpoint(fingerprints(docs, id_col, text_col, shingle_words))
    first = checkpoint(prints.groupBy("bits").agg(F.min(id_col).alias("first_id")))
    links = near_links(first, max_bits)
    by_id = links.join(first.select(F.col("bits").alias("a"), F.col("first_id").alias("id_a")), "a").join(
        first.select(F.col("bits").alias("b"), F.col("first_id").alias("id_b")), "b"
    )
    reached = connected_components(by_id, "id_a", "id_b")
    # Written down, so that the join below can split a fingerprint that many documents have.
    components = checkpoint(
        first.join(reached, F.col("first_id") == F.col("node"), "left").select(
            "bits", F.coalesce("component", "first_id").alias("component_id")
        )
    )
    return prints.join(components, "bits").select(id_col, "bits", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """The documents with the smallest id of their component, all columns as they were.

    Repeated rows of one id stay together; rows with a null id stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
