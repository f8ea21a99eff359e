import itertools
import random

import pytest
import xxhash

from detframe.llm import simhash
from detframe.llm.components import connected_components


def plain_fingerprint(text, size=3):
    """Bit by bit, as the definition says."""
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def closure(nodes, linked):
    """Lowest reachable node of each, by repeated passes over all pairs."""
    lowest = {node: node for node in nodes}
    pairs = [(a, b) for a, b in itertools.combinations(nodes, 2) if linked(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


TEXTS = [None, "", " \t\n", "one", "One two", "a b c", "A  b\tc", "é É ß", "x " * 5000, "ab cd ef gh ij " * 40 + "end"]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_join_what_all_pairs_would(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(12):  # a family of close fingerprints, some in chains
            prints.add(base)
            for _ in range(rng.choice([1, 1, 2, 3])):
                base ^= 1 << rng.randrange(64)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "bits long"), max_bits)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    expected = closure(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits)
    assert {p: found.get(p, p) for p in signed} == expected


def test_chains_leave_every_pair_of_bits_free_and_most_bits_fixed():
    masks = [mask & (1 << 64) - 1 for mask in simhash.free_bits()]
    for a, b in itertools.combinations(range(64), 2):
        assert any(mask >> a & 1 and mask >> b & 1 for mask in masks)
    assert max(mask.bit_count() for mask in masks) == 22


def test_only_chained_fingerprints_propose_midpoints(spark):
    rng = random.Random(5)
    alone = [rng.getrandbits(63) for _ in range(3000)]
    near, far = alone[0] ^ 1 ^ 1 << 40, alone[1] ^ 0b111 << 11 ^ 0b111 << 22 ^ 0b111 << 33
    prints = spark.createDataFrame([(p,) for p in {*alone, near, far}], "bits long")
    found = {r["bits"]: r["free"] for r in simhash.chain_partners(prints).collect()}
    segment = (1 << 11) - 1  # bits 0 and 40 lie in the first and the fourth segment
    assert found == dict.fromkeys([alone[0], near], segment | segment << 33)


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 100), (None, 3), (70, 71), (71, 70)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {71: 70}


def test_odd_rows_and_clashing_columns(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(4, base, "x"), (2, base.upper(), "y"), (9, None, None), (8, "", "z"), (7, "other words here", "w"), (7, "other words here", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    found = sorted((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert found == [(2, 2), (4, 2), (7, 7), (7, 7), (8, 8), (9, 8)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 7, 7, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
