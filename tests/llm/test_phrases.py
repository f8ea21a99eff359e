"""Phrase mining against plain counting of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from detframe.llm.collocations import count_pairs, mine_phrases


def plain_phrases(rows, min_count, top):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            said = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(said)
            for size in (1, 2, 3, 4):
                found.update(tuple(said[at : at + size]) for at in range(len(said) - size + 1))
    result = []
    for lang, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= min_count}
        inner = {
            phrase[at : at + size]
            for phrase, a in frequent.items() for size in range(2, len(phrase)) for at in range(len(phrase) - size + 1)
            if 100 * a >= 80 * found[phrase[at : at + size]]
        }
        scored = []
        for phrase in frequent.keys() - inner:
            a = frequent[phrase]
            score, cut = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        result += [
            (lang, rank, text.decode(), -a, left, right, words[lang], -score)
            for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], start=1)
        ]
    return sorted(result)


def test_phrases_equal_plain_counts(spark):
    draw = random.Random(3)
    vocabulary = ["new", "York", "the", "é", "a-b", "New", "x"]
    texts = [draw.choice([" ", "\t", "  "]).join(draw.choices(vocabulary + [".", "a,b", "c\nd"], k=draw.randrange(40))) for _ in range(300)]
    rows = [(draw.choice(["en", "fr", None]), text) for text in texts]
    # Null and empty texts, a repeated row, a long text, and a phrase that only a longer one explains.
    rows += [("en", None), ("en", ""), ("de", "...")] + [("fr", "one two three four five")] * 12 + [("en", "far away " * 50_000)]
    docs = spark.createDataFrame([(*row, "n", 1) for row in rows], "lang string, text string, n string, block int")
    for top in (5, 2000):
        assert sorted(tuple(r) for r in mine_phrases(docs, min_count=10, top=top).collect()) == plain_phrases(rows, 10, top)


def test_phrases_of_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


@pytest.mark.parametrize("units,size", [(3, 400_000), (3000, 500_000), (1, 10), (5, 0)])
def test_dense_and_sparse_tiles_count_alike(units, size):
    # Low ranks are frequent, so that the first tile is dense and the others are not.
    ranks = (np.random.default_rng(1).beta(0.3, 3, size) * units).astype(np.int32)
    ranks[::17] = -1
    left, right, counts, begins = count_pairs(ranks, units)
    expected = Counter((a, b) for a, b in zip(ranks.tolist(), ranks[1:].tolist()) if a >= 0 and b >= 0)
    assert dict(zip(zip(left.tolist(), right.tolist()), counts.tolist())) == expected
    at = np.flatnonzero(begins >= 0)
    assert np.array_equal(left[begins[at]], ranks[at]) and np.array_equal(right[begins[at]], ranks[at + 1])
