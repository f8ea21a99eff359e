import random

from detframe.llm import mixing


def plain_targets(sizes, weights, limit=3):
    """Share out what is left among the sources below their limit until none goes over it."""
    total, full = sum(sizes.values()), {}
    while True:
        rest = total - sum(full.values())
        free = {s: w for s, w in weights.items() if s not in full}
        shares = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = {s for s in free if shares[s] > limit * sizes[s]}
        if not over:
            return full | shares
        full |= {s: limit * sizes[s] for s in over}


def test_words_come_near_the_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "b", "b", "b", "b", "b", "c", None])) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", "empty"), (5002, "w " * 3, "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS size", "2 AS hash")
    weights = mixing.weights_in_turn(docs, (5.0, 2.0, 1.0))
    by_source = {r["source"]: r["weight"] for r in weights.collect()}
    assert by_source == {"a": 5, "b": 2, "c": 1, "empty": 5, "tiny": 2, None: 1}
    mix = mixing.mix_sources(docs, weights).collect()
    assert len(mix) == len(rows)
    sizes = {r["source"]: r["source_size"] for r in mix}
    expected = plain_targets(sizes, by_source)
    for source, size in sizes.items():
        own = [r for r in mix if r["source"] == source]
        assert sum(r["size"] for r in own) == size
        assert abs(own[0]["target"] - expected[source]) < 1e-6
        assert abs(sum(r["copies"] * r["size"] for r in own) - expected[source]) <= 30
        assert max(r["copies"] for r in own) <= 3
    again = mixing.mix_sources(docs.repartition(7), weights).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))


def test_taken_documents_are_repeated(spark):
    docs = spark.createDataFrame([(i, f"word{i}", "big") for i in range(30)] + [(99, "a b", "small")], "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, mixing.weights_in_turn(docs, (1.0, 5.0)))
    copies = {r["doc_id"]: r["copies"] for r in mix.collect()}
    taken = mixing.take_mix(docs, mix)
    assert taken.columns == docs.columns
    ids = [r["doc_id"] for r in taken.collect()]
    assert copies[99] == 3
    assert {i: ids.count(i) for i in copies} == copies
    assert mixing.mix_sources(docs.limit(0), mixing.weights_in_turn(docs.limit(0), (1.0,))).count() == 0
