"""Held-out accuracy of the trained operators, and their odd rows."""

import base64
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from detframe.llm import jobs, language, secret_scan, toxicity
from detframe.sources.tables import read_table

ODD_TEXTS = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def odd_texts(spark):
    return spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, " 12 !", "a"), (None, "the the", "a"), (4, "x" * 100_000, "a"), (4, "x" * 100_000, "a")], ODD_TEXTS)


def test_language_of_held_out_documents(spark, sf01):
    found = jobs.document_languages(spark, sf01).where("held_out")
    truth = read_table(spark, sf01, "documents").select("doc_id", "lang").where("lang is not null")
    rows = found.join(truth, "doc_id").collect()
    assert len(rows) > 1000
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.98


def test_word_probability_sums_all_segmentations():
    pieces = language.Pieces([language.WORD_START, "a", "b", "ab", "ba", language.WORD_START + "a"])
    model = language.PieceModel(["one"], pieces, np.array([[0.1], [0.2], [0.3], [0.15], [0.05], [0.2], [1e-7]]))

    def total(rest):
        """Every way to cut off a first piece, then the rest."""
        if not rest:
            return 1.0
        known = [p for p in pieces.pieces if rest.startswith(p)]
        found = sum(model.probabilities[pieces.pieces.index(p), 0] * total(rest[len(p) :]) for p in known)
        return found if rest[0] in pieces.pieces else found + 1e-7 * total(rest[1:])

    words = ["ab", "aba", "b", "abz", "bbabab"]
    assert np.allclose(np.exp(model.log_probabilities(words)[:, 0]), [total(language.WORD_START + w) for w in words])


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "fr"), ("x", None)], "text string, lang string")
    model = language.train(docs, language.vocabulary())
    found = language.identify(odd_texts(spark), model).collect()
    assert len(found) == 6
    assert {r["doc_id"]: r["lang_pred"] for r in found if r["doc_id"] in (1, 2, 3)} == {1: "und", 2: "und", 3: "und"}
    assert next(r["lang_pred"] for r in found if r["doc_id"] is None) == "en"
    assert language.predict_texts(["² ½ Ⅷ"], language.WordScores(model)) == [("und", 0.0)]
    assert all(0 <= r["score"] <= 1 for r in found)
    untrained = language.train(docs.limit(0), language.vocabulary())
    assert {r["lang_pred"] for r in language.identify(odd_texts(spark), untrained).collect()} == {"und"}


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "the cat", None), (2, "12 !", None), (3, None, None), (None, "le chat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["text"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {"the cat", "le chat"}


def test_toxicity_of_held_out_documents(spark, sf01):
    found = jobs.toxic_documents(spark, sf01).where("held_out")
    rows = found.join(read_table(spark, sf01, "labels"), "doc_id").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert sum(toxic) / len(toxic) > 0.85
    assert sum(clean) / len(clean) < 0.03


def test_disguised_words_stay_close():
    landmarks = toxicity.Landmarks(["stupid"])
    near = {word: len(landmarks.similarities([word])[0]) for word in ("stupid", "s-t-u-p-i-d", "stuupid", "stuxpid", "study", "the")}
    assert near == {"stupid": 1, "s-t-u-p-i-d": 1, "stuupid": 1, "stuxpid": 1, "study": 0, "the": 0}
    assert toxicity.split_words("You s t u p i d one") == ["you", "stupid", "one"]


def test_toxicity_of_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["fine", "words", "here", *["awful"] * (i % 2)], k=20)), i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.drop("text"))
    found = toxicity.score(odd_texts(spark), model).collect()
    assert len(found) == 6
    assert all(0 <= r["score"] < 0.5 for r in found)
    nothing = toxicity.train(docs.drop("toxic"), docs.drop("text").limit(0))
    assert {r["score"] for r in toxicity.score(odd_texts(spark), nothing).collect()} == {0.5}


def test_a_sample_gives_the_probabilities_of_all_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(6000):  # one in ten is toxic; half of the texts with the telling word are clean
        toxic = i % 10 == 0
        told = toxic or rng.random() < 0.11
        rows.append((i, " ".join(["awful"] * told + rng.choices(["fine", "words", "here"], k=20)), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(1, rows[0][1]), (2, "fine words here")], "doc_id long, text string")

    def scores(per_class):
        model = toxicity.train(docs.drop("toxic"), docs.drop("text"), per_class=per_class)
        return [r["score"] for r in toxicity.score(asked, model).orderBy("doc_id").collect()]

    assert np.allclose(scores(500), scores(6000), atol=0.1)


def test_long_tokens_resemble_only_what_they_contain():
    landmarks = toxicity.Landmarks(["idiot", "moron", "stupid", "trash", "pathetic"])
    rng = random.Random(3)
    tokens = [base64.b64encode(rng.randbytes(2250)).decode().lower() for _ in range(20)]  # made-up images
    assert landmarks.similarities(tokens)[1].max(initial=0) < 0.2
    for before in range(30):
        near, active = landmarks.similarities(["e" * before + "stupid" + "e" * 30])
        assert len(near) == 1
        assert active[0].argmax() == 2


def test_short_landmarks_are_whole_words_beside_longer_ones():
    near, active = toxicity.Landmarks(["zob", "stupid"]).similarities(["zob", "z-o-b", "zobel", "zo", "stupid"])
    assert near.tolist() == [0, 1, 4]
    assert active.argmax(axis=1).tolist() == [0, 0, 1]


def test_insults_of_two_and_three_letters_count(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["fine", "words", "here", *[("zob", "qi")[i % 4 // 2]] * (i % 2)], k=20)), i % 2) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.drop("text"))
    texts = ["fine zob here", "fine qi here", "fine zobel here", "fine qin here"]
    found = toxicity.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert [r["score"] > 0.5 for r in found.orderBy("doc_id").collect()] == [True, True, False, False]


def test_forest_removes_false_positives(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(150):  # made-up keys and digests
        key = "".join(rng.choices("0123456789abcdef", k=40))
        rows += [(f'then token = "{key}" here', "src/app.py", 1), (f"see commit {key} here", "docs/log.md", 0)]
    findings = spark.createDataFrame(rows, "text string, path string, is_secret int")
    forest = secret_scan.train(findings, frozenset({"report"}))
    held_out = "".join(rng.choices("0123456789abcdef", k=40))
    docs = spark.createDataFrame(
        [(1, f'my token = "{held_out}"'), (2, f"at commit {held_out}"), (3, None), (4, ""), (None, "no key")], "doc_id long, text string"
    )
    found = [(r["doc_id"], r["secret"], r["start"]) for r in secret_scan.find_secrets(docs, forest, frozenset({"report"})).collect()]
    assert found == [(1, held_out, 12)]


def test_quoted_values_of_secret_names_are_candidates(spark):
    # Made-up settings.
    texts = ['{"db_password": "correcthorsebattery"}', "API_KEY='onlylettershere'", 'name = "correcthorsebattery"']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.candidates(docs, frozenset()).collect()
    assert [(r["doc_id"], r["candidate"]) for r in found] == [(0, "correcthorsebattery"), (1, "onlylettershere")]
    assert all(texts[r["doc_id"]][r["start"] : r["end"]] == r["candidate"] for r in found)


def test_unquoted_values_and_passwords_in_connection_strings_are_candidates(spark):
    # Made-up settings.
    expected = {
        "password: hunter2": "hunter2",
        "token: onlylettershere": "onlylettershere",
        "MY_SERVICE_V2_PASSWORD=hunter2": "hunter2",
        "DB_TOKEN=abcdefgh12345678": "abcdefgh12345678",
        "Server=a;Password=letmein;Database=b": "letmein",
        "(pwd=letmein).": "letmein",
        'password = "correct horse battery"': "correct horse battery",
        "postgres://app:letmein@db.internal/shop": "letmein",
        "redis://:p@ssw0rd@localhost:6379": "p@ssw0rd",
        "use app:letmein@db": "letmein",
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = secret_scan.candidates(docs, frozenset()).orderBy("doc_id", "start").collect()
    assert [(r["doc_id"], r["candidate"]) for r in found] == list(enumerate(expected.values()))


def test_language_sample_counts_a_copied_text_once(spark):
    docs = spark.createDataFrame([("the cat", "en")] * 500 + [("a dog", "en")], "text string, lang string")
    sample = language._sample(docs, "text", "lang", per_language=1000).collect()
    assert sorted(r["body"] for r in sample) == ["a dog", "the cat"]
