import pytest
from pyspark.sql import functions as F

from detframe.llm import decontamination, exact_dedup, line_dedup

DOCS = [(3, "a  b"), (1, "a\nb"), (5, "a b "), (2, None), (4, ""), (6, "z" * 200_000), (7, "z" * 200_000), (1, "a\nb"), (None, "a b")]


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda text: F.length(text).cast("string")], ids=["sha", "colliding"])
def test_copies_by_content_even_if_digests_collide(spark, digest):
    docs = spark.createDataFrame([(*row, "k") for row in DOCS], "doc_id long, text string, digest string")
    found = exact_dedup.copy_groups(docs, digest=digest).collect()
    groups = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found}
    assert len(found) == len(DOCS)
    assert groups == {
        (3, 1, 4, False), (1, 1, 4, True), (5, 5, 1, True), (2, 2, 2, True), (4, 2, 2, False),
        (6, 6, 2, True), (7, 6, 2, False), (None, 1, 4, False),
    }
    kept = exact_dedup.drop_copies(docs, digest=digest)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 1, 2, 5, 6]
    assert exact_dedup.copy_groups(docs.limit(0)).count() == 0


def test_lines_stay_in_the_first_document_only(spark):
    docs = spark.createDataFrame(
        [
            (1, "A shared line\nown line of one\nA shared line", 0),
            (2, "x\n  a SHARED line\t\n\nshort\nlast of two", 0),
            (3, "short\na shared line", 0),
            (4, None, 0),
            (5, "Écarté ÉTÉ\nécarté été", 0),
            (None, "a shared line", 0),
        ],
        "doc_id long, text string, position int",
    )
    found = {r["doc_id"]: tuple(r)[1:] for r in line_dedup.drop_shared_lines(docs).collect()}
    assert found == {
        1: (3, 0, "A shared line\nown line of one\nA shared line"),
        2: (5, 1, "x\n\nshort\nlast of two"),
        3: (2, 1, "short"),
        4: (1, 0, ""),
        5: (2, 0, "Écarté ÉTÉ\nécarté été"),
        None: (1, 0, "a shared line"),
    }
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_items_are_found_inside_long_documents(spark):
    item = " ".join(f"fact{i}" for i in range(24))  # 20 shingles
    noise = " ".join(f"n{i}" for i in range(30_000))
    cut = " ".join(item.split()[:20])  # 16 of the 20 shingles
    less = " ".join(item.split()[:19])
    docs = spark.createDataFrame(
        [(1, f"{noise} {item.upper()}! {noise}"), (2, f"x {cut} y"), (3, f"x {less} y"), (4, None), (5, ""), (6, "well, To BE."), (2, f"x {cut} y")],
        "doc_id long, text string",
    ).withColumn("item", F.lit(1))
    benchmark = spark.createDataFrame([(10, item), (11, "to be"), (12, None), (13, "?!"), (None, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in decontamination.contained_items(docs, benchmark).collect()}
    assert found == {(1, 10): 1.0, (2, 10): 0.8, (6, 11): 1.0}
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == [3, 4, 5]
    assert decontamination.contained_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.contained_items(docs.limit(0), benchmark).count() == 0


def test_an_item_of_one_word_marks_no_document(spark):
    docs = spark.createDataFrame([(1, "we met in Paris"), (2, "Paris")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Paris!"), (2, None), (3, "met in")], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [2]
    assert sorted(r["item_id"] for r in decontamination.short_items(benchmark).collect()) == [1, 2]
    assert decontamination.contained_items(docs, benchmark, min_item_words=1).count() == 3
