"""The corpus operators applied to a folder of tables.

Each job takes ``(spark, tables_folder)`` and processes whole tables.  Texts are
returned as SHA-256 digests where a row per document would otherwise repeat the
corpus.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from detframe.llm import (
    collocations,
    decontamination,
    exact_dedup,
    language,
    line_dedup,
    mixing,
    pseudonyms,
    simhash,
    toxicity,
    url_filter,
)
from detframe.sources.tables import read_table

MIX_WEIGHTS = (5.0, 2.0, 1.0)
# Which parts of which sites a crawl keeps.
SITE_RULES = (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
    ("allow", "com/fr/"), ("block", "com/de/"),
)
PSEUDONYM_KEY_SETTING = "spark.detframe.pseudonymKey"


def _part(id_col: str, parts: int) -> Column:
    """A fixed random part of the documents, 0 to ``parts`` - 1, by the checksum of their id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents with their SimHash fingerprint and the smallest document id that near-copy links reach."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the document that stays of their group of equal texts."""
    found = exact_dedup.copy_groups(read_table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found inside documents, with the share of their shingles found."""
    return decontamination.contained_items(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    )


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents with their number of lines, how many were dropped as shared, and a digest of the rest."""
    found = line_dedup.drop_shared_lines(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the words a mix of sources at weights 5, 2, 1 takes from them."""
    docs = read_table(spark, root, "documents")
    mix = mixing.mix_sources(docs, mixing.weights_in_turn(docs, MIX_WEIGHTS))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the probability that they are toxic; a fifth is held out from training."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = _part("doc_id", 5) == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def learned_languages(docs: DataFrame) -> language.PieceModel:
    """Piece probabilities of the languages in ``docs``; a quarter of the documents is held out from training."""
    return language.train(docs.where(_part("doc_id", 4) != 2), language.vocabulary())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Documents with their predicted language."""
    docs = read_table(spark, root, "documents")
    found = language.identify(docs, learned_languages(docs))
    return found.select("doc_id", (_part("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with personal numbers, addresses and dates replaced by pseudonyms.

    The key is the setting ``spark.detframe.pseudonymKey``.  Without it each run
    draws a new key, so that its pseudonyms cannot be linked to those of others.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise_documents(read_table(spark, root, "documents"), key)


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most."""
    return collocations.mine_phrases(read_table(spark, root, "documents"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages with the host and path of their URL, and whether site rules allow or block them."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, SITE_RULES).drop("url")
