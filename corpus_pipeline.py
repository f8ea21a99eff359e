"""A corpus made ready for training: five stages over a table of documents.

Each stage takes ``(spark, docs, tables_folder)`` and returns the documents it
keeps, with their columns.  ``run`` writes what each stage keeps as Parquet in
the shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detframe.llm import decontamination, exact_dedup, jobs, language, mixing, simhash
from detframe.session import checkpoint
from detframe.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; those without any letter go."""
    model = jobs.learned_languages(docs)
    if not model.languages:  # nothing was labelled, so no text with letters can be judged
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model)
    rejected = checkpoint(found.where(F.col("lang_pred") == language.UNDETERMINED).select(F.col("doc_id").alias("_rejected")))
    return docs.join(rejected.distinct(), docs["doc_id"] == rejected["_rejected"], "left_anti")


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_copies(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as a mix of the sources at weights 5, 2, 1 takes them."""
    return mixing.take_mix(docs, mixing.mix_sources(docs, mixing.weights_in_turn(docs, jobs.MIX_WEIGHTS)))


STAGES = [
    ("language", known_language),
    ("exact_copies", distinct_texts),
    ("near_copies", distinct_fingerprints),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The documents of ``root`` after all stages."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, root))
    return docs
