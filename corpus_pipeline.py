"""From raw documents to packed training sequences, one stored stage at a time.

Stages take the documents that the one before kept and return documents again;
the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import decontaminate, language, packing, personal_data, simhash
from storepulse.llm.texts import read, staged


def known_language(spark: SparkSession, docs: DataFrame, folder: str, wanted: tuple[str, ...] = ()) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go.

    ``wanted`` names the languages to keep, all where it is empty. Documents without a language get
    the one found. Where no document has a label, there is no language to tell apart, and all
    others stay.
    """
    model = language.train(docs)
    if model is None:
        return language.with_letters(docs)
    found = language.identify(docs.select(F.struct(*docs.columns).alias("_own"), "text"), model)
    kept = F.col("lang_pred").isin(*wanted) if wanted else F.col("lang_pred") != language.UNKNOWN
    return found.where(kept).select(
        *[(F.coalesce(F.col("_own")[c], "lang_pred") if c == "lang" else F.col("_own")[c]).alias(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.keep_one(docs)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages they share with test items."""
    return _measured(decontaminate.decontaminate(docs, read(spark, folder, "benchmark")))


def no_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _measured(personal_data.mask_personal_data(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences as lists of document pieces."""
    return packing.pack(docs)


def _measured(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` again after a stage has changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmark", no_benchmark_passages),
    ("personal_data", no_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name}")
    return docs
