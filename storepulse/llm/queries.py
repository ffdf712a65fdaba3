"""Named queries of the text operators.

Each takes ``(spark, folder)``, with ``documents``, ``labels``, ``benchmark``
and ``pages`` as Parquet in the folder, and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from storepulse.llm import (context_tree, cutting_stock, decontaminate, divergence, infill, language, packing,
                            personal_data, quality, secrets, simhash, toxicity, url_filter)
from storepulse.llm import spans as sp
from storepulse.llm.texts import id_remainder, read


def secret_scan(spark, folder):
    """Secrets in every document: counts, a digest of the plain matches, and all spans."""
    found = secrets.find_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("spans")
    return found.select("doc_id", *(sp.count_of(spans, k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        sp.digest(spans).alias("base_sha256"), sp.joined(spans).alias("spans"))


def sequence_packing(spark, folder):
    """All documents as pieces of token sequences, in as few sequences as possible."""
    return packing.pack(read(spark, folder, "documents"))


def language_model_scores(spark, folder):
    """Probability of every document under word frequencies and under byte contexts."""
    return context_tree.score_documents(read(spark, folder, "documents"), id_remainder("doc_id", 7) == 2)


def personal_data_scan(spark, folder):
    """Personal data in every document: counts, a digest of the plain matches, and all spans."""
    found = personal_data.find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("spans")
    return found.select("doc_id", *(sp.count_of(spans, k).alias(f"n_{k}") for k in personal_data.KINDS),
                        sp.digest(spans).alias("base_sha256"), sp.joined(spans).alias("spans"))


def language_identification(spark, folder):
    """Predicted language of every document; a quarter of the ids is held out from training."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    return (language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def near_duplicate_groups(spark, folder):
    """Fingerprint and near-duplicate group of every document."""
    grouped = simhash.near_duplicates(read(spark, folder, "documents"))
    return grouped.select("doc_id", simhash.fingerprint_text(F.col("fingerprint")).alias("fingerprint"),
                          "component_id")


def url_verdicts(spark, folder):
    """Allow or block verdict of every page's URL, with the rule that decided it."""
    return (url_filter.judge(read(spark, folder, "pages").select("page_id", "url"))
            .select("page_id", "host", "path", "rule", "verdict", "score"))


def benchmark_contamination(spark, folder):
    """Words of every document inside passages of test items, and which items those are."""
    found = decontaminate.scan(read(spark, folder, "documents").select("doc_id", "text"),
                               read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def quality_verdicts(spark, folder):
    """Rule statistics of every document and whether it is good enough to keep."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    forest = quality.train(docs, read(spark, folder, "labels"))
    return quality.judge(docs, forest).select("doc_id", *quality.STATS, "base_failed", "kept")


def toxicity_scores(spark, folder):
    """Probability that each document is toxic, and its toxic sentences; a fifth of the ids is held out from training."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 5) == 0
    model = toxicity.train(docs, read(spark, folder, "labels").where(~held_out))
    return toxicity.judge(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def infill_texts(spark, folder):
    """Every document rearranged for filling gaps, as digests of the new text and of the text restored from it."""
    made = infill.fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    sha256 = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       sha256(F.col("output")).alias("output_sha256"),
                       sha256(infill.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def source_divergence(spark, folder):
    """Divergence of every pair of sources within a language, and the terms typical of each source."""
    return divergence.audit_sources(read(spark, folder, "documents"))


def sequence_cutting(spark, folder):
    """All documents as pieces of token sequences without padding."""
    packed = cutting_stock.pack(read(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
