"""How far the sources of a language differ in the words they use.

Each source of a language gives every common term a probability, and two sources diverge
by the squared difference of these probabilities over their sum. Summing that over all
terms for every pair of sources would mean one division for each pair and term. But in one
source, terms with the same count have the same probability. So a source is stored as one
bitmap of terms per count: two bitmaps ANDed and their bits counted give the number of terms
with this pair of counts, and the difference is computed once for all of them. Terms that a
source lacks are the complement of its other bitmaps.

All arithmetic is on whole numbers. Probabilities are in billionths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.llm.texts import bound_batches, staged

#: Documents of a language that must hold a term before it counts.
LEAST_DOCUMENTS = 10
#: Terms whose bitmaps a task compares at once.
BLOCK_TERMS = 256
#: Bitmap words held at a time while pairs of counts are compared.
WORDS_AT_ONCE = 4_000_000

#: Maps bytes outside terms to spaces; terms are letters A to Z, lower-cased, and everything beyond ASCII.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every term, and documents that hold it, by language and source."""
    for batch in batches:
        texts: dict[tuple[str, str], list[list[bytes]]] = {}
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            texts.setdefault((lang, source), []).append(text.translate(_TERM_BYTES).split())
        for (lang, source), found in texts.items():
            n, docs = Counter(chain.from_iterable(found)), Counter(chain.from_iterable(map(set, found)))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(n)), pa.repeat(source, len(n)), pa.array(n.keys(), pa.binary()).cast(pa.string()),
                 pa.array(n.values(), pa.int64()), pa.array(map(docs.get, n), pa.int64())],
                ["lang", "source", "term", "n", "docs"])


def probability(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, from 1; exact for counts of any size. Without terms, its value has no use."""
    wide = lambda c: c.cast("decimal(20,0)")
    share = F.call_function("div", F.lit(1_000_000_000).cast("decimal(10,0)") * wide(count + 2), wide(F.greatest(total + 2 * terms, F.lit(1))))
    return (share + 1).cast("long")


def difference(p, q):
    """Squared difference over sum, for columns of Spark and arrays."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) ** 2 // (p + q)


PAIRS = "lang string, source string, item string, value bigint"


def _compare_sources(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Difference of every pair of sources over the terms of one block.

    Rows hold a source's count and probability of a term; one without a term gives every
    source's probability for a count of zero.
    """
    names, source = np.unique(rows["source"].to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
    terms = rows["term"].combine_chunks().dictionary_encode()
    term = terms.indices.fill_null(-1).to_numpy()
    n = rows["n"].to_numpy()
    order = np.lexsort((n, source))
    changes = np.append(True, (np.diff(source[order]) != 0) | (np.diff(n[order]) != 0))
    level = np.empty(len(n), np.int64)
    level[order] = np.cumsum(changes) - 1
    first = order[changes]  # a row of every level: a source with one of its counts
    p, starts = rows["p"].to_numpy()[first], np.flatnonzero(np.append(True, np.diff(source[first]) != 0))

    every = np.arange(len(terms.dictionary))
    bit = lambda t: np.uint64(1) << (t & 63).astype(np.uint64)
    bitmaps = np.zeros((len(first), len(every) // 64 + 1), np.uint64)
    held = term >= 0
    np.bitwise_or.at(bitmaps, (level[held], term[held] >> 6), bit(term[held]))
    full = np.zeros(bitmaps.shape[1], np.uint64)
    np.bitwise_or.at(full, every >> 6, bit(every))
    # The first level of every source is the count of zero.
    bitmaps[starts] = full & ~np.bitwise_or.reduceat(bitmaps, starts)

    values = np.zeros((len(names), len(names)), np.int64)
    step = max(1, WORDS_AT_ONCE // bitmaps.size)
    for own, (start, end) in enumerate(zip(starts, [*starts[1:], len(first)])):
        for at in range(start, end, step):
            rows_at = slice(at, min(at + step, end))
            cells = np.bitwise_count(bitmaps[rows_at, None] & bitmaps).sum(2, np.int64)
            values[own] += np.add.reduceat((cells * difference(p[rows_at, None], p)).sum(0), starts)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table([pa.repeat(key[0], len(one)), pa.array(names[one], pa.string()),
                     pa.array(names[other], pa.string()), pa.array(values[one, other])],
                    ["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  least_documents: int = LEAST_DOCUMENTS, top: int = 10) -> DataFrame:
    """Compare the sources of every language; ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` gives every source its divergence from each other source of the language,
    the farthest first. Part ``term`` gives it the ``top`` terms that it uses more than the
    language as a whole, by their share in the divergence. Only terms in at least
    ``least_documents`` documents of the language count. Null texts, languages and sources
    count as empty ones; sources without any term take part, with a count of zero for each.
    """
    bound_batches(docs.sparkSession)
    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    held = docs.select(named(lang).alias("lang"), named(source).alias("source"), named(text).cast("binary").alias("text"))
    counts = staged(held.mapInArrow(_count_terms, COUNTS).groupBy("lang", "source", "term")
                    .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    whole = Window.partitionBy("lang", "term")
    used = staged(counts.withColumns({"lang_n": F.sum("n").over(whole), "lang_docs": F.sum("docs").over(whole)})
                  .where(F.col("lang_docs") >= least_documents).select("lang", "source", "term", "n", "lang_n"),
                  "common-terms")
    langs = (used.select("lang", "term", "lang_n").distinct().groupBy("lang")
             .agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")))
    groups = staged(held.select("lang", "source").distinct()
                    .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                    .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"]), "source-totals")

    blocks = F.floor(F.col("terms") / BLOCK_TERMS) + 1
    present = used.join(groups, ["lang", "source"]).withColumns({
        "p": probability(F.col("n"), F.col("total"), F.col("terms")),
        "q": probability(F.col("lang_n"), F.col("lang_total"), F.col("terms")),
        "block": F.pmod(F.xxhash64("term"), blocks)})
    absent = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source",
                           F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"),
                           probability(F.lit(0).cast("long"), F.col("total"), F.col("terms")).alias("p"))
    pairs = (present.select(*absent.columns).union(absent).groupBy("lang", "block")
             .applyInArrow(_compare_sources, PAIRS).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    typical = present.where("p > q").select("lang", "source", F.col("term").alias("item"),
                                            difference(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return (pairs.withColumn("rank", rank).select(*columns("pair"))
            .union(typical.withColumn("rank", rank).where(F.col("rank") <= top).select(*columns("term"))))
