"""Divergence of sources against a term-by-term sum. All texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from storepulse.llm import divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least=10, top=10):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    groups = {(lang or "", source or "") for _, lang, source in rows}
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        for key in ((lang or "", source or ""), lang or ""):
            counts[key].update(terms)
        held[lang or ""].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in held[lang].items() if n >= least]
        p = {}
        for key in [g for g in groups if g[0] == lang] + [lang]:
            total = sum(counts[key][t] for t in kept)
            p[key] = {t: 1 + 1_000_000_000 * (counts[key][t] + 2) // (total + 2 * len(kept)) for t in kept}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for own in (g for g in groups if g[0] == lang):
            pairs = [(-sum(f(p[own][t], p[g][t]) for t in kept), g[1].encode(), g[1]) for g in groups
                     if g[0] == lang and g != own]
            terms = [(-f(p[own][t], p[lang][t]), t.encode(), t) for t in kept
                     if counts[own][t] and p[own][t] > p[lang][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(*own, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)]
    return sorted(out)


def made_up_rows():
    rng = np.random.default_rng(5)
    words = ["The", "the", "été", "x1y", "naïve", "漢字", "don't", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400))]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 80), p=None if s else np.arange(len(words), 0, -1) * 2 / len(words) / (len(words) + 1))),
             lang, f"s{s}") for s in range(4) for lang in ("en", "de") for _ in range(30)]
    return rows + [(None, "en", "silent"), ("...", None, None), ("the", "fr", None), ("the", "fr", "b")] + rows[:10]


@pytest.mark.parametrize("block, words", [(256, 4_000_000), (16, 50)])
def test_divergence_equals_sum_over_terms(spark, monkeypatch, block, words):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n int")
    found = divergence.audit_sources(docs)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_probabilities_are_exact_for_large_counts(spark):
    from pyspark.sql import functions as F
    n, total, terms = 3 * 10**16 + 1, 7 * 10**16 + 3, 10**9
    row = spark.range(1).select(divergence.probability(*(F.lit(v).cast("long") for v in (n, total, terms)))).first()
    assert row[0] == 1 + 10**9 * (n + 2) // (total + 2 * terms)


def test_no_documents_and_no_common_terms(spark):
    docs = spark.createDataFrame([("a b", "en", "x"), ("c", "en", "y")], "text string, lang string, source string")
    assert sorted(map(tuple, divergence.audit_sources(docs).collect())) == [
        ("en", "x", "pair", "y", 0, 1), ("en", "y", "pair", "x", 0, 1)]
    assert divergence.audit_sources(docs.limit(0)).collect() == []
