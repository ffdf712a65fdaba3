"""Trained text operators: exact parts against brute force, models on held-out rows.

All texts are made up for the tests.
"""

import random
from collections import Counter
from itertools import combinations
from math import exp, lgamma, log, log10, pi

import pytest
from pyspark.sql import functions as F

from storepulse.llm import context_tree, language, packing, quality, simhash, toxicity
from storepulse.llm.texts import id_remainder

GREEK, PLAIN = ("αλφα βητα γαμμα δελτα ωμεγα".split(), "the of and house tree water river".split())


def text_of(words, n, seed):
    pick = random.Random(seed)
    return " ".join(pick.choice(words) for _ in range(n))


def test_packing_is_complete_gapless_and_tight(spark):
    docs = [(i, text_of(PLAIN, 50 + 37 * i % 1500, i)) for i in range(120)] + [(3, "again"), (3, "again"), (900, None),
                                                                             (901, ""), (902, text_of(PLAIN, 6000, 1))]
    rows = packing.pack(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    total, ends = sum(r.length for r in rows), {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.CAPACITY
    assert len(ends) <= -(-total // packing.CAPACITY) + 1
    long = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == 902)
    assert all(length == packing.CAPACITY for _, _, length in long[1:])
    assert [s for _, s, _ in long[1:]] == [s + n for _, s, n in long[:-1]]
    assert [r.length for r in rows if r.doc_id in (900, 901)] == [1, 1]


def test_tokens_equal_the_tokenizer_file():
    import os
    from array import array
    from zlib import crc32

    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("It's  a\n\ntest, über 123 <b>", "", "  x　y", "日本語 ok\t"):
        ids = array("I", [*tokenizer.encode(text, add_special_tokens=False).ids, 0])
        pieces, = packing.cut(text, folder, 1 << 20)
        assert [(p["length"], p["ids_crc32"]) for p in pieces] == [(len(ids), crc32(ids.tobytes()))]


def test_lower_bound_never_exceeds_a_packing():
    import numpy as np
    for seed in range(30):
        lengths = np.random.default_rng(seed).integers(1, 2049, 60)
        assert -(-lengths.sum() // 2048) <= packing.lower_bound(lengths) <= packing.best_fit(lengths)[2]


@pytest.mark.parametrize("distance", [1, 2])
def test_fingerprints_and_groups_equal_all_pairs(spark, distance):
    pick = random.Random(3)
    base = pick.getrandbits(64)
    values = {pick.getrandbits(64) for _ in range(50)} | {base ^ 1 << a ^ 1 << b for a, b in combinations(range(9), 2)}
    values |= {base, *(base ^ 7 << i for i in range(0, 60, 5))}
    values |= {base ^ 0xFFFF << 40 ^ low for low in pick.sample(range(1 << 10), 200)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    prints = spark.createDataFrame(list(enumerate(signed)), "first_id long, fingerprint long")
    root = list(range(len(signed)))
    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in combinations(range(len(signed)), 2):
        if ((signed[i] ^ signed[j]) & (1 << 64) - 1).bit_count() <= distance:
            a, b = sorted((top(i), top(j)))
            root[b] = a
    got = {r.fingerprint: r.component_id for r in simhash.group(prints, distance).collect()}
    assert got == {v: top(i) for i, v in enumerate(signed)}


def test_near_duplicates_of_odd_rows(spark):
    same = text_of(PLAIN, 60, 5)
    rows = [(5, same), (4, same.upper()), (9, None), (8, ""), (8, "\n"), (7, "two words"), (7, "other")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(df).collect())
    assert got == [(4, 4), (5, 4), (7, 7), (7, 7), (8, 8), (8, 8), (9, 8)]
    assert sorted(r.doc_id for r in simhash.keep_one(df).collect())[:2] == [4, 7]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def brute_tree(training, unit):
    """Context-tree weighting for one unit, straight from its definition."""
    depth, nodes = context_tree.DEPTH, Counter()
    def decisions(u):
        is_start = b" " in u
        data = b" " * depth + (u if is_start else u + b" ")
        for i in range(depth + (u.index(b" ") + 1 if is_start else context_tree.START), len(data)):
            for s in range(8):
                yield data[i - depth:i], (256 | data[i]) >> 8 - s, data[i] >> 7 - s & 1
    for u, n in training.items():
        for context, node, bit in decisions(u):
            for d in range(depth + 1):
                nodes[context[depth - d:], node, bit] += n
    deeper = {}
    for context, node, _ in nodes:
        if context:
            deeper.setdefault((context[1:], node), set()).add(context)
    def kt(a, b):
        return lgamma(a + .5) + lgamma(b + .5) - lgamma(a + b + 1) - log(pi)
    def weighted(context, node):
        own = kt(nodes[context, node, 0], nodes[context, node, 1])
        if len(context) == depth:
            return own
        rest = sum(weighted(c, node) for c in deeper.get((context, node), ()))
        return max(own, rest) + log((exp(own - max(own, rest)) + exp(rest - max(own, rest))) / 2)
    total = 0.0
    for context, node, bit in decisions(unit):
        before = weighted(b"", node)
        for d in range(depth + 1):
            nodes[context[depth - d:], node, bit] += 1
            if d:
                deeper.setdefault((context[depth - d + 1:], node), set()).add(context[depth - d:])
        total += weighted(b"", node) - before
        for d in range(depth + 1):
            nodes[context[depth - d:], node, bit] -= 1
    return total / log(10)


def test_unit_scores_equal_the_definition(spark):
    training = {b" the ": 5, b"he then": 2, b"en that": 1, b"at  ": 3, b"thenceforth": 2, b"the": 5, b"": 3}
    units = [*training, b"he thaw", b"x zebr", b"zebra", b"thence"]
    df = spark.createDataFrame([(bytearray(u), training.get(u, 0)) for u in units], "unit binary, n long")
    for r in context_tree.score_units(df).collect():
        assert r.score == pytest.approx(brute_tree(training, bytes(r.unit)), abs=1e-4)


def test_far_contexts_do_not_depend_on_batches(monkeypatch):
    import numpy as np
    import pyarrow as pa
    grams, _ = context_tree.grams_of([text_of("abcdef", 9, i).replace(" ", "").encode() for i in range(300)])
    grams, n = np.unique(grams, return_counts=True)
    order = np.argsort(grams >> 8 & (1 << 8 * context_tree.NEAR) - 1, kind="stable")
    rows = pa.RecordBatch.from_arrays([pa.array(grams[order]), pa.array(n[order])], ["gram", "n"])
    def weighed(size):
        batches = (rows.slice(i, size) for i in range(0, len(rows), size))
        return {(r["number"], r["given"] is None): r for b in context_tree._weigh_far(batches) for r in b.to_pylist()}
    whole = weighed(len(rows))
    monkeypatch.setattr(context_tree, "RUN_GRAMS", 5)
    for size in (1, 7):
        parts = weighed(size)
        assert parts.keys() == whole.keys()
        assert all(parts[k]["given"] == whole[k]["given"] and parts[k]["zeros"] == whole[k]["zeros"]
                   and parts[k]["weighted"] == pytest.approx(whole[k]["weighted"]) for k in whole
                   if k[1]) and all(parts[k]["given"] == pytest.approx(whole[k]["given"]) for k in whole if not k[1])


def test_starts_carry_the_end_of_the_word_before():
    words, ids, lengths = context_tree.numbered([b"The\ttrees a", None, b"the"])
    assert [words[i] for i in ids] == [b"the", b"trees", b"a", b"", b"", b"the", b""] and lengths.tolist() == [4, 1, 2]
    starts, place = context_tree.starts_of(words, ids)
    assert [starts[i] for i in place] == [b" the ", b"he tree", b"es a ", b"a  ", b"  ", b" the ", b"he  "]


@pytest.mark.parametrize("most_bytes", [10, 1000, 10**9])
def test_units_are_counted_alike_however_often_they_are_handed_on(monkeypatch, most_bytes):
    import pyarrow as pa
    monkeypatch.setattr(context_tree, "COUNTED_BYTES", most_bytes)
    rows = [(text_of(PLAIN, 20, i).encode(), i % 3 == 0) for i in range(30)]
    expected, found = Counter(), Counter()
    for text, held in rows:
        words = [*text.lower().split(), b""]
        for before, word in zip([b"", *words], words):
            expected.update({(word, held): 1, (before[-2:] + b" " + (word + b" ")[:4], held): 1})
    batches = [pa.RecordBatch.from_arrays([pa.array([t for t, _ in part], pa.binary()), pa.array([h for _, h in part], pa.bool_())],
                                          ["text", "held_out"]) for part in (rows[:7], [], rows[7:25], rows[25:])]
    counted = list(context_tree._count_units(iter(batches)))
    assert len({batch.schema for batch in counted}) == 1
    for row in (r for batch in counted for r in batch.to_pylist()):
        assert row["is_word"] == (b" " not in row["unit"])
        found[row["unit"], False] += row["n"]
        found[row["unit"], True] += row["n_all"] - row["n"]
    assert +found == expected


@pytest.mark.parametrize("frequent", [400_000, 2])
def test_document_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(context_tree, "FREQUENT_UNITS", frequent)
    rows = [(i, text_of(PLAIN[:4], 9, i)) for i in range(12)] + [(50, None), (51, "unseen The"), (51, "unseen The")]
    held = id_remainder("doc_id", 7) == 2
    df = spark.createDataFrame(rows, "doc_id long, text string")
    flags = {r[0]: r[1] for r in df.select("doc_id", held).collect()}
    counts = Counter(w for i, t in rows if not flags[i] for w in [*(t or "").lower().split(), None])
    size = sum(counts.values()) + len(counts) + 1
    got = context_tree.score_documents(df, held).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        words = [*(texts[r.doc_id] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), sum(counts.values()))
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / size) for w in words))
        assert r.score < 0


def test_language_of_held_out_texts():
    texts = [(text_of(w, 30, i), lang) for i in range(40) for w, lang in ((GREEK, "el"), (PLAIN, "en"))]
    model = language.fit([language.spectrum(t) for t, _ in texts[:50]], [lang for _, lang in texts[:50]])
    assert [p[0] for p in model.predict([t for t, _ in texts[50:]])] == [lang for _, lang in texts[50:]]
    assert model.predict([None, "", "123 !"]) == [("und", 0.0)] * 3
    assert language.fit([language.spectrum("1"), language.spectrum("")], ["a", "b"]) is None


def test_kernel_and_landmarks():
    import numpy as np
    one, other = "abcab", "cabd"
    # The kernel counts shared n-grams of letters padded with spaces.
    spectra = [language.spectrum(t) for t in (one, other)]
    shared = len(np.intersect1d(*spectra))
    starts = lambda t: {f"  {t}  "[i:i + 3] for i in range(len(t) + 2)}
    brute = [starts(t) | {g[:2] for g in starts(t)} | {g[:1] for g in starts(t)} for t in (one, other)]
    assert shared == len(brute[0] & brute[1]) and [len(s) for s in spectra] == [len(b) for b in brute]
    order = language.landmark_order(["en"] * 900 + ["rare"] * 20)
    assert sum(i >= 900 for i in order[:40]) == 20


def brute_repeats(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    return len({i + k for i, w in enumerate(windows) if w in twice for k in range(3)})


def test_quality_statistics_and_forest():
    for seed in range(20):
        words = text_of("a b c d".split(), 25, seed).encode().split()
        assert quality.repeated_words(words) == brute_repeats(words)
    stats = quality.statistics("é #a\nsame line\n\n \nsame line\n".encode())
    assert stats[:5] == (6, 1 + 2 + 16, 1, 1, 0)
    assert quality.statistics(None)[:5] == (0, 0, 0, 0, 0)
    import numpy as np
    random_rows = np.random.default_rng(1).normal(5, 1, (600, quality.SHARES))
    good = np.arange(600) % 10 > 0
    random_rows[~good, 1] += np.linspace(30, 500, (~good).sum())
    parts = quality.train_parts(random_rows[:400], good[:400])
    kept = np.array([k for k, in quality.passes(parts, random_rows[400:].tolist())])
    assert not kept[~good[400:]].any() and kept[good[400:]].mean() > 0.97


def test_toxic_sentences_are_located():
    rows = []
    for i in range(300):  # the insult stands for any toxic word
        toxic = i % 4 == 0
        sentences = [text_of(PLAIN, 6, 10 * i + k) for k in range(5)]
        if toxic:
            sentences[i % 5] += " idiot"
        rows.append((". ".join(sentences) + ".", int(toxic)))
    import pyarrow as pa
    counts = [toxicity.sentence_counts(t) for t, _ in rows[:200]]
    lists = lambda part, kind: pa.array([list(part(c)) for c in counts], pa.list_(kind))
    model = toxicity.fit(lists(dict.keys, pa.string()), lists(dict.values, pa.int32()), range(200), [n for _, n in rows[:200]])
    for text, toxic in rows[200:]:
        score, where = model.judge(text)
        assert (score >= 0.5) == bool(toxic)
        if toxic:
            worst = max(where, key=lambda s: s["score"])
            assert "idiot" in text[worst["start"]:worst["end"]]
    assert model.judge(None)[0] == model.judge("")[0] < 0.5
    assert toxicity.fit(pa.array([], pa.list_(pa.string())), pa.array([], pa.list_(pa.int32())), [], []).judge("x") == (0.0, [])


def test_quality_thresholds_use_every_labelled_document(spark):
    ids = spark.range(7000).orderBy(F.xxhash64("id"), "id").toPandas()["id"].tolist()
    bad = set(ids[-300:])  # the last ones in the order in which documents are drawn
    words = [a + b for a in PLAIN for b in PLAIN]
    docs = spark.createDataFrame([(i, text_of(words, 60, i) + (" a#b" * 3 if i in bad else "")) for i in ids],
                                 "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i not in bad)) for i in ids], "doc_id bigint, quality int")
    kept = dict(quality.judge(docs, quality.train(docs, labels)).select("doc_id", "kept").collect())
    passed = {i for i, k in kept.items() if k}
    assert len(kept) == 7000 and not passed & bad
    assert len(passed) > 0.99 * (7000 - len(bad))
