"""Packing without padding: whole coverage, exact ids and few cuts. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from storepulse.llm import cutting_stock


def check_layout(lengths, capacity, steps):
    """Every document is covered once, sequences have no gaps and need no padding."""
    document, start, length, sequence, offset = cutting_stock.pack_lengths(lengths, capacity, steps).T
    for owner, at, total in ((document, start, lengths), (sequence, offset, None)):
        order = np.lexsort((at, owner))
        end, same = (at + length)[order], np.diff(owner[order]) == 0
        assert np.array_equal(at[order][1:], np.where(same, end[:-1], 0)) and (len(at) == 0 or at[order][0] == 0)
        sums = np.bincount(owner, length).astype(int)
        if total is not None:
            assert np.array_equal(sums, total)
        else:
            assert all(n == capacity or n & (n - 1) == 0 for n in sums) and sums.max(initial=0) <= capacity
    return document, len(np.unique(sequence))


def test_layouts_of_random_lengths():
    rng = np.random.default_rng(2)
    for _ in range(300):
        check_layout(rng.integers(1, rng.integers(2, 200), rng.integers(1, 60)), 64, 16)


def test_documents_stay_whole_and_sequences_few():
    lengths = np.minimum(np.random.default_rng(3).lognormal(6.2, 1, 5000).astype(int) + 1, 60_000)
    document, sequences = check_layout(lengths, 4096, 256)
    cut = np.bincount(document) > 1
    assert cut[lengths <= 4096].mean() < 0.01
    assert sequences <= -(-lengths.sum() // 4096) + 12


@pytest.mark.parametrize("demand, best", [([0, 0, 0, 9], 9), ([0, 0, 8, 0, 0, 0, 0, 0], 4), ([6, 6, 6, 0, 0, 0], 6),
                                          ([0, 0, 0, 0, 4, 3, 0, 0, 0, 0], 5)])
def test_linear_program_reaches_known_optimum(demand, best):
    patterns, usage = cutting_stock.plan_patterns(np.array(demand), gap=1e-9)
    assert usage.sum() == pytest.approx(best)
    assert usage @ patterns == pytest.approx(demand)
    assert (patterns @ np.arange(1, len(demand) + 1) <= len(demand)).all()


def test_best_pattern_equals_search():
    from itertools import combinations_with_replacement
    rng = np.random.default_rng(4)
    for _ in range(20):
        prices = rng.random(7) - 0.2
        value, pattern = cutting_stock.best_pattern(prices, 7)
        sets = (c for k in range(8) for c in combinations_with_replacement(range(7), k) if sum(c) + k <= 7)
        assert value == pytest.approx(max(sum(prices[i] for i in c) for c in sets))
        assert value == pytest.approx(prices @ pattern)


def test_pieces_hold_the_tokenizer_s_ids(spark):
    random.seed(6)
    pieces = ["a", "Zé", "Σς", " ", "\n", "\t", ".", "'s", "123", "\x1c", "́", "<|endoftext|>", "<|end", "漢"]
    texts = [None, "", " " * 3000, "ab" * 9000, *("".join(random.choices(pieces, k=random.randint(0, 900))) for _ in range(60))]
    texts += texts[-5:]
    docs = spark.createDataFrame([(i if i % 9 else None, t, 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, start int")
    packed = cutting_stock.pack(docs, capacity=256, steps=64, group_bytes=20_000).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], cutting_stock.VOCABULARY))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    named = [r for r in packed if r.doc_id is not None]
    for i in range(len(texts)):
        if i % 9:
            own = sorted((r for r in named if r.doc_id == i), key=lambda r: r.start)
            assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
            assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids[i]
            assert {r.doc_tokens for r in own} == {len(ids[i])}
    assert sum(r.length for r in packed) == sum(map(len, ids))
    totals = {}
    for r in packed:
        totals[r.sequence_id] = totals.get(r.sequence_id, 0) + r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in totals.values())
    assert cutting_stock.pack(docs.limit(0)).collect() == []


def test_every_letter_before_punctuation_keeps_its_ids():
    words = cutting_stock.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], cutting_stock.VOCABULARY))
    letters = [chr(i) for i in range(0x110000) if chr(i).isalpha()]
    texts = [f"a{letter}b{letter}.," for letter in letters]
    whole = words.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert words.encode(texts) == [np.array(found.ids, "<u4").tobytes() for found in whole]


def test_words_of_letters_are_encoded_together():
    words = cutting_stock.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], cutting_stock.VOCABULARY))
    encoder, calls = words.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return encoder.encode_batch_fast(texts, **options)

    words.tokenizer = Counted()
    random.seed(8)
    text = " ".join("".join(random.choices("abcDEé", k=7)) + random.choice(["", ",", ".)"]) for _ in range(5000))
    assert words.encode([text]) == [np.array(encoder.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
    assert len(calls) < 100
