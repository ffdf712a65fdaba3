"""Packing documents into training sequences without padding, planned as a cutting-stock problem.

Sequences are rolls of fixed length, and documents the lengths to cut from them. Documents
are dealt to groups of bounded size. Each group makes a histogram of its lengths and solves a
linear program: how often to use which pattern of lengths, so that all documents fit into the
fewest sequences. Patterns are made as they are needed (column generation): the program puts a
price on every length, and a knapsack over these prices finds the pattern worth most. Usage is
rounded, and the documents of each length, ranked by size, take the places of their patterns.

These documents stay whole. Documents longer than a sequence, very short ones and those that
rounding left over are the stock: they are cut where needed to fill the room left in every
sequence, and then sequences of their own. A sequence needs no padding if it is full or its
length is a power of two, so the very last tokens go into sequences of such lengths.
"""

from __future__ import annotations

import os
import string
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storepulse.llm.texts import text_function

CAPACITY = 4096
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
#: Steps of the length histogram in a sequence.
STEPS = 256
#: Documents of fewer steps are stock.
SHORT_STEPS = 4
#: Text bytes of a group; bounds the memory of the task that packs it.
GROUP_BYTES = 32_000_000
#: Sequences' worth of tokens of a long document that are dealt together.
STRIP = 16
#: The linear program ends this close to its optimum.
GAP = 0.002
#: Memory for words whose ids a worker remembers, and what a short word takes beside its own bytes.
REMEMBERED_BYTES = 200_000_000
WORD_OVERHEAD = 200
#: Words of letters that are encoded as one text.
TOGETHER = 200
#: ASCII punctuation; an apostrophe can belong to the letters around it.
PUNCTUATION = string.punctuation.replace("'", "")

STRIPS = "doc_tokens bigint, strips array<struct<start:bigint,ids:binary>>"
PACKED = ("doc_id {id}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint")


def _only_letters(word: str) -> bool:
    """Whether a word is all letters, also when composed and lower-cased."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


class WordIds:
    """Token ids of whole texts, encoding every distinct word once.

    Tokens of this kind of vocabulary never reach across white space, so a text's ids are
    those of its words. Where they don't reach from letters to punctuation either, a word's ids
    are those of its letters and of the punctuation that follows them, and many words of letters
    are encoded as one text: the last token of each is marked. Ids are little-endian unsigned
    32-bit numbers.
    """

    def __init__(self, vocabulary: str):
        # Tasks keep every core busy; more threads in each only contend for them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.known: dict[str, bytes] = {}
        self.bytes = 0
        self.last = self._last_tokens()

    def _last_tokens(self) -> np.ndarray | None:
        """By id, whether a token ends a word; None if the vocabulary doesn't tell or joins letters and punctuation."""
        suffix, split = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.pre_tokenizer
        if not suffix or not split or any(len(split.pre_tokenize_str(f"a{mark}")) != 2 for mark in PUNCTUATION):
            return None
        tokens = self.tokenizer.get_vocab()
        last = np.zeros(max(tokens.values()) + 1, bool)
        last[[i for token, i in tokens.items() if token.endswith(suffix)]] = True
        return last

    def _remember(self, words: list[str], ids: list[bytes]) -> None:
        self.known.update(zip(words, ids))
        self.bytes += WORD_OVERHEAD * len(words) + sum(map(len, words)) + sum(map(len, ids))

    def _encode_letters(self, words: list[str]) -> None:
        groups = [words[i:i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(list(map(" ".join, groups)), add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            joined = ids.tobytes()
            self._remember(group, [joined[a:b] for a, b in zip([0, *ends], ends)])

    def _learn(self, new: set[str]) -> None:
        letters = {}
        if self.last is not None:
            letters = {word: own for word in new if _only_letters(own := word.rstrip(PUNCTUATION))}
            self._encode_letters(list(set(letters.values()).difference(self.known)))
        ends = {word: word[len(own):] for word, own in letters.items() if word != own}
        whole = list(new.difference(letters).union(ends.values()).difference(self.known))
        self._remember(whole, [np.array(found.ids, "<u4").tobytes()
                               for found in self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)])
        self._remember(list(ends), [self.known[letters[word]] + self.known[end] for word, end in ends.items()])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if self.bytes > REMEMBERED_BYTES:
            self.known, self.bytes = {}, 0
        found, gaps, new = [], [], []
        for text in texts:
            words = (text or "").replace("\n", " ").split(" ")
            found.append(list(map(self.known.get, words)))
            gaps.append([i for i, own in enumerate(found[-1]) if own is None])
            new.append([words[i] for i in gaps[-1]])
        self._learn(set().union(*new))
        for ids, places, words in zip(found, gaps, new):
            for i, word in zip(places, words):
                ids[i] = self.known[word]
        return list(map(b"".join, found))


_word_ids = lru_cache(maxsize=1)(WordIds)


def _strips(texts: list[str | None], vocabulary: str, capacity: int) -> list[tuple]:
    """Ids of every text with its end id, long ones in strips."""
    end, strip = np.array(END_ID, "<u4").tobytes(), 4 * STRIP * capacity
    whole = [ids + end for ids in _word_ids(vocabulary).encode(texts)]
    return [(len(ids) // 4, [{"start": at // 4, "ids": ids[at:at + strip]} for at in range(0, len(ids), strip)])
            for ids in whole]


def best_pattern(prices: np.ndarray, steps: int) -> tuple[float, np.ndarray]:
    """The multiset of lengths worth most within ``steps``; ``prices[i]`` is that of length ``i + 1``."""
    worth, taken = np.zeros(steps + 1), np.zeros(steps + 1, np.int64)
    for room in range(1, steps + 1):
        values = prices[:room] + worth[room - 1::-1]
        best = int(values.argmax())
        # Leaving a step empty is worth as much as the room without it.
        worth[room], taken[room] = max((values[best], best + 1), (worth[room - 1], 0))
    pattern, room = np.zeros(steps, np.int64), steps
    while room:
        if taken[room]:
            pattern[taken[room] - 1] += 1
        room -= max(taken[room], 1)
    return worth[steps], pattern


def plan_patterns(demand: np.ndarray, gap: float = GAP) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, for ``demand[i]`` documents of ``i + 1`` steps.

    The usage solves the linear program up to ``gap``: no plan needs less than
    ``sum(usage) * (1 - gap)`` sequences.
    """
    steps, lengths = len(demand), np.flatnonzero(demand)
    each = steps // (lengths + 1)
    patterns = np.zeros((len(lengths), steps), np.int64)
    patterns[np.arange(len(lengths)), lengths] = each
    inverse, usage = np.diag(1.0 / each), demand[lengths] / each
    prices = np.full(steps, -1.0)
    while len(lengths):
        prices[lengths] = inverse.sum(0)
        value, entering = best_pattern(prices, steps)
        if value <= 1 / (1 - gap):  # every plan costs at least sum(usage) / value
            break
        column = inverse @ entering[lengths]
        ratios = np.divide(usage, column, out=np.full(len(usage), np.inf), where=column > 1e-9)
        leaving = int(ratios.argmin())
        usage = np.maximum(usage - ratios[leaving] * column, 0.0)
        usage[leaving] = ratios[leaving]
        row = inverse[leaving] / column[leaving]
        inverse -= np.outer(column, row)
        inverse[leaving] = row
        patterns[leaving] = entering
    return patterns, usage


def rounded(patterns: np.ndarray, usage: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Lengths of every sequence (rows): whole usage first, then once more what documents are left for."""
    times = np.floor(usage + 1e-6).astype(np.int64)
    left, more = demand - times @ patterns, []
    for i in np.argsort(times - usage, kind="stable"):
        taken = np.minimum(patterns[i], left)
        if taken.any():
            more.append(taken)
            left = left - taken
    return np.concatenate([np.repeat(patterns, times, 0), *([more] if more else [])])


def _ranks(groups: np.ndarray) -> np.ndarray:
    """Place of every element among the equal ones of a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY, steps: int = STEPS) -> np.ndarray:
    """Columns document, start, length, sequence and offset of every piece; no sequence needs padding."""
    grain = capacity // steps
    step = -(-lengths // grain)
    planned = np.flatnonzero((lengths <= capacity) & (step >= SHORT_STEPS))
    demand = np.bincount(step[planned] - 1, minlength=steps)
    patterns = rounded(*plan_patterns(demand), demand)

    # Ranked documents take the places of their length, sequence by sequence.
    own, kind = np.nonzero(patterns)
    own, kind = (np.repeat(v, patterns[own, kind]) for v in (own, kind))
    order = np.argsort(kind, kind="stable")
    own, kind = own[order], kind[order]
    ranked = planned[np.lexsort((-lengths[planned], step[planned]))]
    sequence = np.full(len(lengths), -1)
    sequence[ranked[np.searchsorted(step[ranked] - 1, kind) + _ranks(kind)]] = own

    # Sequences with most room are given up until the stock fills the room in all others.
    filled = np.bincount(sequence[sequence >= 0], lengths[sequence >= 0], len(patterns)).astype(np.int64)
    fullest = np.argsort(-filled, kind="stable")
    room = np.cumsum(capacity - filled[fullest])
    kept = int(np.searchsorted(room - (lengths.sum() - np.cumsum(filled[fullest])), 0, "right"))
    number = np.full(len(patterns) + 1, -1)
    number[fullest[:kept]] = np.arange(kept)
    sequence = number[sequence]
    filled = filled[fullest[:kept]]

    whole = np.flatnonzero(sequence >= 0)
    whole = whole[np.argsort(sequence[whole], kind="stable")]
    offset = _starts(lengths[whole])
    offset -= offset[np.searchsorted(sequence[whole], sequence[whole])]
    pieces = [np.stack([whole, np.zeros_like(whole), lengths[whole], sequence[whole], offset], 1)]

    # The stock runs through the rooms that are left, the longest documents first.
    stock = np.flatnonzero(sequence < 0)
    stock = stock[np.argsort(-lengths[stock], kind="stable")]
    more, last = divmod(int(lengths[stock].sum() - (capacity - filled).sum()), capacity)
    powers = [1 << i for i in reversed(range(last.bit_length())) if last >> i & 1]
    rooms = np.concatenate([capacity - filled, np.full(more, capacity), np.array(powers, np.int64)]).astype(np.int64)
    bounds = np.unique(np.concatenate([_starts(lengths[stock]), _starts(rooms), [rooms.sum()]]))
    at, size = bounds[:-1], np.diff(bounds)
    document = np.searchsorted(_starts(lengths[stock]), at, "right") - 1
    target = np.searchsorted(_starts(rooms), at, "right") - 1
    begun = np.append(filled, np.zeros(len(rooms) - kept, np.int64))
    pieces.append(np.stack([stock[document], at - _starts(lengths[stock])[document], size, target,
                            begun[target] + at - _starts(rooms)[target]], 1))
    return np.concatenate(pieces)


def _pack_group(key, rows: pa.Table, capacity: int, steps: int) -> pa.Table:
    ids = rows["ids"].to_pylist()
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    row, start, length, sequence, offset = pack_lengths(lengths, capacity, steps).T
    pieces = [ids[r][4 * a:4 * (a + n)] for r, a, n in zip(row.tolist(), start.tolist(), length.tolist())]
    return pa.table([rows["doc_id"].take(row), pa.array(rows["start"].to_numpy()[row] + start), pa.array(length),
                     pa.array(pieces, pa.binary()), rows["doc_tokens"].take(row),
                     pa.array((key[0].as_py() << 24) + sequence), pa.array(offset)],
                    [part.split()[0] for part in PACKED.split(", ")])


def pack(docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY, steps: int = STEPS, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Pack all documents; one row per piece with its token ids and its place in a sequence.

    ``vocabulary`` is a tokenizer file whose tokens don't reach across white space, by default the
    49k one in the folder that TOKENIZER_DIR names on every machine. ``start`` counts the document's
    ids before the piece, ``doc_tokens`` all of them, the end id included, and ``ids`` holds
    little-endian unsigned 32-bit numbers. A null or empty text is just the end id. Repeated rows
    are packed each on their own. ``capacity`` must be a power of two and a multiple of ``steps``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    size = docs.agg(F.sum(F.octet_length(text) + 1)).first()[0] or 0
    groups = size // group_bytes + 1
    encode = text_function(STRIPS, lambda texts: _strips(texts, vocabulary, capacity))
    strips = (docs.select(F.col(doc_id).alias("doc_id"), encode(F.col(text)).alias("t"))
              .select("doc_id", "t.doc_tokens", F.explode("t.strips").alias("strip"))
              .select("doc_id", "doc_tokens", "strip.*")
              # Rows are numbered, so that repeated ones and those without an id spread evenly.
              .withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))))
    schema = PACKED.format(id=docs.schema[doc_id].dataType.simpleString())
    return (strips.groupBy("pack_group").applyInArrow(lambda key, rows: _pack_group(key, rows, capacity, steps), schema)
            .withColumnRenamed("doc_id", doc_id))
