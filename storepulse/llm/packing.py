"""Packing documents into training sequences, certified by lower bounds.

Documents become token ids, closed by an end id, and longer ones are cut into
pieces. Pieces are dealt to groups of bounded size, and each group fills its
sequences best-fit decreasing: the largest piece first, into the fullest
sequence that still takes it. Dual-feasible functions give a number of
sequences that no packing of the group can go below. A group that meets this
bound is certified and final. The others exchange their pieces and pack again,
and the new packing replaces the old one where it needs fewer sequences.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storepulse.llm.texts import staged, text_function

CAPACITY = 2048
END_ID = 0
#: Pieces that one task packs; bounds its memory.
GROUP_PIECES = 20_000
#: Times that uncertified groups exchange their pieces.
EXCHANGES = 3
RANKS = "byte_bpe_50k.tiktoken"
#: The same vocabulary with its added tokens.
VOCABULARY = "byte_bpe_50k.json"
#: Long runs of white space, which the faster encoder can't split, occur in texts from this length.
LONG_TEXT = 50_000
LONG_SPACE = re.compile(r"(?<!\s)\s{5000}")
#: How the vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "pieces array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
PACKED = ("doc_id {id}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, "
          "offset bigint, pack_group bigint, sequences bigint, bound bigint")


class Encoder:
    """Token ids by merge ranks, which is fast, and by the whole tokenizer where only that is right."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS), "rb") as lines:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.merging = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.whole = Tokenizer.from_file(os.path.join(folder, VOCABULARY))
        self.added = [token.content for token in self.whole.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.added) or len(text) >= LONG_TEXT and LONG_SPACE.search(text):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.merging.encode_ordinary(text)


_encoder = lru_cache(maxsize=1)(Encoder)


def cut(text: str | None, folder: str, capacity: int = CAPACITY) -> tuple[list[dict]]:
    """Pieces of one document; all but the first of a long document are full."""
    ids = array("I", _encoder(folder).encode(text or ""))
    ids.append(END_ID)
    data = np.frombuffer(ids, np.uint32).astype("<u4").tobytes()
    bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    return ([{"piece": i, "start": a, "length": b - a, "ids_crc32": crc32(data[4 * a:4 * b])}
             for i, (a, b) in enumerate(zip(bounds, bounds[1:]))],)


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of every piece, and the number of sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = count = 0  # bit r of rooms: some open sequence has exactly r places left
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own, count = capacity, count, count + 1
        sequence[i], offset[i] = own, capacity - room
        if left := room - length:
            by_room[left].append(own)
            rooms |= 1 << left
    return sequence, offset, count


def lower_bound(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """Sequences that any packing needs, from two families of dual-feasible functions.

    Such a function maps lengths so that whatever fits a sequence still fits
    after it; the mapped volume therefore needs as many sequences or fewer.
    """
    pieces = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    volume = np.concatenate([[0], np.cumsum(pieces * sizes)])
    number = np.concatenate([[0], np.cumsum(pieces)])
    # Lengths above capacity - small count as full, those below small as nothing.
    small = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - small + 1]
    best = int((-(-(large * capacity + volume[capacity - small + 1] - volume[small]) // capacity)).max())
    for parts in range(2, 31):  # lengths round to whole parts, exact ones keep their share
        scaled = sizes * parts
        rounded = np.where(scaled % capacity == 0, sizes * (parts - 1), scaled // capacity * capacity)
        best = max(best, int(-(-(pieces * rounded).sum() // ((parts - 1) * capacity))))
    return best


def _pack_group(key, table: pa.Table, capacity: int) -> pa.Table:
    lengths = table["length"].to_numpy()
    sequence, offset, count = best_fit(lengths, capacity)
    group = key[0].as_py()
    same = lambda value: pa.array(np.full(len(lengths), value, np.int64))
    return pa.table([*(table[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                     pa.array((group << 24) + sequence), pa.array(offset), same(group), same(count),
                     same(lower_bound(lengths, capacity))],
                    [part.split()[0] for part in PACKED.split(", ")])


def _deal(pieces: DataFrame, first_group: int, groups: int, turn: int, capacity: int) -> DataFrame:
    """Deal pieces evenly to new groups and pack each."""
    schema = PACKED.format(id=pieces.schema["doc_id"].dataType.simpleString())
    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "copy", F.lit(turn)), F.lit(groups)) + first_group
    return (pieces.select("doc_id", "piece", "start", "length", "ids_crc32", dealt.alias("pack_group"))
            .groupBy("pack_group").applyInArrow(lambda key, rows: _pack_group(key, rows, capacity), schema))


def pack(docs: DataFrame, vocabularies: str | None = None, doc_id: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents; one row per piece with its place in a sequence.

    ``vocabularies`` is the folder with both files of the 50k byte-level
    vocabulary, by default the one that TOKENIZER_DIR names on every machine. A null or
    empty text is just the end id. Repeated rows are packed each on their own.
    """
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    tokens = text_function(PIECES, lambda texts: [cut(t, folder, capacity) for t in texts])
    pieces = staged(docs.select(F.col(doc_id).alias("doc_id"), F.explode(tokens(F.col(text))["pieces"]).alias("p"))
                    .select("doc_id", "p.*"), "packing-pieces")
    pieces = pieces.withColumn("copy", F.monotonically_increasing_id())
    groups = pieces.count() // GROUP_PIECES + 1
    packed = staged(_deal(pieces, 0, groups, 0, capacity), "packing-round")
    used = groups
    for turn in range(1, EXCHANGES + 1):
        open_groups = packed.where("sequences > bound").select("pack_group", "sequences").distinct()
        count, before = open_groups.agg(F.count("*"), F.sum("sequences")).first()
        if count < 2:
            break
        apart = packed.where("sequences > bound").withColumn("copy", F.monotonically_increasing_id())
        # One group fewer: the room left over in each meets the pieces of the others.
        again = staged(_deal(apart, used, count - 1, turn, capacity), "packing-round")
        used += count - 1
        after = again.select("pack_group", "sequences").distinct().agg(F.sum("sequences")).first()[0]
        if after < before:
            packed = packed.where("sequences <= bound").union(again)
    return packed.drop("pack_group", "sequences", "bound").withColumnRenamed("doc_id", doc_id)
