"""Benchmark decontamination: find and cut passages that also occur in test items.

Every run of ten consecutive words of a test item is a window; a shorter item
is one window as a whole. The windows form a hash set that every task holds.
A document is scanned once: words that occur in no window split it into runs,
and only runs as long as a window are looked up, word for word. Benchmarks are
small and don't grow with the corpus. A large one is split into blocks of
items with a bounded number of windows, and each block takes one more scan.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.texts import staged, text_function

WINDOW = 10
#: Words of test items that one broadcast set may cover.
BLOCK_WORDS = 1_000_000

#: ASCII other than digits and letters parts words; A-Z becomes lower case.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
HIT_SCHEMA = ("n_words bigint, n_hit bigint, items array<string>, "
              "hits array<struct<start:bigint,end:bigint>>")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class Windows:
    """Hash set of the windows of test items, with the items that hold each."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = WINDOW):
        found: dict[tuple, set[str]] = defaultdict(set)
        for item, text in items:
            own = words(text)
            for i in range(max(1, len(own) - size + 1) if own else 0):
                found[tuple(own[i:i + size])] |= {item} - {None}
        self.items = dict(found)
        self.vocabulary = {w for window in found for w in window}
        self.lengths = sorted({len(window) for window in found})

    def scan(self, text: str | None) -> tuple[int, int, list[str], list[dict]]:
        """Words, words inside any window, items found, and the spans to cut."""
        own = words(text)
        known = bytes(map(self.vocabulary.__contains__, own))
        hit, items = bytearray(len(own)), set()
        for length in self.lengths:
            at = known.find(b"\1" * length)
            while at >= 0:
                found = self.items.get(tuple(own[at:at + length]))
                if found is not None:
                    items |= found
                    hit[at:at + length] = b"\1" * length
                at = known.find(b"\1" * length, at + 1)
        if not any(hit):
            return len(own), 0, [], []
        places = [m.span() for m in WORD.finditer(text)]
        spans = [{"start": places[m.start()][0], "end": places[m.end() - 1][1]}
                 for m in re.finditer(b"\1+", bytes(hit))]
        return len(own), hit.count(1), sorted(items), spans


def _blocks(benchmark: DataFrame, item_id: str, text: str):
    """The test items, in blocks that fit a broadcast; null texts have no words."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    items = items.where("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = total // (4 * BLOCK_WORDS) + 1
    for i in range(count):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == i)
        yield [(r.item, r.text) for r in block.collect()]


def scan(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
         item_text: str = "text") -> DataFrame:
    """Add ``n_words``, ``items`` (sorted ids of the test items found) and ``hits``, the
    spans of ``text`` (code points) inside any window.

    One narrow pass per block of test items, one for any usual benchmark. A
    null or empty text has no words and no hits. Repeated items count once. Items
    with a null id give hits, but no id.
    """
    result = None
    for items in _blocks(benchmark, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(Windows(items))
        find = text_function(HIT_SCHEMA, lambda texts, s=shared: [s.value.scan(t) for t in texts])
        if result is None:
            result = docs.withColumn("_found", find(F.col(text)))
            continue
        result = staged(result, "decontaminate-scan").withColumn("_more", find(F.col(text)))
        result = result.withColumn("_found", F.struct(
            F.col("_found.n_words").alias("n_words"), F.col("_found.n_hit").alias("n_hit"),
            F.array_sort(F.array_union("_found.items", "_more.items")).alias("items"),
            F.array_union("_found.hits", "_more.hits").alias("hits"))).drop("_more")
        merge = text_function(HIT_SCHEMA, lambda rows: [_merged(**r) for r in rows])
        result = result.withColumn("_found", merge(F.struct(F.col(text).alias("text"), F.col("_found").alias("found"))))
    return result.withColumns({c: F.col(f"_found.{c}") for c in ("n_words", "n_hit", "items", "hits")}).drop("_found")


def _merged(text: str | None, found: dict) -> tuple[int, int, list[str], list[dict]]:
    """Join the hits of several blocks and count their words once."""
    spans: list[dict] = []
    for hit in sorted(found["hits"], key=lambda h: h["start"]):
        if spans and hit["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], hit["end"])
        else:
            spans.append(dict(hit))
    n_hit = sum(len(WORD.findall(text, s["start"], s["end"])) for s in spans)
    return found["n_words"], n_hit, list(found["items"]), spans


def _without(text: str | None, hits: list[dict]) -> tuple[str | None]:
    if not hits:
        return (text,)
    parts, last = [], 0
    for h in hits:
        parts.append(text[last:h["start"]])
        last = h["end"]
    return ("\n".join([*parts, text[last:]]),)


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Cut every passage that a test item shares; drop documents with no word left.

    A line break takes the place of a passage. Documents without hits stay as
    they are, also null and empty ones.
    """
    cut = text_function("text string, gone boolean", lambda rows: [
        (left := _without(r["text"], r["hits"])[0], bool(r["hits"]) and not words(left)) for r in rows])
    own = docs.select(F.struct(*docs.columns).alias("_own"), F.col(text).alias("_text"))
    return (scan(own, benchmark, "_text")
            .withColumn("_cut", cut(F.struct(F.col("_text").alias("text"), F.col("hits").alias("hits"))))
            .where("NOT _cut.gone")
            .select(*[(F.col("_cut.text") if c == text else F.col("_own")[c]).alias(c) for c in docs.columns]))
