"""Near-duplicate documents by SimHash, linked through pigeonring filtering.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
all word shingles. Documents whose fingerprints differ in at most
``max_distance`` bits are linked, and links chain into components.

Identical fingerprints collapse first, so a group of exact copies is one row.
The bits then form a ring of segments. If two fingerprints differ in few bits,
some chain of consecutive segments stays within its proportional share of the
differences after every step; while that share is below one, the segments must
be equal. These equal segments are the join key, the later steps of the chain
are checked on each candidate, and the full distance last.

A crowd of near copies can fill one key. There, comparing all pairs would grow
with the square of the crowd, so its members meet in another way, which is just
as exact for a distance of two: two fingerprints differ in at most two bits
if and only if one changed bit at most turns each of them into the same value.
For a distance of one, each looks for the values that one changed bit makes of it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storepulse.llm.texts import staged, text_function

BITS = 64
SHINGLE = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Hashes counted at a time; bounds the bit matrix of a very long text.
HASH_BLOCK = 1 << 16
#: Keys with more fingerprints than this don't compare pairs.
CROWD = 16


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> tuple[int]:
    """Signed 64-bit fingerprint; zero for a null text or one without words."""
    words = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return (0,)
    parts = [words[i:] for i in range(min(shingle, len(words)))]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=HASH_SEED), map(b" ".join, zip(*parts))),
                         np.uint64, len(parts[-1]))
    set_bits = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), HASH_BLOCK):
        octets = hashes[i:i + HASH_BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return (int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<i8")[0]),)


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Add ``fingerprint`` (bigint) of every whole text."""
    take = text_function("fingerprint bigint", lambda texts: [fingerprint(t, shingle) for t in texts])
    return docs.withColumn("fingerprint", take(F.col(text).cast("binary"))["fingerprint"])


def _rotated(value: Column, by: int) -> Column:
    return value if by == 0 else F.shiftrightunsigned(value, by).bitwiseOR(F.shiftleft(value, BITS - by))


def _low(bits: int) -> Column:
    return F.lit((1 << bits) - 1 if bits < BITS else -1).cast("long")


def ring(max_distance: int) -> tuple[list[int], int]:
    """Bounds of the ring's segments, and how many at a chain's start must be equal."""
    segments = 3 * max_distance + 1
    return [BITS * i // segments for i in range(segments + 1)], -(-segments // max_distance) - 1


def chain_keys(value: Column, max_distance: int) -> Column:
    """One key for each place on the ring where a chain can start."""
    bounds, equal = ring(max_distance)
    segments = len(bounds) - 1
    keys = []
    for i in range(segments):
        width = (bounds[(i + equal) % segments] - bounds[i]) % BITS
        keys.append(F.struct(F.lit(i).alias("start"),
                             _rotated(value, bounds[i]).bitwiseAND(_low(width)).alias("bits")))
    return F.array(*keys)


def within_budgets(start: Column, difference: Column, max_distance: int) -> Column:
    """Whether the chain from ``start`` keeps its share of differences at every later step."""
    bounds, equal = ring(max_distance)
    segments = len(bounds) - 1
    checks = F.lit(False)
    for i in range(segments):
        turned, kept = _rotated(difference, bounds[i]), F.lit(True)
        for steps in range(equal + 1, segments + 1):
            width = (bounds[(i + steps) % segments] - bounds[i]) % BITS or BITS
            kept = kept & (F.bit_count(turned.bitwiseAND(_low(width))) <= steps * max_distance // segments)
        checks = F.when(start == i, kept).otherwise(checks)
    return checks


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints, enough to connect all within the distance."""
    if max_distance == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    keyed = prints.select("fingerprint", F.explode(chain_keys(F.col("fingerprint"), max_distance)).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    keyed = staged(keyed.join(sizes, "key"), "simhash-keys")
    few = keyed if max_distance > 2 else keyed.where(F.col("count") <= CROWD)
    left, right = few.select("key", F.col("fingerprint").alias("a")), few.select("key", F.col("fingerprint").alias("b"))
    difference = F.col("a").bitwiseXOR(F.col("b"))
    pairs = (left.join(right, "key")
             .where((F.col("a") < F.col("b"))
                    & within_budgets(F.col("key.start"), difference, max_distance)
                    & (F.bit_count(difference) <= max_distance))
             .select("a", "b"))
    if max_distance > 2:
        return pairs.distinct()
    return pairs.union(_crowd_links(keyed.where(F.col("count") > CROWD), max_distance)).distinct()


def _crowd_links(crowded: DataFrame, max_distance: int) -> DataFrame:
    """Links among the fingerprints of crowded keys, through shared neighbours.

    A value and its one-bit neighbours number 65, so no group is larger. For a
    distance of one, the neighbours that exist are the links.
    """
    flips = [F.lit(0).cast("long")] + [F.shiftleft(F.lit(1).cast("long"), i) for i in range(BITS)]
    near = (crowded.select("fingerprint").distinct()
            .select("fingerprint", F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(f) for f in flips])).alias("near")))
    if max_distance == 1:
        there = crowded.select(F.col("fingerprint").alias("b")).distinct()
        return (near.where("fingerprint < near").join(there, F.col("near") == F.col("b"))
                .select(F.col("fingerprint").alias("a"), "b"))
    met = near.groupBy("near").agg(F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("all"))
    return met.where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a <> b")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every node with an edge.

    Each round takes the smallest root among a node's neighbours, then the root
    of that root, so long chains shorten by half or better. Rounds are stored,
    which keeps lineage short.
    """
    both = staged(edges.select("a", "b").union(edges.select("b", "a")), "simhash-edges")
    roots = staged(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("root")), "simhash-roots")
    while True:
        lower = (both.join(roots.select(F.col("node").alias("b"), "root"), "b")
                 .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("offer")))
        nearer = roots.join(lower, "node").select("node", F.col("root").alias("before"),
                                                  F.least("root", "offer").alias("root"))
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("further"))
        moved = staged(nearer.join(jump, "root").select(
            "node", "before", F.least("root", "further").alias("root")), "simhash-roots")
        roots = moved.drop("before")
        if moved.where("root <> before").isEmpty():
            return roots


def group(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``component_id`` and the fingerprint of its first document, for every fingerprint.

    ``prints`` holds ``fingerprint`` and ``first_id``, the smallest id that has it.
    """
    roots = components(links(prints, max_distance))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    first = rooted.groupBy("root").agg(F.min(F.struct(
        F.isnull("first_id").alias("last"), "first_id", "fingerprint")).alias("first"))
    return rooted.join(first, "root").select(
        "fingerprint", F.col("first.first_id").alias("component_id"),
        F.col("first.fingerprint").alias("first_fingerprint"))


def _printed(docs: DataFrame, doc_id: str, text: str, shingle: int) -> tuple[DataFrame, DataFrame]:
    """Id and fingerprint of every document, and of every fingerprint the smallest id."""
    printed = staged(with_fingerprints(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")),
                                       "text", shingle).drop("text"), "simhash-prints")
    return printed, staged(printed.groupBy("fingerprint").agg(F.min("id").alias("first_id")),
                           "simhash-distinct")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Id, ``fingerprint`` and ``component_id`` (smallest id reachable) of every document.

    Nothing but fingerprints and ids is shuffled. Texts without words share
    fingerprint zero and are linked like any others. Repeated rows and ids get
    equal results; null ids count as larger than any other.
    """
    printed, prints = _printed(docs, doc_id, text, shingle)
    return printed.join(group(prints, max_distance), "fingerprint").select(
        F.col("id").alias(doc_id), "fingerprint", "component_id")


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
             max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id.

    Joining on that id, not on the group, leaves no key with many rows. Where an
    id repeats, the fingerprint tells which of its texts was meant.
    """
    _, prints = _printed(docs, doc_id, text, shingle)
    named = lambda c: {"_id": F.coalesce(F.col(c).cast("string"), F.lit("")), "_no_id": F.isnull(c)}
    kept = staged(group(prints, max_distance).select("component_id", F.col("first_fingerprint").alias("_print"))
                  .distinct().withColumns(named("component_id")).drop("component_id"), "simhash-kept")
    take = text_function("fingerprint bigint", lambda texts: [fingerprint(t, shingle) for t in texts])
    own = docs.select(F.struct(*docs.columns).alias("_own"), F.col(doc_id).alias("_name"), F.col(text).alias("_text"))
    # Repeated rows are dropped on the join's own keys, so texts are shuffled and sorted once.
    keys = ["_id", "_no_id", "_print"]
    return (own.withColumns(named("_name")).withColumn("_print", take(F.col("_text").cast("binary"))["fingerprint"])
            .select("_own", *keys).join(kept, keys).dropDuplicates(keys).select("_own.*"))


def fingerprint_text(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")
