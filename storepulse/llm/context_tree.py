"""Language-model scores by context-tree weighting over bytes.

Text is modelled as lower-case words, each closed by a space, and an empty word
closes the text. Every byte is eight binary decisions, and each decision has a
tree of contexts: the last 0, 1, ... ``DEPTH`` bytes. They reach into the word
before, as far as its last ``LEAD`` bytes, which tell much about the language
and the endings that words agree on. A node of the
tree counts the zeros and ones seen in its context (Krichevsky-Trofimov
estimate), and weighting mixes the estimates of all depths by how well each
explains the training text. The result is a code length for every byte.

Everything learned is a distributed table that grows with the corpus: word
counts, byte n-grams made from them, and the tree. Tasks weight its far contexts
where n-grams that share their nearest bytes lie together; joins and sums weight
the near ones, depth by depth. Only the first bytes of a word can see the word before. So a word
is scored as two units: its start, after the end of the word before, and the word
itself for the bytes that follow. There are few different starts, and a unit is
scored once, however often it occurs. Documents then add up the scores of their
units: frequent ones come from a broadcast table of bounded size, rare ones from
a join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, repeat
from math import log, log10, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.texts import bound_batches, staged, text_function

DEPTH = 5
#: Bytes of the word before that a word's contexts can reach.
LEAD = 2
#: Bytes of a word whose contexts reach beyond it.
START = DEPTH - 1
#: Context bytes that n-grams weighted together share.
NEAR = 3
#: N-grams weighted at a time, unless more share their nearest bytes.
RUN_GRAMS = 200_000
#: Distinct units a task counts before it hands them on.
COUNTED_UNITS = 300_000
#: Bytes of units after which it does so too.
COUNTED_BYTES = 50_000_000
#: Frequent units broadcast for scoring documents.
FREQUENT_UNITS = 400_000
#: Bytes of the longest unit that is broadcast.
LONGEST_FREQUENT = 64


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words and the empty word that ends the text."""
    return [*(text or b"").lower().split(), b""]


def numbered(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of the texts, the number of every word in order, and how many words each text has."""
    words = [words_of(text) for text in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    index = _numbering()
    ids = _numbers(index, chain.from_iterable(words), lengths.sum())
    return list(index), ids, lengths


def starts_of(words: list[bytes], ids: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Distinct starts of words, and the start of every word in ``ids``.

    A start is the last bytes of the word before, a space and the word's own first bytes. Starts
    hold a space and words don't, so both can share one table. Ends and beginnings are cut once
    for every distinct word.
    """
    ends, heads = _numbering(), _numbering()
    end = _numbers(ends, (word[-LEAD:] for word in words), len(words))
    head = _numbers(heads, ((word + b" ")[:START] for word in words), len(words))
    before = np.append(ends[b""], end[ids[:-1]])  # an empty word ends every text
    found, place = np.unique(before[:len(ids)] * len(heads) + head[ids], return_inverse=True)
    ends, heads = list(ends), list(heads)
    return [ends[code // len(heads)] + b" " + heads[code % len(heads)] for code in found.tolist()], place


def _numbering() -> defaultdict:
    """Gives every new key the next number."""
    return defaultdict(count().__next__)


def _numbers(index: defaultdict, keys: Iterable[bytes], size: int) -> np.ndarray:
    return np.fromiter(map(index.__getitem__, keys), np.int64, size)


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index, size, counts = _numbering(), 0, np.zeros((2, 0), np.int64)

    def rows() -> pa.RecordBatch:
        units = list(index)
        return pa.RecordBatch.from_arrays(
            [pa.array(units, pa.binary()), pa.array([b" " not in u for u in units], pa.bool_()), pa.array(counts[0, :len(units)]),
             pa.array(counts[1, :len(units)])], ["unit", "is_word", "n", "n_all"])

    for batch in batches:
        words, ids, lengths = numbered(batch["text"].to_pylist())
        learned = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), lengths)
        starts, place = starts_of(words, ids)
        for units, at in ((words, ids), (starts, place)):
            own = _numbers(index, units, len(units))
            if len(index) > counts.shape[1]:
                counts = np.pad(counts, ((0, 0), (0, 2 * len(index) - counts.shape[1])))
            counts[:, own] += [np.bincount(at[learned], minlength=len(units)), np.bincount(at, minlength=len(units))]
            size += sum(map(len, units))
        if len(index) > COUNTED_UNITS or size > COUNTED_BYTES:
            yield rows()
            index, size, counts = _numbering(), 0, np.zeros((2, 0), np.int64)
    yield rows()


def unit_counts(docs: DataFrame) -> DataFrame:
    """``unit``, ``is_word`` (not a start), ``n`` (in training texts) and ``n_all``, from ``text`` and ``held_out``."""
    return (docs.select(F.col("text").cast("binary").alias("text"), "held_out")
            .mapInArrow(_count_units, "unit binary, is_word boolean, n bigint, n_all bigint")
            .groupBy("unit", "is_word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all")))


def grams_of(units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte that a unit accounts for: the ``DEPTH`` bytes before it and itself
    as one number. Also returns how many bytes each unit has; short words have none."""
    pad = b" " * DEPTH
    spaces = np.fromiter((u.find(b" ") for u in units), np.int64, len(units))
    data = np.frombuffer(b"".join(pad + (u if at >= 0 else u + b" ") for u, at in zip(units, spaces.tolist())),
                         np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, units), np.int64, len(units)) + (spaces < 0)
    sizes = lengths - np.where(spaces < 0, np.minimum(START, lengths), spaces + 1)
    at = np.arange(sizes.sum()) + np.repeat(np.cumsum(lengths + DEPTH) - np.cumsum(sizes), sizes)
    grams = np.zeros(len(at), np.int64)
    for back in range(DEPTH, -1, -1):
        grams = grams << 8 | data[at - back]
    return grams, sizes


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            grams, sizes = grams_of(batch["unit"].to_pylist())
            found, place = np.unique(grams, return_inverse=True)
            n = np.zeros(len(found), np.int64)
            np.add.at(n, place, np.repeat(batch["n"].to_numpy(), sizes))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["gram", "n"])


def _log_gamma(x, ln):
    """Stirling's series, shifted to where it is exact to about ten digits; for columns and arrays."""
    z, product = x + 6, x
    for i in range(1, 6):
        product = product * (x + i)
    return ((z - 0.5) * ln(z) - z + 0.5 * log(2 * pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
            + 1 / (1260 * z * z * z * z * z) - ln(product))


def _estimate(zeros, ones, ln):
    """Log probability that a Krichevsky-Trofimov estimator gives to the counts."""
    return _log_gamma(zeros + 0.5, ln) + _log_gamma(ones + 0.5, ln) - _log_gamma(zeros + ones + 1.0, ln) - log(pi)


def _kept(context_bytes: int) -> int:
    """Mask of a node number, or an n-gram, with so many context bytes."""
    return (1 << 8 * (context_bytes + 1)) - 1


def far_contexts(grams: np.ndarray, n: np.ndarray, step: int) -> tuple[np.ndarray, tuple]:
    """Weight the contexts of ``NEAR`` bytes and more for one of a byte's eight decisions.

    A node number joins the context with the bits already decided, after a
    leading one. Returns the probability that these contexts give to every
    n-gram's own bit, and the nodes of ``NEAR`` bytes: numbers, zeros, ones and
    weighted log probabilities.
    """
    byte = grams & 255
    one = byte >> 7 - step & 1
    nodes, place = np.unique(grams & -256 | (256 | byte) >> 8 - step, return_inverse=True)
    zeros, ones = np.bincount(place, n * (1 - one)), np.bincount(place, n * one)
    weighted = _estimate(zeros, ones, np.log)
    levels = [(place, 1.0, (ones + 0.5) / (zeros + ones + 1))]
    for depth in range(DEPTH - 1, NEAR - 1, -1):
        nodes, place = np.unique(nodes & _kept(depth), return_inverse=True)
        zeros, ones, deeper = (np.bincount(place, v) for v in (zeros, ones, weighted))
        # Half the weight for a node's own estimate, half for the deeper contexts.
        estimate = _estimate(zeros, ones, np.log)
        both = np.logaddexp(estimate, deeper)
        weighted = both - log(2)
        levels.append((place, np.exp(estimate - both), (ones + 0.5) / (zeros + ones + 1)))
    one_p, rest = 0.0, 1.0
    for place, own, likely in reversed(levels):
        one_p, rest = (one_p + rest * own * likely)[place], (rest * (1 - own))[place]
    return np.where(one == 1, one_p, 1 - one_p), (nodes, zeros, ones, weighted)


FAR = "number bigint, zeros double, ones double, weighted double, given array<float>"


def _weigh_far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams with what far contexts give their bits, and the nodes above those contexts.

    Rows come sorted by their nearest ``NEAR`` context bytes and are handled in
    runs that keep equal ones together; at most 256 ** 3 n-grams share them.
    """
    names = [part.split()[0] for part in FAR.split(", ")]

    def rows(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        grams, n = map(np.concatenate, zip(*held))
        given = np.empty((len(grams), 8), np.float32)
        for step in range(8):
            given[:, step], nodes = far_contexts(grams, n, step)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, nodes), pa.nulls(len(nodes[0]), pa.list_(pa.float32()))], names)
        none = pa.nulls(len(grams), pa.float64())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(grams) + 1, dtype=np.int32) * 8), given.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(grams), none, none, none, lists], names)

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        grams, n = batch["gram"].to_numpy(), batch["n"].to_numpy()
        if held and sum(len(g) for g, _ in held) >= RUN_GRAMS:
            near = np.append(held[-1][0][-1:], grams) >> 8 & _kept(NEAR - 1)
            changes = np.flatnonzero(np.diff(near))
            if len(changes):
                yield from rows([*held, (grams[:changes[-1]], n[:changes[-1]])])
                held, grams, n = [], grams[changes[-1]:], n[changes[-1]:]
        if len(grams):
            held.append((grams, n))
    if held:
        yield from rows(held)


def gram_scores(grams: DataFrame) -> DataFrame:
    """``gram`` and ``score``: log10 probability of its last byte after the others.

    ``grams`` holds training counts ``n``, zero for n-grams seen elsewhere only;
    their nodes then have the estimates of an empty context. Far contexts are
    weighted where their n-grams lie together, the few near ones by joins.
    """
    nearest = F.shiftright("gram", 8).bitwiseAND(F.lit(_kept(NEAR - 1)))
    far = staged(grams.withColumn("near", nearest).repartition("near").sortWithinPartitions("near")
                 .select("gram", "n").mapInArrow(_weigh_far, FAR), "tree-far")
    level, levels = far.where("given is null").withColumnRenamed("number", "node"), []
    for depth in range(NEAR - 1, -1, -1):
        sums = level.groupBy(F.col("node").bitwiseAND(F.lit(_kept(depth))).alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("deeper"))
        most = F.greatest("estimate", "deeper")
        own, deeper = F.exp(F.col("estimate") - most), F.exp(F.col("deeper") - most)
        level = staged(sums.withColumn("estimate", _estimate(F.col("zeros"), F.col("ones"), F.log)).select(
            "node", "zeros", "ones", (most + F.log(0.5 * (own + deeper))).alias("weighted"),
            (own / (own + deeper)).alias("own")), "tree-level")
        levels.append(level)
    likely = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1.0)
    mixed = levels.pop().select("node", (F.col("own") * likely).alias("one_p"), (1 - F.col("own")).alias("rest"))
    for depth in range(1, NEAR):
        above = F.col("node").bitwiseAND(F.lit(_kept(depth - 1)))
        mixed = (levels.pop().withColumn("above", above)
                 .join(mixed.withColumnRenamed("node", "above"), "above")
                 .select("node", (F.col("one_p") + F.col("rest") * F.col("own") * likely).alias("one_p"),
                         (F.col("rest") * (1 - F.col("own"))).alias("rest")))
    # What near contexts give the eight bits of a byte, and the weight they leave to far ones.
    found = far.where("given is not null").withColumn("end", F.col("number").bitwiseAND(F.lit(_kept(NEAR - 1))))
    bits = (found.select("end").distinct().withColumn("step", F.explode(F.array(*map(F.lit, range(8)))))
            .withColumns({"node": F.expr("end & -256 | shiftright(256 | end & 255, 8 - step)"),
                          "one": F.expr("shiftright(end & 255, 7 - step) & 1")})
            .join(mixed, "node")
            .withColumn("near", F.expr("if(one = 1, one_p, 1 - rest - one_p)"))
            .groupBy("end").agg(F.array_sort(F.collect_list(F.struct("step", "near", "rest"))).alias("bits")))
    score = sum(F.log10(F.col("bits")[i]["near"] + F.col("bits")[i]["rest"] * F.col("given")[i]) for i in range(8))
    return found.join(bits, "end").select(F.col("number").alias("gram"), score.alias("score"))


def _list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            grams, sizes = grams_of(batch["unit"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch["row"].to_numpy(), sizes)), pa.array(grams)], ["row", "gram"])


def score_units(counts: DataFrame) -> DataFrame:
    """Add ``score``, the model's log10 probability of the bytes each unit accounts for."""
    units = staged(counts.withColumn("row", F.monotonically_increasing_id()), "tree-counts")
    grams = (units.select("unit", "n").mapInArrow(_count_grams, "gram bigint, n bigint")
             .groupBy("gram").agg(F.sum("n").alias("n")))
    scores = gram_scores(staged(grams, "tree-grams"))
    sums = (units.select("row", "unit").mapInArrow(_list_grams, "row bigint, gram bigint")
            .join(scores, "gram").groupBy("row").agg(F.sum("score").alias("score")))
    return staged(units.join(sums, "row", "left").drop("row").fillna(0.0, "score"), "tree-units")


def _frequent(units: DataFrame) -> int:
    """Occurrences from which a unit counts as frequent; at most ``FREQUENT_UNITS`` do."""
    steps = units.groupBy(F.floor(F.log2("n_all") * 8).alias("step")).count().orderBy(F.desc("step")).collect()
    total, least = 0, float("inf")
    for row in steps:
        total += row["count"]
        if total > FREQUENT_UNITS:
            break
        least = row["step"]
    return least


PARTIAL = "n_tokens bigint, n_known bigint, base double, score double, rare array<binary>"


def _score_texts(texts: list[bytes | None], table) -> list[tuple]:
    if not texts:
        return []
    places, known, base, score = table
    words, ids, lengths = numbered(texts)
    starts, place = starts_of(words, ids)
    first = np.cumsum(lengths) - lengths
    sums, rare = np.zeros((3, len(texts))), [[] for _ in texts]
    for units, at in ((words, ids), (starts, place)):
        found = np.fromiter(map(places.get, units, repeat(-1)), np.int64, len(units))
        sums += [np.add.reduceat(values[found][at], first) for values in (known, base, score)]
        missing = np.flatnonzero(found[at] < 0)
        for text, unit in zip((np.searchsorted(first, missing, "right") - 1).tolist(), at[missing].tolist()):
            rare[text].append(units[unit])
    return [(n, int(known), base, score, own) for n, known, base, score, own in zip(lengths.tolist(), *sums.tolist(), rare)]


def score_documents(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on rows that aren't ``held_out`` and score every whole text.

    Returns the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (those in training texts), ``train_tokens``, ``base_score`` (add-one word
    frequencies) and ``score`` (this model), both log10 probabilities. A null or
    empty text is just its end. Repeated rows are scored each on their own.
    """
    bound_batches(docs.sparkSession)
    held = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"),
                       held_out.alias("held_out"))
    units = score_units(unit_counts(held))
    total, distinct = units.where("is_word").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    units = units.withColumn("n", F.expr("if(is_word, n, 0)"))  # starts only add to the score
    frequent = ((F.floor(F.log2("n_all") * 8) >= F.lit(_frequent(units)))
                & (F.length("unit") <= LONGEST_FREQUENT))
    top = units.where(frequent).select("unit", "n", "score").toArrow()
    n = top["n"].to_numpy()
    table = ({u: i for i, u in enumerate(top["unit"].to_pylist())}, np.append(n > 0, False),
             np.append(np.log10(n + 1.0), 0.0), np.append(top["score"].to_numpy(), 0.0))
    shared = docs.sparkSession.sparkContext.broadcast(table)
    take = text_function(PARTIAL, lambda texts: _score_texts(texts, shared.value))
    parts = staged(held.withColumn("part", take(F.col("text"))).select("doc_id", "held_out", "part.*")
                   .withColumn("row", F.monotonically_increasing_id()), "tree-documents")
    rare = (parts.select("row", F.explode("rare").alias("unit"))
            .join(units.where(~frequent).select("unit", "n", "score"), "unit")
            .groupBy("row").agg(F.count_if(F.col("n") > 0).alias("more_known"),
                                F.sum(F.log10(F.col("n") + 1.0)).alias("more_base"),
                                F.sum("score").alias("more_score")))
    with_rare = lambda c, more: F.col(c) + F.coalesce(F.col(more), F.lit(0))
    return parts.join(rare, "row", "left").select(
        F.col("doc_id").alias(doc_id), "held_out", "n_tokens", with_rare("n_known", "more_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (with_rare("base", "more_base") - F.col("n_tokens") * log10(total + distinct + 1)).alias("base_score"),
        with_rare("score", "more_score").alias("score"))
