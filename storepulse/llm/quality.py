"""Quality rules judged by an isolation forest.

Every text yields rule statistics: word and symbol counts, repeated lines and
repeated three-word windows, and shares derived from them. Fixed limits reject
the plainest cases. For the rest, random splits on the statistics isolate odd
texts after few steps and ordinary ones after many, so a short mean path marks
an anomaly. What is odd in one statistic drowns among the others, so the forest
has a part for each statistic and one for all together. Only the places of the
splits are drawn from a few rows for each tree. All labelled rows are counted at
the leaves, which gives the path lengths, and set the length below which each
part rejects a document. A part that would lose too many good documents, or
catch too few bad ones for those, rejects none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.texts import each, staged, text_function

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\v\f"
_NOT_CHARS = SPACES + bytes(range(0x80, 0xC0))  # white space and continuation bytes
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = "".join(f"{s} bigint, " for s in STATS) + "shape array<double>"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Trees in each part of the forest.
TREES = 40
TREE_ROWS = 256
#: Share of good labelled rows that a threshold may reject, and how many times that
#: share of the bad ones it must catch.
GOOD_LOSS = 0.003
LEAST_GAIN = 20
#: Share of all bad labelled rows that a threshold must catch.
LEAST_CATCH = 0.02
SHARES = 7
#: Shares that each part of the forest sees.
PARTS = [list(range(SHARES)), *([i] for i in range(SHARES))]
#: Path lengths are counted in steps of this fraction, up to the longest there can be.
GRID, LONGEST = 1000, 20


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, first ones included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    inside = bytearray(len(words))
    for i, window in enumerate(windows):
        first = seen.setdefault(window, i)
        if first != i:
            inside[i:i + 3] = inside[first:first + 3] = b"\1\1\1"
    return inside.count(1)


def statistics(text: bytes | None) -> tuple:
    """Rule statistics of one text (UTF-8), and their shares for the forest."""
    text = text or b""
    words = text.split()
    n = len(words)
    seen: set[bytes] = set()
    lines = [line for line in text.split(b"\n") if line.strip()]
    duplicates = sum(line in seen or seen.add(line) is not None for line in lines)
    chars = len(text.translate(None, _NOT_CHARS))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    repeats = repeated_words(words)
    capitals = len(text) - len(text.translate(None, bytes(range(65, 91))))
    digits = len(text) - len(text.translate(None, b"0123456789"))
    marks = len(text) - len(text.translate(None, b"!?;:()[]{}=_/\\~^@+"))
    size, total = max(n, 1), max(chars, 1)
    shape = [chars / size, symbols / size, duplicates / max(len(lines), 1), repeats / size,
             capitals / total, digits / total, marks / size]
    return n, chars, symbols, duplicates, repeats, shape


measure = text_function(SCHEMA, each(statistics))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the rule statistics of every whole text; null counts as empty."""
    found = docs.withColumn("_stats", measure(F.col(text).cast("binary")))
    return found.withColumns({s: F.col(f"_stats.{s}") for s in (*STATS, "shape")}).drop("_stats")


def _expected_path(n) -> np.ndarray:
    """Mean path length of an unsuccessful search in a tree of ``n`` rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, 0.0)


@dataclass
class IsolationForest:
    feature: np.ndarray  # trees x nodes; -1 at leaves
    split: np.ndarray  # trees x nodes
    length: np.ndarray  # path length that ends at a leaf
    threshold: float = 0.0

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row (columns) in every tree."""
        found = np.zeros((len(self.feature), len(rows)), int)
        each_row = np.arange(len(rows))
        for node, feature, split in zip(found, self.feature, self.split):
            for _ in range(int(np.log2(len(feature) + 1)) - 1):
                at = feature[node]
                child = 2 * node + 1 + (rows[each_row, at] >= split[node])
                node[:] = np.where(at < 0, node, child)
        return found

    def paths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of every row; short ones are anomalies."""
        return np.take_along_axis(self.length, self.leaves(rows), 1).mean(0)

    def count_leaves(self, rows: np.ndarray) -> np.ndarray:
        """Rows at every node, trees x nodes."""
        trees, nodes = self.feature.shape
        places = self.leaves(rows) + nodes * np.arange(trees)[:, None]
        return np.bincount(places.ravel(), minlength=trees * nodes).reshape(trees, nodes)

    def measure(self, held: np.ndarray) -> None:
        """Set the path lengths from all rows ``held`` at the leaves, as if a tree had ``TREE_ROWS`` of them."""
        rows = max(int(held[0].sum()), 1)
        sizes = np.arange(1, TREE_ROWS + 1)
        rest = np.interp(held * (min(rows, TREE_ROWS) / rows), sizes, _expected_path(sizes))
        self.length = np.floor(np.log2(np.arange(held.shape[1]) + 1)) + rest


def grow(rows: np.ndarray, seed: int = 9) -> IsolationForest:
    """A forest of random splits; every tree sees ``TREE_ROWS`` rows at most."""
    random = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(max(2, min(TREE_ROWS, len(rows))))))
    shape = (TREES, 2 ** (depth + 1) - 1)
    forest = IsolationForest(np.full(shape, -1), np.zeros(shape), np.zeros(shape))

    def build(tree: int, node: int, own: np.ndarray, level: int) -> None:
        low, high = (own.min(axis=0), own.max(axis=0)) if len(own) else (np.zeros(1), np.zeros(1))
        open_features = np.flatnonzero(high > low)
        if level == depth or len(own) < 2 or not len(open_features):
            return
        feature = random.choice(open_features)
        split = random.uniform(low[feature], high[feature])
        forest.feature[tree, node], forest.split[tree, node] = feature, split
        right = own[:, feature] >= split
        build(tree, 2 * node + 1, own[~right], level + 1)
        build(tree, 2 * node + 2, own[right], level + 1)

    for tree in range(TREES):
        build(tree, 0, rows[random.permutation(len(rows))[:TREE_ROWS]], 0)
    return forest


def count_paths(parts: list, before: list, rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Bad and good rows by path length in each of ``parts``, of those that the parts ``before`` keep."""
    left = keeps(before, rows)
    rows, good = rows[left], good[left]
    size = GRID * LONGEST
    steps = [np.rint(forest.paths(rows[:, own]) * GRID).astype(int) + size * good for own, forest in parts]
    return np.stack([np.bincount(s, minlength=2 * size) for s in steps]).reshape(len(parts), 2, size)


def calibrate(forest: IsolationForest, lengths: np.ndarray, all_bad: int) -> float:
    """Set the threshold that catches most bad rows within ``GOOD_LOSS``; returns their share.

    ``lengths`` holds the bad and the good rows of every path length.
    """
    tried = np.flatnonzero(lengths.sum(0))
    if not len(tried):
        return 0.0
    below = (lengths.cumsum(1) - lengths)[:, tried]
    caught, lost = below[0] / max(all_bad, 1), below[1] / max(lengths[1].sum(), 1)
    useful = (lost <= GOOD_LOSS) & (caught >= np.maximum(LEAST_GAIN * lost, LEAST_CATCH))
    best = np.where(useful, caught - lost, 0).argmax()  # 0, below which there is nothing, if none is useful
    forest.threshold = float(tried[best - 1] + tried[best]) / 2 / GRID if best else 0.0
    return float(caught[best])


def train_parts(rows: np.ndarray, good: np.ndarray,
                summed: Callable[[Callable], np.ndarray] | None = None) -> list[tuple[list[int], IsolationForest]]:
    """Grow each part on ``rows``; the best one rejects first, and the next ones are
    calibrated on what it leaves.

    ``summed(count)`` adds up the arrays that ``count(rows, good)`` gives for all labelled
    rows; by default these are ``rows``.
    """
    summed = summed or (lambda count: count(rows, good))
    grown = [(own, grow(rows[:, own])) for own in PARTS]
    held = summed(lambda rows, good: np.stack([forest.count_leaves(rows[:, own]) for own, forest in grown]))
    for (_, forest), own_held in zip(grown, held):
        forest.measure(own_held)
    lengths = summed(lambda rows, good: count_paths(grown, [], rows, good))
    all_bad = int(lengths[0, 0].sum())
    caught = [calibrate(forest, own_lengths, all_bad) for (_, forest), own_lengths in zip(grown, lengths)]
    parts = []
    for i in np.argsort(-np.array(caught), kind="stable"):
        part = grown[i]
        left = summed(lambda rows, good: count_paths([part], parts, rows, good)) if parts else lengths[i:i + 1]
        if calibrate(part[1], left[0], all_bad):
            parts.append(part)
    return parts


def sums_over(table: DataFrame) -> Callable[[Callable], np.ndarray]:
    """Adds up an array of counts over all rows of ``table`` (``shape``, ``good``), task by task."""
    def summed(count: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        none = count(np.empty((0, SHARES)), np.empty(0, bool))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(none.size, np.int64)
            for batch in batches:
                rows = batch["shape"].flatten().to_numpy().reshape(-1, SHARES)
                total += count(rows, batch["good"].to_numpy(zero_copy_only=False)).ravel()
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

        found = table.mapInArrow(run, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        out = np.zeros(none.size, np.int64)
        out[found["place"].to_numpy()] = found["n"].to_numpy()
        return out.reshape(none.shape)

    return summed


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          quality: str = "quality") -> list[tuple[list[int], IsolationForest]]:
    """Grow the forest and calibrate it on all labelled rows; no parts without any.

    Only the rows that place the splits, at most ``TREE_ROWS`` for each tree, and sums of counts
    reach the session's driver.
    """
    measured = with_statistics(docs.select(doc_id, text), text).where(~_base_failed()).select(doc_id, "shape")
    known = labels.where(F.col(quality).isNotNull()).select(doc_id, (F.col(quality) == 1).alias("good"))
    rows = staged(measured.join(known, doc_id), "labelled_shapes")
    drawn = rows.orderBy(F.xxhash64(doc_id), "shape", "good").limit(TREES * TREE_ROWS).select("shape", "good").collect()
    if not drawn:
        return []
    return train_parts(np.array([r[0] for r in drawn]), np.array([r[1] for r in drawn]),
                       sums_over(rows.select("shape", "good")))


def _base_failed():
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def keeps(parts: list[tuple[list[int], IsolationForest]], rows: np.ndarray) -> np.ndarray:
    """Whether no part of the forest finds the row odd."""
    kept = np.ones(len(rows), bool)
    for own, forest in parts:
        kept &= forest.paths(rows[:, own]) >= forest.threshold
    return kept


def passes(parts: list[tuple[list[int], IsolationForest]], shapes: list[list[float]]) -> list[tuple[bool]]:
    """:func:`keeps` for a batch of texts."""
    return [(bool(k),) for k in keeps(parts, np.array(shapes, float).reshape(-1, SHARES))]


def judge(docs: DataFrame, parts: list[tuple[list[int], IsolationForest]], text: str = "text") -> DataFrame:
    """Add the statistics, ``base_failed`` (fixed limits) and ``kept`` (passes both).

    One narrow pass. A null or empty text has no words and fails. Without
    labelled rows, the fixed limits alone decide.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parts)
    usual = text_function("usual boolean", lambda shapes: passes(shared.value, shapes))
    return (with_statistics(docs, text).withColumn("base_failed", _base_failed())
            .withColumn("kept", ~F.col("base_failed") & usual(F.col("shape"))["usual"]).drop("shape"))
