"""Fill-in-the-middle training texts, cut at exact token ranks with an indexable skip list.

A document is cut at two random token ranks into prefix, middle and suffix, and the
middle moves to the end behind markers, so that a model learns to fill gaps. Ranks count
tokens, but texts are cut at code points. A skip list over the tokens converts one into
the other: every link of its lanes knows how many tokens and how many code points it
spans, and a search goes down from the fastest lane, adding up both.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.texts import text_function

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: One node in so many rises to the next lane.
SPREAD = 8


def token_widths(text: str) -> np.ndarray:
    """Code points of every token: a word with the white space before it, or white space that ends the text."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    space = (points == 32) | ((points >= 9) & (points <= 13))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.diff(ends, prepend=0, append=len(points)) if len(points) else ends


class SkipList:
    """Tokens in order, with lanes whose links carry their width in tokens and in code points."""

    def __init__(self, widths: np.ndarray):
        units = np.ones(len(widths), np.int64)
        self.lanes = [(units, widths, None)]
        while len(units) > SPREAD:
            # A hash of its place decides whether a node rises; the first one always does.
            place = np.arange(len(units), dtype=np.uint64)
            place = (place + np.uint64(len(self.lanes))) * np.uint64(0x9E3779B97F4A7C15)
            rising = (place >> np.uint64(32)) % np.uint64(SPREAD) == 0
            rising[0] = True
            below = np.flatnonzero(rising)
            units, widths = np.add.reduceat(units, below), np.add.reduceat(widths, below)
            self.lanes.append((units, widths, below))

    def code_points_before(self, rank: int) -> int:
        """Width in code points of the first ``rank`` tokens."""
        node = passed = 0
        for units, widths, below in reversed(self.lanes):
            while node < len(units) and units[node] <= rank:
                rank -= units[node]
                passed += widths[node]
                node += 1
            if node == len(units):  # all tokens are passed
                break
            node = below[node] if below is not None else node
        return int(passed)


def _cuts(row: dict) -> tuple[int, int, int]:
    """Number of tokens, and the code points before each cut."""
    widths = token_widths(row["text"])
    tokens = SkipList(widths)
    first, second = sorted(row[draw] % (len(widths) + 1) for draw in ("one", "other"))
    return len(widths), tokens.code_points_before(first), tokens.code_points_before(second)


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", share: int = 50,
                   suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Rearrange ``share`` percent of the texts; one row per row of ``docs``.

    Returns the id, ``n`` (tokens), ``form``, ``prefix_chars`` and ``middle_chars`` (code
    points) and ``output``, the new text. Of the rearranged texts, ``suffix_first`` percent
    have form ``spm`` (suffix, prefix, middle), the others ``psm``. Empty texts and those
    that hold a marker stay ``plain``, with null lengths. All draws come from a hash of
    ``seed`` and the id, so a repeated run gives the same texts and repeated rows the same
    result. A null text counts as empty, a null id as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = lambda i: F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long")
    cuts = text_function("n bigint, first bigint, second bigint", lambda rows: [_cuts(r) for r in rows])
    held = (docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"),
                        digest.alias("_digest"))
            .withColumn("_cuts", cuts(F.struct(F.col("_text").alias("text"), draw(0).alias("one"), draw(1).alias("other")))))
    whole, first, second = F.col("_text"), F.col("_cuts.first"), F.col("_cuts.second")
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = (F.when((whole == "") | marked | (draw(2) % 100 >= share), "plain")
            .when(draw(3) % 100 < suffix_first, "spm").otherwise("psm"))
    cut = lambda start, length: F.substring(whole, (start + 1).cast("int"), length.cast("int"))
    prefix, middle = cut(F.lit(0), first), cut(first, second - first)
    suffix = cut(second, F.length(whole))
    output = (F.when(F.col("form") == "plain", whole)
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)))
    rearranged = F.col("form") != "plain"
    return held.withColumn("form", form).select(
        F.col("_id").alias(doc_id), F.col("_cuts.n").alias("n"), "form",
        F.when(rearranged, first).alias("prefix_chars"), F.when(rearranged, second - first).alias("middle_chars"),
        output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    inner = F.substring_index(output, MIDDLE, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    # Without its leading marker, the inner part is two passages with the other marker between them.
    passages = lambda between: (F.substring_index(F.substr(inner, F.lit(4)), between, 1),
                                F.substring_index(inner, between, -1))
    suffix_first, prefix_second = passages(PREFIX)
    prefix_first, suffix_second = passages(SUFFIX)
    return (F.when(form == "plain", output).when(form == "spm", F.concat(prefix_second, middle, suffix_first))
            .otherwise(F.concat(prefix_first, middle, suffix_second)))
