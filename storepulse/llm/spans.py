"""Spans of a text, found by patterns and joined into compact strings.

A span is a struct of kind, start, end (code points, end exclusive) and
``base``: true for a match of a plain pattern, false for a span that only the
operator's own method finds.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_SCHEMA = "spans array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"


def as_rows(spans: list[tuple[str, int, int, bool]], kinds: tuple[str, ...]) -> tuple[list[dict]]:
    """Order spans by start, then by the place of their kind in ``kinds``."""
    ordered = sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2], not s[3]))
    return ([dict(zip(("kind", "start", "end", "base"), s)) for s in ordered],)


def merged(spans) -> list[tuple[int, int]]:
    """The same characters as ordered spans that don't touch."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(found[-1][1], end))
        else:
            found.append((start, end))
    return found


def covered(start: int, end: int, spans: list[tuple[int, int]]) -> bool:
    """Whether one of the ordered, disjoint ``spans`` holds all of ``start:end``."""
    i = bisect_right(spans, (start, float("inf"))) - 1
    return i >= 0 and end <= spans[i][1]


def between(start: int, end: int, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The pieces of ``start:end`` that none of the ordered, disjoint ``spans`` covers."""
    pieces = []
    for i in range(max(0, bisect_right(spans, (start, float("inf"))) - 1), len(spans)):
        first, last = spans[i]
        if first >= end:
            break
        if first > start:
            pieces.append((start, first))
        start = max(start, last)
    return [*pieces, (start, end)] if start < end else pieces


def count_of(spans: Column, kind: str) -> Column:
    """Number of plain-pattern spans of ``kind``."""
    return F.size(F.filter(spans, lambda s: (s["kind"] == kind) & s["base"])).cast("long")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def digest(spans: Column) -> Column:
    """SHA-256 of the joined plain-pattern spans."""
    return F.sha2(joined(F.filter(spans, lambda s: s["base"])).cast("binary"), 256)
