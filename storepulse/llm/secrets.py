"""Secret scan: credential patterns plus windows of high Shannon entropy.

Three plain patterns find assignments (``password = ...``), access keys and
lower-case hexadecimal strings. Other secrets have no fixed form, but their
characters are spread evenly: every long run of token characters is a
candidate, and inside it a window slides over the stretches of each character
class. The window's entropy follows from character counts that change by one
character in and one out per step, so a candidate costs time in proportion to
its length. Plain matches, and identifiers and dummies that only look random, are
cut out of a candidate first; each remaining piece stands alone.
"""

from __future__ import annotations

import re
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm import spans as sp
from storepulse.llm.texts import each, text_function

KINDS = ("assign", "access", "hex", "random_hex", "random_token")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_LEAST = 12

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Character classes: their stretches in a candidate, and the entropy in bits
#: per character from which a window counts as random.
CLASSES = {
    "random_hex": (re.compile(r"[0-9A-Fa-f]{20,}"), 2.9),
    "random_token": (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.75),
}
#: Candidates and their pieces that are no secrets although they look random:
#: words, paths, numbers and dates.
ALLOWED = re.compile(r"[A-Za-z+/_=-]*|[0-9+/_=-]*")
#: Letters in one case with a capital before them, and how many there are on average in words.
ONE_CASE = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
LEAST_RUN = 3
_DUMMY = r"(?i:example|placeholder|changeme|your(?=[_-]))"
#: Parts of candidates that are no secrets: UUIDs, alphabets and counters, and plain
#: words that name a dummy.
ALLOWED_PART = re.compile(
    r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}(?![0-9a-fA-F])"
    r"|(?<![A-Za-z0-9])[A-Za-z0-9]*(?i:0123456789|abcdefghij)[A-Za-z0-9]*"
    rf"|(?<![A-Za-z0-9])(?=[A-Za-z0-9]*{_DUMMY})(?:[A-Z]?[a-z]+|[A-Z]+)(?![A-Za-z0-9])")

DUMMY = re.compile(_DUMMY)
VALUE = re.compile("[^=]+")

_COUNT_BITS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_stretches(run: str, least: float) -> list[tuple[int, int]]:
    """Stretches of ``run`` covered by windows whose entropy is ``least`` or more."""
    counts: dict[str, int] = {}
    weighted = 0.0  # sum of c * log2(c); entropy = log2(WINDOW) - weighted / WINDOW
    most = (log2(WINDOW) - least) * WINDOW + 1e-9
    found: list[tuple[int, int]] = []
    for i, char in enumerate(run):
        c = counts.get(char, 0)
        counts[char] = c + 1
        weighted += _COUNT_BITS[c + 1] - _COUNT_BITS[c]
        if i >= WINDOW - 1:
            if weighted <= most:
                start = i - WINDOW + 1
                if found and start <= found[-1][1]:
                    found[-1] = (found[-1][0], i + 1)
                else:
                    found.append((start, i + 1))
            gone = run[i - WINDOW + 1]
            c = counts[gone]
            counts[gone] = c - 1
            weighted -= _COUNT_BITS[c] - _COUNT_BITS[c - 1]
    return found


def is_allowed(text: str, start: int, end: int) -> bool:
    """Whether a piece only looks random: a word, a path, a number or a date.

    Letters without digits count as words if they come in runs of one case, as in names of
    functions; random letters change their case too often.
    """
    if not ALLOWED.fullmatch(text, start, end):
        return False
    letters = sum(map(str.isalpha, text[start:end]))
    return letters >= LEAST_RUN * sum(1 for _ in ONE_CASE.finditer(text, start, end))


def allowed_parts(candidate: str) -> list[tuple[int, int]]:
    """Spans of the parts that are no secrets.

    A dummy's name that is a word of its own only stands beside other parts;
    inside other characters it marks its whole value, up to an equals sign.
    """
    parts = [m.span() for m in ALLOWED_PART.finditer(candidate)]
    return parts + [value.span() for value in VALUE.finditer(candidate)
                    if any(DUMMY.search(candidate, *piece) for piece in sp.between(*value.span(), parts))]


def secret_spans(text: str | None) -> tuple[list[dict]]:
    """All secrets of one text; none for a null or empty text."""
    if not text:
        return ([],)
    found = [("assign", m.start(), m.end(), True) for m in ASSIGN.finditer(text)
             if m.end(1) - m.start(1) >= ASSIGN_LEAST]
    found += [("access", m.start(), m.end(), True) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), True) for m in HEX.finditer(text)]
    plain = sp.merged(s[1:3] for s in found)
    for candidate in CANDIDATE.finditer(text):
        first, last = candidate.span()
        if is_allowed(text, first, last):
            continue
        allowed = sp.merged((first + start, first + end) for start, end in allowed_parts(candidate[0]))
        pieces = [p for piece in sp.between(first, last, plain) for p in sp.between(*piece, allowed)]
        for kind, (stretch, least) in CLASSES.items():
            fresh = [(run.start() + start, run.start() + end) for piece in pieces if not is_allowed(text, *piece)
                     for run in stretch.finditer(text, *piece) for start, end in random_stretches(run[0], least)]
            found += [(kind, *span, False) for span in fresh]
            pieces = [p for piece in pieces for p in sp.between(*piece, fresh)]
    return sp.as_rows(found, KINDS)


find_in_text = text_function(sp.SPAN_SCHEMA, each(secret_spans))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: every secret in the whole text, as :mod:`spans` describes.

    One narrow pass; each row stands alone, so skew and repeated rows do no
    harm. A null or empty text has no spans. An existing ``spans`` column is
    replaced.
    """
    return docs.withColumn("spans", find_in_text(F.col(text))["spans"])
