"""Personal data: plain patterns and disguised identifiers, with exact offsets.

Plain patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. People also write ``jane (at) example dot com`` or spell digits out.
A transducer rewrites the disguises (look-alike letters, spelled digits, written
at and dot signs) and remembers, for every rewritten piece, the source
characters it stands for. The same patterns run over the rewritten text
and their matches are mapped back, so spans always refer to the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm import spans as sp
from storepulse.llm.texts import each, text_function

KINDS = ("email", "ip", "card", "phone")

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("АВЕКМНОРСТУХІЅЈаеорсухіѕјԁɡΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
                      "ABEKMHOPCTYXISJaeopcyxisjdgABEZHIKMNOPTYXo"))
#: Full-width forms follow ASCII in the same order.
TRANSLATION = str.maketrans(LOOKALIKES | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)})
TRANSLATED = re.compile(f"[{''.join(map(chr, TRANSLATION))}]")

DIGIT_WORDS = {
    word: str(digit) for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve")
    for digit, word in enumerate(words.split())}
_DIGIT = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
#: Spaces that may stand beside a written sign; more of them separate texts. The bound also keeps the
#: time for long runs of spaces in proportion to their length.
_SPACES, _GAP = r"\x20{0,20}", r"\x20{1,20}"
_BRACKETED = rf"{_SPACES}[(\[{{<]{_SPACES}(?:dot|punkt|point|punto|\.){_SPACES}[)\]}}>]{_SPACES}"
_DOT = rf"(?:{_BRACKETED}|{_GAP}dot{_GAP})"
_AT = rf"{_SPACES}[(\[{{<]{_SPACES}(?:at|@|arroba){_SPACES}[)\]}}>]{_SPACES}"
_NAMES = rf"[A-Za-z0-9-]+(?:(?:\.|{_DOT})[A-Za-z0-9-]+)*"
_ENDINGS = "(?:com|org|net|edu|gov|info|io|co|eu|uk|de|fr|es)"
#: Words around a dot in prose; none of the second kind is a country's domain.
_BEFORE_DOT = r"(?:the|an?|this|that|each|every|one|its|my|your|his|her|our|their|polka|red)\b"
_AFTER_DOT = r"(?:an|go|he|if|of|oh|ok|on|or|up|we)\b"
#: A bare " at " stands for the sign before a domain with a bracketed dot, or a written
#: one and a usual ending or, unless it reads like prose, that of any country.
_BARE_AT = (rf"{_GAP}at{_GAP}(?={_NAMES}(?:{_DOT}{_ENDINGS}|{_BRACKETED}[A-Za-z][A-Za-z0-9-]+)\b"
            rf"|(?!{_BEFORE_DOT}){_NAMES}{_DOT}(?!{_AFTER_DOT})[A-Za-z]{{2}}\b)")
#: Before any other domain, the words around have to show an address.
_DOMAIN = rf"{_NAMES}(?:\.|{_DOT})[A-Za-z][A-Za-z0-9-]+\b"
_MAYBE_AT = rf"{_GAP}at{_GAP}(?={_DOMAIN})"
AFTER_AT = re.compile(_DOMAIN, re.IGNORECASE)
#: Name before a bare " at ", and what leads to it.
BEFORE_AT = re.compile(r"(?P<lead>.*?)(?P<name>[A-Za-z0-9._%+-]+)\Z", re.DOTALL)
#: Words before " at " that name no mailbox.
NO_NAME = frozenset(
    "a about address are arrive available based be book bought buy check click details directly find form found go "
    "he her here him home hosted is it items join learn list live located look looking me meet more now off online "
    "order out page posted published read register sale see server servers shop sign sold start stay up us visit "
    "was watch website work works you them".split())
LEADS = re.compile(
    r"(?:\b(?:e-?mail|mail|write|contact|reach|message|address|cc)(?:\x20+(?:is|to|me|us|address))*[:,]?"
    r"|\b(?:from|to):|\x20dot)\s+\Z", re.IGNORECASE)
FOLLOWS = re.compile(r"\x20+(?:wrote|writes)\b|\x20+\([A-Z]")
OPENS, CLOSES = re.compile(r"(?:\A|[\n(<\[])\s*\Z"), re.compile(r"\s*(?:\Z|[\n)>\]])")
#: Characters before " at " that are looked at.
NEAR = 100
#: Two quick looks rule out most places: no disguise begins between two letters, and signs begin
#: with spaces and a bracket or their word.
REWRITE = re.compile(
    rf"(?:(?<![A-Za-z])|(?![A-Za-z]))(?:(?={_SPACES}(?:[(\[{{<]|at\x20|dot\x20))"
    rf"(?:(?P<at>{_AT}|{_BARE_AT})|(?P<maybe>{_MAYBE_AT})|(?P<dot>{_DOT}))|(?P<digit>\b{_DIGIT}\b)"
    rf"|(?P<plus>\bplus(?=\x20+(?:[0-9]|{_DIGIT}\b)))\x20+"
    r"|(?P<zero>(?<=[0-9])[Oo](?=[\x20-]?[0-9]))|(?P<ell>(?<=[0-9])[lI](?=[\x20-]?[0-9])))",
    re.IGNORECASE)
#: A German zero that dumps of data hold for missing values.
MISSING = "null"
SPELLED = re.compile(rf"\b{_DIGIT}\b", re.IGNORECASE)
SIGNS = {"at": "@", "maybe": "@", "dot": ".", "plus": "+", "zero": "0", "ell": "1"}


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str):
    """Leftmost matches of local part, @ and dotted domain, found from each @ sign."""
    end, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1) if at > end and text[at - 1] in LOCAL_CHARS else None
        if domain:
            start = at
            while start > end and text[start - 1] in LOCAL_CHARS:
                start -= 1
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def plain_matches(text: str) -> list[tuple[str, int, int]]:
    found = list(emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m.groups())]
    found += [("card", *m.span()) for m in CARD.finditer(text)
              if len(d := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text)
              if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def shows_address(text: str, start: int, end: int) -> bool:
    """Whether the words around a bare " at " at ``start:end`` make it part of an address."""
    before = BEFORE_AT.match(text, max(0, start - NEAR), start)
    if not before or before["name"].lower() in NO_NAME:
        return False
    stop = AFTER_AT.match(text, end).end()
    return bool(re.search("[A-Za-z][._][A-Za-z]", before["name"]) or LEADS.search(before["lead"])
                or FOLLOWS.match(text, stop) or OPENS.search(before["lead"]) and CLOSES.match(text, stop))


def rewritten(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and its pieces: start there, then start, end and
    step of the source (step 1: character by character, 0: as a whole)."""
    plain = text.translate(TRANSLATION) if TRANSLATED.search(text) else text
    parts, pieces, at, last = [], [], 0, 0
    for m in REWRITE.finditer(plain):
        if m.lastgroup == "maybe" and not shows_address(plain, *m.span()):
            continue
        if m.start() > last:
            pieces.append((at, last, m.start(), 1))
            parts.append(plain[last:m.start()])
            at += m.start() - last
        sign = SIGNS.get(m.lastgroup) or DIGIT_WORDS[m[0].lower()]
        pieces.append((at, m.start(), m.end(), 0))
        parts.append(sign)
        at, last = at + 1, m.end()
    pieces.append((at, last, len(plain), 1))
    parts.append(plain[last:])
    return "".join(parts), pieces


def to_source(pieces, start: int, end: int) -> tuple[int, int]:
    """Source span of ``start:end`` of a rewritten text."""
    at, begin, _, step = pieces[bisect_right(pieces, start, key=lambda p: p[0]) - 1]
    first = begin + (start - at) * step
    at, begin, stop, step = pieces[bisect_right(pieces, end - 1, key=lambda p: p[0]) - 1]
    return first, begin + (end - at) if step else stop


def personal_spans(text: str | None) -> tuple[list[dict]]:
    """All personal data of one text; none for a null or empty text."""
    if not text:
        return ([],)
    plain = plain_matches(text)
    found = [(*m, True) for m in plain]
    known = {kind: [m[1:] for m in plain if m[0] == kind] for kind in KINDS}
    clean, pieces = rewritten(text)
    if clean != text:
        for kind, start, end in plain_matches(clean):
            start, end = to_source(pieces, start, end)
            # Missing values alone spell no number.
            spelled = {word.lower() for word in SPELLED.findall(text, start, end)}
            if spelled != {MISSING} and not sp.covered(start, end, known[kind]):
                found.append((kind, start, end, False))
    return sp.as_rows(found, KINDS)


def mask(text: str | None) -> tuple[str | None]:
    """The text with every span, overlapping ones merged, replaced by its kind."""
    spans = personal_spans(text)[0]
    if not spans:
        return (text,)
    parts, last = [], 0
    for s in spans:
        if s["start"] >= last:
            parts += [text[last:s["start"]], f"[{s['kind'].upper()}]"]
        last = max(last, s["end"])
    return ("".join([*parts, text[last:]]),)


find_in_text = text_function(sp.SPAN_SCHEMA, each(personal_spans))
mask_text = text_function("text string", each(mask))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: all personal data of the whole text, as :mod:`spans` describes.

    One narrow pass over the rows. A null or empty text has no spans; an
    existing ``spans`` column is replaced.
    """
    return docs.withColumn("spans", find_in_text(F.col(text))["spans"])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each identifier in ``text`` by its kind in brackets; null stays null."""
    return docs.withColumn(text, mask_text(F.col(text))["text"])
