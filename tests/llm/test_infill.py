"""Rearranged texts against token-by-token cuts. All texts are made up for the tests."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from storepulse.llm import infill

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = ["", " ", "a", " a ", "ab cd\n\tef  ", "ß 𝄞𝄞 x y\x1cz é", "one two three four " * 200, "x" * 5000,
         " " * 5000, "holds <P> marker", "ends with < and more <", "S> <M M>", None]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    tokens = TOKEN.findall(text)
    first, second = sorted(h % (len(tokens) + 1) for h in (h1, h2))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:first], tokens[first:second], tokens[second:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h4 % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_skip_list_finds_every_rank():
    for n in (0, 1, 7, 8, 9, 500):
        widths = np.arange(n) % 7 + 1
        tokens = infill.SkipList(widths)
        assert [tokens.code_points_before(r) for r in range(n + 1)] == [int(widths[:r].sum()) for r in range(n + 1)]


def test_texts_are_cut_at_tokens_and_restored(spark):
    rows = [(i * 100 + j if i else None, t, "extra") for i in range(12) for j, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string")
    made = infill.fill_in_middle(docs).withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted((tuple(r)[:6] for r in made), key=key) == sorted(((i, *expected(i, t)) for i, t, _ in rows), key=key)
    assert {r.form for r in made} == {"plain", "spm", "psm"}
    assert sorted(r.back for r in made) == sorted(t or "" for _, t, _ in rows)
    assert infill.fill_in_middle(docs.limit(0)).collect() == []
