"""Stages of the text pipeline. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline


@pytest.mark.parametrize("lang", [None, "en"])
def test_documents_stay_with_and_without_labels(spark, lang):
    texts = ["the cat sat on the mat", "über den Wolken", "12 + 3", "", None]
    docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_all_stages_with_clashing_columns(spark, tmp_path):
    plain = "the quick brown fox jumps over a lazy dog while seven old wizards hum songs about rivers and stones near home".split()
    prose = lambda seed: " ".join(random.Random(seed).choices(plain, k=40))
    german = lambda seed: " ".join(random.Random(seed).choices("über den Wolken muss die Freiheit wohl grenzenlos sein und alle Ängste bleiben".split(), k=40))
    item = "what is the capital of the small country between two large seas and one high mountain"
    texts = {1: prose(1), 2: prose(1).upper(), 3: f"{prose(2)}\n{item}\n{prose(3)}", 4: f"{prose(4)} write to jane@example.com now",
             5: german(1), 6: "12 + 3", 7: None, 8: german(2), **{i: prose(i) for i in range(20, 40)}, **{i: german(i) for i in range(40, 60)}}
    lang = lambda i: None if i in (4, 8) else "de" if i == 5 or i >= 40 else "en"
    rows = [(i, t, lang(i), "web", len(t or ""), "mine", 7, 0.5, "own") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, items string, "
                                 "n_words int, score double, `text ` string")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
    kept = {r.doc_id: r for r in kept.collect()}
    assert kept.keys() == texts.keys() - {2, 6, 7}
    assert all((r["items"], r["n_words"], r["score"], r["text "]) == ("mine", 7, 0.5, "own") for r in kept.values())
    assert kept[4].lang == "en" and kept[8].lang == "de"
    assert item not in kept[3].text and prose(2) in kept[3].text and "jane@" not in kept[4].text and "[EMAIL]" in kept[4].text
    assert all(r.n_chars == len(r.text) for r in kept.values())

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == kept.keys()
    german_only = corpus_pipeline.known_language(spark, docs, folder, ("de",)).collect()
    assert {r.doc_id for r in german_only} == {5, 8, *range(40, 60)}
