"""Rejection by language keeps texts that mix known languages and drops those in others."""

from __future__ import annotations

from itinera.llm.language import reject_unreadable


def test_mixed_texts_stay_and_unknown_languages_go(spark):
    # Made-up languages, each with its own letters.
    words = {"aa": "bada gaba daga ", "bb": "fehe jefe heje ", "cc": "kili miki limi ", "dd": "nopo rono poro "}
    rows = [(i * 4 + k, text * (i % 5 + 5), lang) for i in range(20) for k, (lang, text) in enumerate(words.items())]
    mixed = "".join(text * 20 for text in words.values())
    odd = [(100, mixed, None), (101, mixed, "aa"), (102, "12 34 56", "aa"), (103, "", "bb"), (104, None, None),
           (105, "wuxy zuvy xuwy " * 40, None), (106, "привет как дела " * 40, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    kept = reject_unreadable(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(80), 100, 101}
