"""Operators on pages, vectors and conversations on small made-up rows."""

from __future__ import annotations

import numpy as np

from itinera.llm import addresses, chat, main_text, neighbours


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
            "<div class='cookie-notice'><p>We use cookies on this site.</p></div><article><h1>A &amp; B</h1>"
            "<p>First  part\n of it, which is long enough.<p>Second <b>part</b>.<script>var t='</p>';</script></article>"
            "<section class='comments'><p>I liked reading this a lot.</p></section><footer>&copy; me</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<nav>x")],
                                  "page_id long, url string, html string")
    field = main_text.fit_field(main_text.labelled_pages())
    got = {r["page_id"]: r["text"] for r in main_text.extract(pages, field).collect()}
    assert got == {1: "A & B\n\nFirst part of it, which is long enough.\n\nSecond part.", 2: "", 3: "", 4: ""}


def test_text_after_empty_and_custom_elements_and_in_formulas_stays():
    page = ("<article><p>An icon <svg class='i' viewBox='0 0 1 1'/> in a line.</p><p>Empty <math/> formula.</p>"
            "<svg><text>Drawn</text></svg><select-menu><p>In a menu element.</p></select-menu>"
            "<template-card><p>In a card element.</p></template-card><template><p>Unused.</p></template>"
            "<p>So <math display='inline'><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow>"
            "<annotation encoding='application/x-tex'>x=2</annotation></semantics></math> holds.</p></article>")
    found = main_text.blocks(page)
    assert [b.text for b in found] == ["An icon in a line.", "Empty formula.", "In a menu element.", "In a card element.",
                                       "So x=2 holds."]
    assert all(main_text.fit_field(main_text.labelled_pages()).labels(found))


def test_block_labels_of_unseen_pages():
    field = main_text.fit_field(main_text.labelled_pages())
    pairs = [(a, b) for page, labels in main_text.labelled_pages(200, seed=77) for a, b in zip(field.labels(page), labels)]
    assert np.mean([a == b for a, b in pairs]) > 0.98


def test_rules_and_models_judge_urls(spark):
    rows = [(1, "https://WWW.a.Example.com/en/1?x"), (2, "http://www.example.com/en/2"), (3, "http://b.net/es/3#t"),
            (4, None), (5, "no address"), (6, "http://x.com"), (7, "http://notexample.com/en/")]
    rows += [(100 + i, f"http://good{i}.com/story/{i}") for i in range(30)]
    rows += [(200 + i, f"http://casino{i}.net/es/win-{i}") for i in range(30)]
    rows += [(300, "http://casino7.org/win-4"), (301, "http://good9.org/story/3")]
    got = {r["page_id"]: r for r in addresses.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(1, 8)] == [
        ("www.a.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/2", "www.example.com/en/"),
        ("b.net", "/es/3", "net/es/"), ("", "", None), ("", "", None), ("x.com", "", None), ("notexample.com", "/en/", "com/")]
    assert (got[300]["verdict"], got[301]["verdict"]) == ("block", "allow")


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 12)).round(1)
    vectors[7] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (1000, [0.0] * 12), (1100, [float("nan")] * 12), (1200, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(table, neighbours.F.col("vec_id") % 100 == 0, k=5).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    far = np.sqrt(((vectors[:, None] - vectors) ** 2).sum(axis=2))
    assert got == {q: [int(i) for i in np.lexsort((np.arange(300), far[q])) if i != q][:5] for q in (0, 100, 200)}


def test_chats_are_read_back_unchanged(spark):
    # Made-up turns whose texts hold the template's own control strings, escaped ones among them.
    hard = ["<|end|>", "a<\\|turn|>b", "<\\\\|text|>", "<", "|end|>", "", None]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(hard)] + [(2, 0, "assistant", "x"), (3, 0, None, "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = {r["conv_id"]: r for r in chat.format_chats(turns).withColumn(
        "read", chat.read_turns(chat.F.col("formatted"))).collect()}
    assert [t["text"] for t in chats[1]["read"]] == [t or "" for t in hard]
    assert [chats[i]["valid"] for i in (1, 2, 3)] == [True, False, False]
