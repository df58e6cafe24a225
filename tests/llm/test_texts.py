"""Operators on document texts against plain statements of the same rules, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from itinera.llm import bpe, exact_copies, language, mixture, near_copies, shingles, surrogates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: null, empty, blanks only, copies apart from white space, ties, accents, one very long word.
ODD = [None, "", " \t\n", "a b c", "a  b\nc", "abc", "A B C", "ÉA é", "İΣ Σ", "x" * 30_000, "the <|endoftext|> end"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    word = lambda: rng.choice("ka lo mi ten sur va ne po".split()) + rng.choice("an el is or um".split())
    texts = list(ODD)
    for _ in range(15):
        base = [word() for _ in range(60)]
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4, 9):
            copy = list(base)
            for place in rng.sample(range(60), edits):
                copy[place] = word() + "x"
            texts.append(" ".join(copy))
    rows = [(i, t, [None, "b", "a", "c"][i % 4], 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")


def plain(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.mark.parametrize("digest", [exact_copies.sha256_hex, lambda c: exact_copies.F.lit("same")])
def test_exact_groups_compare_whole_texts(docs, digest):
    groups = defaultdict(list)
    for i, text in plain(docs).items():
        groups["".join(WORD.findall(text))].append((-len(text), i))
    want = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_copies.copy_groups(docs, digest=digest).collect()}
    assert got == want


def test_one_row_of_each_text_stays_with_all_columns(docs):
    kept = exact_copies.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    texts = ["".join(WORD.findall(r["text"] or "")) for r in kept.collect()]
    assert sorted(texts) == sorted({"".join(WORD.findall(t)) for t in plain(docs).values()})


def test_different_texts_stay_whatever_their_ids(spark):
    rows = [(1, "a b"), (1, "a  b"), (1, "c"), (2, "ab"), (None, "d"), (None, "e"), (None, "e"), (None, "c")]
    kept = exact_copies.drop_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["text"] for r in kept.collect()) == ["a  b", "c", "d", "e"]
    assert sorted(r["text"] for r in near_copies.drop_near_copies(kept).collect()) == ["a  b", "c", "d", "e"]


@pytest.mark.parametrize("words", [2, 5])
def test_near_copies_equal_brute_force(docs, words):
    sets = {}
    for i, text in plain(docs).items():
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(own[k:k + words]) for k in range(max(len(own) - words + 1, 1))} if own else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_groups(docs, words).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_text_without_many_of_its_sketched_words_is_still_linked(spark):
    words = [f"w{i}" for i in range(200)]
    low = sorted(words, key=lambda w: shingles.shingle_sets([w.encode()], 1)[0][0])
    rest = [w for w in words if w not in low[:18]]  # 14 of the 32 smallest hashes and 91 % of all are left
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(rest))], "doc_id long, text string")
    assert {r["component_id"] for r in near_copies.near_copy_groups(docs, 1).collect()} == {1}


def test_tokens_equal_the_tokenizers_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in bpe.token_digests(docs, bpe.read_definition(docs.sparkSession, path)).collect()}
    for i, text in plain(docs).items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_targets_share_all_words_and_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 1_000), ("b", 10), ("c", 500), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixture.source_targets(sizes).collect()}
    # b is full at 30; the other 1480 words go to a and c by 1 and 3.
    assert got == {"a": pytest.approx(370), "b": pytest.approx(30), "c": pytest.approx(1110), None: 0}


def test_copies_follow_the_target(spark):
    rows = [(i, "large" if i % 5 else "small", 1 + i % 50) for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sums = mixture.sample_copies(docs).groupBy("source_size").agg(
        mixture.F.sum(mixture.F.expr("copies * size")).alias("taken"), mixture.F.first("target").alias("target"),
        mixture.F.max("copies").alias("most")).collect()
    assert all(abs(r["taken"] - r["target"]) < 0.02 * r["target"] and r["most"] <= 3 for r in sums)


def test_language_of_unseen_texts(spark):
    rng = np.random.default_rng(1)
    # Two made-up languages that share their letters but not their order.
    say = lambda parts: " ".join("".join(rng.choice(parts, 3)) for _ in range(40))
    rows = [(i, say(["ab", "cd", "ef"]) if i % 2 else say(["ba", "dc", "fe"]), "one" if i % 2 else "two") for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, "one"), (901, "12 ?", None)], "doc_id long, text string, lang string")
    network = language.learn(docs.where("doc_id < 100"))
    found = docs.select("doc_id", "lang", language.language_of(docs.text, network).alias("found")).collect()
    right = [r["found"]["lang"] == r["lang"] for r in found if 100 <= r["doc_id"] < 900]
    assert sum(right) >= 0.95 * len(right)
    assert {r["found"]["lang"] for r in found if r["doc_id"] >= 900} == {"und"}
    assert language.learn(docs.where("lang = 'none'")) is None


def test_surrogates_keep_format_identity_and_clean_texts(spark):
    # Made-up people, numbers and keys.
    texts = ["Mail jo.1@mail.example.com, call +1 (663) 555-6869.", "Again jo.1@mail.example.com", "Nothing here, 42.", None, "",
             "Mrs. Anna Smith and Mr Smith", "password=62b59afc41992f3ef"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["text"] for r in surrogates.replace_personal(docs, "k").orderBy("doc_id").collect()]
    assert got[2:5] == texts[2:5]
    mail = re.search(r"\S+@\S+(?=,)", got[0])[0]
    assert mail in got[1] and "jo.1" not in got[0] and re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.", got[0])
    woman, man = re.fullmatch(r"Mrs\. (\w+) (\w+) and Mr (\w+)", got[5]).groups()[1:]
    assert woman == man != "Smith"
    assert re.fullmatch(r"password=[0-9a-f]{17}", got[6]) and got[6] != texts[6]


def test_colliding_surrogates_are_replaced(spark):
    values = spark.createDataFrame([(f"{i:03d}",) for i in range(0, 300)], "value string")
    again = {r["value"]: r["attempt"] for r in surrogates.collisions(values, "k").collect()}
    named = values.select("value", surrogates.surrogate(
        values.value, surrogates.F.coalesce(surrogates.F.element_at(surrogates.F.create_map(
            *[surrogates.F.lit(x) for pair in again.items() for x in pair]), values.value), surrogates.F.lit(0)), "k").alias("s"))
    new = [r["s"] for r in named.collect()]
    assert len(set(new)) == 300 and not set(new) & {f"{i:03d}" for i in range(300)}


def test_values_of_any_script_get_surrogates(spark):
    # Made-up secrets and addresses; the first three lines hold no value at all.
    texts = ["password: ______", "token: ......", "_@-.-", "secret: 春夏秋冬山川", "用户@例子.中国", "سالم@example.com", "राम@उदाहरण.com"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r["text"], r["n_replaced"]) for r in surrogates.replace_personal(docs, "k").orderBy("doc_id").collect()]
    assert got[:3] == [(t, 0) for t in texts[:3]]
    assert re.fullmatch("secret: [a-z]{6}", got[3][0])
    for (text, n), old in zip(got[4:], texts[4:]):
        assert n == 1 and re.fullmatch(r"[a-z]+@[a-z]+\.\w+", text) and text.split("@")[0] != old.split("@")[0]


def test_one_surname_has_one_surrogate_beside_any_given_name(spark):
    # Made-up people: more given names than any short list could keep apart.
    given = [a + b for a in ("Bal", "Cor", "Dum", "Fen", "Gis", "Hov") for b in ("an", "ek", "il", "or", "ut")]
    docs = spark.createDataFrame([(i, f"Mr {g} Smith's dog; Smith said") for i, g in enumerate(given)] + [(99, "Mrs Smith")],
                                 "doc_id long, text string")
    got = [r["text"] for r in surrogates.replace_personal(docs, "k").orderBy("doc_id").collect()]
    surname = got[-1].removeprefix("Mrs ")
    found = [re.fullmatch(rf"Mr (\w+us) {surname}'s dog; {surname} said", text) for text in got[:-1]]
    assert surname != "Smith" and all(found) and len({m[1] for m in found}) == len(given)


def test_names_are_found_by_titles_given_names_and_other_mentions(spark):
    # Made-up people.
    texts = ["Smith called. Dr. Smith and Prof. Dr. Anna-Lena Brook met; Brook left.", "Then Anna Smith and J. Smith came",
             "Señora Ana O'Hara, Herr von Berg", "Mr John Adam Smith The End", "The House Of Lords"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["text"] for r in surrogates.replace_personal(docs, "k").orderBy("doc_id").collect()]
    assert not re.search("Smith|Brook|Anna|Lena|Hara|Berg|John|Adam", " ".join(got)) and got[4] == texts[4]
    smith, brook = re.fullmatch(r"(\w+) called\. Dr\. \1 and Prof\. Dr\. \w+ (\w+) met; \2 left\.", got[0]).groups()
    assert re.fullmatch(rf"Then \w+ina {smith} and [A-Z]\. {smith} came", got[1])
    assert re.fullmatch(r"Señora \w+ina \w+, Herr von \w+", got[2])
    assert re.fullmatch(rf"Mr \w+us \w+us {smith} The End", got[3])


def test_surrogates_end_where_a_format_is_full(spark):
    values = spark.createDataFrame([(str(i),) for i in range(10)], "value string")
    again = surrogates.collisions(values, "k")
    new = [r["s"] for r in again.select(surrogates.surrogate(again.value, again.attempt, "k").alias("s")).collect()]
    assert len(set(new)) == 10 and not set(new) & set("0123456789")


def test_empty_table(spark, docs):
    none = docs.where("doc_id < 0")
    assert exact_copies.copy_groups(none).count() == 0
    assert near_copies.near_copy_groups(none).count() == 0
    assert mixture.mix(none).count() == 0
    assert surrogates.replace_personal(none, "k").count() == 0
