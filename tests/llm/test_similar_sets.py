"""The grouped prefix join against a comparison of all pairs."""

import random

import numpy as np
import pytest

from itinera.llm import similar_sets
from itinera.llm.shingles import shingle_sets
from itinera.llm.similar_sets import similar_documents

SCHEMA = "doc_id long, text string, n string"


def shingles(text: str | None) -> set:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain(rows) -> set:
    sets = {i: shingles(text) for i, text, _ in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {(i, len(s), find(i)) for i, s in sets.items()}


def made_up(count: int):
    """Families of texts with changed, moved and missing words; all end with one common passage."""
    rng = random.Random(2)
    passage = " ".join(f"licence{i}" for i in range(30))
    rows = []
    for i in range(count):
        if i % 6 == 0:
            words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 5, 8, 60, 200]))]
        changed = list(words)
        for _ in range(rng.randrange(4)):
            changed[rng.randrange(len(changed))] = f"w{rng.randrange(3000)}"
        rows.append((i * 7 % count, " ".join(changed[rng.randrange(3):]) + ("" if i % 2 else f"\n{passage}"), "x"))
    return rows


@pytest.mark.parametrize("block, group", [(512, 64), (7, 2)])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, block, group):
    monkeypatch.setattr(similar_sets, "BLOCK", block)
    monkeypatch.setattr(similar_sets, "GROUP", group)
    rows = made_up(300)
    rows += [(1_000 + i, rows[3][1].upper(), "x") for i in range(50)]  # one very common text
    rows += [(2_000, None, "x"), (2_001, "", "x"), (2_002, " \t\n", "x"), (2_003, "two words", "x"), (2_004, "Two  words", "x")]
    got = similar_documents(spark.createDataFrame(rows + [(None, "no id", "x")], SCHEMA)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == plain(rows)


def test_long_texts_and_repeated_rows(spark):
    words = [f"w{i}" for i in range(60_000)]
    rows = [(1, " ".join(words), "x"), (2, " ".join(words[:50_000]), "x"), (3, " ".join(words[:30_000]), "x")]
    got = similar_documents(spark.createDataFrame(rows + rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted([(1, 59_996, 1), (2, 49_996, 1), (3, 29_996, 3)] * 2)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_regular_words_stay_apart():
    def swapped(n: int) -> str:
        return "a" if n == 0 else swapped(n - 1) + swapped(n - 1).translate({97: "b", 98: "a"})

    word = swapped(10)
    one, other = shingle_sets([word.encode(), word.translate({97: "b", 98: "a"}).encode()], 1)
    assert one[0] != other[0]


def test_words_have_one_hash_wherever_they_stand():
    sets = shingle_sets([b"Some words stand here", b"x x x some WORDS\tstand  here"], 4)
    assert len(sets[0]) == 1 and np.isin(sets[0], sets[1]).all()
