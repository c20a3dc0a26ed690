"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
from collections import Counter

from ledgerflow.llm.spelling_variants import near_words, spelling_variants, word_runs
from tests.conftest import spark


def _near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:at] + long[at + 1 :] == short for at in range(len(long)))


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if _near(word, other))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        found[word] = (form, n, len(near), counts[form] if form else None)

    def root(word: str) -> str:
        return root(found[word][0]) if found[word][0] else word

    return {word: (form, root(word), *rest) for word, (form, *rest) in found.items()}


def test_variants_equal_comparing_all_pairs(spark):
    # few letters, so that many words are near each other, with chains of ever more frequent forms
    pick = random.Random(3)
    words = {"".join(pick.choices("abé", k=pick.randint(6, 9))) for _ in range(900)}
    counts = {word: pick.choice([5, 6, 25, 30, 160, 800]) for word in sorted(words)}
    rows = [(word, "x") for word, n in counts.items() for _ in range(n)]
    rows += [("rarely", "x")] * 4 + [("short", "x")] * 9 + [(None, "x")] * 9
    found = spelling_variants(spark.createDataFrame(rows, "word string, n string")).collect()
    assert {row.word: tuple(row[1:]) for row in found} == _expected(counts)
    assert any(row.form and row.root != row.form for row in found)


def test_frequent_chunks_are_spread(spark):
    words = {f"prefix{a}{b}middle" for a in "abcdefgh" for b in "abcdefgh"}
    table = spark.createDataFrame([(word, 5) for word in words], "word string, n long")
    pairs = {frozenset((row.a, row.b)) for row in near_words(table, block=3).collect()}
    assert pairs == {frozenset((a, b)) for a in words for b in words if _near(a, b)}


def test_runs_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Don't ÉTÉ été×3 naïve", "x"), (2, None, "x"), (None, "", "x"), (3, "Ab " * 50_000, "x")], "doc_id long, text string, word string")
    runs = word_runs(docs)
    assert Counter(row.word for row in runs.where("doc_id = 1").collect()) == Counter(["don", "t", "ÉtÉ", "été×", "naïve"])
    assert runs.where("doc_id = 3").count() == 50_000 and runs.where("doc_id <> 1 and doc_id <> 3 or doc_id is null").isEmpty()
    assert spelling_variants(runs.limit(0)).isEmpty()


__all__ = ["spark"]
