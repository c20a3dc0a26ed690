"""Secrets, near duplicates, classifiers and sharding on small invented rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import quality, toxicity
from ledgerflow.llm.automaton import Automaton, compile_rule
from ledgerflow.llm.near_duplicates import near_duplicate_groups
from ledgerflow.llm.secret_scan import find_secrets, find_spans, mask_secrets
from ledgerflow.llm.sharding import fill_table, place
from ledgerflow.llm.weighted_minhash import overlap, shingles, signatures
from tests.conftest import spark

DOCS = "doc_id long, text string, score string, kept string"

PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
    ("host", "gh[opusr]_[A-Za-z0-9]+", 0, 40),
    ("chat", "xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    ("payment", "[rs]k_live_[A-Za-z0-9]+", 0, 32),
    ("private", "-----BEGIN (?:RSA |EC |DSA |OPENSSH |)PRIVATE KEY-+", 0, 0),
]
EXACT = ("host", "payment")


def _by_patterns(text: str) -> list[tuple[str, int, int]]:
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least and (kind not in EXACT or len(m[0]) == least)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_automaton_agrees_with_regular_expressions():
    # fragments of made-up credentials
    parts = ["password", "passwd", "secret", "TOKEN", "api_key", "apikey", "AKIA", "AKIAX9", "=", " = ", ":", "'", '"', " "]
    parts += ["ghp_", "xoxb-", "sk_live_", "a1B2" * 9, "a1B2" * 6, "-", "-----BEGIN ", "EC ", "PRIVATE KEY-----"]
    parts += ["é", "0123456789abcdef", "deadbeef", "ABCDEFGH", "X9", "x", "\n", "=="]
    pick = random.Random(1)
    for _ in range(5_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 14)))
        assert find_spans(text) == _by_patterns(text), text


def test_rules_are_read_from_expressions():
    rule = compile_rule("x", r"(?i:a|bc)[\]0-2-]?\x20*x{2}[+*]+", least=2)
    found = [(start, end) for start, _, end in Automaton((rule,)).scan(b"Axx++ a]  xx* bC-xx*+* abc2xx+++")]
    assert found == [(0, 5), (14, 22), (24, 32)]
    for wrong in ("abc", "a+b+", "[ab]{3}", "a)b+"):
        with pytest.raises(ValueError):
            Automaton((compile_rule("wrong", wrong),))


def test_secrets_of_odd_rows(spark):
    # made-up credentials
    rows = [(1, "é token=abcdef1 x", "", ""), (1, None, "", ""), (None, "", "", "")]
    docs = spark.createDataFrame(rows, DOCS)
    spans = [[tuple(span) for span in row.spans] for row in find_secrets(docs).collect()]
    assert spans == [[("assign", 2, 15)], [], []]
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert [row.text for row in masked.collect()] == ["é [assign] x", None, ""]


def _words(seed: int, count: int) -> list[str]:
    return [f"w{n}" for n in random.Random(seed).choices(range(10**6), k=count)]


def test_near_duplicate_groups(spark):
    base = _words(1, 300)
    edited = [*base[:150], "changed", *base[151:]]
    half = [*base[:150], *_words(2, 150)]
    texts = {10: base, 11: base, 12: edited, 13: half, 14: _words(3, 300), 15: ["Short", "one"], 16: ["short", "one!"]}
    rows = [(doc_id, " ".join(words), "", "") for doc_id, words in texts.items()]
    rows += [(20, None, "", ""), (21, "", "", ""), (None, "x", "", ""), (14, " ".join(texts[14]), "", "")]
    # one large group of lightly edited copies
    for n in range(100):
        copy = list(base)
        copy[n * 3] = "other"
        rows.append((100 + n, " ".join(copy), "", ""))
    found = {row.doc_id: row.group_id for row in near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    expected = {10: 10, 11: 10, 12: 10, 13: 13, 14: 14, 15: 15, 16: 15, 20: 20, 21: 20} | {100 + n: 10 for n in range(100)}
    assert found == expected


def test_texts_around_a_large_group_are_grouped_as_by_brute_force(spark):
    dice = random.Random(7)
    texts = [_words(1, 200)]
    while len(texts) < 260:
        # from untouched copies to barely related ones, some of them edits of edits
        copy = list(texts[0] if dice.random() < 0.7 else dice.choice(texts))
        for _ in range(dice.randrange(12)):
            copy[dice.randrange(200)] = dice.choice(["other", f"new{dice.random()}"])
        texts.append(copy)
    sets = []
    for words in texts:
        _, value, count = shingles([" ".join(words).encode()])
        sets.append((value, count))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if group[a] != group[b] and overlap(sets[a], sets[b]) >= 0.8:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 20
    docs = spark.createDataFrame([(n, " ".join(words), "", "") for n, words in enumerate(texts)], DOCS)
    found = {row.doc_id: row.group_id for row in near_duplicate_groups(docs, block=16).collect()}
    assert found == dict(enumerate(group))


def test_no_documents_have_no_groups(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_signatures_estimate_the_weighted_similarity():
    a = " ".join(["one two three four five six"] * 40 + _words(4, 200))
    b = " ".join(["one two three four five six"] * 10 + _words(4, 200))
    with np.errstate(over="ignore"):
        text, value, count = shingles([a.encode(), b.encode()])
        signature = signatures(text, value, count, 2, size=4096)

    def weights(t):
        words = t.split()
        return Counter(tuple(words[n : n + 5]) for n in range(len(words) - 4))

    common, every = weights(a) & weights(b), weights(a) | weights(b)
    assert abs((signature[0] == signature[1]).mean() - sum(common.values()) / sum(every.values())) < 0.04


def test_signatures_do_not_depend_on_the_texts_beside():
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["ash", "elm", "fir", "oak"], k=rng.choice([0, 1, 4, 5, 60, 900]))).encode() for _ in range(60)]
    texts += [b""] * 600
    with np.errstate(over="ignore"):
        together = signatures(*shingles(texts), len(texts))
        alone = [signatures(*shingles([text]), 1)[0] for text in texts]
    assert (together == np.array(alone)).all()
    assert all(row.any() == bool(text) for row, text in zip(together, texts))


def test_toxicity_is_learnt_from_few_confirmed_texts(spark):
    # invented words stand for insults
    rows, labels = [], []
    for n in range(600):
        toxic = n % 6 == 0
        rows.append((n, " ".join(_words(n, 40) + ["grumblefink"] * toxic), "", ""))
        labels.append((n, int(toxic)))
    docs = spark.createDataFrame(rows, DOCS)
    may_learn = F.col("doc_id") < 400
    model = toxicity.train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), may_learn)
    scores = [model.score(text) for _, text, *_ in rows[400:]]
    assert all((score >= 0.3) == (n % 6 == 0) for n, score in enumerate(scores, 400))
    assert model.score(None) == model.score("") < 0.3


def test_classifiers_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text", "", "")], DOCS)
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, toxic int, quality int")
    assert toxicity.train_toxicity(docs, labels, F.col("doc_id") > 0).score("a text") < 0.01
    scored = docs.select(quality.train_quality(docs, labels, F.col("doc_id") > 0).column("text").alias("s"))
    assert scored.first().s == 1.0


def test_isotonic_pools_what_falls():
    x, y = quality.isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]))
    assert x.tolist() == [1, 2.5, 4] and y.tolist() == [0, 0.5, 1]


def test_shards_are_even_and_stable(spark):
    names = [f"s{n}" for n in range(10)]
    table = fill_table(names)
    sizes = Counter(table).values()
    assert max(sizes) - min(sizes) <= 1
    fewer = fill_table(names[:-1])
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.1 * len(table)
    rows = spark.createDataFrame([(1, "", "", ""), (1, None, "", ""), (None, "", "", "")], DOCS)
    placed = place(rows, ["doc_id"], names).collect()
    assert len(placed) == 3 and len({row.shard for row in placed if row.doc_id == 1}) == 1


__all__ = ["spark"]
