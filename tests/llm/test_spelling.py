"""Spelling variants against a comparison of all pairs of words; the texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from martlens.llm import spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(texts: list) -> dict:
    lower = str.maketrans(spelling_variants.UPPER, spelling_variants.LOWER)
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def _texts() -> list:
    rng = random.Random(6)
    letters = "abcdeé"
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(6, 9))) for _ in range(150)]
    made = []
    for word in words:
        variant = word[:2] + rng.choice(letters) + word[3:]
        shorter = variant[:-1]
        made += [word] * 150 + [variant] * 25 + [shorter] * 5 + [word[:3] + "z" + word[3:]] * 6
    rng.shuffle(made)
    long = "x" * 5000
    odd = [None, "", "12 34", "Straße ÉCOLE école " * 6, f"{long}a {long}b {long} " * 5, f"{long}a " * 30]
    return [" ".join(made[i : i + 40]) for i in range(0, len(made), 40)] + odd


def test_variants_equal_all_pairs(spark, monkeypatch):
    texts = _texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    expected = _expected(texts)
    assert len({v[1] for v in expected.values() if v[0] and v[1] != v[0]}) > 20
    for size in (2048, 50):
        monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", size)
        got = spelling_variants.group_variants(docs).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def test_no_frequent_words(spark):
    docs = spark.createDataFrame([("lonely words",), (None,)], "text string")
    assert spelling_variants.group_variants(docs).count() == 0
    assert spelling_variants.group_variants(docs.limit(0)).count() == 0
