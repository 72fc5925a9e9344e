"""The robust estimate behind the quality rules; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from martlens.llm.robust_outliers import judge_quality, smallest_determinant, weighted_scatter


def _text(rng: random.Random, capitals: float, stops: float, words: int = 2000) -> str:
    made = []
    for _ in range(words):
        word = "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
        made.append((word.capitalize() if rng.random() < capitals else word) + ("." if rng.random() < stops else ""))
    return " ".join(made)


def test_an_unusual_combination_of_usual_values_is_rejected(spark):
    """Capitals and full stops go together in these texts, from one in twenty words to one in three."""
    rng = random.Random(3)
    shares = [0.05 + 0.3 * rng.random() for _ in range(120)]
    texts = [_text(rng, s, s) for s in shares] + [_text(rng, 0.33, 0.07), _text(rng, 0.07, 0.33)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    rejected = {r["doc_id"] for r in judge_quality(docs).where("NOT kept AND NOT base_failed").collect()}
    assert {120, 121} <= rejected and len(rejected) <= 5


def test_repeated_statistics_weigh_more():
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(0, 0.1, (80, 6)), rng.normal(1, 0.1, (20, 6))])
    even = smallest_determinant(x, np.ones(100), np.random.default_rng(0))
    heavy = smallest_determinant(x, np.where(np.arange(100) < 80, 1.0, 16.0), np.random.default_rng(0))
    assert len(even) == 75 and even.max() < 80
    assert len(heavy) < 20 and heavy.min() >= 80


def test_smallest_determinant_is_near_the_best_of_all_subsets():
    """Against every subset of three quarters of twelve points in effectively two dimensions."""
    import itertools

    rng = np.random.default_rng(5)
    x = np.zeros((12, 6))
    x[:, :2] = rng.normal(0, 0.2, (12, 2))
    x[:3, :2] += 3
    floor = 1e-6 * np.eye(6)
    value = lambda rows: np.linalg.slogdet(weighted_scatter(x[list(rows)], np.ones(len(rows)))[1] + floor)[1]
    best = min(itertools.combinations(range(12), 9), key=value)
    assert tuple(smallest_determinant(x, np.ones(12), np.random.default_rng(0))) == best
