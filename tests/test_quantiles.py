"""Exact quantiles (bracketed order statistics), sketches and fences."""

from __future__ import annotations

import numpy as np
import pytest

from martlens.operators.outliers import iqr_fences, iqr_flag
from martlens.operators.quantiles import approx_quantiles, exact_quantiles, order_statistics


def _frame(spark, values):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")


def test_exact_quantiles_match_numpy_linear_interpolation(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.lognormal(4, 1.2, 5000), 2)
    df = _frame(spark, list(values) + [None])
    probs = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    got, n = exact_quantiles(df, "x", probs)
    assert n == 5000
    assert got == pytest.approx(list(np.quantile(values, probs)), rel=1e-12)


def test_bracketing_path_gives_the_same_ranks(spark):
    rng = np.random.default_rng(11)
    values = rng.integers(0, 1000, 20000).astype(float)  # many ties
    df = _frame(spark, values).repartition(7)
    ranks = [0, 1, 4999, 5000, 19998, 19999]
    # A tiny sketch and exact limit force several bracketing rounds.
    got = order_statistics(df, "x", ranks, accuracy=50, exact_limit=10)
    ordered = np.sort(values)
    assert got == {r: ordered[r] for r in ranks}


def test_quantiles_of_an_empty_column(spark):
    got, n = exact_quantiles(_frame(spark, [None, None]), "x", [0.5])
    assert got == [None] and n == 0


@pytest.mark.parametrize(
    "values, flagged",
    [
        ([10, 20, 30, 40, 130], [False] * 5),
        ([10, 20, 30, 40, 130.01], [False] * 4 + [True]),
        ([-70, 20, 30, 40, 50], [False] * 5),
        ([-70.01, 20, 30, 40, 50], [True] + [False] * 4),
        ([5, 5, 5, 5, 5], [False] * 5),
    ],
)
def test_iqr_fence_edges(spark, values, flagged):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, x double")
    fences = iqr_fences(df, "x")
    got = [r["f"] for r in iqr_flag(df, "x", name="f").orderBy("i").collect()]
    assert got == flagged
    assert fences.lower <= fences.upper


def test_null_prices_are_never_flagged(spark):
    rows = [(1, 10.0), (2, None), (3, 11.0), (4, 1e9), (5, 12.0), (6, 13.0), (7, 14.0)]
    df = spark.createDataFrame(rows, "i int, x double")
    got = {r["i"]: r["f"] for r in iqr_flag(df, "x", name="f").collect()}
    assert got[2] is False and got[4] is True


def test_sketch_quantiles_stay_within_rank_error(spark):
    rng = np.random.default_rng(3)
    values = np.sort(rng.normal(100, 15, 10000))
    df = _frame(spark, values)
    (q,) = approx_quantiles(df, "x", [0.999], accuracy=10000)
    position = np.searchsorted(values, q)
    assert q in values and abs(position - 0.999 * len(values)) <= 0.0005 * len(values)
