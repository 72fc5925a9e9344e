"""Exact and approximate quantiles of a numeric column.

Exact quantiles are linearly interpolated: with the ``n`` non-null values
sorted ascending as ``x0..x(n-1)`` and position ``p = q(n-1)``, the quantile is
``x(floor p) + (p - floor p)(x(ceil p) - x(floor p))``.

Spark's ``percentile`` aggregate is exact but merges every distinct value into
one task. Here the order statistics are found by bracketing instead:

1. one pass counts the values; when there are at most ``exact_limit`` of them
   the ranks are read off directly;
2. otherwise ``percentile_approx`` (a mergeable sketch, bounded memory per
   task) proposes a value range around each wanted rank, one pass counts the
   values below and inside each range, and the range is kept only when it
   provably contains the rank;
3. the ranges shrink by a factor of about ``accuracy / 6`` per round until
   each holds at most ``exact_limit`` values; those are grouped by value,
   counted, and walked in order, one task per wanted rank.

Only a handful of numbers ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
DEFAULT_EXACT_LIMIT = 1_000_000


def _between(x: Column, lo: float | None, hi: float | None, inside: bool = False) -> Column:
    """Values from ``lo`` to ``hi``; ``inside`` leaves out both ends."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((x > F.lit(lo)) if inside else (x >= F.lit(lo)))
    if hi is not None:
        cond = cond & ((x < F.lit(hi)) if inside else (x <= F.lit(hi)))
    return cond


def order_statistics(
    df: DataFrame,
    col: str,
    ranks: Sequence[int],
    n: int | None = None,
    accuracy: int = DEFAULT_ACCURACY,
    exact_limit: int = DEFAULT_EXACT_LIMIT,
) -> dict[int, float]:
    """Exact values at 0-based ``ranks`` among the non-null values of ``col``.

    ``n`` may be passed when the caller already knows the non-null count.
    """
    x = df.select(F.col(col).alias("x")).where(F.col("x").isNotNull())
    if n is None:
        n = x.count()
    wanted = sorted(set(int(r) for r in ranks))
    if any(r < 0 or r >= n for r in wanted):
        raise ValueError(f"ranks {wanted} outside 0..{n - 1}")
    if not wanted:
        return {}
    exact_limit = max(exact_limit, 6 * accuracy)
    # One bracket per wanted rank: (lo, hi, values before it, values in it, whether the ends are left out).
    # A bracket with equal ends holds one value, however often it occurs, and is the answer.
    brackets = {r: (None, None, 0, n, False) for r in wanted}
    xc = F.col("x")
    open_ranks = lambda: [
        r for r, (lo, hi, _, size, _) in brackets.items() if size > exact_limit and (lo is None or lo != hi)
    ]
    while wide := open_ranks():
        probes = []
        for r in wide:
            lo, hi, below, size, inside = brackets[r]
            local = (r - below + 1) / size
            margin = 3.0 / accuracy
            probes.append(
                F.percentile_approx(
                    F.when(_between(xc, lo, hi, inside), xc),
                    [max(0.0, local - margin), min(1.0, local + margin)],
                    accuracy,
                )
            )
        proposed = x.agg(*probes).first()
        counts = []
        for i, r in enumerate(wide):
            for end in proposed[i]:
                counts += [F.count_if(xc < F.lit(end)), F.count_if(xc <= F.lit(end))]
        measured = x.agg(*counts).first()
        progressed = False
        for i, r in enumerate(wide):
            new_lo, new_hi = proposed[i]
            before_lo, upto_lo, before_hi, upto_hi = measured[4 * i : 4 * i + 4]
            for found in (
                (new_lo, new_lo, before_lo, upto_lo - before_lo, False),
                (new_lo, new_hi, upto_lo, before_hi - upto_lo, True),
                (new_hi, new_hi, before_hi, upto_hi - before_hi, False),
            ):
                lo, hi, below, size, _ = found
                if below <= r < below + size and (lo == hi or size < brackets[r][3]):
                    brackets[r] = found
                    progressed = True
                    break
        if not progressed:
            accuracy *= 10
            exact_limit = max(exact_limit, 6 * accuracy)
    return _read_ranks(x, brackets)


def _read_ranks(x: DataFrame, brackets: dict[int, tuple]) -> dict[int, float]:
    """Walk each (bounded) bracket in value order to read its rank."""
    groups: dict[tuple, list[int]] = {}
    for r, (lo, hi, below, _size, inside) in brackets.items():
        groups.setdefault((lo, hi, below, inside), []).append(r)
    keys = list(groups)
    xc = F.col("x")
    tags = F.array(*[F.when(_between(xc, lo, hi, inside), F.lit(i)) for i, (lo, hi, _b, inside) in enumerate(keys)])
    tagged = x.select(F.explode(tags).alias("g"), "x").where(F.col("g").isNotNull())
    counted = tagged.groupBy("g", "x").count()
    upto = Window.partitionBy("g").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    walked = counted.withColumn("upto", F.sum("count").over(upto))
    hits = F.lit(False)
    for i, (lo, hi, below, inside) in enumerate(keys):
        for r in groups[(lo, hi, below, inside)]:
            k = r - below
            hits = hits | (
                (F.col("g") == i) & (F.col("upto") - F.col("count") <= k) & (F.col("upto") > k)
            )
    found = walked.where(hits).select("g", "x", "count", "upto").collect()
    out: dict[int, float] = {}
    for row in found:
        lo, hi, below, inside = keys[row["g"]]
        for r in groups[(lo, hi, below, inside)]:
            k = r - below
            if row["upto"] - row["count"] <= k < row["upto"]:
                out[r] = float(row["x"])
    return out


def exact_quantiles(
    df: DataFrame,
    col: str,
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
    exact_limit: int = DEFAULT_EXACT_LIMIT,
) -> tuple[list[float | None], int]:
    """Linearly interpolated quantiles of ``col`` and the non-null count.

    Returns ``([None, ...], 0)`` when the column has no non-null value.
    """
    n = df.select(col).where(F.col(col).isNotNull()).count()
    if n == 0:
        return [None] * len(probs), 0
    positions = [q * (n - 1) for q in probs]
    ranks = {math.floor(p) for p in positions} | {math.ceil(p) for p in positions}
    values = order_statistics(df, col, sorted(ranks), n=n, accuracy=accuracy, exact_limit=exact_limit)
    out = []
    for p in positions:
        lo, hi = values[math.floor(p)], values[math.ceil(p)]
        out.append(lo + (p - math.floor(p)) * (hi - lo))
    return out, n


def counted_quantiles(counts: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of values that are given with their number of occurrences ``n``.

    Returns one row per group of ``keys``: the keys, total (all occurrences) and
    quantiles (an array, interpolated as in ``exact_quantiles``). A task walks the
    distinct values of a group, however often they occur.
    """
    group = Window.partitionBy(*keys)
    walked = counts.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum("n").alias("n")).withColumns(
        {
            "upto": F.sum("n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)),
            "total": F.sum("n").over(group),
        }
    )
    ends = []
    for i, q in enumerate(probs):
        position = F.lit(float(q)) * (F.col("total") - 1)
        for name, rank in (("lo", F.floor(position)), ("hi", F.ceil(position))):
            ends.append(F.min(F.when(F.col("upto") > rank, F.col(value))).alias(f"{name}{i}"))
    found = walked.groupBy(*keys, "total").agg(*ends)

    def interpolated(i: int, q: float) -> Column:
        position = F.lit(float(q)) * (F.col("total") - 1)
        return F.col(f"lo{i}") + (position - F.floor(position)) * (F.col(f"hi{i}") - F.col(f"lo{i}"))

    return found.select(*keys, "total", F.array(*[interpolated(i, q) for i, q in enumerate(probs)]).alias("quantiles"))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int) -> list[float | None]:
    """Quantiles read from a ``percentile_approx`` sketch.

    Each value is taken from the data and its rank lies within ``n / accuracy``
    of the wanted rank; one pass, bounded memory per task.
    """
    row = df.agg(F.percentile_approx(F.col(col), list(probs), accuracy).alias("q")).first()
    return list(row["q"]) if row["q"] is not None else [None] * len(probs)
