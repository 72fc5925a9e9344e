"""Samples of a fixed size, of which only a little more than the sample leaves the tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def below_hash_bound(hashed: DataFrame, hash_col: str, wanted: int) -> DataFrame:
    """The rows with the smallest 64-bit hashes: at least ``wanted`` if there are, about twice as many on average.

    A top-k sends ``wanted`` rows from every task. Behind this bound, which follows
    from the number of rows, all tasks together send about twice that. Rows with
    equal hashes are in or out together, so the bound is raised where many
    repeated rows leave too few below it.
    """
    share = 2 * wanted / max(hashed.count(), 1)
    while share < 1:
        below = hashed.where(F.col(hash_col) < F.lit(int(share * 2**64) - 2**63))
        if below.limit(wanted).count() == wanted:
            return below
        share *= 4
    return hashed
