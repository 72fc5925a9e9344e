"""Vector operators against brute-force versions on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from martlens.llm.lattice_neighbours import nearest_lattice_point, near_vectors
from martlens.llm.subvector_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, id string, cluster string, vector int"


def _table(spark, vectors: list) -> object:
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x", "y", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def vectors() -> list:
    rng = np.random.default_rng(3)
    made = list(rng.normal(size=(300, 64)).astype(np.float32))
    for centre, copies, noise in ((0, 60, 0.1), (1, 12, 0.2), (2, 30, 0.23)):
        made += list((made[centre] + noise * rng.normal(size=(copies, 64))).astype(np.float32))
    nan, hole = made[3].copy(), list(made[3])
    nan[5], hole[7] = math.nan, None
    odd = [None, [], [0.0] * 64, nan, hole, [math.inf] * 64, [1.0, 2.0], [2.0, 4.0], [1.0] * 63]
    return made + [made[4], made[4], made[5] * 3] + odd


def _similar_pairs(vectors: list, cosine: float) -> list[tuple[int, int]]:
    good = [
        i for i, v in enumerate(vectors)
        if v is not None and len(v) and None not in list(v) and np.isfinite(np.array(v, float)).all() and np.any(v)
    ]
    unit = {i: np.array(vectors[i], float) / np.linalg.norm(np.array(vectors[i], float)) for i in good}
    return [
        (a, b) for a in good for b in good if a != b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= cosine
    ]


def test_near_vectors_are_those_of_all_pairs(spark, vectors):
    pairs = _similar_pairs(vectors, 0.95)
    reach = list(range(len(vectors)))
    for _ in vectors:
        before = list(reach)
        for a, b in pairs:
            reach[a] = min(reach[a], reach[b])
        if reach == before:
            break
    links = np.bincount([a for a, _ in pairs], minlength=len(vectors))
    got = {r[0]: tuple(r)[1:] for r in near_vectors(_table(spark, vectors)).collect()}
    assert links.max() > 50
    assert got == {i: (links[i], reach[i], reach[i] == i) for i in range(len(vectors))}


def test_large_cells_are_compared_in_blocks(spark, vectors, monkeypatch):
    """With blocks of sixteen rows, most groups of similar vectors span several."""
    whole = near_vectors(_table(spark, vectors)).toPandas().sort_values("vec_id", ignore_index=True)
    monkeypatch.setattr("martlens.llm.lattice_neighbours.BLOCK_ROWS", 16)
    dealt = near_vectors(_table(spark, vectors)).toPandas().sort_values("vec_id", ignore_index=True)
    assert dealt.equals(whole)


def test_pairs_at_the_threshold_are_found(spark):
    """Lone pairs with a cosine of just 0.95, each found only if one table brings them together."""
    rng = np.random.default_rng(8)
    first = rng.normal(size=(1500, 64))
    first /= np.linalg.norm(first, axis=1)[:, None]
    away = rng.normal(size=first.shape)
    away -= (away * first).sum(axis=1)[:, None] * first
    away /= np.linalg.norm(away, axis=1)[:, None]
    second = 0.951 * first + math.sqrt(1 - 0.951**2) * away
    found = near_vectors(_table(spark, [*first, *second])).where("n_links > 0").count()
    assert found >= 0.9 * 3000


def test_lattice_point_is_the_nearest_of_all():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(200, 8))
    near = nearest_lattice_point(points)
    assert (np.rint(2 * near) == 2 * near).all() and (near.sum(axis=1) % 2 == 0).all()
    tried = nearest_lattice_point(points + rng.normal(size=points.shape) / 2)
    assert (((points - near) ** 2).sum(axis=1) <= ((points - tried) ** 2).sum(axis=1) + 1e-9).all()


def _clusters(rows: dict[int, list[int]], clusters: int, rounds: int) -> dict:
    """The same clustering with plain integers, one vector at a time."""
    order = sorted(rows, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [rows[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        held = [[] for _ in centres]
        for v in rows.values():
            held[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(h) for x in zip(*h)] if h else c for h, c in zip(held, centres)]
    found = {i: nearest(v) for i, v in rows.items()}
    inertia = [sum(d for d, c in found.values() if c == k) for k in range(len(centres))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (c, d, inertia[c], sum(inertia), names[c]) for i, (d, c) in found.items()}


def test_clusters_equal_plain_arithmetic(spark, vectors):
    rows = {
        i: [math.floor(64 * float(x)) for x in v]
        for i, v in enumerate(vectors)
        if v is not None and len(v) == 64 and None not in list(v) and np.isfinite(np.array(v, float)).all()
    }
    got = cluster_vectors(_table(spark, vectors)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == _clusters(rows, 16, 3)


def test_odd_dimensions_and_few_vectors(spark):
    rows = [[0.5, -1.0, 2.0], [0.5, -1.0, 2.0], [-3.0, 0.0, 1.0]]
    got = cluster_vectors(_table(spark, rows), dimensions=3).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == _clusters(dict(enumerate([[int(64 * x) for x in r] for r in rows])), 16, 3)


def test_empty_tables_and_repeated_ids(spark, vectors):
    empty = _table(spark, vectors).limit(0)
    assert cluster_vectors(empty).count() == near_vectors(empty).count() == 0
    twice = _table(spark, vectors[:20]).unionAll(_table(spark, vectors[:20]))
    assert cluster_vectors(twice).count() == 40
    assert {r.n_links for r in near_vectors(twice).collect()} == {1}
