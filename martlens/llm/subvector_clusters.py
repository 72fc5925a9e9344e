"""Centroid clustering of vectors over dictionaries of distinct subvectors.

Components become integers, floor(scale * x), so every sum and distance is exact
and the result doesn't depend on how rows are dealt over tasks. Each run of rows
is stored as a segment: for every pair of dimensions a dictionary of the distinct
pairs of values, and for every vector the codes of its pairs. In a round, the
distance of each dictionary entry to each centroid is computed once; a vector's
distance is the sum over its codes. Vectors stay in their segments, and a task
returns only the sums and counts of its clusters.

Rules: a vector takes part if it has exactly ``dimensions`` components, all
finite and none null; others have no row in the result. Integers are held within
2**24 of zero. Repeated rows each count and each have a row. With fewer vectors
than ``clusters`` there are as many clusters as vectors; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.tables import store

WIDTH = 2
SEGMENT_ROWS = 1 << 14
LIMIT = 1 << 24
_SEGMENTS = "ids array<long>, codes binary, entries binary, sizes array<int>"


def whole_numbers(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors take part, and their components as integers (padded to whole subvectors)."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False)
    rows = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    values = column.take(pa.array(rows)).flatten().cast(pa.float64())
    values = values.to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    finite = np.isfinite(values).all(axis=1)
    scaled = np.floor(scale * values[finite]).clip(-LIMIT, LIMIT).astype(np.int64)
    return rows[finite], np.pad(scaled, ((0, 0), (0, -dimensions % WIDTH)))


def _encode(dimensions: int, scale: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SEGMENT_ROWS):
                batch = whole.slice(at, SEGMENT_ROWS)
                rows, values = whole_numbers(batch.column("vector"), dimensions, scale)
                if not len(rows):
                    continue
                codes, entries = [], []
                for block in range(0, values.shape[1], WIDTH):
                    part = values[:, block : block + WIDTH]
                    packed, code = np.unique((part[:, 0] << 32) + part[:, 1], return_inverse=True)
                    second = ((packed + (1 << 31)) & 0xFFFFFFFF) - (1 << 31)
                    codes.append(code.astype(np.uint16))
                    entries.append(np.stack([(packed - second) >> 32, second], axis=1))
                yield pa.RecordBatch.from_pydict(
                    {
                        "ids": [batch.column("id").take(pa.array(rows)).to_pylist()],
                        "codes": [np.stack(codes).tobytes()],
                        "entries": [np.concatenate(entries).astype(np.int32).tobytes()],
                        "sizes": pa.array([[len(e) for e in entries]], pa.list_(pa.int32())),
                    },
                    schema=pa.schema(
                        [("ids", pa.list_(pa.int64())), ("codes", pa.binary()), ("entries", pa.binary())]
                        + [("sizes", pa.list_(pa.int32()))]
                    ),
                )

    return encode


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray]]]:
    """The ids, codes (subvector, row) and dictionaries of each segment."""
    for batch in batches:
        for i in range(batch.num_rows):
            sizes = batch.column("sizes")[i].as_py()
            codes = np.frombuffer(batch.column("codes")[i].as_buffer(), np.uint16).reshape(len(sizes), -1)
            entries = np.frombuffer(batch.column("entries")[i].as_buffer(), np.int32).reshape(-1, WIDTH)
            yield batch.column("ids")[i].values, codes, np.split(entries.astype(np.int64), np.cumsum(sizes)[:-1])


def _nearest(codes: np.ndarray, entries: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones) and its squared distance."""
    total = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for block, (code, entry) in enumerate(zip(codes, entries)):
        centre = centroids[:, block * WIDTH : (block + 1) * WIDTH]
        total += ((entry[:, None] - centre) ** 2).sum(axis=2)[code]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _cluster_sums(centroids: np.ndarray):
    """One row per task and cluster: how many vectors it has there and the sum of each component."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, codes, entries in _segments(batches):
            cluster, _ = _nearest(codes, entries, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            for block, (code, entry) in enumerate(zip(codes, entries)):
                used = np.bincount(cluster * len(entry) + code, minlength=len(centroids) * len(entry))
                sums[:, block * WIDTH : (block + 1) * WIDTH] += used.reshape(len(centroids), -1) @ entry
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"cluster": full, "n": counts[full], "sums": pa.array(list(sums[full]), pa.list_(pa.int64()))}
        )

    return add_up


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, codes, entries in _segments(batches):
            cluster, distance = _nearest(codes, entries, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"]
            )

    return assign


def _first_centroids(rows: DataFrame, count: int, clusters: int, seed: int, dimensions: int, scale: int) -> np.ndarray:
    """The vectors with the smallest checksums of seed and id.

    Only rows below a checksum that about four times as many vectors fall under
    reach the driver; the bound is raised in the rare case that it held too few.
    """
    checksum = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    wanted, share = min(clusters, count), 4 * clusters / max(count, 1)
    while True:
        below = f"{min(int(share * 2**64), 2**64 - 1):016x}g"
        found = rows.withColumn("checksum", checksum).where(F.col("checksum") < below).toArrow()
        kept, values = whole_numbers(found.column("vector").combine_chunks(), dimensions, scale)
        if len(kept) >= wanted:
            break
        share *= 4
    names = found.column("checksum").take(pa.array(kept)).to_pylist()
    order = sorted(range(len(kept)), key=lambda i: (names[i], values[i].tolist()))
    return values[order[:wanted]]


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` of k-means.

    Returns ``id_col``, cluster, distance (squared, in scaled integers),
    cluster_inertia and inertia (distances summed over the cluster and over all),
    and centroid_sha256, a digest of the cluster's final centroid.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    segments = store(rows.mapInArrow(_encode(dimensions, scale), _SEGMENTS), "segments")
    count = segments.agg(F.sum(F.size("ids"))).first()[0] or 0
    centroids = _first_centroids(rows, count, clusters, seed, dimensions, scale)
    for _ in range(rounds):
        sums = segments.mapInArrow(_cluster_sums(centroids), "cluster long, n long, sums array<long>")
        added = [F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])]
        for cluster, n, *total in sums.groupBy("cluster").agg(F.sum("n"), *added).collect():
            centroids[cluster] = np.array(total) // n
    assigned = store(segments.mapInArrow(_assign(centroids), "id long, cluster int, distance long"), "assigned")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38)"))).collect())
    most = 2**63 - 1
    facts = [
        (
            cluster,
            min(int(distance), most),
            min(int(sum(inertia.values())), most),
            hashlib.sha256(",".join(map(str, centroids[cluster, :dimensions])).encode()).hexdigest(),
        )
        for cluster, distance in inertia.items()
    ]
    facts = vectors.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    # One row per cluster, so the small side is bounded by ``clusters``.
    return assigned.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
