"""Near-duplicate vectors by lattice hashing.

A table of the index projects unit vectors at random onto blocks of eight
dimensions and rounds each block to the nearest point of the E8 lattice; the
points together are the vector's cell. Every vector also stands in one
neighbouring cell per table: that in which the block closest to a border takes the
lattice point beyond it. The number of blocks grows with the logarithm of the row
count, so that unrelated vectors seldom share a cell, and the number of tables with
it, so that the share of similar pairs found stays the same.

Vectors that share a cell are compared by cosine, in double precision. A cell
larger than a block of rows is dealt into blocks that each hold a few of the cell's
vectors as hubs; where it then still has several components, the vectors outside
the largest one are compared with all others. Components are built from these
links. Similar vectors of one component are then counted, in pairs of blocks, so
that a vector's links don't depend on which table found them.

Rules: equal vectors are one node, so their pairs are never listed. Vectors that
are null or empty, are zero, or hold null or non-finite components are linked with
nothing; so are rows without an id. Vectors of different lengths are never linked.
Rows that repeat an id count each as a vector.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.components import connected_components
from martlens.llm.tables import store
from martlens.llm.text import mix

CELL_SIZE = 0.85
TABLES = {3: 10, 4: 18, 5: 32}
BLOCK_ROWS = 1024
HUBS = 4
SHORTEST = np.array(
    [
        [sign[(i, j).index(k)] if k in (i, j) else 0 for k in range(8)]
        for i, j in itertools.combinations(range(8), 2)
        for sign in itertools.product((1, -1), repeat=2)
    ]
    + [[s / 2 for s in sign] for sign in itertools.product((1, -1), repeat=8) if math.prod(sign) == 1]
)


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The nearest point of E8: all whole or all half numbers, with an even sum."""

    def even(values: np.ndarray) -> np.ndarray:
        whole = np.rint(values)
        odd = np.flatnonzero(whole.sum(axis=1) % 2)
        rest = values[odd] - whole[odd]
        worst = np.abs(rest).argmax(axis=1)
        whole[odd, worst] += np.where(rest[np.arange(len(odd)), worst] < 0, -1, 1)
        return whole

    whole, half = even(points), even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """The vectors of a column with the length one, padded with zeros to equal size."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True, initial=0)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


@functools.lru_cache(maxsize=64)
def _projection(table: int, dimensions: int, blocks: int) -> np.ndarray:
    """Columns that turn unit vectors into blocks with a length of about one cell."""
    random = np.random.default_rng([table, dimensions]).normal(size=(dimensions, 8 * blocks))
    if dimensions >= 8 * blocks:
        random = np.linalg.qr(random)[0] * math.sqrt(dimensions)
    return random / (math.sqrt(8) * CELL_SIZE)


def lattice_cells(vectors: np.ndarray, table: int, blocks: int) -> np.ndarray:
    """Two cells of each vector in one table: its own and a neighbouring one."""
    projected = (vectors @ _projection(table, vectors.shape[1], blocks)).reshape(-1, 8)
    points = nearest_lattice_point(projected)
    # Squared distance to a neighbour, less that to the point itself.
    further = 2 - 2 * (projected - points) @ SHORTEST.T
    beyond = points + SHORTEST[further.argmin(axis=1)]
    nearest = further.min(axis=1).reshape(-1, blocks).argmin(axis=1)
    own = (2 * points).astype(np.int64).reshape(-1, blocks, 8)
    other = own.copy()
    rows = np.arange(len(own))
    other[rows, nearest] = (2 * beyond).astype(np.int64).reshape(-1, blocks, 8)[rows, nearest]
    cells = np.stack([own, other], axis=1).reshape(len(own), 2, -1).view(np.uint64)
    name = np.full((len(own), 2), table * 1_000_003 + vectors.shape[1], np.uint64)
    for i in range(cells.shape[2]):
        name = mix(name + cells[:, :, i])
    return name.view(np.int64)


def _index(tables: int, blocks: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector")).to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors = unit_vectors(batch.column("vector").take(pa.array(rows)))
                cells = np.hstack([lattice_cells(vectors, t, blocks) for t in range(tables)])
                ids = np.repeat(batch.column("id").to_numpy()[rows], cells.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(cells.ravel()), pa.array(ids)], ["cell", "id"])

    return index


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Runs of complete groups of sorted rows, of about BLOCK_ROWS rows, with a number for each row's group."""
    kept, size = [], 0

    def ready(table: pa.Table, last: bool) -> Iterator[tuple[pa.Table, np.ndarray]]:
        columns = [table.column(k).to_numpy() for k in keys]
        new = np.ones(table.num_rows, bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        starts = np.r_[np.flatnonzero(new), [table.num_rows] if last else []].astype(np.int64)
        group, at = np.cumsum(new), 0
        while at < starts[-1]:
            end = starts[max(np.searchsorted(starts, at + BLOCK_ROWS, "right") - 1, np.searchsorted(starts, at, "right"))]
            yield table.slice(at, end - at), group[at:end]
            at = end
        kept[:] = table.slice(at).to_batches()

    for batch in batches:
        kept.append(batch)
        size += batch.num_rows
        if size >= 4 * BLOCK_ROWS:
            yield from ready(pa.Table.from_batches(kept), False)
            size = sum(b.num_rows for b in kept)
    if size:
        yield from ready(pa.Table.from_batches(kept), True)


def _link(cosine: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector with the first one of its group that it reaches over similar ones."""
        for rows, group in _whole_groups(batches, ["cell", "block", "other"]):
            vectors, ids = unit_vectors(rows.column("vector").combine_chunks()), rows.column("id").to_numpy()
            near = (vectors @ vectors.T >= cosine) & (group[:, None] == group)
            near[np.arange(len(near)), np.arange(len(near))] = True
            a, b = np.nonzero(near)
            starts = np.searchsorted(a, np.arange(len(near)))
            first, before = np.arange(len(near)), None
            while before is None or (first != before).any():
                before = first
                first = np.minimum.reduceat(first[b], starts)
            linked = ids != ids[first]
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[first][linked])], ["a", "b"])

    return link


def _count(cosine: float):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many rows of the other side of its group each vector is similar to."""
        for rows, group in _whole_groups(batches, ["component", "i", "j"]):
            vectors, copies = unit_vectors(rows.column("vector").combine_chunks()), rows.column("copies").to_numpy()
            i, j, side = (rows.column(c).to_numpy() for c in ("i", "j", "side"))
            near = (vectors @ vectors.T >= cosine) & (group[:, None] == group)
            near &= (i == j) | (side[:, None] != side)
            near[np.arange(len(near)), np.arange(len(near))] = False
            yield pa.RecordBatch.from_arrays([rows.column("id").combine_chunks(), pa.array(near @ copies)], ["id", "links"])

    return count


def _compare(rows: DataFrame, classes: DataFrame, keys: list[str], function, schema: str) -> DataFrame:
    """Give rows their vectors and hand every group whole to one task."""
    rows = rows.join(classes.select("id", "vector", "copies"), "id")
    return rows.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(function, schema)


def _blocks(cells: DataFrame) -> DataFrame:
    """Deal the vectors of each cell into blocks; a cell of several blocks has its hubs in each."""
    dealt = cells.withColumn("block", F.expr("pmod(hash(id), blocks)"))
    hubs = cells.where("blocks > 1").groupBy("cell", "blocks", F.expr(f"pmod(xxhash64(id), {HUBS})"))
    hubs = hubs.agg(F.min("id").alias("id")).withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
    return dealt.select("cell", "block", "id").union(hubs.select("cell", "block", "id")).distinct()


def _across_components(cells: DataFrame, components: DataFrame) -> DataFrame:
    """Groups in which the vectors outside a large cell's main component meet all others of the cell."""
    rows = cells.where("blocks > 1").join(components.withColumnRenamed("node", "id"), "id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "id"))
    parts = rows.groupBy("cell", "component").agg(F.count("*").alias("members"))
    main = parts.groupBy("cell").agg(
        F.max(F.struct("members", "component")).alias("main"), F.sum("members").alias("size")
    )
    main = main.selectExpr("cell", "main.component main", "size - main.members strays").where("strays > 0")
    rows = rows.join(main, "cell").withColumn("others", F.expr(f"CAST(ceil(strays / {BLOCK_ROWS}) AS int)"))
    members = rows.selectExpr(
        "cell", "CAST(pmod(hash(id), blocks) AS int) block", "explode(sequence(0, others - 1)) other", "id"
    )
    strays = rows.where("component <> main").selectExpr(
        "cell", "explode(sequence(0, blocks - 1)) block", "CAST(pmod(hash(id), others) AS int) other", "id"
    )
    return members.union(strays).distinct()


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95
) -> DataFrame:
    """Group vectors whose cosine is ``cosine`` or more.

    Returns one row per row of ``vectors``: ``id_col``, n_links (other vectors that
    are similar to it), component_id (the smallest id reachable over links) and kept
    (true for that vector).
    """
    usable = "id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("usable", F.expr(f"coalesce({usable}, false)"))
    rows = rows.withColumn("key1", F.xxhash64("vector")).withColumn("key2", F.xxhash64(F.lit(1), "vector"))
    key = ["key1", "key2"]
    classes = rows.where("usable").groupBy(*key).agg(
        F.min("id").alias("id"), F.min_by("vector", "id").alias("vector"), F.count("*").alias("copies")
    )
    # Equal ids on different vectors make one node, as nothing tells them apart.
    classes = store(classes, "classes")
    count = classes.count()
    blocks = min(max(TABLES), max(min(TABLES), math.ceil(math.log(8 * count + 1, len(SHORTEST)))))
    found = store(classes.select("id", "vector").mapInArrow(_index(TABLES[blocks], blocks), "cell long, id long"), "cells")
    shared = found.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1")
    cells = found.join(shared.selectExpr("cell", f"CAST(ceil(size / {BLOCK_ROWS}) AS int) blocks"), "cell")
    cells = store(cells, "shared-cells")

    edges, groups = "a long, b long", ["cell", "block", "other"]
    near = _compare(_blocks(cells).withColumn("other", F.lit(0)), classes, groups, _link(cosine), edges)
    components = connected_components(near)
    missed = _compare(_across_components(cells, components), classes, groups, _link(cosine), edges)
    components = connected_components(components.selectExpr("node a", "component b").union(missed))
    smallest = components.selectExpr("component node", "component").distinct()
    components = store(components.union(smallest), "components")

    sizes = components.groupBy("component").agg(F.expr(f"CAST(ceil(count(*) / {BLOCK_ROWS}) AS int)").alias("blocks"))
    members = components.withColumnRenamed("node", "id").join(sizes, "component")
    members = members.withColumn("own", F.expr("CAST(pmod(hash(id), blocks) AS int)"))
    pairs = members.withColumn("with", F.expr("explode(sequence(0, blocks - 1))")).selectExpr(
        "component", "least(own, with) i", "greatest(own, with) j", "own side", "id"
    )
    links = _compare(pairs, classes, ["component", "i", "j"], _count(cosine), "id long, links long")
    links = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = classes.select(*key, "id", "copies").join(components.withColumnRenamed("node", "id"), "id", "left")
    groups = groups.join(links, "id", "left").select(
        *key,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("group"),
    )
    alone = rows.where("NOT usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("group"))
    grouped = rows.where("usable").select("id", *key).join(groups, key).select("id", "n_links", "group")
    return grouped.union(alone).select(
        F.col("id").alias(id_col),
        "n_links",
        F.col("group").alias("component_id"),
        F.coalesce(F.col("id") == F.col("group"), F.lit(True)).alias("kept"),
    )
