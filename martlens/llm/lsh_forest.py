"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every distinct shingle set gets a signature of 96 short hashes, which is read
in 24 rotated orders. In each order, sets that share the first four hashes form
a region. The depth of the comparison adapts to the region: in a region of a
few sets, their neighbours in sorted order cover it; in a crowded one, sorting
by further hashes brings the longest common prefixes together, and every member
also meets the region's most central sets. Candidates are confirmed on the full
sets, and components are built from confirmed links only. Where a crowded region
then still holds several components, the sets outside the largest one look for
links to other components by their rarest shingles: similar sets always share
one, so this misses no link.

Rules: A-Z is lower-cased; a word is a run without white space; texts with fewer
words than a shingle count as one shingle; null texts and texts without words
have an empty set and are linked with nothing. Exact copies of a set are one
node of the graph, so their pairs are never listed. Rows without an id are not
kept when a row with an id has the same set, and are otherwise linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.llm.components import connected_components
from martlens.llm.tables import store
from martlens.llm.text import LOWER, mix, read_texts, slices, window_hashes

ORDERS = 24
NEIGHBOURS = 3
HUBS = 4
BLOCK_ROWS = 10_000
_HASHES = np.random.default_rng(7).integers(1, 2**63, (ORDERS * 4, 2), np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and where each text's begin."""
    words = read_texts(texts, LOWER)
    hashes, first = words.hashes(), words.windows(size)
    row = words.row[first]
    values = window_hashes(hashes, first, size)
    count = np.diff(words.words)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = [_chain(hashes[a : a + n]) for a, n in zip(words.words[short], count[short])]
        row, values = np.r_[row, short], np.r_[values, np.concatenate(whole)]
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (values[1:] != values[:-1])
    return values[fresh], np.searchsorted(row[fresh], np.arange(len(words) + 1))


def _chain(hashes: np.ndarray) -> np.ndarray:
    """One hash of a whole sequence that is shorter than a shingle."""
    value = np.full(1, len(hashes), np.uint64)
    for h in hashes:
        value = mix(value + h)
    return value


def _signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """ORDERS x 64 bits for each non-empty set: four 16-bit minimum hashes each."""
    out = np.zeros((len(bounds) - 1, ORDERS), np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    step = 1 << 15
    if len(full):
        starts = bounds[:-1][full]
        for k, (a, b) in enumerate(_HASHES):
            lowest = np.full(len(full), np.iinfo(np.uint64).max, np.uint64)
            lo = 0
            while lo < len(full):
                hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + step)))
                end = bounds[full[hi - 1] + 1]
                x = values[starts[lo] : end] * a + b
                x ^= x >> np.uint64(32)
                lowest[lo:hi] = np.minimum.reduceat(x * b, starts[lo:hi] - starts[lo])
                lo = hi
            out[full, k // 4] |= (mix(lowest) & np.uint64(0xFFFF)) << np.uint64(16 * (k % 4))
    return out


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, bounds = shingle_sets(batch.column("text"), size)
            total = np.r_[np.uint64(0), np.cumsum(values)]
            other = np.r_[np.uint64(0), np.cumsum(mix(values ^ np.uint64(0x5BD1E995)))]
            heads = _signatures(values, bounds).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(np.diff(bounds).astype(np.int64)),
                    pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)),
                    pa.array((other[bounds[1:]] - other[bounds[:-1]]).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, heads.size + 1, ORDERS, dtype=np.int32), heads.ravel()),
                ],
                ["id", "n", "set1", "set2", "heads"],
            )

    return describe


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets that stand close together in one order and share its first four hashes."""
    kept = None
    for batch in batches:
        part = np.stack([np.asarray(batch.column(c)) for c in ("tree", "head", "id", "n")])
        part = part if kept is None else np.hstack([kept, part])
        new = 0 if kept is None else kept.shape[1]
        kept = part[:, -NEIGHBOURS:]
        for back in range(1, NEIGHBOURS + 1):
            at = np.arange(max(new, back), part.shape[1])
            x, y = part[:, at], part[:, at - back]
            close = (x[0] == y[0]) & (x[1] == y[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(v[close]) for v in (x[2], y[2], x[3], y[3])], ["a", "b", "na", "nb"]
            )


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, bounds = shingle_sets(batch.column("text"), size)
            listed = pa.ListArray.from_arrays(bounds.astype(np.int32), values.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), listed], ["id", "shingles"])

    return sets


def _crowded_regions(sets: DataFrame) -> DataFrame:
    """Every set with the next hashes of each order in which it shares its region with another."""
    rows = sets.select(
        "id", "n", F.posexplode("heads").alias("tree", "head"), F.concat("heads", "heads").alias("all")
    ).selectExpr("id", "n", "CAST(tree AS long) tree", "head", "all[tree + 1] deeper", "all[tree + 2] deepest")
    regions = rows.groupBy("tree", "head").agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(regions, ["tree", "head"])


def _similar_size(percent: int) -> str:
    return f"100 * least(na, nb) >= {percent} * greatest(na, nb)"


def _candidates(crowded: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of set ids that one of the orders brings together."""
    central = crowded.groupBy("id").agg(F.sum("size").alias("weight"))
    hubs = (
        crowded.select("id", "n", "tree", "head")
        .join(central, "id")
        .groupBy("tree", "head", F.expr(f"pmod(hash(id), {HUBS})"))
        .agg(F.max(F.struct("weight", "id", "n")).alias("hub"))
    )
    stars = crowded.join(hubs, ["tree", "head"]).selectExpr("id a", "hub.id b", "n na", "hub.n nb")
    near = (
        crowded.repartitionByRange("tree", "head", "deeper", "deepest", "id")
        .sortWithinPartitions("tree", "head", "deeper", "deepest", "id")
        .select("tree", "head", "id", "n")
        .mapInArrow(_in_order, "a long, b long, na long, nb long")
    )
    return (
        stars.union(near)
        .where(f"a <> b AND {_similar_size(percent)}")
        .selectExpr("least(a, b) a", "greatest(a, b) b")
        .distinct()
    )


def _mixed_regions(crowded: DataFrame, components: DataFrame) -> DataFrame:
    """The sets (id, component, stray) of crowded regions with several components.

    A stray is outside the largest component of such a region. Regions no larger
    than a neighbourhood were compared whole, so they are left out.
    """
    rows = (
        crowded.where(f"size > {NEIGHBOURS + 1}")
        .select("tree", "head", "id")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    parts = rows.groupBy("tree", "head", "component").agg(F.count("*").alias("members"))
    mixed = parts.groupBy("tree", "head").agg(
        F.max(F.struct("members", "component")).alias("main"), F.count("*").alias("parts")
    )
    mixed = mixed.where("parts > 1").selectExpr("tree", "head", "main.component main")
    rows = rows.join(mixed, ["tree", "head"])
    return rows.groupBy("id", "component").agg(F.max(F.expr("component <> main")).alias("stray"))


def _across_components(mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a stray and a set of another component that share a rare shingle.

    Two sets with a similarity of p percent share at least p percent of each, so
    the rarest shingles of each, one more than the rest of it, have one in common.
    From the first of these on, both sets must also have enough shingles left to be
    similar. Common shingles are dealt into blocks, each a join key of its own.
    """
    shingles = sets.join(mixed, "id").select(
        "id", "component", "stray", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")
    )
    found = shingles.groupBy("shingle").agg(F.count("*").alias("found"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("found", "shingle"))
    rare = shingles.join(found, "shingle").withColumn("rank", rank)
    rare = rare.where(f"found > 1 AND 100 * (rank - 1) <= {100 - percent} * n")
    rare = store(rare.withColumn("blocks", F.expr(f"CAST(ceil(found / {BLOCK_ROWS}) AS int)")), "rare-shingles")
    strays = rare.where("stray").selectExpr(
        "shingle", "explode(sequence(0, blocks - 1)) block", "id a", "n na", "n - rank + 1 la", "component ca"
    )
    others = rare.selectExpr(
        "shingle", "pmod(hash(id), blocks) block", "id b", "n nb", "n - rank + 1 lb", "component cb", "stray sb"
    )
    return (
        strays.join(others, ["shingle", "block"])
        .where("ca <> cb AND (a < b OR NOT sb)")
        .where(f"100 * least(la, lb) >= {percent} * (na + nb - least(la, lb))")
        .selectExpr("least(a, b) a", "greatest(a, b) b")
        .distinct()
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.selectExpr("id a", "shingles x"), "a")
        .join(sets.selectExpr("id b", "shingles y"), "b")
        .select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("total"))
        .where(f"100 * shared >= {percent} * (total - shared)")
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: ``id_col``, n_shingles, component_id (the
    smallest id reachable over links) and kept (true for that document).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = store(
        texts.mapInArrow(_describe(shingle_words), "id long, n long, set1 long, set2 long, heads array<long>"),
        "signatures",
    )
    key = ["n", "set1", "set2"]
    classes = described.where("n > 0 AND id IS NOT NULL").groupBy(*key).agg(F.min(F.struct("id", "heads")).alias("first"))
    classes = store(classes.select(*key, "first.*"), "classes")
    crowded = store(_crowded_regions(classes), "regions")
    pairs = store(_candidates(crowded, percent), "candidates")
    sets = texts.join(crowded.select("id").distinct(), "id")
    sets = sets.mapInArrow(_sets(shingle_words), "id long, shingles array<long>")
    sets = store(sets.dropDuplicates(["id"]), "sets")
    components = connected_components(_confirmed(pairs, sets, percent))
    mixed = store(_mixed_regions(crowded, components), "mixed-regions")
    missed = store(_across_components(mixed, sets, percent), "across-components")
    components = connected_components(
        components.selectExpr("node a", "component b").union(_confirmed(missed, sets, percent))
    )
    groups = classes.select(*key, F.col("id").alias("node")).join(components, "node", "left")
    groups = groups.select(*key, F.coalesce("component", "node").alias("group"))
    return (
        described.select("id", *key)
        .join(groups, key, "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.coalesce("group", "id").alias("component_id"),
            F.coalesce(F.col("id") == F.coalesce("group", "id"), F.col("group").isNull()).alias("kept"),
        )
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without the copies of earlier documents; all columns stay.

    One document of each group stays. Rows without an id stay, as nothing can
    name them; rows that repeat an id are one document.
    """
    groups = near_duplicates(docs, id_col, text_col)
    copies = store(groups.where("NOT kept").select(id_col).distinct(), "copies")
    return docs.join(copies, id_col, "left_anti").select(docs.columns)
