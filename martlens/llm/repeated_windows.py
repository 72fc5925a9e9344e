"""Removal of long passages that repeat across documents, by super-k-mer partitioning.

A window is ``WINDOW`` consecutive words of one document. Every window has a
minimiser, the smallest hash among its runs of ``RUN`` words, and equal windows
have equal minimisers. Consecutive windows with one minimiser form a super-k-mer,
which travels to its minimiser's bucket as one packed string instead of one row
per window; there all windows are sorted and their first document is found.
Only minimisers that occur in two documents can hold a repeated window, so the
others never travel, and exact copies of a packed string travel once. Where a
minimiser has more than ``BUCKET_STRINGS`` strings, their windows are dealt on by
their own hashes, so no bucket holds more than that in a task.

A word goes when it lies in a window that also starts in a document with a
smaller id. Windows are judged on the input. Null texts have no words; rows
without an id are neither changed nor compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlens.llm.tables import store
from martlens.llm.text import SPACE, Texts, read_texts, slices, window_hashes

WINDOW = 50
RUN = 10
BUCKET_STRINGS = 2000


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def super_kmers(words: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, end word and minimiser of every maximal run of windows that share one."""
    first = words.windows(WINDOW)
    if not len(first):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.int64),)
    hashes = words.hashes()
    runs = window_hashes(hashes, np.arange(len(hashes) - RUN + 1), RUN)
    lowest = _sliding_minimum(runs, WINDOW - RUN + 1)[first]
    row = words.row[first]
    new = np.ones(len(first), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    last = first[np.r_[at[1:], len(first)] - 1]
    return row[at], first[at], last + WINDOW, lowest[at].view(np.int64)


def _minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        row, _, _, lowest = super_kmers(read_texts(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(row)), batch.column("digest").take(pa.array(row)), pa.array(lowest)],
            ["id", "digest", "minimiser"],
        )


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The super-k-mers of each text whose minimisers are listed as shared, as strings of words."""
    for batch in slices(batches, "text"):
        words = read_texts(batch.column("text"))
        row, start, end, lowest = super_kmers(words)
        shared = batch.column("shared")
        owner = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(shared.offsets)))
        wanted = pa.array(np.stack([owner, np.asarray(shared.flatten())], 1).astype(np.int64).view("S16").ravel(), pa.binary(16))
        mine = pa.array(np.ascontiguousarray(np.stack([row, lowest], 1)).view("S16").ravel(), pa.binary(16))
        keep = np.asarray(pc.is_in(mine, value_set=wanted))
        row, start, end, lowest = row[keep], start[keep], end[keep], lowest[keep]
        data = np.where(SPACE[words.data], np.uint8(32), words.data).tobytes()
        texts = [data[a:b] for a, b in zip(words.starts[start], words.ends[end - 1])]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(pa.array(row)),
                batch.column("digest").take(pa.array(row)),
                pa.array(start - words.words[row]),
                pa.array(lowest),
                pa.array(texts, pa.binary()).cast(pa.string()),
            ],
            ["id", "digest", "start", "minimiser", "packed"],
        )


def _first_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the windows of each minimiser's strings and list where an earlier document has them.

    The rows arrive sorted by minimiser. A minimiser's strings are gathered before
    they are sorted; they are distinct strings around one run of ten words.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        value = np.asarray(batch.column("minimiser"))
        cut = np.searchsorted(value, value[-1]) if len(value) else 0
        if held and (cut or (len(value) and held[-1].column("minimiser")[-1].as_py() != value[0])):
            whole = int(cut) if cut else 0
            yield from _sorted_windows([*held, batch.slice(0, whole)])
            held = []
        elif cut:
            yield from _sorted_windows([batch.slice(0, int(cut))])
        held.append(batch.slice(int(cut)))
    if held:
        yield from _sorted_windows(held)


def _sorted_windows(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches).combine_chunks()
    words = read_texts(table.column("packed"))
    first = words.windows(WINDOW)
    if not len(first):
        return
    lowest, highest = (np.asarray(table.column(c)) for c in ("lowest", "highest"))
    row = words.row[first]
    keys = [window_hashes(words.hashes(k), first, WINDOW, k) for k in (0, 1)]
    order = np.lexsort((lowest[row], keys[1], keys[0]))
    new = np.ones(len(order), bool)
    new[1:] = (keys[0][order][1:] != keys[0][order][:-1]) | (keys[1][order][1:] != keys[1][order][:-1])
    earliest = np.empty(len(order), np.int64)
    earliest[order] = lowest[row[order]][np.flatnonzero(new)][np.cumsum(new) - 1]
    useful = earliest < highest[row]
    row, at, earliest = row[useful], (first - words.words[row])[useful], earliest[useful]
    if len(row):
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1) | (earliest[1:] != earliest[:-1])
        head = np.flatnonzero(new)
        tail = np.r_[head[1:], len(row)] - 1
        owner = pa.array(row[head])
        yield pa.RecordBatch.from_arrays(
            [
                table.column("minimiser").combine_chunks().take(owner),
                table.column("key").combine_chunks().take(owner),
                pa.array(at[head]),
                pa.array(at[tail] + WINDOW),
                pa.array(earliest[head]),
            ],
            ["minimiser", "key", "from", "to", "earliest"],
        )


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of packed strings by itself, named by two hashes."""
    for batch in slices(batches, "packed"):
        words = read_texts(batch.column("packed"))
        first = words.windows(WINDOW)
        row = pa.array(words.row[first])
        names = [pa.array(window_hashes(words.hashes(k), first, WINDOW, k).view(np.int64)) for k in (0, 1)]
        of_string = [batch.column(c).take(row) for c in ("minimiser", "key", "lowest", "highest")]
        yield pa.RecordBatch.from_arrays(
            [*of_string, pa.array(first - words.words[words.row[first]]), *names],
            ["minimiser", "key", "lowest", "highest", "from", "hash1", "hash2"],
        )


def _first_documents_by_window(strings: DataFrame) -> DataFrame:
    """As ``_first_documents``, with one row per window, for strings that are too many for one task."""
    columns = "minimiser long, key long, lowest long, highest long, `from` long, hash1 long, hash2 long"
    windows = strings.mapInArrow(_single_windows, columns)
    earliest = windows.groupBy("hash1", "hash2").agg(F.min("lowest").alias("earliest"), F.max("highest").alias("latest"))
    found = windows.join(earliest.where("earliest < latest"), ["hash1", "hash2"]).where("earliest < highest")
    return found.selectExpr("minimiser", "key", "`from`", f"`from` + {WINDOW} AS `to`", "earliest")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The word ranges that an earlier document also holds.

    Returns id, digest (a hash of the text, which tells apart rows that share an
    id) and spans, an array of (from, to) word positions, for documents with any.
    """
    texts = _keyed(docs, id_col, text_col).where("id IS NOT NULL AND text IS NOT NULL")
    seen = store(texts.mapInArrow(_minimisers, "id long, digest long, minimiser long").distinct(), "minimisers")
    shared = seen.groupBy("minimiser").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    shared = seen.join(shared, "minimiser").groupBy("id", "digest").agg(F.collect_list("minimiser").alias("shared"))
    packed = texts.join(shared, ["id", "digest"]).mapInArrow(
        _packed, "id long, digest long, start long, minimiser long, packed string"
    )
    packed = store(packed.withColumn("key", F.xxhash64("packed")), "packed")
    strings = packed.groupBy("minimiser", "key", "packed").agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
    large = packed.groupBy("minimiser").agg(F.count("*").alias("strings")).where(F.col("strings") > BUCKET_STRINGS)
    large = store(large.select("minimiser"), "large-buckets")
    bucketed = strings.join(large, "minimiser", "left_anti").repartition("minimiser").sortWithinPartitions("minimiser")
    earlier = bucketed.mapInArrow(_first_documents, "minimiser long, key long, `from` long, `to` long, earliest long")
    earlier = earlier.union(_first_documents_by_window(strings.join(large, "minimiser", "left_semi")))
    return (
        packed.select("id", "digest", "start", "minimiser", "key")
        .join(earlier, ["minimiser", "key"])
        .where("earliest < id")
        .groupBy("id", "digest")
        .agg(F.collect_list(F.expr("struct(start + `from` AS `from`, start + `to` AS `to`)")).alias("spans"))
    )


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = read_texts(batch.column("text"))
        spans = pc.fill_null(batch.column("spans"), pa.scalar([], batch.column("spans").type))
        row = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(spans.offsets)))
        flat = spans.flatten()
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, words.words[row] + np.asarray(flat.field("from")), 1)
        np.add.at(change, words.words[row] + np.asarray(flat.field("to")), -1)
        keep = np.cumsum(change)[:-1] == 0
        removed = np.diff(np.r_[0, np.cumsum(~keep)][words.words])
        data = words.data.tobytes()
        texts = []
        for i in range(len(words)):
            if not removed[i]:
                texts.append(data[words.offsets[i] : words.offsets[i + 1]])
                continue
            here = np.r_[False, keep[words.words[i] : words.words[i + 1]], False]
            edges = np.flatnonzero(here[1:] != here[:-1]) + words.words[i]
            parts = zip(words.starts[edges[::2]], words.ends[edges[1::2] - 1])
            texts.append(b"\n".join([data[x:y] for x, y in parts]))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                pa.array(np.diff(words.words)),
                pa.array(removed),
                pa.array(texts, pa.binary()).cast(pa.string()),
            ],
            ["row", "n_words", "n_removed", "kept_text"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each document without the passages that earlier documents hold.

    Returns one row per document: row (a struct of the other columns), n_words,
    n_removed and kept_text. Kept parts keep their layout and are joined by a
    line break; a text that loses nothing stays as it is, a null one is empty.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"), others)
    joined = rows.join(repeated_spans(docs, id_col, text_col), ["id", "digest"], "left").select("row", "text", "spans")
    schema = StructType([rows.schema["row"], *StructType.fromDDL("n_words long, n_removed long, kept_text string")])
    return joined.mapInArrow(_cut, schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = (t.encode() for t in batch.column("kept_text").to_pylist())
        digests = pa.array([hashlib.sha256(b" ".join(t.split())).hexdigest() for t in kept], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], digests], ["id", "n_words", "n_removed", "kept_sha256"])


def removal_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, n_words, n_removed and kept_sha256, a digest of the kept words joined by one space."""
    kept = remove_repeats(docs.select(id_col, text_col), id_col, text_col)
    kept = kept.select(F.col("row")[id_col].alias("id"), "n_words", "n_removed", "kept_text")
    schema = StructType([kept.schema["id"], *StructType.fromDDL("n_words long, n_removed long, kept_sha256 string")])
    return kept.mapInArrow(_digests, schema).withColumnRenamed("id", id_col)
