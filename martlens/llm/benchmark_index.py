"""Benchmark decontamination with a BM25 index and block-max WAND.

Test items are cut into segments of at most ``SEGMENT`` words and indexed: each
word lists the segments that hold it, with its share of the segment's own BM25
score, so that a passage with all words of a segment scores 1. Blocks of
segments keep the largest share of each word. Every document is read as passages
of two half-overlapping segments' length, and every passage is a query: blocks
whose summed maxima stay below the threshold are skipped, the others are searched
by WAND, and all segments above the threshold are retrieved. An item counts as
leaked when enough of its question (all sentences but the last) and of its
answer (the last one) stands in the document, by runs of ``RUN`` words; a shorter
question or answer must stand there as a whole.

The index is built and broadcast in shards of bounded text, each of which is run
against all documents, so the benchmark may be of any size. Letter case
and ASCII punctuation are ignored; in scripts that put no spaces between words,
every character is a word. Null texts and items without words match nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlens.llm.tables import store
from martlens.llm.text import BARE, Texts, read_texts, slices, window_hashes

SEGMENT = 64
BLOCKS = 32
SHARD_CHARS = 16_000_000
THRESHOLD = 0.75
OVERLAP = 0.6
RUN = 4
K1, B = 1.2, 0.75
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_ANSWER = re.compile(r"(?<=[.!?:\n])\s+(?=\S)")


def question_and_answer(text: str) -> tuple[str, str]:
    """Cut an item before its last sentence of at least five words; a single sentence is both."""
    cuts = [m.end() for m in _ANSWER.finditer(text)]
    for cut in reversed(cuts):
        if len(text[cut:].split()) >= 5 and len(text[:cut].split()) >= 5:
            return text[:cut], text[cut:]
    return text, text


def _runs(words: Texts, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``RUN`` words and the text each belongs to (ascending); shorter texts are one run."""
    length = np.diff(words.words)
    first = words.windows(RUN)
    runs, row = [window_hashes(hashes, first, RUN)], [words.row[first]]
    for size in range(1, RUN):
        short = np.flatnonzero(length == size)
        runs.append(window_hashes(hashes, words.words[short], size))
        row.append(short)
    order = np.argsort(np.concatenate(row), kind="stable")
    return np.concatenate(runs)[order], np.concatenate(row)[order]


def _plain_words(texts: pa.Array) -> Texts:
    lower = pc.utf8_lower(texts)
    if pc.any(pc.match_substring_regex(lower, _UNSPACED)).as_py():
        lower = pc.replace_substring_regex(lower, _UNSPACED, r" \0 ")
    return read_texts(lower, BARE)


class ItemIndex:
    """An inverted index of the segments of some items, sorted into blocks."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items = [i for i, _ in items]
        words = _plain_words(pa.array([t for _, t in items], pa.string()))
        hashes = words.hashes()
        self.vocabulary, term = np.unique(hashes, return_inverse=True)
        place = np.arange(len(hashes)) - np.repeat(words.words[:-1], np.diff(words.words))
        parts = np.repeat(-(-np.diff(words.words) // SEGMENT), np.diff(words.words))
        length = np.repeat(np.diff(words.words), np.diff(words.words))
        pair = np.stack([words.row, place * parts // np.maximum(length, 1)])
        owners, segment = np.unique(pair, axis=1, return_inverse=True)
        self.item = owners[0]
        keys, count = np.unique(term * np.int64(len(self.item) or 1) + segment.ravel(), return_counts=True)
        self.term, self.segment = np.divmod(keys, np.int64(len(self.item) or 1))
        size = np.bincount(segment.ravel(), minlength=len(self.item))
        holds = np.bincount(self.term, minlength=len(self.vocabulary))
        rarity = np.log(1 + (len(self.item) - holds + 0.5) / (holds + 0.5))
        weight = rarity[self.term] * count * (K1 + 1) / (count + K1 * (1 - B + B * size[self.segment] / max(size.mean(), 1)) if len(size) else 1)
        self.share = weight / np.bincount(self.segment, weight, len(self.item))[self.segment]
        self.starts = np.searchsorted(self.term, np.arange(len(self.vocabulary) + 1))
        self.width = max(1, -(-len(self.item) // BLOCKS))
        self.most = np.zeros((len(self.vocabulary), BLOCKS), np.float32)
        np.maximum.at(self.most, (self.term, self.segment // self.width), self.share)
        self.parts = []  # for question and answer: each item's runs and the number of words in a run
        for k in (0, 1):
            part = _plain_words(pa.array([question_and_answer(t)[k] for _, t in items], pa.string()))
            runs, row = _runs(part, part.hashes())
            sizes = np.minimum(np.diff(part.words), RUN).tolist()
            self.parts.append([(np.unique(runs[a:b]), size) for a, b, size in zip(*_bounds(row, len(items)), sizes)])

    def search(self, terms: np.ndarray, block: int) -> dict[int, float]:
        """All segments of a block whose score for the query ``terms`` reaches the threshold (WAND)."""
        low, high = block * self.width, (block + 1) * self.width
        lists = []
        for t in terms[self.most[terms, block] > 0]:
            a, b = self.starts[t], self.starts[t + 1]
            a, b = a + np.searchsorted(self.segment[a:b], (low, high))
            lists.append([self.segment[a:b].tolist(), self.share[a:b].tolist(), 0, float(self.most[t, block])])
        found = {}
        while lists:
            lists.sort(key=lambda p: p[0][p[2]])
            bound, pivot = 0.0, None
            for p in lists:
                bound += p[3]
                if bound >= THRESHOLD - 1e-6:
                    pivot = p[0][p[2]]
                    break
            if pivot is None:
                break
            if lists[0][0][lists[0][2]] == pivot:
                score = sum(p[1][p[2]] for p in lists if p[0][p[2]] == pivot)
                if score >= THRESHOLD:
                    found[pivot] = score
                pivot += 1
            for p in lists:
                while p[2] < len(p[0]) and p[0][p[2]] < pivot:
                    p[2] += 1
            lists = [p for p in lists if p[2] < len(p[0])]
        return found

    def leaks(self, texts: pa.Array) -> list[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) of every leak in the texts."""
        words = _plain_words(texts)
        hashes = words.hashes()
        if not len(hashes) or not len(self.vocabulary):
            return []
        term = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[term] == hashes)
        halves = np.r_[0, np.cumsum(np.diff(words.words) // SEGMENT + 1)]
        row = words.row
        half = halves[row] + (np.arange(len(hashes)) - words.words[row]) // SEGMENT
        keys = np.unique(half[known] * np.int64(len(self.vocabulary)) + term[known])
        half, term = np.divmod(keys, np.int64(len(self.vocabulary)))
        if not len(half):
            return []
        bound = np.zeros((halves[-1] + 1, BLOCKS), np.float32)
        filled = np.flatnonzero(np.r_[True, half[1:] != half[:-1]])
        bound[half[filled]] = np.add.reduceat(self.most[term], filled, axis=0)
        both = bound[:-1].copy()
        both[:-1] += bound[1:-1]
        both[halves[1:] - 1] = bound[halves[1:] - 1]  # a text's last passage ends with the text
        best: dict[tuple[int, int], float] = {}
        for passage, block in np.argwhere(both >= THRESHOLD - 1e-3):
            text = int(np.searchsorted(halves, passage, "right") - 1)
            until = min(passage + 2, halves[text + 1])
            a, b = np.searchsorted(half, (passage, until))
            for segment, score in self.search(np.unique(term[a:b]), int(block)).items():
                key = text, int(self.item[segment])
                best[key] = max(best.get(key, 0.0), score)
        out = []
        for (text, item), score in best.items():
            a, b = words.words[text], words.words[text + 1]
            parts = [p[item] for p in self.parts]
            runs = {n: window_hashes(hashes[a:b], np.arange(max(b - a - n + 1, 0)), n) for n in {n for _, n in parts if n}}
            question, answer = (np.isin(wanted, runs[n]).mean() if n else 1.0 for wanted, n in parts)
            if min(question, answer) >= OVERLAP:
                out.append((text, item, score, float(question), float(answer)))
        return out


def _bounds(row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.searchsorted(row, np.arange(size)), np.searchsorted(row, np.arange(size), "right")


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Test items that stand in documents.

    Returns ``id_col``, ``item_col``, score, question_overlap and
    answer_overlap, one row per document and item.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    columns = StructType.fromDDL("item long, score double, question_overlap double, answer_overlap double")
    schema = StructType([rows.schema["id"], *columns])
    shards = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // SHARD_CHARS

    def against(shard: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(shards)) == shard)
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in part.collect()]))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = index.value.leaks(batch.column("text"))
                columns = list(zip(*found)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(columns[0], pa.int64())),
                        pa.array([index.value.items[i] for i in columns[1]], pa.int64()),
                        *(pa.array(c, pa.float64()) for c in columns[2:]),
                    ],
                    ["id", "item", "score", "question_overlap", "answer_overlap"],
                )

        return rows.mapInArrow(search, schema)

    found = reduce(DataFrame.union, map(against, range(shards)))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no test item; all columns stay. Rows without an id are kept."""
    leaked = store(find_leaks(docs, items, id_col, text_col).select(id_col).distinct(), "leaked")
    return docs.join(leaked, id_col, "left_anti").select(docs.columns)
