"""Spelling variants of words, found by products of letter-count blocks.

Words are dealt into blocks of equal length. Two words that differ by one
replaced letter have letter counts at a squared distance of two, and by one
inserted letter of one. So NumPy multiplies the letter counts of each block with
those of blocks of the same length and of the next: the product gives all squared
distances at once, and only the few pairs within reach are compared letter by
letter. Every pair of blocks is a row of its own, which Spark deals over tasks.

Rules: a word is a maximal run of ``A-Z a-z`` and ``U+00C0`` to ``U+00FF``, of which
only A-Z are lower-cased. Null and empty texts have none. Rows are counted as they
stand, so a repeated document counts its words again. A table without frequent
words gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.llm.tables import store

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_WORDS = 2048
BLOCK_LETTERS = 1 << 17


def count_words(docs: DataFrame, text_col: str, min_letters: int, min_count: int) -> DataFrame:
    """The words of all texts that are long and frequent enough, with their number of occurrences n."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(LETTERS), F.lit(0))).alias("run"))
    words = runs.where(F.length("run") >= min_letters).select(F.translate("run", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _blocks(words: DataFrame) -> DataFrame:
    """Words of equal length in rows of at most BLOCK_WORDS words, named by their first word."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, held = 0, []
        for batch in batches:
            for word in batch.column("word").to_pylist():
                if held and (len(word) != length or len(held) >= min(BLOCK_WORDS, 1 + BLOCK_LETTERS // length)):
                    yield pa.RecordBatch.from_pydict({"length": [length], "block": held[:1], "words": [held]})
                    held = []
                length = len(word)
                held.append(word)
        if held:
            yield pa.RecordBatch.from_pydict({"length": [length], "block": held[:1], "words": [held]})

    words = words.select("word", F.length("word").alias("length"))
    words = words.repartitionByRange("length", "word").sortWithinPartitions("length", "word").select("word")
    return words.mapInArrow(gather, "length long, block string, words array<string>")


def _letters(words: pa.Array) -> np.ndarray:
    """Code points of words of one length, a row each."""
    text = "".join(words.to_pylist()).encode("latin-1")
    return np.frombuffer(text, np.uint8).reshape(len(words), -1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squared distance of the letter counts of every word of ``a`` to those of every word of ``b``.

    |x|^2 + |y|^2 - 2xy is a single product of the counts with their squares beside them.
    Single precision holds all whole numbers up to 2**24, which is enough for words of 2,000 letters.
    """

    def counts(letters: np.ndarray) -> np.ndarray:
        at = np.arange(len(letters))[:, None] * 256 + letters
        return np.bincount(at.ravel(), minlength=len(letters) * 256).reshape(-1, 256)

    x, y = counts(a), counts(b)
    used = x.any(axis=0) | y.any(axis=0)
    x, y = x[:, used], y[:, used]
    exact = np.float32 if b.shape[1] <= 2000 else np.float64
    left = np.hstack([x, (x * x).sum(axis=1, keepdims=True), np.ones((len(x), 1), int)]).astype(exact)
    right = np.hstack([-2 * y, np.ones((len(y), 1), int), (y * y).sum(axis=1, keepdims=True)]).astype(exact)
    return left @ right.T


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows differ by exactly one replaced letter or, if ``long`` has one more, one inserted letter."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(axis=1) == 1
    front = np.logical_and.accumulate(short == long[:, :size], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= size


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every pair of near words between two blocks."""
    for batch in batches:
        for i in range(batch.num_rows):
            first, second = (batch.column(c)[i].values for c in ("words", "others"))
            a, b = _letters(first), _letters(second)
            reach = 2 if a.shape[1] == b.shape[1] else 1
            p, q = np.divmod(np.flatnonzero(squared_distances(a, b) == reach), len(b))
            near = one_edit_apart(a[p], b[q])
            p, q = first.take(pa.array(p[near])), second.take(pa.array(q[near]))
            yield pa.RecordBatch.from_arrays([p, q], ["word", "near"])
            if not batch.column("same")[i].as_py():
                yield pa.RecordBatch.from_arrays([q, p], ["word", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) that differ by exactly one inserted, deleted or replaced letter."""
    blocks = store(_blocks(words), "word-blocks")
    others = blocks.selectExpr("length", "block other", "words others")
    equal = blocks.join(others, "length").where("block <= other").selectExpr("words", "others", "block = other same")
    longer = blocks.join(others.withColumn("length", F.col("length") - 1), "length")
    pairs = equal.union(longer.select("words", "others", F.lit(False)))
    return pairs.repartition(F.xxhash64("words", "others")).mapInArrow(_compare, "word string, near string")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; every step doubles the distance covered."""
    roots = store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.selectExpr("word root", "root next")
        roots = store(
            roots.join(further, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "roots",
        )
        if not roots.where("moved").limit(1).count():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_variants(
    docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5, times: int = 5
) -> DataFrame:
    """Find for every word the much more frequent word that it is a variant of.

    Returns word, form (its most frequent near word, if that is at least ``times``
    as frequent; the first in code-point order of equally frequent ones), root (the
    last word that forms lead to), n, n_near (number of near words) and form_n.
    """
    words = store(count_words(docs, text_col, min_letters, min_count), "words")
    near = near_words(words).join(words.withColumnRenamed("word", "near").withColumnRenamed("n", "near_n"), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    likely = F.col("n") * times <= -F.col("best.less")
    forms = words.join(best, "word", "left").select(
        "word",
        F.when(likely, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(likely, -F.col("best.less")).alias("form_n"),
    )
    forms = store(forms, "forms")
    roots = _roots(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
