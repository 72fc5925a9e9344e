"""Document quality by a linear-chain conditional random field over lines.

Every line gets a label, good or bad, that depends on features of the line and of
its two neighbours and on the label before it. The weights are fitted on a sample of
labelled documents, taken whole: at most ``SAMPLE`` of them, and as many as hold
``SAMPLE_LINES`` lines together. All their lines take the document's label; chains
of labels are learned in pieces of ``CHAIN`` lines. The forward-backward algorithm gives each line's probability of
being good; a document's quality is their mean, weighted by line length.

Only lines with a word count. Null texts and texts without words are read as one
line without features. Labels with other values than 0 and 1 are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlens.llm.tables import store
from martlens.llm.text import read_texts, slices, window_hashes
from martlens.operators.sampling import below_hash_bound

SAMPLE = 4000
SAMPLE_LINES = 400_000
CHAIN = 50
FEATURES = 10
STEPS = 250
_MARKS = np.isin(np.arange(256), list(b"!?.,;:"))
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]=_~^\\/@+"))


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with a word, its length in bytes, and where each text's lines begin."""
    t = read_texts(texts)
    starts = np.union1d(np.flatnonzero(t.data == 10) + 1, t.offsets)
    first = np.unique(np.searchsorted(starts, t.starts, "right") - 1)
    lo, hi = starts[first], starts[np.minimum(first + 1, len(starts) - 1)]
    word_at = np.stack([np.searchsorted(t.starts, lo), np.searchsorted(t.starts, hi)])

    def counted(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(marks)
        return np.searchsorted(at, bounds[1]) - np.searchsorted(at, bounds[0])

    hashes, row = t.hashes(), t.row
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    triple = t.windows(3)
    again = np.zeros(len(hashes), bool)
    again[triple[pd.DataFrame({"r": row[triple], "w": window_hashes(hashes, triple, 3)}).duplicated().to_numpy()]] = True
    lines, size = np.stack([lo, hi]), np.maximum(hi - lo, 1)
    words = np.maximum(word_at[1] - word_at[0], 1)
    own = np.stack(
        [
            np.ones(len(lo)),
            np.log1p(words) / 4,
            np.minimum(size / words, 30) / 10,
            np.sqrt(counted(_SYMBOLS[t.data], lines) / size),
            np.sqrt(counted((t.data >= 65) & (t.data <= 90), lines) / size),
            np.sqrt(counted(_MARKS[t.data], lines) / size),
            np.sqrt(counted((t.data >= 48) & (t.data <= 57), lines) / size),
            np.sqrt(counted(same, word_at) / words),
            np.sqrt(counted(again, word_at) / words),
            np.minimum(words, 3) / 3,
        ],
        1,
    )
    bounds = np.searchsorted(lo, t.offsets)
    empty = np.flatnonzero(np.diff(bounds) == 0)
    own = np.insert(own, bounds[empty], 0.0, 0)
    size = np.insert(size, bounds[empty], 1)
    return own, size, bounds + np.r_[0, np.cumsum(np.diff(bounds) == 0)]


def with_neighbours(own: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's features, followed by those of the lines before and after it in its text."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    return np.hstack([own, before, after])


def marginals(score: np.ndarray, step: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts side by side.

    ``score`` is each line's score for good over bad, ``step`` the 2 x 2 scores of
    neighbouring labels. Returns the chance of good per line, and of each label
    pair for every line and the one before it (zeros for first lines).
    """
    size = np.diff(bounds)
    order = np.argsort(-size, kind="stable")
    begin, size = bounds[:-1][order], size[order]
    active = [int(np.searchsorted(-size, -t, "left")) for t in range(size[0] if len(size) else 0)]  # texts longer than t
    emit = np.stack([np.zeros(len(score)), score], 1)
    forward, backward = np.zeros((len(score), 2)), np.zeros((len(score), 2))
    for t, n in enumerate(active):
        at = begin[:n] + t
        forward[at] = emit[at]
        if t:
            forward[at] += np.logaddexp(forward[at - 1][:, :1] + step[0], forward[at - 1][:, 1:] + step[1])
    for t in range(len(active) - 2, -1, -1):
        at = begin[: active[t + 1]] + t
        ahead = backward[at + 1] + emit[at + 1]
        backward[at] = np.logaddexp(ahead[:, :1] + step[:, 0], ahead[:, 1:] + step[:, 1])
    both = forward + backward
    total = np.logaddexp(both[:, 0], both[:, 1])
    pairs = np.zeros((len(score), 2, 2))
    later = np.ones(len(score), bool)
    later[bounds[:-1]] = False
    at = np.flatnonzero(later)
    pairs[at] = np.exp(
        forward[at - 1][:, :, None] + step + (emit[at] + backward[at])[:, None, :] - total[at][:, None, None]
    )
    return np.exp(both[:, 1] - total), pairs


def fit_field(own: np.ndarray, bounds: np.ndarray, good: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the line features and of label pairs that make the given labels likeliest."""
    x = with_neighbours(own, bounds)
    label = np.repeat(good, np.diff(bounds))
    documents = len(good)
    bounds = np.union1d(bounds, np.concatenate([np.arange(a, b, CHAIN) for a, b in zip(bounds[:-1], bounds[1:])]))
    weight = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(weight), np.zeros_like(weight)
    later = np.ones(len(x), bool)
    later[bounds[:-1]] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[later], label[later]), 1)
    for k in range(1, steps + 1):
        chance, pairs = marginals(x @ weight[:-4], weight[-4:].reshape(2, 2), bounds)
        slope = np.r_[x.T @ (label - chance), (seen - pairs.sum(0)).ravel()] / documents - 1e-3 * weight
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        rate = 0.1 * min(1.0, 2 * (1 - k / (steps + 1)))
        weight += rate * mean / (1 - 0.9**k) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return weight[:-4], weight[-4:].reshape(2, 2)


def score_documents(weights: tuple[np.ndarray, np.ndarray], texts: pa.Array) -> np.ndarray:
    """The length-weighted mean chance that a text's lines are good."""
    own, size, bounds = line_features(texts)
    if len(texts) == 0:
        return np.zeros(0)
    chance, _ = marginals(with_neighbours(own, bounds) @ weights[0], weights[1], bounds)
    return np.add.reduceat(chance * size, bounds[:-1]) / np.add.reduceat(size, bounds[:-1])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        own, _, bounds = line_features(batch.column("text"))
        rows = [own[a:b].ravel() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("good"), pa.array(np.diff(bounds)), pa.array(rows, pa.list_(pa.float64()))],
            ["id", "good", "n", "lines"],
        )


def score_quality(
    docs: DataFrame, labels: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    threshold: float = 0.3,
) -> DataFrame:
    """Score the quality of every text, learning from labelled rows that are not held out.

    ``held_out`` turns an id column into a condition for the rows to learn nothing from.

    Returns ``id_col``, held_out, score and predicted (1 from ``threshold`` on).
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where("good IN (0, 1)")
    known = known.where(~F.coalesce(held_out(F.col("id")), F.lit(True)))
    known = below_hash_bound(known.distinct().withColumn("order", F.xxhash64("id")), "order", SAMPLE)
    chosen = known.orderBy("order", "id", "good").limit(SAMPLE).select("id", "good")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("id", "good", "text")
    schema = StructType([sample.schema["id"], *StructType.fromDDL("good int, n long, lines array<double>")])
    sample = store(sample.mapInArrow(_features, schema), "labelled-lines")
    upto = F.sum("n").over(Window.orderBy(F.xxhash64("id"), "id", "good").rowsBetween(Window.unboundedPreceding, 0))
    fitting = sample.select("id", "good", "n", upto.alias("upto")).where(F.col("upto") <= SAMPLE_LINES).select("id", "good").distinct()
    sample = sample.join(F.broadcast(fitting), ["id", "good"]).select("good", "lines").toPandas()
    if len(sample):
        lines = [np.asarray(x).reshape(-1, FEATURES) for x in sample["lines"]]
        weights = fit_field(np.vstack(lines), np.cumsum([0, *map(len, lines)]), sample["good"].to_numpy())
    else:
        weights = np.zeros(3 * FEATURES), np.zeros((2, 2))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            value = np.clip(score_documents(shared.value, batch.column("text")), 0, 1)
            predicted = pa.array((value >= threshold).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(value), predicted], ["id", "held_out", "score", "predicted"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out(F.col(id_col)), F.lit(False)).alias("held_out"))
    schema = StructType([rows.schema["id"], *StructType.fromDDL("held_out boolean, score double, predicted int")])
    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_col)
