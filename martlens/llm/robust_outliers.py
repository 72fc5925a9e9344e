"""Quality rules by robust multivariate outlier detection.

Every text is described by counts, which are turned into six statistics. For each
language and source the minimum-covariance-determinant method finds the centre and
scatter of the bulk of its documents: random blocks of the group each look for the
three quarters of their weight whose covariance has the smallest determinant, and
the blocks' moments are added up. A document is rejected when its Mahalanobis
distance from its group is large.

The scatter is scaled up from the bulk to the whole group and averaged with that
within all groups, so that a group of much alike texts doesn't make its others
outliers; ``PRIOR_ROWS`` rows of the corpus's mean settle small groups. To it comes
each document's own sampling variance: a text of 60 words has odd shares more
easily than one of 6,000. It follows from the counts (the root of a count varies
by a quarter) and not from any labels.

All documents take part, none is sampled: a group with most of the rows is only
spread over more blocks. Documents with equal statistics have a weight of one plus
the logarithm of their number, so a text copied a thousand times counts more than
one, but can't become the norm of its group.

Null texts have no words and fail the base rules; a null language or source is a
group of its own; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from martlens.llm.tables import store
from martlens.llm.text import count_between, read_texts, slices, window_hashes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
STATISTICS = 6
BLOCK_ROWS = 4000
BULK = 0.75
PRIOR_ROWS = 50
POOLED = 0.5
# Chi-squared with six degrees of freedom: the bulk's scatter is this much smaller than the whole's
# (0.75 over the share of eight degrees below the 0.75 quantile), and the 0.999 quantile.
WHOLE_TO_BULK = 1.36
CUTOFF = 22.46


def count_text(texts: pa.Array) -> np.ndarray:
    """The ``COUNTS`` of each text, one row per text."""
    t = read_texts(texts)
    byte = t.data
    in_word = np.zeros(len(byte) + 1, np.int8)
    in_word[t.starts] += 1
    in_word[t.ends] -= 1
    in_word = np.cumsum(in_word, dtype=np.int8)[:-1].astype(bool)
    row = t.row

    lines = np.union1d(np.flatnonzero(byte == 10) + 1, t.offsets[:-1])
    ends = np.r_[lines[1:], len(byte)]
    ends = ends - ((ends > lines) & (byte[np.maximum(ends - 1, 0)] == 10)) if len(byte) else ends
    used = np.searchsorted(t.starts, ends) > np.searchsorted(t.starts, lines)
    lines, ends = lines[used], ends[used]
    owner = np.searchsorted(t.offsets, lines, "right") - 1
    copies = pd.DataFrame({"row": owner, "line": t.hash_spans(lines, ends)}).duplicated().to_numpy()

    first = t.windows(3)
    triples = pd.DataFrame({"row": row[first], "words": window_hashes(t.hashes(), first, 3)})
    again = first[triples.duplicated(keep=False).to_numpy()]
    repeated = np.zeros(len(t.starts), bool)
    for k in range(3):
        repeated[again + k] = True

    capital = (byte >= 65) & (byte <= 90)
    mark = np.isin(byte, list(b"!?.,;:"))
    return np.stack(
        [
            np.diff(t.words),
            t.sums(in_word & ((byte & 0xC0) != 0x80)),
            t.sums(SYMBOLS[byte]),
            np.bincount(owner[copies], minlength=len(t)),
            count_between(repeated, t.words),
            t.sums(capital),
            t.sums(mark),
        ],
        1,
    ).astype(np.int64)


def statistics(counts: np.ndarray) -> np.ndarray:
    """Six statistics of about equal spread; short texts are drawn towards the usual values."""
    words, chars, symbols, lines, repeats, capitals, marks = counts.T.astype(float)
    share = lambda part, whole, usual, weight: np.sqrt((part + usual * weight) / (whole + weight))
    return np.stack(
        [
            (chars + 5.5 * 50) / (words + 50),
            share(symbols, words, 0.01, 50),
            share(lines, words, 0.001, 100),
            share(repeats, words, 0.02, 100),
            share(capitals, chars, 0.03, 200),
            share(marks, words, 0.15, 50),
        ],
        1,
    )


def sampling_variance(words: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """How much each statistic of a text with so many words and characters varies by chance.

    Word lengths vary by about six. A repeated triple adds six words at a time.
    """
    words, chars = np.asarray(words, float), np.asarray(chars, float)
    root = lambda whole: 0.25 / whole
    return np.stack(
        [6 / (words + 50), root(words + 50), root(words + 100), 6 * root(words + 100), root(chars + 200), root(words + 50)], -1
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        counts = count_text(batch.column("text"))
        x = statistics(counts)
        listed = pa.ListArray.from_arrays(np.arange(0, x.size + 1, STATISTICS, dtype=np.int32), x.ravel())
        others = [batch.column(c) for c in ("id", "lang", "source")]
        yield pa.RecordBatch.from_arrays([*others, *map(pa.array, counts.T), listed], ["id", "lang", "source", *COUNTS, "x"])


def weighted_scatter(x: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of weighted points."""
    mean = weight @ x / weight.sum()
    d = x - mean
    return mean, (d * weight[:, None]).T @ d / weight.sum()


def smallest_determinant(x: np.ndarray, weight: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The points with ``BULK`` of the weight whose covariance determinant is smallest, by concentration steps."""
    usual = sampling_variance(500, 2500)
    floor = np.diag(usual / 100)  # keeps the scatter of equal points invertible

    def nearest(distance: np.ndarray) -> np.ndarray:
        order = np.argsort(distance, kind="stable")
        upto = np.searchsorted(np.cumsum(weight[order]), BULK * weight.sum() * (1 - 1e-9))
        return np.sort(order[: upto + 1])

    best, least = np.arange(len(x)), np.inf
    starts = [nearest(((x - np.median(x, 0)) ** 2 / usual).sum(1))]
    starts += [rng.permutation(len(x))[: 2 * STATISTICS] for _ in range(8)]
    for chosen in starts:
        for _ in range(12):
            mean, scatter = weighted_scatter(x[chosen], weight[chosen])
            d = x - mean
            after = nearest(np.einsum("ij,jk,ik->i", d, np.linalg.inv(scatter + floor), d))
            if np.array_equal(after, chosen):
                break
            chosen = after
        value = np.linalg.slogdet(weighted_scatter(x[chosen], weight[chosen])[1] + floor)[1]
        if value < least:
            best, least = chosen, value
    return best


_MOMENTS = [f"m{i}" for i in range(1 + STATISTICS + STATISTICS**2)]


def _bulk_moments(rows: pd.DataFrame) -> pd.DataFrame:
    x, weight = np.stack(rows["x"].to_numpy()), 1 + np.log(rows["copies"].to_numpy(float))
    order = np.lexsort(x.T)
    x, weight = x[order], weight[order]
    bulk = smallest_determinant(x, weight, np.random.default_rng(len(x)))
    x, weight = x[bulk], weight[bulk]
    moments = np.r_[weight.sum(), weight @ x, ((x * weight[:, None]).T @ x).ravel()]
    return pd.DataFrame([[rows["lang"].iloc[0], rows["source"].iloc[0], *moments]], columns=["lang", "source", *_MOMENTS])


def fit_groups(measured: DataFrame) -> DataFrame:
    """Moments of the bulk of every language and source (lang, source, own, overall).

    ``overall`` has the weight and sums of all groups and the scatter within them.
    """
    group = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    points = measured.where("n_words >= 50").select(*group, "x").groupBy("lang", "source", "x")
    points = store(points.agg(F.count("*").alias("copies")), "points")
    # Stored, so that Spark knows its size and broadcasts it: joining by language and
    # source would bring a large group together in one task.
    sizes = store(points.groupBy("lang", "source").agg(F.count("*").alias("rows")), "group-sizes")
    block = F.expr(f"pmod(xxhash64(x), ceil(rows / {BLOCK_ROWS}))")
    schema = "lang string, source string, " + ", ".join(f"{m} double" for m in _MOMENTS)
    blocks = (
        points.join(sizes, ["lang", "source"])
        .withColumn("block", block)
        .repartition("lang", "source", "block")
        .groupBy("lang", "source", "block")
        .applyInPandas(_bulk_moments, schema)
    )
    groups = store(blocks.groupBy("lang", "source").agg(*(F.sum(m).alias(m) for m in _MOMENTS)), "groups")
    sums = _MOMENTS[1 : 1 + STATISTICS]
    within = [
        F.sum(F.col(m) - F.col(sums[i // STATISTICS]) * F.col(sums[i % STATISTICS]) / F.col("m0"))
        for i, m in enumerate(_MOMENTS[1 + STATISTICS :])
    ]
    overall = groups.agg(*(F.sum(m) for m in _MOMENTS[: 1 + STATISTICS]), *within).first()
    return store(
        groups.select("lang", "source", F.array(*_MOMENTS).alias("own"), F.array(*(F.lit(v or 0.0) for v in overall)).alias("overall")),
        "scatter",
    )


def _centre_and_scatter(own: np.ndarray, overall: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    square = (STATISTICS, STATISTICS)
    mean, usual = own[1 : 1 + STATISTICS] / own[0], overall[1 : 1 + STATISTICS] / overall[0]
    scatter = own[1 + STATISTICS :].reshape(square) / own[0] - np.outer(mean, mean)
    within = overall[1 + STATISTICS :].reshape(square) / overall[0]
    share = own[0] / (own[0] + PRIOR_ROWS)
    return share * mean + (1 - share) * usual, WHOLE_TO_BULK * ((1 - POOLED) * scatter + POOLED * within)


@F.pandas_udf(DoubleType())
def squared_distance(x: pd.Series, words: pd.Series, chars: pd.Series, own: pd.Series, overall: pd.Series) -> pd.Series:
    """Squared Mahalanobis distance of each point from its group; 0 without any group."""
    out = np.zeros(len(x))
    keys = pd.factorize(own.map(lambda v: b"" if v is None else np.asarray(v).tobytes()))[0]
    for k in range(keys.max() + 1 if len(keys) else 0):
        at = np.flatnonzero(keys == k)
        if own.iloc[at[0]] is None:
            continue
        mean, scatter = _centre_and_scatter(*(np.asarray(v.iloc[at[0]], float) for v in (own, overall)))
        d = np.stack(x.iloc[at].to_numpy()) - mean
        chance = sampling_variance(words.iloc[at], chars.iloc[at])[:, :, None] * np.eye(STATISTICS)
        out[at] = np.einsum("ij,ij->i", d, np.linalg.solve(scatter + chance, d[:, :, None])[:, :, 0])
    return pd.Series(out)


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Apply the base rules and the outlier test to every document.

    Returns ``id_col``, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and distance. A text fails the base rules
    with under 50 words, or when over half its words lie in repeated triples.
    """
    measured = measure(docs, id_col, text_col, lang_col, source_col)
    judged = _with_verdict(measured, fit_groups(measured))
    return judged.select(F.col("id").alias(id_col), *COUNTS[:5], "base_failed", "kept", "distance")


def measure(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """The counts and statistics of every document, stored."""
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.col(lang_col).cast("string").alias("lang"), F.col(source_col).cast("string").alias("source"),
    )
    columns = StructType.fromDDL("lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS) + ", x array<double>")
    return store(rows.mapInArrow(_measure, StructType([rows.schema["id"], *columns])), "measured")


def _with_verdict(measured: DataFrame, groups: DataFrame) -> DataFrame:
    groups = groups.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    match = (F.coalesce("lang", F.lit("")) == F.col("of_lang")) & (F.coalesce("source", F.lit("")) == F.col("of_source"))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return (
        measured.join(groups, match, "left")
        .withColumn("distance", F.sqrt(squared_distance("x", "n_words", "word_chars", "own", "overall")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("distance") <= float(np.sqrt(CUTOFF))))
    )


def keep_good_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """The rows of ``docs`` that pass; all columns stay. Rows without an id are kept."""
    verdicts = judge_quality(docs, id_col, text_col, lang_col, source_col)
    rejected = store(verdicts.where("NOT kept").select(id_col).distinct(), "rejected")
    return docs.join(rejected, id_col, "left_anti").select(docs.columns)
