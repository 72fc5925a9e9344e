"""Language-model scoring of texts by context-tree weighting over bytes.

Each byte is predicted as eight binary decisions. For every decision the model
keeps, for each context of zero to ``DEPTH`` preceding bytes, how often either bit
followed in the training texts. A context's own estimate (Krichevsky-Trofimov)
and the product of its longer contexts are mixed half and half from the deepest
level up, which weighs all depths by how well they code the training texts. The
score of a text is the logarithm of its probability, its code length with the
sign changed.

Every context of the training texts is in the tree, however rare, so the tree grows
with them. It is split by the last ``SPLIT`` bytes of the context: a task holds all
longer contexts of its share, and only the shorter ones, whose number has a fixed
bound, are held as a whole. Bytes that make up at least one ``COMMON_BYTES``-th of the
training texts together with their context are scored from a broadcast table, and all
others are sent to the task that holds their context. Likewise, word counts of at
least one ``COMMON_WORDS``-th of all tokens are broadcast and the rest joined.

Texts are read as lower-case words with one space between them and an end mark.
Null texts and texts without words consist of the end mark. Rows without an id
are scored but not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlens.llm.tables import store
from martlens.llm.text import LOWER, Texts, read_texts, slices

DEPTH = 6
SPLIT = 3
SHARE = 1 << 18  # distinct contexts with their next byte in one task, on average
COMMON_BYTES = 1 << 24
COMMON_WORDS = 1 << 20
END = 10  # the byte that closes every text, and the context before its first byte
END_WORD = 0  # stands for the end mark among word hashes
_HELD = 2_000_000

Counts = tuple[np.ndarray, np.ndarray]  # ascending keys and how often each occurs


def byte_contexts(words: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every byte to predict with the ``DEPTH`` bytes before it, packed into one number.

    The predicted byte is the lowest and the byte just before it the highest, so
    that sorted keys keep contexts with the same ending together. Also returns
    where each text begins.
    """
    sizes = np.diff(words.words)
    starts, lengths = words.starts, words.ends - words.starts + 1
    first = np.cumsum(np.r_[0, lengths])
    at = np.arange(first[-1]) + np.repeat(starts - first[:-1], lengths)
    stream = np.append(words.data, 0)[at]
    stream[first[1:] - 1] = 32
    stream[first[words.words[1:][sizes > 0]] - 1] = END
    empty = np.flatnonzero(sizes == 0)
    bounds = first[words.words]
    stream = np.insert(stream, bounds[empty], END)
    bounds = bounds + np.r_[0, np.cumsum(sizes == 0)]
    packed = np.zeros((len(stream), 8), np.uint8)
    packed[:, 0] = stream
    for back in range(1, DEPTH + 1):
        packed[back:, DEPTH + 1 - back] = stream[:-back]
    for place in range(DEPTH):  # contexts that reach back beyond the first byte of their text
        packed[bounds[:-1][np.diff(bounds) > place] + place, 1 : DEPTH + 1 - place] = END
    return packed.view("<i8").ravel(), bounds


def at_depth(keys: np.ndarray, depth: int) -> np.ndarray:
    """Packed keys with only the last ``depth`` bytes of their context."""
    return keys >> 8 * (DEPTH + 1 - depth) << 8 | keys & 255


def _paths(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight nodes that each packed byte passes in its context, and the bit that follows each."""
    context, byte = keys >> 8 << 8, keys & 255
    nodes = np.concatenate([context | 1 << k | byte >> 8 - k for k in range(8)])
    return nodes, np.concatenate([byte >> 7 - k & 1 for k in range(8)])


def _parents(nodes: np.ndarray) -> np.ndarray:
    """The same nodes in the context that is one byte shorter."""
    return nodes >> 16 << 8 | nodes & 255


def word_keys(words: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of every text with its end mark, and where each text's begin."""
    keys = np.insert(words.hashes().view(np.int64), words.words[1:], END_WORD)
    return keys, words.words + np.arange(len(words.words))


def _count(keys_of):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of distinct keys, combined before they leave the task."""
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def combined() -> tuple[np.ndarray, np.ndarray]:
            keys, where = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            return keys, np.bincount(where, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)

        for batch in slices(batches, "text"):
            held.append(np.unique(keys_of(read_texts(batch.column("text"), LOWER))[0], return_counts=True))
            if sum(len(k) for k, _ in held) > _HELD:
                held = [combined()]
                if len(held[0][0]) > _HELD // 2:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, held.pop())], ["key", "n"])
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, combined())], ["key", "n"])

    return count


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - sum(np.log(x + k) for k in range(8))


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a bit sequence with these counts by the Krichevsky-Trofimov estimator."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def _levels(keys: np.ndarray, counts: np.ndarray, number: int) -> list[Counts]:
    """The counts of packed contexts and of the ``number - 1`` next shorter ones, shortest first."""
    order = np.argsort(keys)
    grams = [(keys[order], counts[order])]
    while len(grams) < number:
        short, where = np.unique(_parents(grams[0][0]), return_inverse=True)
        grams.insert(0, (short, np.bincount(where, grams[0][1], len(short))))
    return grams


def _rise(grams: list[Counts], below: tuple | None = None) -> tuple[list[tuple], tuple]:
    """Weigh every node against its longer contexts, from the deepest level up.

    ``below`` is the level under the last one: its nodes, their mixed log
    probabilities, ones and totals. Also returns the same of the first level.
    """
    levels: list[tuple] = []
    for keys, counts in reversed(grams):
        paths, bits = _paths(keys)
        nodes, where = np.unique(paths, return_inverse=True)
        count = np.tile(counts.astype(float), 8)
        ones, total = np.bincount(where, count * bits, len(nodes)), np.bincount(where, count, len(nodes))
        own = mixed = _log_estimate(total - ones, ones)
        stop = np.ones(len(nodes))
        if below is not None:
            lower, log_mixed, lower_ones, lower_total = below
            at = np.searchsorted(nodes, _parents(lower))
            add = lambda x: np.bincount(at, x, len(nodes))
            rest_ones, rest = ones - add(lower_ones), total - add(lower_total)
            longer = add(log_mixed) + _log_estimate(np.maximum(rest - rest_ones, 0), np.maximum(rest_ones, 0))
            mixed = np.logaddexp(own, longer) - np.log(2)
            stop = np.exp(np.minimum(own - mixed - np.log(2), 0))
        levels.append((nodes, (ones + 0.5) / (total + 1), stop, where, bits))
        below = nodes, mixed, ones, total
    return levels[::-1], below


@dataclass
class ContextTree:
    """The chance of a one at every node, and the log probability of every byte seen in a context.

    A node's key is its context followed by the bits of the byte so far, led by
    a 1. Its chance mixes the estimates of the node and of all shorter contexts,
    each by the weight of stopping there, as the node is the longest known.
    """

    nodes: list[tuple[np.ndarray, np.ndarray]]
    bytes: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, grams: list[Counts]) -> ContextTree:
        """``grams[d]``: packed (context of d bytes, next byte), ascending, and their counts."""
        return cls.descend(grams, _rise(grams)[0])[0]

    @classmethod
    def descend(cls, grams: list[Counts], levels: list[tuple], above: tuple | None = None) -> tuple[ContextTree, tuple]:
        """Mix the estimates of weighed ``levels`` from the shortest context on.

        ``above`` is the level before them: its nodes, the chance mixed so far and
        the weight left for longer contexts. Also returns the same of the last level.
        """
        tree = cls([], [])
        for (keys, _), (nodes, one, stop, where, bits) in zip(grams, levels):
            mixed, rest = np.zeros(len(nodes)), np.ones(len(nodes))
            if above is not None:
                at = np.searchsorted(above[0], _parents(nodes))
                mixed, rest = above[1][at], above[2][at]
            above = nodes, mixed + rest * stop * one, rest * (1 - stop)
            chance = above[1] + above[2] * one
            tree.nodes.append((nodes, chance.astype(np.float32)))
            logs = np.log(np.where(bits, chance[where], 1 - chance[where]))
            tree.bytes.append((keys, logs.reshape(8, -1).sum(0).astype(np.float32)))
        return tree, above

    def log_chance(self, keys: np.ndarray) -> np.ndarray:
        """Natural log probability of each packed byte after its context."""
        out = np.full(len(keys), np.nan)
        left = np.arange(len(keys))
        for depth in range(len(self.bytes) - 1, -1, -1):
            seen, logs = self.bytes[depth]
            if len(seen):
                wanted = at_depth(keys[left], depth)
                at = np.searchsorted(seen, wanted)
                here, before = np.minimum(at, len(seen) - 1), np.maximum(at - 1, 0)
                found = seen[here] == wanted
                out[left[found]] = logs[here[found]]
                left = left[(seen[here] >> 8 != wanted >> 8) & (seen[before] >> 8 != wanted >> 8)]
        new = np.flatnonzero(np.isnan(out))  # bytes that never followed their longest known context
        paths, bits = _paths(keys[new])
        chance = np.full(len(paths), 0.5)
        left = np.arange(len(paths))
        for depth in range(len(self.nodes) - 1, -1, -1):
            nodes, chances = self.nodes[depth]
            if len(nodes):
                wanted = at_depth(paths[left], depth)
                at = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
                found = nodes[at] == wanted
                chance[left[found]] = chances[at[found]]
                left = left[~found]
        out[new] = np.log(np.where(bits, chance, 1 - chance)).reshape(8, -1).sum(0)
        return out


def _table(df: DataFrame, *columns: str) -> tuple[np.ndarray, ...]:
    rows = df.select(*columns).toArrow()
    order = np.argsort(rows.column(0).to_numpy())
    return tuple(rows.column(c).to_numpy()[order] for c in columns)


@dataclass
class ShortContexts:
    """The tree of all contexts shorter than ``SPLIT`` bytes, to which tasks add their longer ones."""

    tree: ContextTree
    last: tuple

    def extended(self, keys: np.ndarray, counts: np.ndarray) -> ContextTree:
        """The tree with all longer contexts of some endings, given by their counts at full depth."""
        grams = _levels(keys, counts, DEPTH + 1 - SPLIT)
        longer, _ = ContextTree.descend(grams, _rise(grams)[0], self.last)
        return ContextTree(self.tree.nodes + longer.nodes, self.tree.bytes + longer.bytes)


def _deal(rows: DataFrame, shares: int) -> DataFrame:
    """Bring all contexts with the same last ``SPLIT`` bytes into one partition."""
    return rows.repartition(shares, F.shiftright("key", 8 * (DEPTH + 1 - SPLIT)))


def _counts(batches: list[pa.RecordBatch]) -> Counts:
    if not batches:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows = pa.Table.from_batches(batches)
    return rows.column("key").to_numpy(), rows.column("n").to_numpy()


def _weigh_longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the shorter contexts need to know of the longer ones of this partition."""
    _, first = _rise(_levels(*_counts(list(batches)), DEPTH + 1 - SPLIT))
    yield pa.RecordBatch.from_arrays([*map(pa.array, first)], ["node", "mixed", "ones", "total"])


def fit_short_contexts(grams: DataFrame, shares: int) -> ShortContexts:
    """Build the upper part of the tree from counts of packed contexts (key, n)."""
    longer = _deal(grams, shares).mapInArrow(_weigh_longer, "node long, mixed double, ones double, total double")
    below = _table(longer, "node", "mixed", "ones", "total")
    context = F.shiftleft(F.shiftright("key", 8 * (DEPTH + 2 - SPLIT)), 8)
    short = grams.groupBy(context.bitwiseOR(F.col("key").bitwiseAND(255)).alias("key")).agg(F.sum("n").alias("n"))
    levels = _levels(*_table(short, "key", "n"), SPLIT)
    return ShortContexts(*ContextTree.descend(levels, _rise(levels, below)[0]))


def _score_common(short, least: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The log probability of every byte that was seen at least ``least`` times in its context."""
        keys, counts = _counts(list(batches))
        common = keys[counts >= least]
        logs = short.value.extended(keys, counts).log_chance(common)
        yield pa.RecordBatch.from_arrays([pa.array(common), pa.array(logs.astype(np.float32))], ["key", "log"])

    return score


def _score_rare(short):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of log probabilities by text. The counts of the partition's contexts come first, with no text."""
        held: list[pa.RecordBatch] = []
        tree = None
        for batch in batches:
            known = batch.num_rows - batch.column("n").null_count
            if known:
                held.append(batch.slice(0, known))
            if known == batch.num_rows:
                continue
            if tree is None:
                tree = short.value.extended(*_counts(held))
            asked = batch.slice(known)
            keys, where = np.unique(asked.column("key").to_numpy(), return_inverse=True)
            rows, owner = np.unique(asked.column("row").to_numpy(), return_inverse=True)
            sums = np.bincount(owner, tree.log_chance(keys)[where], len(rows))
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(sums)], ["row", "log"])

    return score


@dataclass
class _Common:
    """Ascending keys that are frequent enough for every task to hold, with a value each."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are held, and their values or else 0."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        return found, np.where(found, self.values[at], 0.0).astype(float)


def _lists(keys: np.ndarray, chosen: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The chosen keys of each text."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(chosen)][bounds].astype(np.int32), pa.array(keys[chosen]))


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words, common_bytes = shared.value
        for batch in slices(batches, "text"):
            words = read_texts(batch.column("text"), LOWER)
            keys, bounds = word_keys(words)
            found, logs = common_words.find(keys)
            contexts, ends = byte_contexts(words)
            distinct, where = np.unique(contexts, return_inverse=True)
            scored, chances = common_bytes.find(distinct)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("id", "row", "held_out")),
                    pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat(found.astype(np.int64), bounds[:-1])),
                    pa.array(np.add.reduceat(logs, bounds[:-1])),
                    pa.array(np.add.reduceat(chances[where], ends[:-1])),
                    _lists(keys, ~found, bounds),
                    _lists(contexts, ~scored[where], ends),
                ],
                ["id", "row", "held_out", "n_tokens", "known", "logs", "score", "rare", "rare_bytes"],
            )

    return score


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a context tree, beside a word-frequency model as a baseline.

    ``held_out`` turns an id column into a condition for the rows to learn nothing from.
    Returns ``id_col``, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score and score (log10 probabilities).
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.xxhash64(id_col, text_col).alias("row"),
        F.coalesce(held_out(F.col(id_col)), F.lit(False)).alias("held_out"),
    )
    training = rows.where("NOT held_out AND id IS NOT NULL").select("text")
    count = lambda keys_of, name: store(
        training.mapInArrow(_count(keys_of), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), name
    )
    grams, words = count(byte_contexts, "byte-contexts"), count(word_keys, "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common_words, counts = _table(words.where(F.col("n") >= tokens / COMMON_WORDS), "key", "n")

    share = docs.sparkSession.sparkContext.broadcast
    contexts, size = grams.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    shares = 1 + contexts // SHARE
    short = share(fit_short_contexts(grams, shares))
    common_bytes = _deal(grams, shares).mapInArrow(_score_common(short, size / COMMON_BYTES), "key long, log float")
    common = share((_Common(common_words, np.log10(counts + 0.5)), _Common(*_table(common_bytes, "key", "log"))))

    columns = (
        "row long, held_out boolean, n_tokens long, known long, logs double, score double, "
        "rare array<long>, rare_bytes array<long>"
    )
    scored = store(rows.mapInArrow(_score(common), StructType([rows.schema["id"], *StructType.fromDDL(columns)])), "scores")
    asked = scored.select(F.explode("rare_bytes").alias("key"), F.lit(None).cast("long").alias("n"), "row")
    asked = _deal(grams.select("key", "n", F.lit(None).cast("long").alias("row")).union(asked), shares)
    rare_bytes = asked.sortWithinPartitions(F.col("n").isNull()).mapInArrow(_score_rare(short), "row long, log double")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
    rare = rare.select(
        "row", F.col("n").isNotNull().cast("long").alias("more"), F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("logs"), F.lit(0.0).alias("log")
    ).union(rare_bytes.select("row", F.lit(0).cast("long"), F.lit(0.0), "log"))
    rare = rare.groupBy("row").agg(F.sum("more").alias("more"), F.sum("logs").alias("more_logs"), F.sum("log").alias("more_score"))
    copies = scored.groupBy("row").agg(F.count("*").alias("copies"))  # repeated rows count their rare keys together
    none = F.lit(0)
    return (
        scored.drop("rare", "rare_bytes")
        .join(rare.join(copies, "row"), "row", "left")
        .select(
            F.col("id").alias(id_col),
            "held_out",
            "n_tokens",
            (F.col("known") + F.coalesce(F.col("more") / F.col("copies"), none)).cast("long").alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (
                F.col("logs")
                + F.coalesce(F.col("more_logs") / F.col("copies"), none)
                - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))
            ).alias("base_score"),
            ((F.col("score") + F.coalesce(F.col("more_score") / F.col("copies"), none)) / float(np.log(10))).alias("score"),
        )
    )
