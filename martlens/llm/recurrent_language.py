"""Language identification by a bidirectional gated recurrent network over bytes.

Two small recurrent layers read each text forwards and backwards. At every byte
their states are turned into a probability for each language, and a document's
probabilities are the mean over its bytes. The network is fitted in numpy by
backpropagation through time on a bounded sample of labelled text windows
(``SAMPLE`` rows); prediction reads every byte of every text, in windows that are
processed side by side.

Null texts and texts without a letter are ``und`` with score 0. Rows without an id
or a language are predicted but not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlens.llm.text import read_texts, slices
from martlens.operators.sampling import below_hash_bound

UNITS = 8
WINDOW = 96
SAMPLE = 6000
STEPS = 260
BATCH = 256
_SIDE_BY_SIDE = 2048
_LETTER = regex.compile(r"\p{L}")


def new_network(languages: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Untrained weights; the gates are ordered update, reset, candidate."""
    rng = np.random.default_rng(seed)
    net = {"out": rng.normal(0, 0.3, (2 * UNITS, languages)), "bias": np.zeros(languages)}
    for side in ("f", "b"):
        net["in" + side] = rng.normal(0, 0.3, (256, 3 * UNITS))
        net["re" + side] = rng.normal(0, 0.35, (UNITS, 3 * UNITS))
    return {k: v.astype(np.float32) for k, v in net.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, x)
    np.exp(x, x)
    x += 1
    return np.reciprocal(x, x)


def _run(net, side: str, data: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one layer after each step of ``data`` (steps x windows)."""
    u = UNITS
    inputs, recur = net["in" + side], net["re" + side]
    states = np.zeros((len(data) + 1, data.shape[1], u), np.float32)
    for t, now in enumerate(data):
        h = states[t]
        x = inputs[now]
        gates = _sigmoid(x[:, : 2 * u] + h @ recur[:, : 2 * u])
        z, r = gates[:, :u], gates[:, u:]
        c = np.tanh(x[:, 2 * u :] + (r * h) @ recur[:, 2 * u :])
        states[t + 1] = h + z * (c - h)
        if keep is not None:
            keep.append((z, r, c))
    return states


def position_chances(net, data: np.ndarray) -> np.ndarray:
    """Probabilities of the languages at each position (steps x windows x languages)."""
    both = np.concatenate([_run(net, "f", data)[1:], _run(net, "b", data[::-1])[:0:-1]], 2)
    scores = both @ net["out"] + net["bias"]
    scores -= scores.max(2, keepdims=True)
    np.exp(scores, scores)
    return scores / scores.sum(2, keepdims=True)


def gradients(net, data: np.ndarray, mask: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over all unmasked positions, and its gradient by backpropagation through time."""
    u, kept = UNITS, {"f": [], "b": []}
    states = {"f": _run(net, "f", data, kept["f"]), "b": _run(net, "b", data[::-1], kept["b"])}
    both = np.concatenate([states["f"][1:], states["b"][:0:-1]], 2)
    scores = both @ net["out"] + net["bias"]
    scores -= scores.max(2, keepdims=True)
    chance = np.exp(scores)
    chance /= chance.sum(2, keepdims=True)
    columns = np.arange(len(label))
    loss = -(np.log(chance[:, columns, label] + 1e-12) * mask).sum() / mask.sum()
    wrong = chance.copy()
    wrong[:, columns, label] -= 1
    wrong *= mask[:, :, None] / mask.sum()
    grads = {"out": np.tensordot(both, wrong, ((0, 1), (0, 1))), "bias": wrong.sum((0, 1))}
    back = wrong @ net["out"].T
    for side, order, above in (("f", data, back[:, :, :u]), ("b", data[::-1], back[::-1, :, u:])):
        recur = net["re" + side]
        d_in, d_re = np.zeros_like(net["in" + side]), np.zeros_like(recur)
        dh = np.zeros_like(states[side][0])
        changes = np.empty((len(data), data.shape[1], 3 * u), np.float32)
        for t in range(len(data) - 1, -1, -1):
            h, (z, r, c) = states[side][t], kept[side][t]
            dh = dh + above[t]
            dc = dh * z * (1 - c * c)
            dz = dh * (c - h) * z * (1 - z)
            drh = dc @ recur[:, 2 * u :].T
            dr = drh * h * r * (1 - r)
            gate = np.concatenate([dz, dr], 1)
            d_re[:, : 2 * u] += h.T @ gate
            d_re[:, 2 * u :] += (r * h).T @ dc
            changes[t] = np.concatenate([gate, dc], 1)
            dh = dh * (1 - z) + drh * r + gate @ recur[:, : 2 * u].T
        np.add.at(d_in, order.ravel(), changes.reshape(-1, 3 * u))
        grads["in" + side], grads["re" + side] = d_in, d_re
    return float(loss), grads


def fit_network(texts: list[bytes], labels: np.ndarray, languages: int, steps: int = STEPS) -> dict[str, np.ndarray]:
    """Fit the network to labelled windows of text with Adam."""
    net = new_network(languages)
    data = np.zeros((WINDOW, len(texts)), np.uint8)
    mask = np.zeros(data.shape, np.float32)
    for i, t in enumerate(texts):
        data[: len(t[:WINDOW]), i] = np.frombuffer(t[:WINDOW], np.uint8)
        mask[: len(t[:WINDOW]), i] = 1
    rng = np.random.default_rng(1)
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, steps + 1):
        at = rng.integers(0, len(texts), BATCH)
        _, grads = gradients(net, data[:, at], mask[:, at], labels[at])
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            net[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def document_chances(net, texts: pa.Array) -> np.ndarray:
    """Mean probability of each language over all bytes of each text; zeros for empty texts."""
    read = read_texts(texts)
    sizes = np.diff(read.offsets)
    count = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(read)), count)
    start = read.offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    length = np.minimum(read.offsets[owner + 1] - start, WINDOW)
    out = np.zeros((len(read), len(net["bias"])))
    padded = np.append(read.data, np.zeros(WINDOW, np.uint8))
    order = np.argsort(-length, kind="stable")
    for lo in range(0, len(order), _SIDE_BY_SIDE):
        at = order[lo : lo + _SIDE_BY_SIDE]
        steps = np.arange(length[at].max())[:, None]
        inside = steps < length[at]
        chances = position_chances(net, np.where(inside, padded[start[at] + steps], 0))
        np.add.at(out, owner[at], np.einsum("tbl,tb->bl", chances, inside.astype(np.float32)))
    return out / np.maximum(sizes, 1)[:, None]


def predict_languages(
    docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Predict the language of every text, learning from labelled rows that are not held out.

    Returns ``id_col``, held_out, lang_pred and score (its mean probability).
    """
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(held_out(F.col(id_col)), F.lit(False)).alias("held_out"))
    place = F.pmod(F.xxhash64(id_col, text_col), F.greatest(F.length(text) - WINDOW, F.lit(1))) + 1
    known = docs.where(~F.coalesce(held_out(F.col(id_col)), F.lit(True)) & F.col(lang_col).isNotNull() & (F.length(text) > 0))
    known = known.select(
        F.xxhash64(id_col).alias("order"), F.substring(text, place, F.lit(WINDOW)).alias("text"), F.col(lang_col).alias("lang")
    )
    sample = below_hash_bound(known, "order", SAMPLE).orderBy("order", "text", "lang").limit(SAMPLE).toPandas()
    names = sorted(set(sample["lang"]))
    labels = np.array([names.index(x) for x in sample["lang"]], np.int64)
    net = fit_network([t.encode() for t in sample["text"]], labels, len(names)) if names else None
    shared = docs.sparkSession.sparkContext.broadcast((net, names))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, names = shared.value
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            spoken = np.array([bool(t and _LETTER.search(t)) for t in texts.to_pylist()], bool)
            chances = document_chances(net, texts) if names else np.zeros((len(texts), 1))
            best = chances.argmax(1)
            languages = [names[k] if s and names else "und" for k, s in zip(best, spoken)]
            score = np.where(spoken, np.clip(chances.max(1), 0, 1), 0.0).astype(float)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(languages, pa.string()), pa.array(score)],
                ["id", "held_out", "lang_pred", "score"],
            )

    schema = StructType([rows.schema["id"], *StructType.fromDDL("held_out boolean, lang_pred string, score double")])
    return rows.mapInArrow(predict, schema).withColumnRenamed("id", id_col)
