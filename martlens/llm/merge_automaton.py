"""BPE encoding and decoding with an automaton compiled from the merge list.

The automaton reads token sequences and accepts exactly the tokenizations that
the merges produce. It starts with one state that every symbol leads back to.
Each merge (a, b) then adds a gadget: behind the arcs labelled a, the arc b is
removed, and wherever an arc a leaves, an arc ab is added that goes on like b.
All arcs with one label lead to one state, so a state is named by its label, and
an arc exists unless a gadget removed it or one it was derived from. Arcs are
looked up in this record once and then read from a transition table.

A word is encoded by the one accepted path that spells it: every prefix of a
word has at most one accepted path, so a dead end is never entered twice.
Decoding emits the labels of the arcs.

Reads tokenizer files of the ``tokenizers`` library with a BPE model that has
word ends, byte-level symbols and lower-casing. Null texts encode as no tokens.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlens.llm.text import slices

CACHED_CHARACTERS = 4_000_000
_WHITE = re.compile("[\t-\r \x85\xa0  -     　]+")


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class MergeAutomaton:
    """Encodes texts as, and decodes them from, the token ids of a tokenizer file."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in (self.ids | self.special).items()}
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = _byte_symbols()
        self.reach: dict[str, int] = {}  # the length of the longest token by its first three symbols
        for token in self.ids:
            token = token.removesuffix(self.end)
            self.reach[token[:3]] = max(self.reach.get(token[:3], 0), len(token))
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}
        for step, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self._add_gadget(step, self.ids[a], self.ids[b], self.ids[a + b])
        self.table: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.cached = 0  # characters of the words held in both
        self.known_pieces: dict[str, list[int]] = {}
        self._splitter = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

    def _add_gadget(self, step: int, a: int, b: int, merged: int) -> None:
        if merged in self.parts:
            raise ValueError(f"two merges make the token {self.labels[merged]!r}")
        self.removed[a, b] = step
        self.parts[merged] = (step, a, b)

    def arc(self, state: int, label: int) -> bool:
        """Whether an arc ``label`` leaves the state that arcs labelled ``state`` lead to."""
        found = self.table.get((state, label))
        if found is None:
            found = self.table[state, label] = self._find_arc(state, label)
        return found

    def _find_arc(self, state: int, label: int) -> bool:
        before = len(self.removed)
        while True:
            origin, until = state, before
            while True:
                if self.removed.get((origin, label), until) < until:
                    return False
                if origin not in self.parts:
                    break
                step, _, origin = self.parts[origin]
                until = min(until, step)
            if label not in self.parts:
                return True
            step, label, _ = self.parts[label]
            before = min(before, step + 1)

    def encode_piece(self, piece: str) -> list[int]:
        """The accepted path that spells one pre-split piece."""
        size, last = len(piece), len(piece) - 1
        ids, reach, table = self.ids, self.reach, self.table
        path: list[int] = []
        begun: list[tuple[int, int]] = []
        dead = set()
        start, stop = 0, reach.get(piece[:3], 2)
        while start < size:
            if stop >= size:
                stop = size
            while stop > start:
                token = ids.get(piece[start:stop] if stop <= last else piece[start:] + self.end)
                if token is not None and stop not in dead:
                    if not path:
                        break
                    allowed = table.get((path[-1], token))
                    if allowed or (allowed is None and self.arc(path[-1], token)):
                        break
                stop -= 1
            if stop > start:
                path.append(token)
                begun.append((start, stop))
                start, stop = stop, stop + reach.get(piece[stop : stop + 3], 2)
            elif path:
                dead.add(start)
                path.pop()
                start, stop = begun.pop()
                stop -= 1
            else:
                raise ValueError(f"the vocabulary cannot spell {piece!r}")
        return path

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of a run of text without white space."""
        lower = word.lower() if word.isascii() else "".join(c.lower() for c in word)
        out: list[int] = []
        for piece in self.pieces.findall(lower):
            path = self.known_pieces.get(piece)
            if path is None:
                path = self.encode_piece("".join([self.symbols[b] for b in piece.encode()]))
                self.known_pieces[piece] = path
            out += path
        self.cached += len(word)
        if self.cached > CACHED_CHARACTERS:
            self.known.clear()
            self.known_pieces.clear()
            self.cached = len(word)
        self.known[word] = result = tuple(out)
        return result

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens written out in it are recognised."""
        ids: list[int] = []
        start = 0
        if "<|" in text:
            for found in self._splitter.finditer(text):
                self._encode_plain(text[start : found.start()], ids)
                ids.append(self.special[found[0]])
                start = found.end()
        self._encode_plain(text[start:], ids)
        return ids

    def _encode_plain(self, text: str, ids: list[int]) -> None:
        """Append the token ids of a text without special tokens."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        known = self.known
        for word in _WHITE.split(text):
            ids += known.get(word) or self.encode_word(word)

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs, with a space between them."""
        return " ".join(map(self.labels.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def _compiled(definition: str) -> MergeAutomaton:
    return MergeAutomaton(definition)


def _map_texts(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, columns: str, describe) -> DataFrame:
    """Apply ``describe(automaton, texts)``, which returns the arrays of ``columns``, to every text."""
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text("utf-8"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _compiled(shared.value)
        for batch in slices(batches, "text"):
            made = describe(automaton, (t or "" for t in batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *made], ["id", *names])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    made = StructType.fromDDL(columns)
    names = made.names
    return rows.mapInArrow(apply, StructType([rows.schema["id"], *made])).withColumnRenamed("id", id_col)


def _token_ids(automaton: MergeAutomaton, texts: Iterator[str]) -> list[pa.Array]:
    return [pa.array([automaton.encode(t) for t in texts], pa.list_(pa.int32()))]


def _digests(automaton: MergeAutomaton, texts: Iterator[str]) -> list[pa.Array]:
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    rows = []
    for text in texts:
        ids = automaton.encode(text)
        rows.append((len(ids), sha(" ".join(map(str, ids))), sha(automaton.decode(ids))))
    return [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]


def _decoded(automaton: MergeAutomaton, texts: Iterator[str]) -> list[pa.Array]:
    encoded = [automaton.encode(t) for t in texts]
    return [pa.array(encoded, pa.list_(pa.int32())), pa.array(map(automaton.decode, encoded), pa.string())]


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``id_col``, token_ids."""
    return _map_texts(docs, tokenizer, id_col, text_col, "token_ids array<int>", _token_ids)


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the text decoded from them: ``id_col``, token_ids, decoded."""
    return _map_texts(docs, tokenizer, id_col, text_col, "token_ids array<int>, decoded string", _decoded)


def token_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens and SHA-256 digests of the ids and of the decoded text, for comparing runs.

    Returns ``id_col``, n_tokens, ids_sha256 (decimal ids joined by a space) and decoded_sha256.
    """
    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _map_texts(docs, tokenizer, id_col, text_col, columns, _digests)
