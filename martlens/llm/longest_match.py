"""Token counts by greedy longest match, in one pass over the text.

The vocabulary is a trie. Where a node has no child for the next byte, the
greedy split of the node's string is already decided up to a shorter suffix: the
failure link leads to the node of that suffix, and the number of tokens popped on
the way was counted when the automaton was built. So every byte moves forward once
or follows links that pop tokens, and no token is ever built.

The vocabulary holds every single byte, so that each text can be split. Words are
split off first by a pattern, as the tokenizer that the vocabulary belongs to does.
Null texts have no tokens.
"""

from __future__ import annotations

import base64
import functools
from collections import deque
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlens.llm.text import slices

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 200_000


class LongestMatch:
    """Counts the tokens of greedy longest matching over a vocabulary of byte strings."""

    def __init__(self, vocabulary: list[bytes], words: str = WORDS) -> None:
        self.words = regex.compile(words)
        self.child: list[dict[int, int]] = [{}]
        depth, token = [0], [False]
        for text in vocabulary:
            node = 0
            for byte in text:
                if byte not in self.child[node]:
                    self.child[node][byte] = len(self.child)
                    self.child.append({})
                    depth.append(depth[node] + 1)
                    token.append(False)
                node = self.child[node][byte]
            token[node] = True
        if len(self.child[0]) < 256 or not all(token[n] for n in self.child[0].values()):
            raise ValueError("the vocabulary needs every single byte")
        self.link = [0] * len(self.child)
        self.popped = [0] * len(self.child)
        self._link_failures(token)
        self.known: dict[str, int] = {}

    def _link_failures(self, token: list[bool]) -> None:
        """Set link and popped of every node, parents first.

        A token pops itself and leaves nothing. Any other node goes on from its
        parent's link: follow links, adding what they pop, until the last byte fits.
        """
        queue = deque((0, byte, node) for byte, node in self.child[0].items())
        while queue:
            parent, byte, node = queue.popleft()
            if token[node]:
                self.link[node], self.popped[node] = 0, 1
            else:
                at, popped = self.link[parent], self.popped[parent]
                while byte not in self.child[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                self.link[node], self.popped[node] = self.child[at][byte], popped
            queue.extend((node, b, n) for b, n in self.child[node].items())

    def count_bytes(self, text: bytes) -> int:
        """Number of tokens of one pre-split piece."""
        child, link, popped = self.child, self.link, self.popped
        node = count = 0
        for byte in text:
            while byte not in child[node]:
                count += popped[node]
                node = link[node]
            node = child[node][byte]
        while node:
            count += popped[node]
            node = link[node]
        return count

    def count(self, text: str) -> int:
        """Number of tokens of a whole text."""
        known, total = self.known, 0
        for word in self.words.findall(text):
            n = known.get(word)
            if n is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                n = known[word] = self.count_bytes(word.encode())
            total += n
        return total


@functools.lru_cache(maxsize=2)
def _compiled(ranks: bytes) -> LongestMatch:
    return LongestMatch([base64.b64decode(line.split()[0]) for line in ranks.splitlines() if line])


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Greedy token counts of every text: ``id_col``, n_bytes, n_tokens.

    ``vocabulary`` is a rank file: one base64 token and its rank per line.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _compiled(shared.value)
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            counts = pa.array([automaton.count(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, counts], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["id"], *StructType.fromDDL("n_bytes long, n_tokens long")])
    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_col)
