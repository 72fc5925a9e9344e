"""One job per text operator, applied to the whole tables of a folder.

The folder holds ``documents`` (doc_id, text, lang, source), ``pages`` (page_id,
url, html), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. Tokenizer files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm import (
    benchmark_index,
    context_tree,
    lattice_neighbours,
    line_field,
    longest_match,
    lsh_forest,
    merge_automaton,
    recurrent_language,
    repeated_windows,
    robust_outliers,
    site_style_tree,
    subvector_clusters,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int, part: int):
    """A condition that holds out one of ``parts`` equal parts of all ids, by checksum."""

    def held_out(ids: Column) -> Column:
        return F.crc32(ids.cast("string")) % parts == part

    return held_out


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = site_style_tree.extract_main_text(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", "n_chars")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of greedy longest-match tokens of every document."""
    return longest_match.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a context tree and by word frequencies."""
    return context_tree.score_texts(_table(spark, folder, "documents"), fold(5, 1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted from its bytes."""
    return recurrent_language.predict_languages(_table(spark, folder, "documents"), fold(4, 2))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, judged line by line."""
    return line_field.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), fold(5, 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source."""
    return robust_outliers.judge_quality(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Test items that stand in training documents."""
    return benchmark_index.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by near-equal wording (three-word shingles, similarity 0.85)."""
    return lsh_forest.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    return merge_automaton.token_digests(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of the rest."""
    return repeated_windows.removal_digests(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of all vectors, with distances and digests of their centroids."""
    return subvector_clusters.cluster_vectors(_table(spark, folder, "embeddings"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors grouped by near-equal direction (cosine 0.95)."""
    return lattice_neighbours.near_vectors(_table(spark, folder, "embeddings"))
