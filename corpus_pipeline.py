"""Prepare a corpus for language-model training: five stages from raw documents to token ids.

Each stage takes the documents that the one before kept, written as Parquet, and
``run`` applies them to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm import benchmark_index, lsh_forest, merge_automaton, repeated_windows, robust_outliers
from martlens.llm.jobs import tokenizer_file
from martlens.llm.tables import store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers of their language and source."""
    return robust_outliers.keep_good_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return lsh_forest.without_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    kept = repeated_windows.remove_repeats(docs)
    texts = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        texts["n_chars"] = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*(texts.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return benchmark_index.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; returns its other columns, token_ids and the text decoded from them."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("document")
    rows = docs.select(others, "text")
    encoded = merge_automaton.round_trip(rows, tokenizer_file("word_bpe_49k.json"), "document")
    return encoded.select("document.*", "token_ids", "decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("repeated passage removal", substring_dedup),
    ("benchmark decontamination", decontamination),
    ("token ids", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
