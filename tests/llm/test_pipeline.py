"""The five stages in a row, on a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from martlens.llm import benchmark_index, line_field
from tests.llm.test_operators import _prose


def test_pipeline_needs_only_the_documented_columns(spark, scratch):
    rng = random.Random(11)
    texts = [_prose(rng, 200) for _ in range(60)]
    item, shared = f"Question {_prose(rng, 20)}? The answer is {_prose(rng, 8)}.", _prose(rng, 80)
    texts += [texts[0], "$$$ " * 200, f"{texts[1][:600]} {item}", *(f"{_prose(rng, 150)} {shared}" for _ in range(2)), None, ""]
    rows = [(i, t, "en", "web") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == {*range(60), 63, 64}
    assert all(r["token_ids"] and r["lang"] == "en" for r in got.values())
    assert len(got[64]["token_ids"]) < 0.8 * len(got[63]["token_ids"])


def test_items_in_scripts_without_spaces():
    item = "中国最长的河流是长江它全长六千三百公里流经十一个省市"
    index = benchmark_index.ItemIndex([(7, item)])
    import pyarrow as pa

    found = index.leaks(pa.array([f"这是一篇关于地理的文章。{item}，最后注入东海。", "这是一篇关于长江和地理的普通文章", item]))
    assert {text for text, *_ in found} == {0, 2}


def test_all_lines_of_a_document_are_learned_from(spark):
    """Good and bad documents differ only after their first three hundred lines."""
    rng = random.Random(2)
    line = lambda: _prose(rng, 8).replace("\n", " ")
    texts = ["\n".join([*(line() for _ in range(300)), *((line() if i % 2 else "$$$ ### |||") for _ in range(300))]) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int")
    got = line_field.score_quality(docs, labels, lambda ids: ids % 5 == 0).collect()
    good, bad = ([r["score"] for r in got if r["doc_id"] % 2 == k] for k in (1, 0))
    assert min(good) > max(bad) + 0.1, (good, bad)
