"""Each text operator against a brute-force version, an exact round trip or held-out labels.

All texts here are made up for the tests, odd ones included: null, empty, very
long, repeated and tied rows, and extra columns whose names clash with results.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from martlens.llm import (
    benchmark_index,
    context_tree,
    line_field,
    longest_match,
    lsh_forest,
    merge_automaton,
    recurrent_language,
    repeated_windows,
    robust_outliers,
    site_style_tree,
)
from martlens.llm.jobs import fold, tokenizer_file

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, id long, n_words string"


def _prose(rng: random.Random, words: int, vocabulary: int = 4000) -> str:
    parts = ("th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha")
    word = lambda: "".join(parts[int(d)] for d in str(rng.randrange(vocabulary)))
    return " ".join(word() + ("." if i % 11 == 10 else "") + ("\n" if i % 40 == 39 else "") for i in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    made = [_prose(rng, rng.randrange(60, 400)) for _ in range(60)]
    shared = _prose(rng, 90)
    edited = made[0].split(" ")
    edited[20] = "changed"
    odd = [None, "", " \n\t ", "one", "one two", "ONE two", "ünïcode ñ 日本語 🙂", "spam " * 3000, _prose(rng, 20_000)]
    return [*made, made[0], made[0].upper(), " ".join(edited), shared + " tail", "head " + shared, "x\n" + shared, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 9 else None, f"s{i % 2}", 7, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def _groups_by_all_pairs(texts) -> tuple[list[set], list[int]]:
    """Three-word shingles of each text, and the smallest index it reaches over similarities of 0.85."""
    sets = []
    for t in texts:
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = [new if g == old else g for g in group]
    return sets, group


def test_near_duplicates_match_all_pairs(docs, texts, nothing):
    sets, group = _groups_by_all_pairs(texts)
    got = _by_id(lsh_forest.near_duplicates(docs, shingle_words=3, percent=85))
    for i, s in enumerate(sets):
        assert (got[i]["n_shingles"], got[i]["component_id"], got[i]["kept"]) == (len(s), group[i], group[i] == i)
    assert lsh_forest.near_duplicates(nothing).count() == 0
    assert lsh_forest.without_near_duplicates(docs).columns == docs.columns


def test_near_duplicates_in_a_crowded_region(spark):
    """Hundreds of edits of one text, many of them close to only one or two others."""
    rng = random.Random(9)
    original = _prose(rng, 100).split()
    texts = []
    for i in range(400):
        words = list(original)
        for at in rng.sample(range(100), rng.randrange(2, 5)):
            words[at] = f"edit{rng.randrange(3)}"
        texts.append(" ".join(words))
    group = _groups_by_all_pairs(texts)[1]
    assert 20 < len(set(group)) < 380
    edits = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = _by_id(lsh_forest.near_duplicates(edits, shingle_words=3, percent=85))
    assert [got[i]["component_id"] for i in range(400)] == group


@pytest.mark.parametrize("bucket", [2000, 1])  # with 1, every bucket of two strings is dealt on by window
def test_repeated_windows_match_a_dictionary(docs, texts, nothing, monkeypatch, bucket):
    monkeypatch.setattr(repeated_windows, "BUCKET_STRINGS", bucket)
    first: dict[tuple, int] = {}
    got = _by_id(repeated_windows.removal_digests(docs))
    for i, t in enumerate(texts):
        words = re.findall(WORD, t or "")
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone[k : k + 50] = True
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        digest = hashlib.sha256(kept.encode()).hexdigest()
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_sha256"]) == (len(words), gone.sum(), digest)
    assert repeated_windows.removal_digests(nothing).count() == 0


def test_merge_automaton_equals_the_tokenizer(docs, texts, nothing):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = _by_id(merge_automaton.round_trip(docs, path))
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i]["token_ids"] == ids
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert merge_automaton.token_digests(nothing, path).count() == 0


def test_merge_automaton_on_random_strings():
    path = tokenizer_file("word_bpe_49k.json")
    library, automaton = Tokenizer.from_file(path), merge_automaton.MergeAutomaton(open(path, encoding="utf-8").read())
    rng = random.Random(1)
    made = ["".join(rng.choice("aaabeinorst'.!1 É\x1cΣ") for _ in range(40)) for _ in range(3000)]
    made += ["a<|endoftext|>b", "<|startoftext", "x\x85y\xa0z"]
    for text in made:
        assert automaton.encode(text) == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_merge_automaton_on_many_special_tokens():
    path = tokenizer_file("word_bpe_49k.json")
    library, automaton = Tokenizer.from_file(path), merge_automaton.MergeAutomaton(open(path, encoding="utf-8").read())
    text = "one<|endoftext|> Two é<|startoftext|>" * 3000
    assert automaton.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_longest_match_counts_greedy_tokens():
    rng = random.Random(2)
    singles = [bytes([b]) for b in range(256)]
    for _ in range(30):
        extra = {bytes(rng.choice(b"abc") for _ in range(rng.randrange(2, 7))) for _ in range(12)}
        automaton = longest_match.LongestMatch([*singles, *extra])
        for _ in range(40):
            text = bytes(rng.choice(b"abcd") for _ in range(rng.randrange(0, 25)))
            at = count = 0
            while at < len(text):
                at += max((len(t) for t in extra if text.startswith(t, at)), default=1)
                count += 1
            assert automaton.count_bytes(text) == count


def test_token_counts_of_odd_rows(docs, nothing):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    got = _by_id(longest_match.count_tokens(docs, path))
    assert all((r["n_tokens"] == 0) == (r["n_bytes"] == 0) and r["n_tokens"] <= r["n_bytes"] for r in got.values())
    assert longest_match.count_tokens(nothing, path).count() == 0


def test_text_counts_match_plain_python(texts):
    got = robust_outliers.count_text(pa.array(texts, pa.string()))
    for row, t in zip(got, texts):
        t = t or ""
        w = re.findall(WORD, t)
        triples = Counter(zip(w, w[1:], w[2:]))
        again = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if triples[x] > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if re.search(WORD, x)]
        symbols = len(re.findall(r"[#*$%&|<>]", t))
        assert row[:5].tolist() == [len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(again)]


def test_quality_rules_reject_junk_only(spark, nothing):
    rng = random.Random(6)
    good = [_prose(rng, rng.randrange(80, 300)) for _ in range(300)]
    junk = [re.sub(r" ", "$$$ ", _prose(rng, 150)) for _ in range(12)] + [_prose(rng, 150).upper() for _ in range(12)]
    rows = [(i, t, None if i % 50 == 0 else "en", "s", 1, "") for i, t in enumerate([*good, *junk, None, "short"])]
    got = _by_id(robust_outliers.judge_quality(spark.createDataFrame(rows, SCHEMA)))
    assert [i for i in range(len(rows)) if got[i]["kept"]] == list(range(len(good)))
    assert robust_outliers.judge_quality(nothing).count() == 0
    assert robust_outliers.keep_good_documents(nothing).columns == nothing.columns


def test_leaks_are_found_and_clean_documents_left(spark, nothing):
    rng = random.Random(8)
    items = [(i, f"Question {_prose(rng, 20)}? The answer is {_prose(rng, 8)}.") for i in range(40)] + [(40, None), (41, "")]
    plain = [_prose(rng, 300) for _ in range(40)]
    leaked = [f"{_prose(rng, 130)} {items[i][1].upper()}!! {_prose(rng, 60)}" for i in range(0, 40, 4)]
    half = [f"{_prose(rng, 50)} {items[1][1].split('?')[0]} {_prose(rng, 50)}"]
    rows = [(i, t, "", "", 0, "") for i, t in enumerate([*plain, *leaked, *half, None, ""])]
    items = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_index.find_leaks(spark.createDataFrame(rows, SCHEMA), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(40 + k, 4 * k) for k in range(10)}
    assert benchmark_index.find_leaks(nothing, items).count() == 0
    assert benchmark_index.find_leaks(nothing, items.limit(0)).count() == 0


def test_short_items_leak_only_as_a_whole():
    index = benchmark_index.ItemIndex([(0, "What is it"), (1, "Zebra"), (2, "one two three four five? - - - - Yes.")])
    texts = [
        "it was said that what he wants is unclear",
        "so, what is it?",
        "What is it",
        "a zebra",
        "one two three four five and then, at last, yes",
        "five four three two one yes",
    ]
    found = {(text, item) for text, item, *_ in index.leaks(pa.array(texts))}
    assert found == {(1, 0), (2, 0), (3, 1), (4, 2)}


def test_block_search_finds_all_segments_above_the_threshold():
    rng = random.Random(9)
    index = benchmark_index.ItemIndex([(i, _prose(rng, 12, 60)) for i in range(150)])
    for _ in range(50):
        terms = np.unique(np.array(rng.sample(range(len(index.vocabulary)), 25)))
        total = np.bincount(index.segment, index.share * np.isin(index.term, terms), len(index.item))
        found = {s: v for b in range(benchmark_index.BLOCKS) for s, v in index.search(terms, b).items()}
        assert set(found) == set(np.flatnonzero(total >= benchmark_index.THRESHOLD))


def test_context_tree_gives_probabilities_and_codes_prose_well(docs, texts, nothing):
    words = context_tree.read_texts(pa.array(["abra cadabra", None, "a"]), None)
    keys, bounds = context_tree.byte_contexts(words)
    assert bytes((keys & 255).astype(np.uint8)) == b"abra cadabra\n\na\n" and bounds.tolist() == [0, 13, 14, 16]
    grams = [np.unique(context_tree.at_depth(keys, d), return_counts=True) for d in range(context_tree.DEPTH + 1)]
    tree = context_tree.ContextTree.build(grams)
    for context in (keys[5] >> 8, 12345):
        assert np.exp(tree.log_chance((context << 8) + np.arange(256))).sum() == pytest.approx(1, abs=1e-5)
    got = _by_id(context_tree.score_texts(docs, fold(5, 1)))
    held = [i for i in range(60) if got[i]["held_out"]]
    bits = -sum(got[i]["score"] for i in held) * np.log2(10)
    assert bits < 2.2 * sum(len(texts[i]) for i in held)
    learned = Counter(w for i, t in enumerate(texts) if not got[i]["held_out"] for w in [*re.findall(WORD, (t or "").lower()), ""])
    total, distinct = sum(learned.values()), len(learned)
    for i in range(60):
        counts = [learned[w] for w in [*re.findall(WORD, texts[i].lower()), ""]]
        base = sum(np.log10((c + 0.5) / (total + 0.5 * (distinct + 1))) for c in counts)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(counts), np.count_nonzero(counts), total)
        assert got[i]["base_score"] == pytest.approx(base)
    assert all(r["n_known"] <= r["n_tokens"] and r["score"] < 0 for r in got.values())
    assert context_tree.score_texts(nothing, fold(5, 1)).count() == 0


def test_split_context_tree_scores_like_the_whole_one(docs, texts, monkeypatch):
    """All contexts count, rare ones too, whether their bytes are scored from the broadcast table or by key."""
    monkeypatch.setattr(context_tree, "SHARE", 20_000)
    monkeypatch.setattr(context_tree, "COMMON_BYTES", 5_000)
    got = _by_id(context_tree.score_texts(docs, fold(5, 1)))
    contexts = lambda some: context_tree.byte_contexts(context_tree.read_texts(pa.array(some, pa.string()), context_tree.LOWER))
    keys, _ = contexts([t for i, t in enumerate(texts) if not got[i]["held_out"]])
    grams = [np.unique(context_tree.at_depth(keys, d), return_counts=True) for d in range(context_tree.DEPTH + 1)]
    tree = context_tree.ContextTree.build(grams)
    keys, bounds = contexts(texts)
    wanted = np.add.reduceat(tree.log_chance(keys), bounds[:-1]) / np.log(10)
    assert [got[i]["score"] for i in range(len(texts))] == pytest.approx(wanted.tolist(), rel=1e-5)


def test_recurrent_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = {k: v.astype(np.float64) for k, v in recurrent_language.new_network(3).items()}
    data, label = rng.integers(97, 103, (7, 4)).astype(np.uint8), np.array([0, 1, 2, 1])
    mask = np.ones((7, 4))
    _, grads = recurrent_language.gradients(net, data, mask, label)
    for name, at in (("inf", (99, 3)), ("ref", (2, 20)), ("reb", (1, 9)), ("out", (5, 1)), ("bias", (2,))):
        around = []
        for step in (1e-2, -1e-2):
            moved = {k: v.copy() for k, v in net.items()}
            moved[name][at] += step
            around.append(recurrent_language.gradients(moved, data, mask, label)[0])
        assert grads[name][at] == pytest.approx((around[0] - around[1]) / 2e-2, abs=2e-4)


def test_languages_on_held_out_rows(spark, nothing):
    rng = random.Random(3)
    sounds = {"aa": "kala mutu sano", "bb": "strič hždy vlkem", "cc": "the quick owl"}
    rows = [
        (i, " ".join(rng.choice(sounds[lang].split()) for _ in range(rng.randrange(3, 60))), lang, "", 0, "")
        for i, lang in enumerate(list(sounds) * 60)
    ]
    rows += [(900, None, "aa", "", 0, ""), (901, "123 !", "aa", "", 0, ""), (902, "kala " * 5000, None, "", 0, "")]
    got = _by_id(recurrent_language.predict_languages(spark.createDataFrame(rows, SCHEMA), fold(4, 2)))
    held = [(got[r[0]]["lang_pred"], r[2]) for r in rows[:180] if got[r[0]]["held_out"]]
    assert np.mean([a == b for a, b in held]) > 0.95
    assert (got[900]["lang_pred"], got[901]["lang_pred"], got[902]["lang_pred"]) == ("und", "und", "aa")
    assert recurrent_language.predict_languages(nothing, fold(4, 2)).count() == 0


def test_line_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    bounds, step = np.array([0, 4, 5, 8]), rng.normal(size=(2, 2))
    score = rng.normal(size=8)
    chance, pairs = line_field.marginals(score, step, bounds)
    for a, b in zip(bounds[:-1], bounds[1:]):
        weight, good = 0.0, np.zeros(b - a)
        for code in range(2 ** (b - a)):
            y = [code >> k & 1 for k in range(b - a)]
            w = np.exp(sum(score[a + k] for k in range(b - a) if y[k]) + sum(step[p, q] for p, q in zip(y, y[1:])))
            weight, good = weight + w, good + w * np.array(y)
        assert np.allclose(chance[a:b], good / weight)
    assert np.allclose(pairs[1:4].sum((1, 2)), 1)


def test_line_quality_on_held_out_rows(spark, nothing):
    rng = random.Random(5)
    rows = [(i, _prose(rng, 120) if i % 3 else _prose(rng, 120).replace(" ", " | "), "", "", 0, "") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "", "", 0, ""), (901, "", "", "", 0, "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    got = _by_id(line_field.score_quality(docs, labels, fold(5, 0)))
    assert all(got[i]["predicted"] == int(i % 3 > 0) for i in range(200) if got[i]["held_out"])
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert line_field.score_quality(nothing, labels, fold(5, 0)).count() == 0


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav>{extra}"
        "<div class='entry'><h1>Head {n}</h1><p>First  &amp; <b>bold</b>\n text {n}<p>Second<br>line {n}</div>"
        "<script>var t='</p>'</script><div class=comments>No</div><footer>&copy;</footer>"
    )
    pages = [(i, "http://a.example/x", page.replace("{n}", str(i)).replace("{extra}", "<div><p>Same on all</p></div>"), "") for i in range(12)]
    article = "<header>Top</header><article><h1>A</h1><p>B &lt;c&gt;</p><form>No</form></article>"
    pages += [(20 + i, "http://b.example/", article, "") for i in range(12)] + [(90, None, None, ""), (91, "x", "", ""), (92, "x", "<p>open", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    got = _by_id(site_style_tree.extract_main_text(frame), "page_id")
    assert got[3]["text"] == "Head 3\n\nFirst & bold text 3\n\nSecond line 3"
    assert got[25]["text"] == "A\n\nB <c>" and got[25]["n_chars"] == 8
    assert (got[90]["text"], got[91]["text"], got[92]["text"]) == ("", "", "open")
    assert site_style_tree.extract_main_text(frame.limit(0)).count() == 0


def test_main_text_of_repeated_pages_and_cells_stays(spark):
    body = lambda name: "".join(f"<p>{name} paragraph {k}</p>" for k in range(10))
    pages = [(i, "http://a.example/", f"<body>{body(max(i, 90))}</body>") for i in range(100)]
    pages += [(200, "http://b.example/", "<table><tr>" + "<td>yes<td>no" * 10 + "</table>")]
    menu = "<ul>" + "".join(f"<li>Link {k}" for k in range(60)) + "</ul>"
    pages += [(300 + i, "http://c.example/", f"<body>{menu}<p>Own text {i}</p></body>") for i in range(50)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = _by_id(site_style_tree.extract_main_text(frame), "page_id")
    assert all(got[i]["text"].count("paragraph") == 10 for i in range(100))
    assert got[200]["text"].split() == ["yes", "no"] * 10
    assert all(got[300 + i]["text"] == f"Own text {i}" for i in range(50))


def test_tokenizer_folder_is_named():
    assert os.path.exists(tokenizer_file("word_bpe_49k.json"))
