"""Every text operator against a plain Python version, on small rows with odd cases.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import (
    byte_pairs,
    decontamination,
    near_duplicates,
    preferences,
    quality_model,
    quality_rules,
    shards,
    token_counts,
    token_records,
    url_templates,
)

WORDS = ["the", "river", "stone", "ab", "Zoé", "42", "don't", "<|endoftext|>", "日本", "***", "e\u0301", "\u0130x", "ΑΣ", "a|b", "\x1c"]
SCHEMA = "doc_id bigint, text string, n_words string, score string, ids string, size string"


def _texts() -> list[str | None]:
    rng = random.Random(3)
    long_text = " ".join(rng.choice(WORDS) + str(i % 97) for i in range(30_000))
    base = [f"w{rng.randrange(300)}" for _ in range(120)]
    near = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in (3, 50, 51, 90)]
    odd = [None, "", " ", "\n\n", "one", "Two words", "two  WORDS", long_text, " ".join(base), " ".join(base).upper()]
    mixed = [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(60))) for _ in range(60)]
    lines = ["same line here\nsame line here\n \nother line", "x y z " * 40]
    return odd + near + mixed + lines + [" ".join(base)]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with nulls, repeats and columns named like results."""
    rows = [(i, text, "n", "s", None, "z") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in df.select("doc_id", *columns).collect()}


def test_quality_measures(docs, empty):
    found = _by_id(quality_rules.ledger(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for i, text in enumerate(_texts()):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places: dict[tuple, list[int]] = {}
        for k in range(len(words) - 7):
            places.setdefault(tuple(words[k:k + 8]), []).append(k)
        covered = {k + j for starts in places.values() if len(starts) > 1 for k in starts for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert found[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                            len(lines) - len(set(lines)), len(covered)), text[:50]
    assert quality_rules.ledger(empty).count() == 0


def test_ablations_match_a_count_over_rows(docs):
    rows = quality_rules.ledger(docs)
    masks = [r[0] & quality_rules.policy_mask("v2") for r in rows.select("failures").collect()]
    for row in quality_rules.ablations(rows, "v2").collect():
        bit = 1 << quality_rules.RULE_BITS[row["rule"]]
        assert (row["n_failed"], row["n_only"]) == (sum(m & bit > 0 for m in masks), sum(m == bit for m in masks))
    assert rows.where(quality_rules.passes("v2")).count() == masks.count(0)


def _groups(texts, size, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return sets, group


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_duplicate_groups(docs, size, percent):
    sets, expected = _groups(_texts(), size, percent)
    found = {r["id"]: r["component"] for r in near_duplicates.near_duplicate_groups(docs, size=size, percent=percent).collect()}
    assert [found.get(i, i) for i in range(len(expected))] == expected
    counts = _by_id(near_duplicates.count_shingles(docs, "text", size, "n"), "n")
    assert [counts[i][0] for i in range(len(sets))] == [len(s) for s in sets]


def test_similar_sets_share_as_many_keys_as_they_must():
    """The number of shared keys holds for both sets, even where few shingles leave parts empty."""
    rng = np.random.default_rng(1)
    for percent in (50, 80, 90):
        sketch = near_duplicates.Sketcher(percent)
        for _ in range(3000):
            pool = np.unique(rng.integers(0, 2 ** 63, rng.integers(2, rng.choice([8, 60, 600]))).astype(np.uint64))
            one, other = pool[rng.random(len(pool)) > 0.08], pool[rng.random(len(pool)) > 0.08]
            both = len(np.intersect1d(one, other))
            if both and 100 * both >= percent * (len(one) + len(other) - both):
                bands = {band: (needed, keys) for band, needed, keys in sketch(one)}
                common = [(max(needed, bands[band][0]), np.intersect1d(keys, bands[band][1]).size)
                          for band, needed, keys in sketch(other) if band in bands]
                assert common and all(shared >= needed >= 1 for needed, shared in common)


def test_clusters_cut_into_blocks_keep_their_links(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 50)
    expected = _groups(_texts(), 3, 90)[1]
    found = {r["id"]: r["component"] for r in near_duplicates.near_duplicate_groups(docs, size=3, percent=90).collect()}
    assert [found.get(i, i) for i in range(len(expected))] == expected


def test_a_common_passage_does_not_join_clusters(spark, monkeypatch):
    # Texts made up for the test: 20 pairs of copies that differ in a word, and a passage that all contain.
    compared, clusters = near_duplicates._compared, []

    def watched(members, size, percent):
        clusters.extend(members.groupBy("cluster").count().collect())
        return compared(members, size, percent)

    monkeypatch.setattr(near_duplicates, "_compared", watched)
    passage = " ".join(f"common{i}" for i in range(40))
    texts = [" ".join([*(f"w{k}x{i}" for i in range(160)), passage, end]) for k in range(20) for end in ("one", "two")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["id"]: r["component"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: i - i % 2 for i in range(40)}
    assert max(r["count"] for r in clusters) <= 4  # two pairs may share a rare key by chance


def test_near_duplicates_of_nothing(empty):
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    one, other, third = (" ".join(f"{start}{i}" for i in range(30)) for start in "abc")
    rows = [(9, one), (7, one), (7, one), (None, one + " more"), (None, other), (None, other), (8, third)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(7, one), (None, other), (8, third)]


@pytest.fixture(scope="module")
def tokenizers():
    from tokenizers import Tokenizer

    return {name: Tokenizer.from_str(byte_pairs.vocabulary_text(name)) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}


def test_encoding_and_decoding(docs, empty, tokenizers):
    vocabulary = byte_pairs.vocabulary_text("byte_bpe_50k.json")
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, vocabulary), vocabulary)
    found = _by_id(coded, "ids", "decoded")
    for i, text in enumerate(_texts()):
        expected = tokenizers["byte_bpe_50k.json"].encode(text or "", add_special_tokens=False).ids
        assert found[i] == (expected, text or "")
    assert byte_pairs.encode_texts(empty, vocabulary).count() == 0


def test_encoding_of_mixed_white_space(tokenizers):
    coder = byte_pairs.BytePairEncoder(byte_pairs.vocabulary_text("byte_bpe_50k.json"))
    assert coder.encode("a \u00a0 \u00a0 b").tolist() == [64, 11504, 275]
    rng = random.Random(4)
    parts = [" ", " ", " ", "\u00a0", "\n", "\t", "\u2003", "\u3000", "\x1c", "\x85", "a", "b7", ".", "<", "'s", "<|endoftext|>"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert coder.encode(text).tolist() == tokenizers["byte_bpe_50k.json"].encode(text, add_special_tokens=False).ids, repr(text)


def test_long_words_take_linear_time(tokenizers):
    coder = byte_pairs.BytePairEncoder(byte_pairs.vocabulary_text("byte_bpe_50k.json"))
    word = "".join(random.Random(6).choices("abcdeghilnorstuy", k=200_000))
    times = []
    for n in (50_000, 200_000):
        begin = time.process_time()
        ids = coder.encode(word[:n])
        times.append(time.process_time() - begin)
    assert ids.tolist() == tokenizers["byte_bpe_50k.json"].encode(word, add_special_tokens=False).ids
    assert times[1] < 8 * times[0]


def test_new_letters_and_control_characters(tokenizers):
    vocabulary = byte_pairs.vocabulary_text("word_bpe_49k.json")
    counter, coder = token_counts.MergeCounter(vocabulary), token_records.WordTokens(vocabulary, "H")
    rng = random.Random(9)
    parts = ["\U00010D5B", "\u0301", "\u0345", "Σ", "ς", "İ", "a", "Z", "7", "'LL", "\x00", "\x7f", "\u2028", " ", "\x1c", "<|", "|>", "<|endoftext|>"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(10)))
        ids = tokenizers["word_bpe_49k.json"].encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), np.uint16).tolist() == ids, repr(text)
        assert counter.count(text) == len(ids), repr(text)


def test_token_counts(docs, tokenizers):
    found = _by_id(token_counts.count_tokens(docs, byte_pairs.vocabulary_text("word_bpe_49k.json"), name="n_words"), "n_words")
    for i, text in enumerate(_texts()):
        assert found[i][0] == len(tokenizers["word_bpe_49k.json"].encode(text or "", add_special_tokens=False).ids)


def test_records_give_back_their_ids(docs, empty, scratch, tokenizers):
    vocabulary = byte_pairs.vocabulary_text("word_bpe_49k.json")
    index = token_records.write_records(docs, scratch, vocabulary, end_id=1)
    rows = {r["id"]: r for r in token_records.read_records(index.orderBy(F.rand(1)), scratch).collect()}
    start = 0
    for i, text in enumerate(_texts()):
        expected = [*tokenizers["word_bpe_49k.json"].encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == expected
        assert (rows[i]["start"], rows[i]["n_tokens"]) == (start, len(expected))
        start += len(expected)
    assert token_records.write_records(empty, scratch, vocabulary, end_id=1).count() == 0


def test_damaged_records_are_refused():
    record = token_records.framed(b"some ids")
    assert token_records.payload_of(record) == b"some ids"
    for place in range(len(record)):
        with pytest.raises(ValueError):
            token_records.payload_of(record[:place] + bytes([record[place] ^ 1]) + record[place + 1:])


def _brute_leaks(items, words, window):
    hit, found = set(), set()
    for item, text in items:
        own = decontamination.plain_words(text)
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return hit, found


def test_passage_index():
    rng = random.Random(2)
    for _ in range(800):
        items = [(i, " ".join(rng.choice("abc") for _ in range(rng.randrange(12)))) for i in range(4)]
        words = decontamination.plain_words(" ".join(rng.choice("abcx") for _ in range(40)))
        spans, found = decontamination.PassageIndex(items, 4).match(words)
        assert ({i for a, b in spans for i in range(a, b)}, found) == _brute_leaks(items, words, 4)


@pytest.mark.parametrize("block", [500_000, 3])
def test_decontamination(spark, docs, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    base = _texts()[8].split(" ")
    items = [(1, " ".join(base[10:25])), (2, " ".join(base[20:40])), (3, "Two, words!"), (4, None), (None, "x y z"), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = _by_id(decontamination.match_benchmark(docs, benchmark), "leaks")
    for i, text in enumerate(_texts()):
        hit, matched = _brute_leaks([x for x in items if x[0]], decontamination.plain_words(text), 10)
        assert {k for s in found[i][0]["spans"] for k in range(s["first"], s["after"])} == hit
        assert found[i][0]["items"] == sorted(map(str, matched))
    clean = decontamination.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns
    texts = {k: v[0] for k, v in _by_id(clean, "text").items()}
    assert 5 not in texts and texts[0] is None
    assert texts[8].split() == base[:10] + base[40:]
    assert texts[7] == _texts()[7]


def test_cut_texts_with_capitals(spark):
    """Words in capitals and extra columns named like those used inside leave the cuts in place."""
    passage = " ".join(f"w{i}" for i in range(20))
    text = f"The USA has A big house. {passage.upper()} And SO on, for MANY more words than the passage has, which is why this ONE stays here."
    docs = spark.createDataFrame([(1, text, "x", "y", "z")], "doc_id bigint, text string, _leaks string, cuts string, row string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    row = decontamination.decontaminate(docs, benchmark).first()
    assert row["text"] == text.replace(passage.upper(), "") and tuple(row)[2:] == ("x", "y", "z")


def test_equal_texts_share_a_shard(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 1500).alias("text"))
    for n in (8, 32):
        split = shards.assign_shards(rows, n).groupBy("text_crc32").agg(F.count_distinct("shard").alias("n")).where("n > 1")
        assert split.count() == 0


def test_columns_named_like_inner_ones_are_kept(spark):
    names = ["_row", "_words", "_text", "_shape", "_bad", "shape", "bad", "row", "number", "id"]
    rows = spark.createDataFrame([(1, "a b c", "http://a.org/x", *names)],
                                 ", ".join(["doc_id bigint", "text string", "url string", *(f"{n} string" for n in names)]))
    for done in (quality_rules.measure(rows), near_duplicates.drop_near_duplicates(rows),
                 url_templates.judge_urls(rows, url_templates.RULES)):
        assert list(done.select(names).first()) == names


def test_shards(docs, empty):
    rows = shards.assign_shards(docs, 3).collect()
    sizes = {i: len((text or "").encode()) + 1 for i, text in enumerate(_texts())}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert all(r["text_crc32"] == zlib.crc32((_texts()[r["doc_id"]] or "").encode()) for r in rows)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert shards.assign_shards(empty, 3).count() == 0


def test_shards_are_even_with_many_copies(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copy").otherwise(
        F.repeat(F.lit("x"), (F.col("id") % 50).cast("int"))).alias("text"))
    sizes = [r["bytes"] for r in shards.assign_shards(rows, 4).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(sizes) == 4 and max(sizes) < 1.05 * min(sizes)


def test_url_verdicts(spark):
    urls = [None, "no host", "HTTP://WWW.Example.org/es/a?x", "http://example.org/en/12", "http://a.example.org", "x://com/fr/é#z",
            "x://b.com/de/1", "x://notcom/de/1", "x://net", "x://h?x://y/z", "x://A.org/\n/b"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"])
            for r in url_templates.judge_urls(pages, url_templates.RULES).collect()}
    assert rows[0][:3] == rows[1][:3] == ("", "", None)
    assert rows[2] == ("www.example.org", "/es/a", "example.org/es/", "block")
    assert rows[3] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert rows[4][:3] == ("a.example.org", "", None)
    assert rows[5] == ("com", "/fr/é", "com/fr/", "allow") and rows[6][2:] == ("com/de/", "block")
    assert rows[7][2] is None and rows[9][:3] == ("h", "", None) and rows[10][:3] == ("a.org", "/\n/b", "org/")


def test_learned_templates_block_what_looks_like_blocked_pages(spark):
    urls = [f"x://shop.test/{'spam' if i % 2 else 'news'}/{'old' if i % 8 < 6 else 'new'}/{i}" for i in range(400)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    rules = {"shop.test/spam/old": "block", "shop.test/news/old": "allow"}
    rest = url_templates.judge_urls(pages, rules).where("rule IS NULL").select("path", "verdict").collect()
    assert rest and all((v == "block") == path.startswith("/spam") for path, v in rest)


def test_hosts_with_many_sections_keep_templates_apart(spark):
    sections = ["de"] * 1000 + ["fr"] * 50 + ["en"] * 20 + [chr(97 + i % 26) * (3 + i // 26) for i in range(80)]
    urls = [f"x://big.com/{s}/{i}" for i, s in enumerate(sections)] + [f"x://other.com/fr/{i}" for i in range(1000)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    rest = url_templates.judge_urls(pages, url_templates.RULES).where("rule IS NULL").select("verdict").collect()
    assert len(rest) == 100 and {r["verdict"] for r in rest} == {"allow"}


def test_single_blocked_pages_get_no_template(spark):
    """Numbered pages of which few are blocked share one template."""
    urls = [f"x://shop.test/item/{i}" for i in range(740)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    rules = {"shop.test/item/": "allow"} | {f"shop.test/item/{i}": "block" for i in range(700, 740)}
    assert url_templates.judge_urls(pages, rules).select("template").distinct().count() == 1


def test_templates_follow_deep_paths_and_segments_with_digits(spark):
    urls = [f"x://{host}/{'bad' if i % 2 else 'good'}{digit}/{'old' if i % 8 < 6 else 'new'}/{i}"
            for host, digit in (("deep.test/a/b/c/d/e", ""), ("digits.test", "24")) for i in range(400)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    rules = {f"{start}/{kind}{digit}/old": verdict for start, digit in (("deep.test/a/b/c/d/e", ""), ("digits.test", "24"))
             for kind, verdict in (("bad", "block"), ("good", "allow"))}
    rest = url_templates.judge_urls(pages, rules).where("rule IS NULL").select("path", "verdict", "template").collect()
    assert len(rest) == 200 and all((r["verdict"] == "block") == ("/bad" in r["path"]) for r in rest)
    assert {r["template"] for r in rest} == {"/*/*/*/*/*/bad/*/*", "/*/*/*/*/*/good/*/*", "/bad24/*/*", "/good24/*/*"}


def test_preferences(spark):
    turns = [("a", True, 0, "user", "hi"), ("a", True, 1, "assistant", "yes"), ("a", False, 0, "user", "hi"),
             ("a", False, 1, "assistant", "no"), ("b", True, 0, None, None), ("c", False, 0, "user", "q"),
             ("c", True, 0, "user", "q"), (None, True, 0, "user", "lost"), ("d", None, 0, "user", "lost")]
    rows = {r["pair_id"]: r for r in preferences.format_preferences(
        spark.createDataFrame(turns, "pair_id string, chosen boolean, turn bigint, role string, text string")).collect()}
    assert set(rows) == {"a", "b", "c"}
    assert rows["a"]["prompt"] == "<|user|>\nhi<|end|>\n"
    assert [tuple(p) for p in rows["a"]["chosen"]] == [("<|assistant|>\n", False), ("yes<|end|>\n", True)]
    assert [tuple(p) for p in rows["a"]["rejected"]] == [("<|assistant|>\n", False), ("no<|end|>\n", True)]
    assert rows["b"]["prompt"] == "" and rows["b"]["rejected"] == []
    assert rows["c"]["n_shared"] == 1 and rows["c"]["chosen"] == rows["c"]["rejected"] == []


def test_quality_model_on_held_out_labels(spark, medium, docs, empty):
    texts = spark.read.parquet(f"{medium}/documents.parquet")
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    model = quality_model.train_quality_model(texts, labels)
    scored = quality_model.score_documents(texts, model).join(labels, "doc_id").where(quality_model.held_out(F.col("doc_id")))
    right = scored.select(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9
    scores = _by_id(quality_model.score_documents(docs, model), "score", "n_words")
    assert len(scores) == len(_texts()) and all(0 <= s <= 1 and n == "n" for s, n in scores.values())
    assert quality_model.train_quality_model(texts, labels.limit(0)).rules == ()
    assert quality_model.score_documents(empty, model).count() == 0


def test_digest_queries_agree_with_the_library(spark, small, tokenizers):
    row = byte_pairs.token_digests(spark, small).orderBy("doc_id").first()
    text = spark.read.parquet(f"{small}/documents.parquet").where(F.col("doc_id") == row["doc_id"]).first()["text"]
    ids = tokenizers["byte_bpe_50k.json"].encode(text, add_special_tokens=False).ids
    assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
