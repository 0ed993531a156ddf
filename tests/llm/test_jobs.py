"""What the jobs over a folder of tables return, column by column, against plain Python versions.

All texts, labels and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from carelake.llm import (
    byte_pairs,
    decontamination,
    fill_in_middle,
    fingerprints,
    near_duplicates,
    quality_model,
    quality_rules,
    shards,
    token_counts,
    token_records,
)

RNG = random.Random(11)
PASSAGE = " ".join(f"p{i}" for i in range(30))
CLEAN = [" ".join(f"{RNG.choice('abcdefgh')}{RNG.randrange(900)}" for _ in range(60)) + "." for _ in range(40)]
TEXTS = [None, "", " \n", "one", "Short TEXT here", "#" * 50, *CLEAN, CLEAN[3], CLEAN[4] + " more",
         f"The USA and ALL of {' '.join(CLEAN[5].split()[:30])} {PASSAGE.upper()} THE END of it", "again and again " * 40,
         "日本 héllo <|endoftext|>   wörld " * 20, "x" * 30_000]
ITEMS = [("b2", PASSAGE), ("b1", "Two words"), ("b3", None), ("b10", "short text here")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    docs = [(3 * i, t, "en", "web", len(t or ""), "extra") for i, t in enumerate(TEXTS)]
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string"
    spark.createDataFrame(docs, columns).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(bool(t) and len(t) > 200 and len(set(t)) > 12), 0) for i, t, *_ in docs]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none"))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame([], "page_id bigint, url string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def tokenizers():
    from tokenizers import Tokenizer

    return {name: Tokenizer.from_str(byte_pairs.vocabulary_text(name)) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}


def _rows(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert list(sorted(rows)) == [3 * i for i in range(len(TEXTS))] and df.count() == len(TEXTS)
    return [rows[3 * i] for i in range(len(TEXTS))]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_document_quality(spark, folder):
    for i, row in enumerate(_rows(quality_model.document_quality(spark, folder))):
        assert row["held_out"] == (zlib.crc32(str(3 * i).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.3)


def test_document_token_records(spark, folder, tokenizers):
    start = 0
    for text, row in zip(TEXTS, _rows(token_records.document_token_records(spark, folder))):
        ids = [*tokenizers["word_bpe_49k.json"].encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_document_shards(spark, folder):
    rows = _rows(shards.document_shards(spark, folder))
    for text, row in zip(TEXTS, rows):
        content = (text or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(content) + 1, zlib.crc32(content), "bytes", None)
        assert 0 <= row["shard"] < 8
    assert rows[6 + 3]["shard"] == rows[6 + 40]["shard"]  # equal texts


def test_document_groups(spark, folder):
    sets = []
    for text in TEXTS:
        words = _words((text or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    for i, row in enumerate(_rows(near_duplicates.document_groups(spark, folder))):
        near = [k for k, other in enumerate(sets) if sets[i] & other and 100 * len(sets[i] & other) >= 90 * len(sets[i] | other)]
        assert (row["n_shingles"], row["component_id"]) == (len(sets[i]), 3 * min([i, *near]))


def test_document_quality_rules(spark, folder):
    for text, row in zip(TEXTS, _rows(quality_rules.document_quality_rules(spark, folder))):
        words = _words(text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert row["base_failed"] == failed and not (failed and row["kept"])
    assert all(r["kept"] for r in _rows(quality_rules.document_quality_rules(spark, folder))[6:46])


def test_document_token_counts(spark, folder, tokenizers):
    for text, row in zip(TEXTS, _rows(token_counts.document_token_counts(spark, folder))):
        n = len(tokenizers["word_bpe_49k.json"].encode(text or "", add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len((text or "").encode()), n, n > 2048)


def test_benchmark_leaks(spark, folder):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def plain(text):
        return word.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))

    for text, row in zip(TEXTS, _rows(decontamination.benchmark_leaks(spark, folder))):
        words, hit, found = plain(text), set(), set()
        for item, content in ITEMS:
            own = plain(content)
            size = min(10, len(own))
            windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(item)
        assert tuple(row)[1:] == (len(words), len(hit), len(found), _sha(",".join(sorted(found))), bool(hit))


def test_token_digests(spark, folder, tokenizers):
    for text, row in zip(TEXTS, _rows(byte_pairs.token_digests(spark, folder))):
        ids = tokenizers["byte_bpe_50k.json"].encode(text or "", add_special_tokens=False).ids
        decoded = tokenizers["byte_bpe_50k.json"].decode(ids, skip_special_tokens=False)
        assert tuple(row)[1:] == (len(ids), _sha(",".join(map(str, ids))), _sha(decoded))


def test_document_fill_in_middle(spark, folder):
    for text, row in zip(TEXTS, _rows(fill_in_middle.document_fill_in_middle(spark, folder))):
        assert row["n"] == len(text or "") and row["restored_sha256"] == _sha(text or "")


def test_document_fingerprints(spark, folder):
    for text, row in zip(TEXTS, _rows(fingerprints.document_fingerprints(spark, folder))):
        assert row["fingerprint"] == f"{fingerprints.fingerprint(text):016x}" and row["component_id"] <= row["doc_id"]
