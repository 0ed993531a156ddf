"""Removal of benchmark passages from training documents.

The benchmark items, split into words, are indexed in one suffix automaton for all
of them. A document is streamed through it word by word; at every word the
automaton knows the longest passage ending there that also occurs in an item.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.
A match is a passage of ``window`` words of an item; an item with fewer words
matches as a whole. Missing texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import computed_once, read_table, stored
from carelake.llm.words import PLAIN_WORD, plain_words

WINDOW = 10

# Words of benchmark items that one automaton may hold; larger benchmarks are
# matched in several blocks, each against all documents.
BLOCK_WORDS = 500_000


class PassageIndex:
    """Generalised suffix automaton over the words of benchmark items."""

    def __init__(self, items: list[tuple[int, str | None]], window: int = WINDOW):
        self.window = window
        self.codes: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = []
        for item, text in items:
            words = [self.codes.setdefault(w, len(self.codes)) for w in plain_words(text)]
            if words:
                texts.append((item, words))
                state = 0
                for word in words:
                    state = self._extend(state, word)
        self.shortest = min([window, *(len(words) for _, words in texts)])
        self.items: list[dict[int, set[int]]] = [{} for _ in self.link]
        for item, words in texts:
            self._mark(item, words)

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the passage of state ``last``; returns the state of the longer passage."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._add(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last != -1:
            target = self.next[last][word]
            fits = self.length[target] == self.length[last] + 1
            self.link[state] = target if fits else self._split(last, word, target)
        return state

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, last: int, word: int, target: int) -> int:
        """Give the shorter passages of ``target`` that continue ``last`` a state of their own."""
        copy = self._add(self.length[last] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while last != -1 and self.next[last].get(word) == target:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _mark(self, item: int, words: list[int]) -> None:
        """Note the item at the state of each of its windows, by the window's length."""
        size = min(self.window, len(words))
        state = length = 0
        for i, word in enumerate(words):
            state, length = self._step(state, length, word)
            if i + 1 >= size:
                at = state
                while self.length[self.link[at]] >= size:
                    at = self.link[at]
                self.items[at].setdefault(size, set()).add(item)

    def _step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest indexed passage that ends with ``word``, after one of ``length`` words."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        following = self.next[state].get(word)
        return (0, 0) if following is None else (following, length + 1)

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Matched stretches of a document as (first word, word after the last), and the matched items.

        Stretches do not overlap; those that touch or overlap are merged. Only runs of
        known words as long as the shortest window go through the automaton.
        """
        codes = np.fromiter((self.codes.get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], codes >= 0, [False]]).astype(np.int8)))
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        for start, end in edges.reshape(-1, 2):
            if end - start < self.shortest:
                continue
            state = length = 0
            for i, word in enumerate(codes[start:end].tolist(), int(start) + 1):
                state, length = self._step(state, length, word)
                if length < self.shortest:
                    continue
                at, longest = state, 0
                while at > 0 and self.length[at] >= self.shortest:
                    for size, found in self.items[at].items():
                        if size <= length:
                            items |= found
                            longest = max(longest, size)
                    at = self.link[at]
                if longest:
                    first = i - longest
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, i))
        return spans, items


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[int, str | None]]]:
    """The benchmark items in blocks of at most ``BLOCK_WORDS`` words, or of one item."""
    block, size = [], 0
    for row in benchmark.select(item, text).where(F.col(item).isNotNull()).toLocalIterator():
        words = len(plain_words(row[1]))
        if block and size + words > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += words
    yield block


def match_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                    item_text: str = "text", window: int = WINDOW, name: str = "leaks") -> DataFrame:
    """``docs`` with a column ``name``: (n_words, spans, items).

    ``spans`` are the matched stretches in ascending order as (first, after) word
    positions, and ``items`` the ids of the matched items as sorted strings. Items
    without an id are ignored.
    """
    def matcher(block):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        @F.arrow_udf("n_words bigint, spans array<struct<first: bigint, after: bigint>>, items array<string>")
        def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = PassageIndex(shared.value, window)
            kind = pa.struct([("n_words", pa.int64()),
                              ("spans", pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))),
                              ("items", pa.list_(pa.string()))])
            for batch in batches:
                rows = []
                for one in batch:
                    words = plain_words(one.as_py())
                    spans, items = index.match(words)
                    rows.append({"n_words": len(words), "items": sorted(map(str, items)),
                                 "spans": [{"first": a, "after": b} for a, b in spans]})
                yield pa.array(rows, kind)

        return find(F.col(text))

    blocks = _blocks(benchmark, item, item_text)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return docs.withColumn(name, computed_once(matcher(first)))
    # A large benchmark: one block at a time is in memory, and its matches are stored without the texts.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered-documents")
    texts = rows.select("number", F.col("row")[text].alias(text))
    found = [stored(texts.select("number", matcher(block).alias("found")).select("number", "found.*"), "benchmark-matches")
             for block in chain([first, second], blocks)]
    every = reduce(DataFrame.union, found).groupBy("number").agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    merged = F.aggregate("spans", F.expr("array(struct(-1L as first, -1L as after))"), lambda done, span: F.when(
        span["first"] <= F.element_at(done, -1)["after"],
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first"].alias("first"),
            F.greatest(F.element_at(done, -1)["after"], span["after"]).alias("after")))))
        .otherwise(F.concat(done, F.array(span))))
    leaks = every.select("number", F.struct("n_words", F.filter(merged, lambda s: s["first"] >= 0).alias("spans"), "items").alias("leaks"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != name]
    return rows.join(leaks, "number").select(*kept, F.col("leaks").alias(name))


def matched_words(spans: F.Column) -> F.Column:
    """Number of words in the stretches."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, span: n + span["after"] - span["first"])


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", max_words: int = 0,
                  max_percent: int = 50, window: int = WINDOW) -> DataFrame:
    """``docs`` with matched stretches of more than ``max_words`` words cut out of the text.

    A document is dropped when more than ``max_percent`` of its words are matched.
    Other documents keep their text unchanged.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, leaks: pa.Array) -> pa.Array:
        rows = []
        for content, spans in zip(texts.to_pylist(), leaks.to_pylist()):
            if content is not None:
                places = [m.span() for m in PLAIN_WORD.finditer(content)]
                kept, at = [], 0
                for span in spans:
                    kept.append(content[at:places[span["first"]][0]])
                    at = places[span["after"] - 1][1]
                content = "".join([*kept, content[at:]])
            rows.append(content)
        return pa.array(rows, pa.string())

    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    found = match_benchmark(rows, benchmark, window=window)
    kept = found.where(100 * matched_words(F.col("leaks")["spans"]) <= max_percent * F.col("leaks")["n_words"])
    marked = kept.withColumn("cuts", F.filter(F.col("leaks")["spans"], lambda s: s["after"] - s["first"] > max_words))
    shorter = cut(F.when(F.size("cuts") > 0, F.col("text")), F.col("cuts"))  # only texts to be cut leave the JVM
    return marked.withColumn("text", F.coalesce(shorter, F.col("text"))).select(
        *[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the words inside benchmark passages and a digest of the items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = match_benchmark(docs, read_table(spark, folder, "benchmark")).select("doc_id", "leaks.*")
    hits = found.withColumn("n_hit", matched_words(F.col("spans")))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))
