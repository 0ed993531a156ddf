"""Token counts of whole texts without producing the tokens.

Each word starts as a linked list of its bytes' symbols. The pair of neighbours with
the lowest merge rank is taken from a heap and joined, again and again, until no pair
can be merged. What remains are the tokens: as many as there were symbols, less one
for every merge.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.byte_pairs import byte_letters, vocabulary_text
from carelake.llm.tables import read_table
from carelake.llm.words import Memo, kept

# Words as lower-case vocabularies with word ends were made for; white space is dropped.
PIECES = r"'(?:[sdmt]|re|ve|ll)|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


class WordSplitter:
    """Cuts chunks of text without ASCII white space into the words of a vocabulary with word ends.

    Words have one letter for each byte, as in the vocabulary file. Chunks of Latin letters,
    which all versions of Unicode treat alike, are split here; all others by the tokenizers
    library, which knows the version that it was made for.
    """

    def __init__(self, vocabulary: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        special = [t["content"] for t in json.loads(vocabulary)["added_tokens"]]
        self.special = frozenset(special)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.pieces = regex.compile(PIECES)
        self.letters = dict(enumerate(byte_letters()))

    def __call__(self, chunk: bytes) -> list[str]:
        """Lower-case words; special tokens in the text stay as they are."""
        text = chunk.decode()
        if text.isprintable() and "<|" not in text:
            if text.isascii():
                return self.pieces.findall(text.lower())
            if max(text) < "\u0300":  # before the first combining mark
                return [word.encode().decode("latin-1").translate(self.letters) for word in self.pieces.findall(text.lower())]
        parts = self.split_special.split(text) if self.split_special else [text]
        return [word for part in parts if part for word in (
            [part] if part in self.special else [letters for letters, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(
                self.tokenizer.normalizer.normalize_str(part))])]


class MergeCounter:
    """Counts the tokens of texts under one vocabulary file (its JSON text)."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        model = content["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.inner = {letter: ids[letter] for letter in byte_letters()}
        self.final = {letter: ids[letter + end] for letter in byte_letters()}
        self.merges = {(ids[left] << 32) + ids[right]: (rank, ids[left + right])
                       for rank, (left, right) in enumerate(model["merges"])}
        self.words = WordSplitter(vocabulary)
        self.word_counts = Memo(self._count_word)
        self.chunk_counts = Memo(lambda chunk: sum(map(self.word_counts.__getitem__, self.words(chunk))))

    def _count_word(self, word: str) -> int:
        if word in self.words.special:
            return 1
        symbols = [self.inner[letter] for letter in word]
        symbols[-1] = self.final[word[-1]]
        left = count = len(symbols)
        merges = self.merges
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        heap = []
        for i in range(count - 1):
            merge = merges.get((symbols[i] << 32) + symbols[i + 1])
            if merge:
                heap.append((merge[0], i))
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if j == count or symbols[i] < 0:
                continue
            merge = merges.get((symbols[i] << 32) + symbols[j])
            if not merge or merge[0] != rank:  # one of the two has been merged since
                continue
            symbols[i], symbols[j] = merge[1], -1
            left -= 1
            after[i] = k = after[j]
            if k < count:
                before[k] = i
                merge = merges.get((symbols[i] << 32) + symbols[k])
                if merge:
                    heappush(heap, (merge[0], i))
            h = before[i]
            if h >= 0:
                merge = merges.get((symbols[h] << 32) + symbols[i])
                if merge:
                    heappush(heap, (merge[0], h))
        return left

    def count(self, text: str | None) -> int:
        """Number of tokens of a text; a missing text has none."""
        return sum(map(self.chunk_counts.__getitem__, (text or "").encode().split()))


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each text; an existing column ``name`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = kept(MergeCounter, shared.value)
        for batch in batches:
            yield pa.array([counter.count(one.as_py()) for one in batch], pa.int64())

    return docs.withColumn(name, count(F.col(text)))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """For every document its size in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return count_tokens(docs, vocabulary_text("word_bpe_49k.json")).select(
        "doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
