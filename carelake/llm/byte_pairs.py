"""Exact byte-pair encoding and decoding of whole texts.

A word is encoded from left to right with the longest vocabulary entry that can
stand there. An Aho-Corasick automaton finds the longest entry at every position.
Two neighbouring tokens are compatible if merging would never join symbols across
their border; when a token doesn't fit, the next shorter one is tried, and a
position from which nothing fits is not tried again. The result equals that of
merging pairs in rank order, in time linear in the word. Decoding copies the bytes of
each token out of one buffer, by an offset table.
"""

from __future__ import annotations

import json
import math
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import read_table
from carelake.llm.words import Memo, in_slices, kept

# Words as the byte-level vocabulary was made for: contractions, then letters, numbers
# or other symbols with the space before them, then white space.
PIECES = r"'(?:[sdmt]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _tokens(content: dict) -> tuple[dict[str, int], dict[str, int]]:
    """Ids of the tokens of a vocabulary file, one letter for each byte, and ids of its special tokens."""
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    to_byte = {letter: chr(byte) for byte, letter in enumerate(byte_letters())}
    return {"".join(map(to_byte.__getitem__, token)): i for token, i in content["model"]["vocab"].items()
            if token not in special}, special


class BytePairEncoder:
    """Encoder for one byte-level vocabulary file (its JSON text)."""

    def __init__(self, vocabulary: str):
        import ahocorasick
        import regex

        content = json.loads(vocabulary)
        model = content["model"]
        ids, special = _tokens(content)
        self.special = special
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.pieces = regex.compile(PIECES)
        # A space inside a run of white space (Unicode's too) that no word begins with: words reach over it.
        self.inner_space = regex.compile(r"\s (?![^\s<])")
        to_byte = {letter: chr(byte) for byte, letter in enumerate(byte_letters())}
        self.size = {i: len(token) for token, i in ids.items()}
        self.longest = ahocorasick.Automaton()
        for token, i in ids.items():
            self.longest.add_word(token, i)
        self.longest.make_automaton()
        self.reach = max(map(len, ids))
        self.shorter = {i: next((ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in ids), None)
                        for t, i in ids.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = ("".join(map(to_byte.__getitem__, half))
                           for half in (merge if isinstance(merge, list) else merge.split(" ")))
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.halves.setdefault(ids[left + right], (*pair, rank))

        # Vocabulary entries that merging reaches, so that their text is that one token.
        self.whole = {token: array("I", [i]).tobytes() for token, i in ids.items() if len(token) == 1 or i in self.halves
                      and self._compatible(self.halves[i][:2]) is False}
        self.compatible = Memo(self._compatible, 250_000)
        self.piece_ids = Memo(self._encode_piece, 80_000)
        self.chunk_ids = Memo(self._encode_chunk, 250_000)

    def _border(self, token: int, side: int) -> list[tuple[int, float]]:
        """Symbols at one border of a token as merging builds it, each with the rank that ends it."""
        symbols, ends = [], math.inf
        while True:
            symbols.append((token, ends))
            if token not in self.halves:
                return symbols[::-1]
            halves = self.halves[token]
            token, ends = halves[side], halves[2]

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging both tokens' text gives these two tokens."""
        left, right = self._border(pair[0], 1), self._border(pair[1], 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.rank.get((a, b), math.inf)
            if across < a_ends and across <= b_ends and across < math.inf:
                return False
            if a_ends == b_ends == math.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of one word, as unsigned 32-bit integers."""
        letters = piece.encode().decode("latin-1")
        known = self.whole.get(letters)
        if known is not None:
            return known
        end, matches = len(letters), self.longest.iter_long
        size, shorter, compatible = self.size, self.shorter, self.compatible
        closed: set[int] = set()
        done: list[int] = []
        reach = self.reach  # the automaton copies what it searches, so it gets no more than a token can need
        place, token = 0, next(matches(letters[:reach]))[1]
        while True:
            if token is None:  # nothing fits here: go back one token and shorten it
                closed.add(place)
                token = done.pop()
                place -= size[token]
            elif place + size[token] not in closed and (not done or compatible[done[-1], token]):
                done.append(token)
                place += size[token]
                if place == end:
                    return array("I", done).tobytes()
                token = next(matches(letters[place:place + reach]))[1]
                continue
            token = shorter[token]

    def _encode_chunk(self, chunk: str) -> bytes:
        if self.split_special and "<" in chunk:
            return b"".join(np.uint32(self.special[part]).tobytes() if part in self.special
                            else b"".join(map(self.piece_ids.__getitem__, self.pieces.findall(part)))
                            for part in self.split_special.split(chunk))
        pieces = self.pieces.findall(chunk)
        if len(pieces) == 1:  # the chunk's own entry holds its ids already
            return self._encode_piece(chunk)
        return b"".join(map(self.piece_ids.__getitem__, pieces))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; strings of special tokens become those tokens."""
        if not text:
            return np.empty(0, np.uint32)
        if self.inner_space.search(text):
            return np.frombuffer(self._encode_chunk(text), np.uint32)
        first, *others = text.split(" ")
        # Every space begins a word here, so texts are looked up space by space.
        return np.frombuffer(b"".join(map(self.chunk_ids.__getitem__, [first, *map(" ".__add__, others)])), np.uint32)


class TokenTexts:
    """Decoder for one byte-level vocabulary file (its JSON text)."""

    def __init__(self, vocabulary: str):
        ids, special = _tokens(json.loads(vocabulary))
        pieces = {i: token.encode("latin-1") for token, i in ids.items()}
        pieces |= {i: token.encode() for token, i in special.items()}
        table = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.buffer = np.frombuffer(b"".join(table), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in table])])

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
        return self.buffer[place].tobytes().decode("utf-8", "replace")


def vocabulary_text(name: str, folder: str | None = None) -> str:
    """Content of a vocabulary file in ``folder``, which is TOKENIZER_DIR by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _id_lists(found: list[np.ndarray]) -> pa.ListArray:
    """Token ids of several texts as one Arrow array of lists."""
    offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.uint32), *found]).view(np.int32)))


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text, as an array column; a missing text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = kept(BytePairEncoder, shared.value)
        for batch in in_slices(batches):
            yield _id_lists([coder.encode(t.as_py()) for t in batch])

    return docs.withColumn(ids, encode(F.col(text)))


def decode_ids(docs: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of each array of token ids; a missing array gives an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = kept(TokenTexts, shared.value)
        for batch in in_slices(batches):
            yield pa.array([coder.decode(one.values.to_numpy() if one.is_valid else np.empty(0, np.int32))
                            for one in batch], pa.string())

    return docs.withColumn(text, decode(F.col(ids)))


def encode_and_decode(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with a column ``coded``: the token ids of each text, and the text decoded from them.

    Same values as ``encode_texts`` and ``decode_ids``, but one Python worker does both, so
    that ids aren't sent back to it and an executor runs half as many workers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, texts = kept(BytePairEncoder, shared.value), kept(TokenTexts, shared.value)
        for batch in in_slices(batches):
            found = [encoder.encode(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [_id_lists(found), pa.array([texts.decode(ids) for ids in found], pa.string())], ["ids", "decoded"])

    return docs.withColumn("coded", code(F.col(text)))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its token count and digests of its ids and of the decoded text."""
    vocabulary = vocabulary_text("byte_bpe_50k.json")
    coded = encode_and_decode(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return coded.select("doc_id", "coded.*").select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
