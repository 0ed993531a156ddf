"""Token ids in files of length-delimited binary records, with an offset index.

A record is the payload's length (8 bytes), a checksum of those 8 bytes, the payload
(token ids, 2 bytes each, or 4 if the vocabulary is larger than 65,536) and a checksum of
the payload. All numbers are little-endian. Checksums are CRC-32 values, rotated and
shifted by a constant so that data holding checksums of its own is still checked well.

The index is a table with one row per record. It names only files of tasks that
succeeded: a task that is run again writes a new file, and the first one is never read.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from carelake.llm.byte_pairs import vocabulary_text
from carelake.llm.tables import read_table, stored
from carelake.llm.token_counts import WordSplitter
from carelake.llm.words import Memo, kept
from carelake.session import new_work_dir

HEADER_BYTES, CHECKSUM_BYTES = 12, 4


def masked_checksum(data: bytes) -> int:
    """CRC-32 of ``data``, rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)),
                     payload, struct.pack("<I", masked_checksum(payload))))


def payload_of(record: bytes) -> bytes:
    """The payload of one record; raises ValueError if anything in it was altered."""
    length, crc = struct.unpack_from("<QI", record)
    payload = record[HEADER_BYTES:-CHECKSUM_BYTES]
    end_crc, = struct.unpack("<I", record[-CHECKSUM_BYTES:])
    if length != len(payload) or (crc, end_crc) != (masked_checksum(record[:8]), masked_checksum(payload)):
        raise ValueError("damaged record")
    return payload


class WordTokens:
    """Token ids of texts from the tokenizers library, each distinct word encoded once.

    The vocabulary drops white space and never joins words over it, so a text's ids are
    those of its words in order.
    """

    def __init__(self, vocabulary: str, kind: str):
        self.kind = kind
        self.special = {t["content"]: t["id"] for t in json.loads(vocabulary)["added_tokens"]}
        self.words = WordSplitter(vocabulary)
        self.model = self.words.tokenizer.model
        self.word_ids = Memo(self._encode_word, 100_000)
        self.chunk_ids = Memo(lambda chunk: b"".join(map(self.word_ids.__getitem__, self.words(chunk))), 400_000)

    def _encode_word(self, word: str) -> bytes:
        if word in self.special:
            return array(self.kind, [self.special[word]]).tobytes()
        return array(self.kind, [token.id for token in self.model.tokenize(word)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids as packed unsigned integers."""
        return b"".join(map(self.chunk_ids.__getitem__, (text or "").encode().split()))


def _file_system(folder: str):
    """pyarrow's file system and path of a folder; what Hadoop calls s3a is s3 to pyarrow."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri("s3" + folder.removeprefix("s3a") if folder.startswith("s3a:") else folder)


def write_records(docs: DataFrame, folder: str, vocabulary: str, end_id: int, id_column: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Write the token ids of each text, in order of ``id_column``, and return the index.

    The index has the columns id, part (position of the file), file, offset, size (bytes
    of the record), width (bytes of an id), n_tokens and start (ids in all earlier records).
    ``end_id`` ends every text. Missing texts count as empty; rows without an id come first,
    and rows that share one are ordered by text. ``folder`` must be reachable from all
    executors through a file system that pyarrow knows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = "H" if len(json.loads(vocabulary)["model"]["vocab"]) + 64 < 1 << 16 else "I"
    id_type = docs.schema[id_column].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end, width = kept(WordTokens, shared.value, kind), array(kind, [end_id]).tobytes(), array(kind).itemsize
        part, at, start = TaskContext.get().partitionId(), 0, 0
        system, path = _file_system(folder)
        system.create_dir(path, recursive=True)
        name = f"{part:06d}-{uuid.uuid4().hex}.records"
        with system.open_output_stream(f"{path}/{name}") as file:
            for batch in batches:
                records = [framed(tokens.encode(one.as_py()) + end) for one in batch.column(1)]
                file.write(b"".join(records))
                sizes = np.array([len(r) for r in records], np.int64)
                counts = (sizes - HEADER_BYTES - CHECKSUM_BYTES) // width
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(sizes), part)), pa.array([name] * len(sizes), pa.string()),
                     pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(np.full(len(sizes), width)),
                     pa.array(counts), pa.array(start + np.cumsum(counts) - counts)],
                    ["id", "part", "file", "offset", "size", "width", "n_tokens", "start"])
                at, start = at + int(sizes.sum()), start + int(counts.sum())

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
               .repartitionByRange(parts, "id").sortWithinPartitions("id", "text"))
    index = stored(ordered.mapInArrow(write, f"id {id_type}, part bigint, file string, offset bigint, size bigint, "
                                             "width bigint, n_tokens bigint, start bigint"), "record-index")
    # One row per file: the ids in all earlier files.
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return index.join(before, "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``index`` with a column ``ids``: each record's token ids as packed 32-bit little-endian integers.

    Any rows of an index can be read, in any order. Rows of one file that reach a task together
    are read with one open file. Damaged records raise an error.
    """
    fields = index.schema.names

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        for batch in batches:
            ids = []
            places = zip(*(batch.column(fields.index(c)).to_pylist() for c in ("file", "offset", "size", "width")))
            for name, rows in groupby(places, key=lambda row: row[0]):
                with system.open_input_file(f"{path}/{name}") as file:
                    for _, offset, size, width in rows:
                        payload = payload_of(file.read_at(size, offset))
                        ids.append(np.frombuffer(payload, f"<u{width}").astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*fields, "ids"])

    schema = StructType([*index.schema.fields, StructField("ids", BinaryType())])
    return index.mapInArrow(read, schema)


def document_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to record files and describe what the files hold."""
    files = new_work_dir(spark, "token-records")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    index = write_records(docs, files, vocabulary_text("word_bpe_49k.json"), end_id=1)
    by_file = index.repartition("part").sortWithinPartitions("part", "offset")
    return read_records(by_file, files).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
