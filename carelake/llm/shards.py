"""Shards of near-equal size by sampled splitters.

Records are ordered by a hash of their text and of their id. A sample in which a
record's chance grows with its size gives quantiles that cut this order into many ranges
of about the same number of bytes. A cut moves to the border between two texts, so that
equal texts stay together. Ranges that turn out too full are cut again, and only a text
whose copies fill several ranges by themselves is split. The exact sizes of the ranges
then place every record in the order's running total, and the shard follows from that
position.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.tables import read_table, stored

RANGES_PER_SHARD = 64
ROWS_PER_RANGE = 1_000_000  # a range is sorted in one task; more rows make more ranges
DRAWS_PER_RANGE = 32
OWN_BITS = 31               # of a key, for the record; the bits above are its text's


def _with_range(rows: DataFrame, splitters: list[int]) -> DataFrame:
    """``rows`` with the number of the range that holds each ``key``."""
    cuts = np.array(splitters, np.int64)

    @F.arrow_udf("int")
    def place(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, keys.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    return rows.withColumn("range", place("key"))


def _draw(rows: DataFrame, bytes_per_draw: float) -> list[int]:
    """Keys of a size-weighted sample, in order; a record of several draws' bytes appears several times."""
    chance = F.col("size") / F.lit(float(bytes_per_draw))
    luck = F.pmod(F.xxhash64("key", F.lit(bytes_per_draw)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = rows.select("key", F.floor(chance + luck).alias("n")).where(F.col("n") > 0)
    return sorted(key for key, n in drawn.toLocalIterator() for _ in range(min(n, DRAWS_PER_RANGE)))


def _text_borders(keys: list[int]) -> set[int]:
    """The keys at which the texts of ``keys`` begin and end."""
    return {(key >> OWN_BITS) + after << OWN_BITS for key in keys for after in (0, 1) if (key >> OWN_BITS) + after < 1 << 32}


def find_splitters(rows: DataFrame, ranges: int, rounds: int = 8) -> list[int]:
    """Keys that cut (key, size) rows into at least ``ranges`` ranges of similar size.

    The sample holds about ``DRAWS_PER_RANGE`` keys per range, whatever the number of
    rows. Ranges of more than twice the mean are sampled again and cut further: between
    texts while there are several, then between copies of one text.
    """
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    if not total:
        return []
    target = total / ranges
    splitters = sorted(_text_borders(_draw(rows, target / DRAWS_PER_RANGE)[DRAWS_PER_RANGE::DRAWS_PER_RANGE]))
    for _ in range(rounds):
        placed = _with_range(rows, splitters)
        filled = placed.groupBy("range").agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
        too_full = filled.where((F.col("size") > 2 * target) & (F.col("low") < F.col("high")))
        one_text = {r["range"]: r["low"] >> OWN_BITS == r["high"] >> OWN_BITS for r in too_full.toLocalIterator()}
        if not one_text:
            break
        more = _draw(placed.where(F.col("range").isin([*one_text])), target / DRAWS_PER_RANGE / 2)
        by_range: dict[int, list[int]] = {}
        for key in more:
            by_range.setdefault(bisect.bisect_right(splitters, key), []).append(key)
        for place, keys in by_range.items():
            chosen = keys[DRAWS_PER_RANGE::DRAWS_PER_RANGE]
            splitters += chosen if one_text[place] else _text_borders(chosen)
        splitters = sorted(set(splitters))
    return splitters


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus 1. Shards differ in size by less than one range
    or one record, whichever is larger. Equal texts stay in one shard unless they fill
    more than two ranges. ``slot`` numbers the rows of a shard from 0 without gaps. Missing
    texts count as empty, and repeated rows are separate records.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    crc = F.crc32(content.cast("binary"))
    own = F.pmod(F.xxhash64(F.col(id_column)), F.lit(1 << 31))
    rows = stored(docs.select(
        F.col(id_column), (F.octet_length(content) + 1).cast("bigint").alias("size"), crc.alias("text_crc32"),
        (F.shiftleft(F.pmod(crc, F.lit(1 << 32)), OWN_BITS) + own).alias("key")), "shard-records")
    ranges = max(shards * RANGES_PER_SHARD, rows.count() // ROWS_PER_RANGE)
    placed = _with_range(rows, find_splitters(rows, ranges))

    # One row per range: bytes and rows in the ranges before it.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("range").agg(F.sum("size").alias("bytes"))
    starts = totals.select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"))
    total = F.lit(rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])

    inside = Window.partitionBy("range").orderBy("key", id_column, "size")
    group = Window.partitionBy("range", "text_crc32", "size")
    shard = F.least(F.floor(F.col("at") * shards / total), F.lit(shards - 1)).cast("int")
    cut = (placed.join(starts, "range")
           .withColumn("at", F.col("start") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
           .withColumn("at", F.min("at").over(group)).withColumn("shard", shard)
           .withColumn("row", F.row_number().over(Window.partitionBy("range", "shard").orderBy("key", id_column, "size"))))
    cut = stored(cut.select(id_column, "size", "text_crc32", "range", "shard", "row"), "shard-places")
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = cut.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("n"))
    first = counts.select("shard", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return cut.join(first, ["shard", "range"]).select(
        id_column, "size", "text_crc32", "shard", (F.col("first") + F.col("row") - 1).alias("slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document; shards hold near-equal numbers of bytes."""
    placed = assign_shards(read_table(spark, folder, "documents").select("doc_id", "text"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
