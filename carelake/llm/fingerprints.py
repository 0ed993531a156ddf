"""Near-duplicate documents by fingerprints that differ in few bits.

Every bit of a fingerprint is a vote of the hashes of a text's word shingles, so similar
texts get similar fingerprints. Two of them that differ in at most r bits are equal in at
least one of r + 1 parts. Fingerprints that share a part are therefore brought together
and compared exactly, tile against tile: an exclusive or and a bit count give all
distances of two tiles at once. A tile is sorted by the number of set bits, and pairs of
tiles whose numbers are further apart than r are skipped.

Equal fingerprints are compared once. Where very many share a part, they are dealt by
their number of set bits, and only blocks within reach of each other meet in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import narrow_join, read_table, stored
from carelake.llm.words import spaced_words
from carelake.operators.identity import connected_components

BITS = 64
RADIUS = 4
TILE = 256
HASH_SEED = 42
VOTES_AT_ONCE = 1 << 16

# Fingerprints with a common part that one task compares; more are cut into blocks.
BLOCK_PRINTS = 50_000


def fingerprint(text: str | None, size: int = 4) -> int:
    """Fingerprint of a text's shingles of ``size`` words; fewer words form one shingle, no words give 0.

    A bit is set if it is set in more than half of the shingles' hashes, repeats counted.
    """
    import xxhash

    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], HASH_SEED)
                       for start, end in zip(starts, ends[min(size, len(words)) - 1:].tolist())], "<u8")
    votes = sum(np.unpackbits(hashes[i:i + VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                .sum(0, dtype=np.int64) for i in range(0, len(hashes), VOTES_AT_ONCE))
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", size: int = 4, name: str = "print") -> DataFrame:
    """``docs`` with the fingerprint of each text as a signed 64-bit number."""
    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([fingerprint(one.as_py(), size) for one in batch], np.uint64).view(np.int64))

    return docs.withColumn(name, count(F.col(text)))


def _linked(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (id, smaller id) that connect all that a matrix of near pairs connects, one for each id at most."""
    rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    near, left, right = near[np.ix_(rows, columns)], left[rows], right[columns]
    low_left, low_right, top = left, right, np.iinfo(np.int64).max
    while True:
        before = low_left
        low_right = np.minimum(low_right, np.where(near, low_left[:, None], top).min(0))
        low_left = np.minimum(low_left, np.where(near, low_right, top).min(1))
        if (before == low_left).all():
            return [(left[low_left < left], low_left[low_left < left]),
                    (right[low_right < right], low_right[low_right < right])]


def compare_tiles(left: tuple[np.ndarray, np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray, np.ndarray] | None,
                  radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links between (prints, ids, set bits), both sorted by set bits; without ``right``, links inside ``left``."""
    links = []
    prints, ids, weights = left
    others, other_ids, other_weights = right or left
    for i in range(0, len(ids), TILE):
        low, high = weights[i], weights[min(i + TILE, len(ids)) - 1]
        for j in range(0 if right else i, len(other_ids), TILE):
            if other_weights[j] > high + radius:
                break
            if other_weights[min(j + TILE, len(other_ids)) - 1] < low - radius:
                continue
            near = np.bitwise_count(prints[i:i + TILE, None] ^ others[None, j:j + TILE]) <= radius
            if right is None and i == j:
                np.fill_diagonal(near, False)
            if near.any():
                links += _linked(near, ids[i:i + TILE], other_ids[j:j + TILE])
    return links


def _dealt(prints: DataFrame, radius: int) -> DataFrame:
    """(bucket, side, id, print): which fingerprints of (id, print) are to be compared.

    Rows of a bucket with side 0 are compared with each other, those with side 1 with those
    of side 2. A part has at most 2 ** 16 values, so the table of sizes is small.
    """
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    parts = F.array(*[F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << high - low) - 1)) + (i << 32)
                      for i, (low, high) in enumerate(zip(edges, edges[1:]))])
    placed = prints.select("id", "print", F.explode(parts).alias("part"))
    sizes = placed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_PRINTS).alias("blocks")).where(F.col("blocks") > 1)
    sized = placed.join(F.broadcast(sizes), "part", "left")
    small = sized.where(F.col("blocks").isNull()).select(F.col("part").alias("bucket"), F.lit(0).alias("side"), "id", "print")
    # A block holds fingerprints with one number of set bits. It meets itself and all blocks within reach.
    weight = F.bit_count("print").cast("bigint")
    own = weight * F.col("blocks") + F.pmod(F.xxhash64("print"), F.col("blocks"))
    reach = F.sequence(F.greatest(weight - radius, F.lit(0)) * F.col("blocks"),
                       (F.least(weight + radius, F.lit(BITS)) + 1) * F.col("blocks") - 1)
    met = (sized.where(F.col("blocks").isNotNull()).withColumn("own", own).withColumn("other", F.explode(reach))
           .select(F.xxhash64("part", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
                   F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
                   "id", "print"))
    return small.union(met)


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(src, dst) between distinct fingerprints of (id, print), enough to connect all within ``radius`` bits."""
    def compare(table: pa.Table) -> pa.Table:
        buckets, sides, ids, own = (table.column(c).to_numpy() for c in ("bucket", "side", "id", "print"))
        own = own.view(np.uint64)
        weights = np.bitwise_count(own).astype(np.int64)
        order = np.lexsort((weights, sides, buckets))
        buckets, sides, ids, own, weights = (c[order] for c in (buckets, sides, ids, own, weights))
        new = np.flatnonzero((np.diff(buckets) != 0) | (np.diff(sides) != 0)) + 1
        links, waiting = [], None
        for start, end in zip([0, *new.tolist()], [*new.tolist(), len(ids)]):
            rows = own[start:end], ids[start:end], weights[start:end]
            if sides[start] == 0:
                links += compare_tiles(rows, None, radius) if end - start > 1 else []
            elif sides[start] == 1:
                waiting = buckets[start], rows
            elif waiting and waiting[0] == buckets[start]:
                links += compare_tiles(waiting[1], rows, radius)
        found = [np.concatenate([np.empty(0, np.int64), *side]) for side in zip(*links)] or [np.empty(0, np.int64)] * 2
        return pa.table({"src": found[0], "dst": found[1]})

    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = _dealt(prints, radius).withColumn("task", F.pmod(F.xxhash64("bucket"), F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(compare, "src bigint, dst bigint").distinct()


def group_by_fingerprint(docs: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = 4,
                         radius: int = RADIUS) -> DataFrame:
    """(id, print, component) for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``radius`` bits; ``component`` is
    the smallest id reachable over links. Texts without words have fingerprint 0 and link
    like all others. Ids are integers; a row without one gets its group's component too.
    """
    rows = stored(with_fingerprints(docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text")),
                                    "text", size).drop("text"), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where(F.col("first").isNotNull()), "distinct-fingerprints")
    links = stored(fingerprint_links(prints.select(F.col("first").alias("id"), "print"), radius), "fingerprint-links")
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    labels = stored(connected_components(ends, links).select(F.col("id").alias("first"), "label"), "fingerprint-groups")
    # Only these fingerprints lead to another document than the one that has them.
    shared = stored(prints.join(labels, "first", "left").where((F.col("n") > 1) | F.col("label").isNotNull())
                    .select("print", F.coalesce("label", "first").alias("component")), "shared-fingerprints")
    return narrow_join(rows, shared, "print", "left").select("id", "print", F.coalesce("component", "id").alias("component"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = group_by_fingerprint(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
