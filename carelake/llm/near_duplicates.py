"""Near-duplicate documents by an exact Jaccard join on word shingles.

A document is its set of hashed word shingles. The hash range is cut into parts
and every part of a set is condensed into a parity sketch: each shingle flips one
bit, so two sketches differ in at most as many bits as the sets differ in
shingles. If two sets are similar enough, they differ in less than half as many shingles
as there are parts, and most parts agree. Documents of one size band that share the
sketches of enough parts with others are therefore the only ones that need a comparison.

Candidates are never written out as pairs. Documents sharing a sketch are linked
to the smallest id among them, which keeps them together in a cluster, and each
cluster is then compared exactly. Only the rarest sketches of a document link it: similar
documents share one of those too, while passages found in very many documents would chain
unrelated ones into clusters that grow with the corpus. Comparing follows links from document to
document and drops those already reached, so a large group of copies takes a few
passes. Clusters beyond a size bound are cut into blocks, every two of which meet
in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tables import narrow_join, read_table, stored
from carelake.llm.words import Memo, in_slices, kept, spaced_words, then_released
from carelake.operators.frames import join_per_key
from carelake.operators.identity import connected_components

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on all input bits."""
    x = (x ^ (x >> _SHIFT)) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD2
    return x ^ (x >> _SHIFT)


def _word_hash(word: bytes) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(word)


class Shingles:
    """Sorted distinct shingle hashes of a text; fewer words than ``size`` form one shingle."""

    def __init__(self, size: int):
        self.size, self.codes = size, Memo(_word_hash, 100_000)

    def __call__(self, text: str | None) -> np.ndarray:
        words = spaced_words(text)
        if not words:
            return np.empty(0, np.uint64)
        codes = np.fromiter(map(self.codes.__getitem__, words), np.uint64, len(words))
        count = max(1, len(codes) - self.size + 1)
        hashed = np.full(count, min(len(codes), self.size), np.uint64)
        for i in range(min(self.size, len(codes))):
            hashed = _mixed(hashed + codes[i:i + count])
        return np.unique(hashed)


def size_bands(largest: int, percent: int) -> list[int]:
    """Lower bounds of set sizes such that similar sets lie in one band or in neighbouring ones."""
    bounds = [1, 2]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, (bounds[-1] - 1) * 100 // percent + 1))
    return bounds


class Sketcher:
    """Join keys of a shingle set: one for each part of its parity sketch.

    Sets of one band and the next are compared under the lower band, so every set
    has keys for its own band and the band below.
    """

    def __init__(self, percent: int):
        self.percent, self.bounds = percent, size_bands(1 << 40, percent)

    def __call__(self, hashes: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """For each band of a set: the band, how many keys a similar set shares at least, and the keys.

        Similar sets of a band differ in at most ``apart`` shingles and thus in as many parts.
        With twice as many parts and one, they agree in more than half of them. Parts
        that are empty in both agree too but say nothing, so they have no key and are
        not counted, except in a set with so few filled parts that nothing would be left.
        """
        if not len(hashes):
            return []
        own = int(np.searchsorted(self.bounds, len(hashes), "right")) - 1
        # The low half of a hash is the bit that a shingle flips. The exclusive or of
        # scrambled bit numbers depends on the flipped bits alone: even flips cancel.
        flipped = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(_mixed(hashes & _LOW))])
        found = []
        for band in range(max(0, own - 1), own + 1):
            apart = (100 - self.percent) * 2 * (self.bounds[band + 2] - 1) // (100 + self.percent)
            n = 2 * apart + 1
            edges = (np.arange(1, n) * (2.0 ** 64 / n)).astype(np.uint64)
            cuts = np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])
            part = np.arange(n, dtype=np.uint64) + np.uint64((band + 1) << 40)
            keys = _mixed((flipped[cuts[1:]] ^ flipped[cuts[:-1]]) + part * _ODD)
            filled = cuts[1:] > cuts[:-1]
            shared = int(filled.sum()) - apart
            found.append((band, shared, keys[filled]) if shared > 0 else (band, 1, keys))
        return found


# A document takes part in a band as the node id * BANDS + band.
BAND_BITS = 9
BANDS = 1 << BAND_BITS
NO_BAND = BANDS - 1  # no set is large enough for it, so that nodes of this band can stand for other things


def _sorted_runs(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and ids sorted by both, and for each the index at which its key begins."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys, ids, np.flatnonzero(new)[np.cumsum(new) - 1] if len(keys) else np.empty(0, np.int64)


def _stars(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest id of every key, and each other id of the key linked to it."""
    keys, ids, first = _sorted_runs(keys, ids)
    hubs = np.arange(len(keys)) == first
    links = np.stack([ids, ids[first]], axis=1)[~hubs]
    links = links[links[:, 0] != links[:, 1]]
    return keys[hubs], ids[hubs], np.unique(links, axis=0) if len(links) else links


# Documents whose keys a task holds and sorts at a time.
PACKED_DOCUMENTS = 2_500


def _key_ranges(docs: DataFrame) -> int:
    """Number of tasks' worth of keys; grows with the partitions set for the corpus."""
    return 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _range_edges(ranges: int) -> np.ndarray:
    return (np.arange(1, ranges) * (2.0 ** 64 / ranges)).astype(np.uint64)


# The most frequent keys whose numbers of documents are known when documents are linked, and how many those are at least.
COMMON_KEYS, COMMON = 500_000, 3


def shared_keys(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, shared) of the documents of (id, text) that share enough keys with others to be similar to one.

    A passage that many documents contain gives each of them a few shared keys. Similar
    documents share many more, so that counting them leaves out most of the others.

    Keys travel in packed arrays, one for each batch of documents and range of keys, cut to
    32 bits: a chance match can only keep a document too many. A key that several documents of a
    batch hold is counted there and sent once, with their number in place of a document.

    Rows of ``NO_BAND`` hold common keys instead, with the number of their documents.
    """
    ranges = _key_ranges(docs)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, sketch, edges = kept(Shingles, size), Sketcher(percent), _range_edges(ranges)
        for batch in in_slices(batches, PACKED_DOCUMENTS):
            found = [(i * BANDS + band, needed, keys) for i, text in zip(*(c.to_pylist() for c in batch.columns))
                     for band, needed, keys in sketch(shingles(text))]
            sizes = [len(keys) for _, _, keys in found]
            places = np.repeat(np.arange(len(found)), sizes)
            nodes = np.array([node for node, _, _ in found], np.int64)
            keys = np.concatenate([np.empty(0, np.uint64), *(keys for _, _, keys in found)])
            several, place, count = np.unique(keys, return_inverse=True, return_counts=True)
            single = count[place] == 1
            counted = np.stack([nodes, np.bincount(places[~single], minlength=len(found)),
                                np.array([needed for _, needed, _ in found], np.int64)], axis=1)
            keys = np.concatenate([keys[single], several[count > 1]])
            nodes = np.concatenate([nodes[places[single]], NO_BAND - count[count > 1] * BANDS])
            part = np.searchsorted(edges, keys, "right")
            order = np.argsort(part, kind="stable")  # keys of a document stay together, which compresses well
            cuts = np.searchsorted(part[order], np.arange(1, ranges))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(range(ranges), pa.int32()),
                "keys": pa.array([x.tobytes() for x in np.split(keys[order].astype(np.uint32), cuts)], pa.binary()),
                "nodes": pa.array([x.tobytes() for x in np.split(nodes[order], cuts)], pa.binary()),
                "counted": pa.array([x.tobytes() for x in np.array_split(counted, ranges)], pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        keys, nodes, counted = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
                                for name, kind in (("keys", np.uint32), ("nodes", np.int64), ("counted", np.int64)))
        several = nodes & NO_BAND == NO_BAND
        distinct, place, count = np.unique(keys, return_inverse=True, return_counts=True)
        found, shared = np.unique(nodes[(count[place] > 1) & ~several], return_counts=True)
        held = np.bincount(place, np.where(several, -(nodes >> BAND_BITS), 1), len(distinct)).astype(np.int64)
        common = np.flatnonzero(held >= COMMON)
        common = common[np.argsort(-held[common], kind="stable")[:COMMON_KEYS // ranges]]
        counted = counted.reshape(-1, 3)
        return pa.table({"node": np.concatenate([counted[:, 0], found, distinct[common].astype(np.int64) * BANDS + NO_BAND]),
                         "shared": np.concatenate([counted[:, 1], shared, held[common]]),
                         "needed": pa.array([*counted[:, 2].tolist(), *[None] * (len(found) + len(common))], pa.int64())})

    packed = docs.mapInArrow(lambda batches: then_released(pack(batches)), "part int, keys binary, nodes binary, counted binary")
    counts = packed.groupBy("part").applyInArrow(meet, "node bigint, shared bigint, needed bigint")
    return (counts.groupBy("node").agg(F.sum("shared").alias("shared"), F.min("needed").alias("needed"))
            .where((F.col("shared") >= F.col("needed")) | F.col("needed").isNull()).select("node", "shared"))


class RarestKeys:
    """The keys of a document that are enough to find all documents similar to it.

    Two documents that share ``needed`` of their keys share one of those that are left when each
    drops its last ``needed`` - 1 in an order common to all. Any order will do; with the most
    frequent keys last, few unrelated documents meet.
    """

    def __init__(self, common: pa.Table):
        self.keys, self.documents = (common.column(name).to_numpy() for name in ("key", "documents"))

    def __call__(self, keys: np.ndarray, needed: int) -> np.ndarray:
        documents = np.zeros(len(keys), np.int64)
        if len(self.keys):
            short = keys.astype(np.uint32)
            place = np.minimum(np.searchsorted(self.keys, short), len(self.keys) - 1)
            documents = np.where(self.keys[place] == short, self.documents[place], documents)
        return keys[np.lexsort((keys, documents))[:len(keys) - needed + 1]]


def candidate_links(docs: DataFrame, common: DataFrame, size: int, percent: int) -> DataFrame:
    """(src, dst) between documents of (id, text, bands) that share a rare key, as stars around the smallest id.

    Both are nodes, id * ``BANDS`` + size band, so that chains of shared passages don't
    run on from short documents to long ones. A batch sends one id per key, so a key of
    very many documents stays small. ``common`` has at most ``COMMON_KEYS`` rows (key, documents),
    which every worker holds.
    """
    ranges = _key_ranges(docs)
    shared = docs.sparkSession.sparkContext.broadcast(common.orderBy("key").toArrow())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, sketch, edges = kept(Shingles, size), Sketcher(percent), _range_edges(ranges)
        rarest = RarestKeys(shared.value)
        for batch in in_slices(batches, PACKED_DOCUMENTS):
            found = [(i * BANDS + band, rarest(keys, needed)) for i, text, bands in zip(*(c.to_pylist() for c in batch.columns))
                     for band, needed, keys in sketch(shingles(text)) if band in bands]
            nodes = np.repeat(np.array([node for node, _ in found], np.int64), [len(keys) for _, keys in found])
            keys, nodes, links = _stars(np.concatenate([np.empty(0, np.uint64), *(keys for _, keys in found)]), nodes)
            cuts = np.searchsorted(keys, edges)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(range(ranges), pa.int32()),
                "keys": pa.array([x.tobytes() for x in np.split(keys, cuts)], pa.binary()),
                "nodes": pa.array([x.tobytes() for x in np.split(nodes, cuts)], pa.binary()),
                "links": pa.array([x.tobytes() for x in np.array_split(links, ranges)], pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        keys, nodes, links = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
                              for name, kind in (("keys", np.uint64), ("nodes", np.int64), ("links", np.int64)))
        found = np.unique(np.concatenate([links.reshape(-1, 2), _stars(keys, nodes)[2].reshape(-1, 2)]), axis=0)
        return pa.table({"src": found[:, 0], "dst": found[:, 1]})

    packed = docs.select("id", "text", "bands").mapInArrow(
        lambda batches: then_released(pack(batches)), "part int, keys binary, nodes binary, links binary")
    return packed.groupBy("part").applyInArrow(meet, "src bigint, dst bigint")


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set that it reaches over similar sets.

    Follows links breadth first and compares each set only with those not yet
    reached, by counting the shared elements of all of them at once.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    marked = np.zeros(len(codes) + 1, bool)
    group = np.full(len(sets), -1)
    rest, flat = np.arange(len(sets)), codes
    waiting: list[int] = []
    while len(rest):
        if not waiting:
            waiting, group[rest[0]] = [rest[0]], rest[0]
            flat, rest = flat[sizes[rest[0]]:], rest[1:]
            continue
        one = waiting.pop()
        own = codes[ends[one] - sizes[one]:ends[one]]
        marked[own] = True
        starts = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
        shared = np.add.reduceat(marked[flat], starts, dtype=np.int64)
        marked[own] = False
        near = 100 * shared >= percent * (sizes[one] + sizes[rest] - shared)
        if near.any():
            group[rest[near]] = group[one]
            waiting += rest[near].tolist()
            flat, rest = flat[np.repeat(~near, sizes[rest])], rest[~near]
    return group


# Shingles of the documents compared in one task.
BLOCK_SHINGLES = 1_000_000


def _compared(members: DataFrame, size: int, percent: int) -> DataFrame:
    """(src, dst) between similar documents of (id, text, cluster, blocks), enough to connect all that are.

    A cluster of several blocks is compared two blocks at a time, all pairs of blocks.
    """
    def compare(table: pa.Table) -> pa.Table:
        shingles = kept(Shingles, size)
        ids = table.column("id").to_numpy()
        sets = [shingles(t) for t in table.column("text").to_pylist()]
        heads = ids[linked_groups(sets, percent)]
        return pa.table({"src": ids[heads != ids], "dst": heads[heads != ids]})

    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda i: i != F.col("block"))))
    return (members.withColumn("block", block).withColumn("other", other)
            .select("id", "text", "cluster", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
            .groupBy("cluster", "a", "b").applyInArrow(compare, "src bigint, dst bigint"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          size: int = 5, percent: int = 80) -> DataFrame:
    """(id, component) of every document that is similar to another one.

    Two documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component`` is the smallest id
    reachable over links. Documents without words link with nothing. Rows without an id
    are left out, and rows that share an id count as one document that links wherever
    one of its rows does. Ids are integers below 2 ** 54.
    """
    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
    counted = stored(shared_keys(rows, size, percent), "shared-keys")
    number, band = F.shiftright("node", BAND_BITS), F.pmod("node", F.lit(BANDS)).cast("int")
    common = counted.where(band == NO_BAND).select(number.alias("key"), F.col("shared").alias("documents"))
    partners = stored(counted.where(band != NO_BAND).groupBy(number.alias("id")).agg(F.collect_set(band).alias("bands")), "partners")
    links = stored(candidate_links(narrow_join(rows, partners, "id"), common, size, percent), "candidate-links")
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    clusters = stored(connected_components(ends, links).select(
        F.shiftright("id", BAND_BITS).alias("id"), F.col("label").alias("cluster")), "clusters")
    texts = narrow_join(rows, clusters, "id")
    copies = stored(texts.select("id", "cluster", F.md5("text").alias("copy"),
                                 F.octet_length("text").cast("bigint").alias("bytes")), "copies")
    # Equal texts are compared once, under their smallest id.
    single = copies.groupBy("cluster", "copy").agg(F.min("id").alias("first"), F.max("bytes").alias("bytes"))
    blocks = (single.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
              .where(F.col("n") > 1)
              .select("cluster", F.ceil(F.col("bytes") / (BLOCK_SHINGLES * 6)).alias("blocks")))
    chosen = stored(join_per_key(single.select("cluster", F.col("first").alias("id")).distinct(), blocks, ["cluster"]), "compared")
    similar = _compared(narrow_join(rows, chosen, "id"), size, percent)
    equal = (join_per_key(copies, single.select("cluster", "copy", "first"), ["cluster", "copy"])
             .where(F.col("id") != F.col("first"))
             .select(F.col("id").alias("src"), F.col("first").alias("dst")))
    return (connected_components(clusters.select("id").distinct(), stored(similar.union(equal), "links"))
            .withColumnRenamed("label", "component"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                         size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group: one of smallest id, or without an id if none has one.

    Rows are compared one by one, also those that share an id or have none. Their
    numbers are stored first, as they could change when rows are read again.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row"))
    rows = stored(numbered, "numbered-rows").withColumns({"id": F.col("row")[id_column], "text": F.col("row")[text]})
    groups = stored(near_duplicate_groups(rows, "number", "text", size, percent).withColumnRenamed("id", "number"), "groups")
    order = F.struct(F.col("id").isNull(), F.col("id"), F.col("number"))
    first = (narrow_join(rows.select("number", "id"), groups, "number")
             .groupBy("component").agg(F.min_by("number", order).alias("number")))
    others = stored(groups.select("number").join(first.select("number"), "number", "left_anti"), "duplicates")
    return narrow_join(rows, others, "number", "left_anti").select("row.*")


def count_shingles(docs: DataFrame, text: str, size: int, name: str) -> DataFrame:
    """``docs`` with the number of distinct shingles of each text."""
    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingles = kept(Shingles, size)
        for batch in batches:
            yield pa.array([len(shingles(t)) for t in batch.to_pylist()], pa.int64())

    return docs.withColumn(name, count(F.col(text)))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of every document: 3-word shingles, similarity 0.9."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(docs, size=3, percent=90).withColumnRenamed("id", "doc_id")
    return (count_shingles(docs, "text", 3, "n_shingles").drop("text").join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
