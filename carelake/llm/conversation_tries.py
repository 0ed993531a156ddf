"""A trie of all conversations, for reusing what many of them begin with.

A conversation is a byte string: one identifier of fixed width for each turn, made from
the turn's role and text. Sorted by these strings, the conversations are dealt in ranges,
and every task builds an adaptive radix tree of its range: nodes grow with their number of
children, and runs of bytes without a branch are one node. Only depths at which a turn ends
become nodes of the trie.

A range knows the conversations just before and after it. So it can tell which of its
nodes other ranges have too, and counts what is new in it only. The figures of a node then
add up over ranges, and just the few nodes on the borders have to be put together. Nothing
depends on how many conversations begin alike or are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.quality_rules import SPACE
from carelake.llm.tables import narrow_join, stored

TURN_BYTES = 16
NO_IDS = hashlib.sha256(b"").hexdigest()


class Branches:
    """The nodes below a node by their next byte, in a layout that grows with their number.

    Up to 16 are found by a search in their bytes, up to 48 over a table of positions, and
    more have a place for every byte.
    """

    __slots__ = ("keys", "nodes")

    def __init__(self):
        self.keys, self.nodes = bytearray(), []

    def _at(self, byte: int) -> int:
        if self.keys is None:
            return byte
        return self.keys.find(byte) if len(self.keys) <= 16 else self.keys[byte] - 1

    def get(self, byte: int) -> Node | None:
        at = self._at(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node: Node) -> None:
        at = self._at(byte)
        if at >= 0:
            self.nodes[at] = node
            return
        self.nodes.append(node)
        if len(self.nodes) <= 16:
            self.keys.append(byte)
        elif len(self.nodes) == 17:
            table = bytearray(256)
            for place, key in enumerate([*self.keys, byte], 1):
                table[key] = place
            self.keys = table
        elif len(self.nodes) <= 48:
            self.keys[byte] = len(self.nodes)
        else:
            self.keys[byte] = len(self.nodes)
            self.nodes = [self.nodes[place - 1] if place else None for place in self.keys]
            self.keys = None

    def __iter__(self) -> Iterator[Node]:
        return filter(None, self.nodes)


class Node:
    """Bytes ``start`` to ``end`` of the keys ``first`` to ``last``, the first ``n_ends`` of which end here."""

    __slots__ = ("start", "end", "first", "last", "n_ends", "branches", "low", "above", "totals")

    def __init__(self, start: int, end: int, first: int, last: int, n_ends: int = 0):
        self.start, self.end, self.first, self.last, self.n_ends = start, end, first, last, n_ends
        self.branches = Branches()


def radix_tree(keys: list[bytes]) -> Node:
    """The tree of sorted keys, which may repeat."""
    root = Node(0, 0, 0, len(keys) - 1)
    for row, key in enumerate(keys):
        node, parent = root, None
        while True:
            run = keys[node.first][node.start:node.end]
            if not key.startswith(run, node.start):  # a new branch within the run: cut the node there
                middle = node.start + len(commonprefix([run, key[node.start:node.end]]))
                upper = Node(node.start, middle, node.first, node.last)
                upper.branches.put(keys[node.first][middle], node)
                parent.branches.put(run[0], upper)
                node.start, node = middle, upper
            node.last = max(node.last, row)
            if len(key) == node.end:
                node.n_ends += 1
                break
            following = node.branches.get(key[node.end])
            if following is None:
                node.branches.put(key[node.end], Node(node.end, len(key), row, row, 1))
                break
            node, parent = following, node
    return root


def _common_turns(one: bytes | None, other: bytes) -> int:
    """Number of first turns that two conversations share; -1 if there is no first one."""
    return -1 if one is None else len(commonprefix([one, other])) // TURN_BYTES


def _prefix_names(path: bytes, depth: int) -> list[bytes]:
    """A digest of each run of first turns, up to ``depth`` turns."""
    digest, names = hashlib.md5(), []
    for d in range(depth + 1):
        digest.update(path[(d - 1) * TURN_BYTES:d * TURN_BYTES] if d else b"")
        names.append(digest.digest())
    return names


NODE_SCHEMA = ("shared binary, parent binary, part int, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
               "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, ends string")


def _range_nodes(part: int, ids: list[int], paths: list[bytes], words: list[list[int]],
                 previous: bytes | None, following: bytes | None) -> Iterator[tuple]:
    """Rows of ``NODE_SCHEMA`` for a range of sorted conversations between two others.

    ``shared`` and ``parent`` name the node and its parent where other ranges have them too. Such
    a node has the ids that end in it as text, in place of their digest.
    """
    before, after = _common_turns(previous, paths[0]), _common_turns(following, paths[-1])
    first_names, last_names = _prefix_names(paths[0], before), _prefix_names(paths[-1], after)

    def name(node: Node, depth: int) -> bytes | None:
        if node.first == 0 and depth <= before:
            return first_names[depth]
        return last_names[depth] if node.last == len(ids) - 1 and depth <= after else None

    root = radix_tree(paths)
    root.above = None
    nodes = [root]
    for node in nodes:  # grows while it is read: parents come before children
        deepest = node.end // TURN_BYTES
        here = (node, deepest) if node is root or deepest * TURN_BYTES > node.start else node.above
        for below in node.branches:
            below.above = here
            nodes.append(below)
    for node in reversed(nodes):
        node.low = min([*ids[node.first:node.first + node.n_ends], *(below.low for below in node.branches)])
    for node in reversed(nodes):
        children, leaves, saved = (sum(t) for t in zip((0, 0, 0), *(below.totals for below in node.branches)))
        extended = any(node.branches)
        top = node.start // TURN_BYTES + (node is not root)
        for depth in range(node.end // TURN_BYTES, top - 1, -1):
            shared = name(node, depth)
            new = not (node.first == 0 and depth <= before)
            last = not (node.last == len(ids) - 1 and depth <= after)
            count = node.last - node.first + 1
            size = words[node.first][depth - 1] if depth else 0
            leaves += last and not extended
            saved += count * size - (size if new else 0)
            ending = ids[node.first:node.first + node.n_ends] if depth * TURN_BYTES == node.end else []
            text = ",".join(map(str, ending))
            over, level = (node, depth - 1) if depth > top else node.above or (None, 0)
            yield (shared, over and name(over, level), part, depth, node.low, over and over.low, count, children, leaves, saved,
                   None if shared else hashlib.sha256(text.encode()).hexdigest(), text if shared and ending else None)
            children, extended = int(new), True
        node.totals = children, leaves, saved


def _digests(pieces: DataFrame) -> DataFrame:
    """(shared, ends_sha256) from (shared, part, ends): the digest of a node's texts, joined by commas in order of part.

    The texts of a node pass through one task piece by piece and are never held together.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(name, state):
            return pa.RecordBatch.from_pydict({"shared": pa.array([name], pa.binary()), "ends_sha256": [state.hexdigest()]})

        current, state = None, None
        for batch in batches:
            for name, ends in zip(batch["shared"].to_pylist(), batch["ends"].to_pylist()):
                if name != current:
                    if state:
                        yield row(current, state)
                    current, state = name, hashlib.sha256(ends.encode())
                else:
                    state.update(b"," + ends.encode())
        if state:
            yield row(current, state)

    return pieces.repartition("shared").sortWithinPartitions("shared", "part").mapInArrow(
        digest, "shared binary, ends_sha256 string")


def _turn_id(turn: Column) -> Column:
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))


def conversation_trie(conversations: DataFrame, id_column: str = "conv_id", turns: str = "turns") -> DataFrame:
    """The nodes of the trie of all conversations, whose turns are an array of (role, text).

    Every distinct run of first turns is a node, from the root without turns to whole
    conversations. Its members are the conversations that begin with it.

    - ``conv_id`` is the smallest id of a member, ``parent_conv_id`` that of the parent node.
    - ``n_convs`` counts the members, ``n_children`` the nodes one turn longer and ``n_leaves`` the
      nodes without children in the subtree, the node itself included.
    - ``saved_tokens`` are the words that need not be read again if each node of the subtree is
      read once: the words of its last turn, times its members but one.
    - ``ends_sha256`` is a digest of the ids of the conversations that end here, ascending.

    A missing role or text counts as empty, and missing turns as none. Rows without an id are
    left out; rows that share one are separate members. Without conversations there is no root.
    """
    listed = F.coalesce(turns, F.array().cast("array<struct<role: string, text: string>>"))
    count = F.transform(listed, lambda t: F.size(F.array_remove(F.split(F.coalesce(t["text"], F.lit("")), SPACE), "")).cast("bigint"))
    paths = conversations.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("id"), F.unhex(F.array_join(F.transform(listed, _turn_id), "")).alias("path"),
        count.alias("words"))
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(paths.repartitionByRange(parts, "path", "id").sortWithinPartitions("path", "id")
                  .withColumn("part", F.spark_partition_id()), "conversation-paths")
    # Two rows per range: the conversations next to it.
    order = Window.orderBy("part")
    edges = rows.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "part", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("following"))

    def build(key: tuple, own: pa.Table, neighbours: pa.Table) -> pa.Table:
        own = own.sort_by([("path", "ascending"), ("id", "ascending")])
        found = _range_nodes(key[0].as_py(), *(own[c].to_pylist() for c in ("id", "path", "words")),
                             neighbours["previous"][0].as_py(), neighbours["following"][0].as_py())
        return pa.Table.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), kinds)], names)

    names = [field.split(" ")[0] for field in NODE_SCHEMA.split(", ")]
    kinds = [pa.binary()] * 2 + [pa.int32()] + [pa.int64()] * 7 + [pa.string()] * 2
    nodes = stored(rows.groupBy("part").cogroup(edges.groupBy("part")).applyInArrow(build, NODE_SCHEMA), "trie-nodes")

    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = _digests(nodes.where(F.col("ends").isNotNull()).select("shared", "part", "ends"))
    border = (nodes.where(F.col("shared").isNotNull()).groupBy("shared")
              .agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                   *[F.sum(c).alias(c) for c in figures])
              .join(ends, "shared", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS))))
    border = stored(border, "border-nodes")
    columns = ["depth", "conv_id", "parent_conv_id", *figures, "ends_sha256"]
    inner = nodes.where(F.col("shared").isNull())
    below_border = inner.where(F.col("parent").isNotNull()).drop("parent_conv_id").select(*border.columns).union(
        border.where(F.col("parent").isNotNull()))
    parents = border.select(F.col("shared").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    top = border.where(F.col("parent").isNull()).withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    return (inner.where(F.col("parent").isNull()).select(columns)
            .union(narrow_join(below_border, parents, "parent").select(columns)).union(top.select(columns)))
