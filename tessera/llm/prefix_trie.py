"""The trie of conversation beginnings: who shares which first turns, and what that saves.

Conversations are sorted by their turns and dealt over tasks in ranges, so that those with a
common beginning lie side by side. A task takes them in shards of bounded size. Within a shard,
turns are numbered by a dictionary and conversations are inserted into a ternary search tree,
medians first, which keeps it balanced. One pass over its nodes, youngest first, then adds up
members, leaves and savings.

Only nodes on the paths of a shard's first and last conversation can go on in another shard.
These few are merged afterwards: sums by node, then upwards through the levels. A beginning or a
whole conversation that a third of all share is thus spread over as many shards as it fills.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.kept import kept
from tessera.shipping import ship

SHARD_TURNS = 1 << 19
KEY = 16  # bytes that stand for a turn

_NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, chars long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, first_end long, ends string")
_NONE = hashlib.sha256(b"").hexdigest()


def gather_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows of ``conv_id, turn, role, text``: the turns of each
    conversation in order, a null turn number first and equal ones by role and text, as a key
    for role and text and the number of characters of the text. Null roles and texts are empty.
    Other columns are ignored."""
    said = rows.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                           F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    # The length keeps role and text apart.
    return said.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform("t", lambda t: F.struct(
            F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(" "), t["role"], t["text"])).alias("key"),
            F.length(t["text"]).cast("long").alias("chars"))).alias("turns"))


class _Shard:
    """Conversations that follow each other in the order of their turns."""

    def __init__(self) -> None:
        self.paths: list[bytes] = []  # different ones only
        self.chars: list[list[int]] = []
        self.ids: list[list[int]] = []
        self.rows = self.turns = 0

    def add(self, conv_id: int, path: bytes, chars: list[int]) -> None:
        if not self.paths or self.paths[-1] != path:
            self.paths.append(path)
            self.chars.append(chars)
            self.ids.append([])
            self.turns += len(chars)
        self.ids[-1].append(conv_id)
        self.rows += 1

    def nodes(self) -> pa.RecordBatch:
        keys = [[p[i:i + KEY] for i in range(0, len(p), KEY)] for p in self.paths]
        number = {k: i for i, k in enumerate(sorted({k for path in keys for k in path}))}
        # One entry a node: its turn, its children's search tree (eq), smaller and larger siblings.
        turn, low, eq, high = [-1], [0], [0], [0]
        up, depth, chars, members, first = [0], [0], [0], [0], [1 << 63]
        ends: dict[int, list[int]] = {}
        edge_paths: dict[int, list[int]] = {}

        def grow(parent: int, key: int, length: int) -> int:
            for column, value in ((turn, key), (low, 0), (eq, 0), (high, 0), (up, parent),
                                  (depth, depth[parent] + 1), (chars, length), (members, 0), (first, 1 << 63)):
                column.append(value)
            return len(turn) - 1

        ranges = deque([(0, len(keys))])
        while ranges:
            start, stop = ranges.popleft()
            if start == stop:
                continue
            middle = (start + stop) // 2
            ranges += [(start, middle), (middle + 1, stop)]
            ids = self.ids[middle]
            at, path = 0, [0]
            for key, length in zip(keys[middle], self.chars[middle], strict=True):
                want, node = number[key], eq[at]
                if not node:
                    node = eq[at] = grow(at, want, length)
                while turn[node] != want:
                    side = low if want < turn[node] else high
                    if not side[node]:
                        side[node] = grow(at, want, length)
                    node = side[node]
                at = node
                path.append(at)
            for node in path:
                members[node] += len(ids)
                first[node] = min(first[node], ids[0])
            ends[at] = ids
            if middle in (0, len(keys) - 1):
                edge_paths[middle] = path

        # Names of the nodes that other shards may have as well.
        names: dict[int, bytes] = {}
        for which, path in edge_paths.items():
            digest = hashlib.blake2b(digest_size=KEY)
            names[0] = digest.digest()
            for node, key in zip(path[1:], keys[which], strict=True):
                digest.update(key)
                names[node] = digest.copy().digest()

        size = len(turn)
        children, leaves, saved = [0] * size, [0] * size, [0] * size
        for node in range(size - 1, 0, -1):
            if node not in names:
                leaves[node] = leaves[node] or 1
                saved[node] += (members[node] - 1) * chars[node]
                parent = up[node]
                children[parent] += 1
                leaves[parent] += leaves[node]
                saved[parent] += saved[node]
        texts = {node: ",".join(map(str, ids)) for node, ids in ends.items()}
        whole = [node not in names for node in range(size)]
        columns = [
            [names.get(n) for n in range(size)],
            [names.get(up[n]) if n else None for n in range(size)],
            depth, first,
            [first[up[n]] if up[n] not in names else None for n in range(size)],
            members, chars, children, leaves, saved,
            [(hashlib.sha256(texts[n].encode()).hexdigest() if n in texts else _NONE) if whole[n] else None
             for n in range(size)],
            [None if whole[n] or n not in ends else ends[n][0] for n in range(size)],
            [None if whole[n] else texts.get(n) for n in range(size)]]
        kinds = [pa.binary()] * 2 + [pa.int64()] * 8 + [pa.string(), pa.int64(), pa.string()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                               [f.split()[0] for f in _NODES.split(", ")])


def _shards(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "path", "chars"))
            for conv_id, path, chars in zip(*columns, strict=True):
                shard.add(conv_id, path, chars)
                if shard.rows >= size or shard.turns >= SHARD_TURNS:
                    yield shard.nodes()
                    shard = _Shard()
        if shard.rows:
            yield shard.nodes()
    return run


def _add_upwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of merged nodes that come deepest first."""
    below: dict[bytes, list[int]] = {}
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            children, leaves, saved = below.pop(r["node"], (0, 0, 0))
            children += r["n_children"]
            leaves = leaves + r["n_leaves"] or 1
            saved += r["saved_tokens"] + (r["n_convs"] - 1) * r["chars"]
            out.append(r | {"n_children": children, "n_leaves": leaves, "saved_tokens": saved})
            total = below.setdefault(r["parent"], [0, 0, 0])
            for i, more in enumerate((1, leaves, saved)):
                total[i] += more
        yield pa.RecordBatch.from_pylist(out, schema=batch.schema)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest a node from its lists of ids, which come in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if name != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                              ["node", "sha"])
    if digest:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "sha"])


def conversation_trie(conversations: DataFrame, shard: int = 1 << 16) -> DataFrame:
    """One row for every beginning that a conversation has, the empty one included.

    ``conversations`` has ``conv_id``, once each, and ``turns`` as :func:`gather_turns` makes
    them; there may be none. Other columns are ignored. A node stands for the first ``depth`` turns,
    and conversations that start with them are its members. The result has ``conv_id`` (smallest
    member), ``depth``, ``parent_conv_id`` (of the node one turn shorter; null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children from here on),
    ``saved_tokens`` (characters that need not be stored or read again if each shared turn below is
    kept once, this one included) and ``ends_sha256`` (digest of the members that end here: their
    ids in order, joined by commas). An empty table has no nodes. ``shard`` is the most conversations
    that a task holds at a time.
    """
    spark = conversations.sparkSession
    ship(spark)
    paths = kept(conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform("turns", lambda t: t["key"]), "")).alias("path"),
        F.transform("turns", lambda t: t["chars"]).alias("chars")), "conversation-paths")
    found = kept(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                 .mapInArrow(_shards(shard), _NODES), "trie-shards")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner, edge = found.where("node is null"), found.where("node is not null")
    merged = edge.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.first("chars").alias("chars"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    # Two paths a shard are few enough for one task, which holds no more than a level of them.
    merged = kept(merged.repartition(1).sortWithinPartitions(F.desc("depth"))
                  .mapInArrow(_add_upwards, merged.schema), "trie-edges")
    ends = (edge.where("ends is not null").select("node", "first_end", "ends").repartition("node")
            .sortWithinPartitions("node", "first_end").mapInArrow(_digest_ends, "node binary, sha string"))
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    outer = (merged.join(ends, "node", "left").join(above, "parent", "left")
             .withColumn("ends_sha256", F.coalesce("sha", F.lit(_NONE))).withColumn("parent_conv_id", F.col("above")))
    hanging = inner.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    return inner.where("parent is null").select(columns).unionByName(hanging.select(columns)).unionByName(
        outer.select(columns))
