"""What conversations share from their start on: a trie of their turns.

Conversations are sorted by their turns and cut into shards of consecutive ones.  A shard's trie is
written as balanced parentheses: the matching bracket delimits a subtree, pairs of adjacent brackets
count leaves, and running sums over the nodes in preorder give members and savings of any subtree.

Only nodes on the first and the last path of a shard, its spines, can go on in the next shard.  The
spines of all shards form a small trie of their own, in which their parts are added up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.components import stored
from scoreline.llm.parentheses import Parentheses
from scoreline.session import ship_package

SHARD_TURNS = 1 << 19
_LARGEST = np.iinfo(np.int64).max
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_PARTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


class Trie:
    """The distinct prefixes of sorted paths, in preorder; node 0 is the empty one.

    ``keys`` has one row per step of a path, all paths in a row, and ``lengths`` their steps.
    """

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        starts = np.cumsum(lengths) - lengths
        row = np.repeat(np.arange(len(lengths)), lengths)
        step = np.arange(len(keys)) - starts[row]
        before = np.maximum(row - 1, 0)
        same = (row > 0) & (step < lengths[before])
        at = np.flatnonzero(same)
        same[at] = (keys[at] == keys[starts[before[at]] + step[at]]).all(axis=1)
        self.shared = lengths.copy()  # steps in common with the path before
        differing = np.flatnonzero(~same)
        np.minimum.at(self.shared, row[differing], step[differing])
        self.source = np.flatnonzero(step >= self.shared[row])  # the step that each node but the first stands for
        self.depth = np.concatenate([[0], step[self.source] + 1])
        self.ends = np.cumsum(lengths - self.shared)  # the node at which each path ends
        opened = np.diff(self.ends, prepend=0)
        closed = np.append(np.concatenate([[0], lengths[:-1]]) - self.shared, lengths[-1] + 1)
        turns = np.stack([closed[:-1], opened], axis=1).reshape(-1)
        bits = np.repeat(np.tile([False, True], len(lengths)), turns)
        self.tree = Parentheses(np.concatenate([[True], bits, np.zeros(closed[-1], bool)]))
        self.beyond = np.arange(len(self.depth)) + self.tree.sizes()  # the first node after each subtree
        nodes = len(self.depth)
        order = np.argsort(self.depth, kind="stable")
        ranked = self.depth[order] * nodes + order
        above = np.searchsorted(ranked, (self.depth - 1) * nodes + np.arange(nodes)) - 1
        self.parent = np.where(self.depth > 0, order[above], -1)
        self.children = np.bincount(self.parent[1:], minlength=nodes)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.beyond] - sums[:-1]

    def subtree_minima(self, values: np.ndarray) -> np.ndarray:
        lowest = values.copy()
        order = np.argsort(-self.depth, kind="stable")
        cuts = np.flatnonzero(np.diff(self.depth[order])) + 1
        for level in np.split(order, cuts)[:-1]:
            np.minimum.at(lowest, self.parent[level], lowest[level])
        return lowest

    def path(self, node: int) -> list[int]:
        """The nodes from the top down to ``node``."""
        found = []
        while node >= 0:
            found.append(int(node))
            node = self.parent[node]
        return found[::-1]


def _digest(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def _columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Conversation ids, turns per conversation, and fingerprint and bytes of every turn."""
    turns = rows["path"].combine_chunks()
    lengths = pc.list_value_length(turns).to_numpy(zero_copy_only=False).astype(np.int64)
    keys = np.frombuffer(b"".join(turns.flatten().to_pylist()), np.uint64).reshape(-1, 2)
    return rows["conv_id"].to_numpy(), lengths, keys, rows["sizes"].combine_chunks().flatten().to_numpy()


def _shard_nodes(rows: pa.Table, shard: int) -> pa.Table:
    """Finished nodes of one shard, and its parts of the nodes on its spines.

    A spine row has ``side`` 0 for the first path and 1 for the last; a node on both has its parts
    in the first.  Children of spine nodes name their parent by ``above``.
    """
    ids, lengths, keys, sizes = _columns(rows)
    trie = Trie(keys, lengths)
    nodes = len(trie.depth)
    paths = [trie.path(trie.ends[0]), trie.path(trie.ends[-1])]
    spine = np.zeros(nodes, bool)
    spine[paths[0]] = spine[paths[1]] = True
    ended = np.bincount(trie.ends, minlength=nodes)
    members = trie.subtree_sums(ended)
    weight = np.concatenate([[0], sizes[trie.source]])
    lowest = np.full(nodes, _LARGEST)
    np.minimum.at(lowest, trie.ends, ids)
    lowest = trie.subtree_minima(lowest)
    leaves = trie.tree.leaves() - trie.subtree_sums(spine & (trie.children == 0))
    saved = trie.subtree_sums(np.where(spine, 0, (members - 1) * weight))
    children = trie.children - np.bincount(trie.parent[np.flatnonzero(spine)[1:]], minlength=nodes)
    ends = np.concatenate([[0], np.cumsum(ended)]).tolist()
    own = lambda node: _digest(ids[ends[node]:ends[node + 1]].tolist())

    names = {}
    for path in paths:
        name = b""
        for node in path:
            name = hashlib.md5(name + (keys[trie.source[node - 1]].tobytes() if node else b"")).digest()
            names[node] = name
    done = np.flatnonzero(~spine)
    below = spine[trie.parent[done]]
    on_spines = [(node, side) for side, path in enumerate(paths) for node in path]
    first = set(paths[0])
    fresh = np.array([side == 0 or node not in first for node, side in on_spines])
    every = np.concatenate([done, [node for node, _ in on_spines]]).astype(np.int64)
    part = np.concatenate([np.ones(len(done), bool), fresh])
    value = lambda x: pa.array(np.where(part, x[every], 0))
    return pa.table({
        "shard": pa.array(np.full(len(every), shard)),
        "side": pa.array([None] * len(done) + [side for _, side in on_spines], pa.int64()),
        "conv_id": pa.array(lowest[every]), "depth": pa.array(trie.depth[every]),
        "parent_conv_id": pa.array(np.append(lowest[trie.parent[done]], np.zeros(len(on_spines), np.int64)),
                                   mask=np.append(below, np.ones(len(on_spines), bool))),
        "n_convs": value(members), "n_children": value(children), "n_leaves": value(leaves), "saved_tokens": value(saved),
        "weight": pa.array(weight[every]),
        "name": pa.array([None] * len(done) + [names[node] for node, _ in on_spines], pa.binary()),
        "above": pa.array([names[p] if b else None for p, b in zip(trie.parent[done].tolist(), below.tolist())]
                          + [None] * len(on_spines), pa.binary()),
        "ends": pa.array([hashlib.sha256(own(node).encode()).hexdigest() for node in done.tolist()]
                         + [own(node) if new else "" for (node, _), new in zip(on_spines, fresh.tolist())], pa.string())})


_SHARD = f"shard long, side long, {_NODE}, weight long, name binary, above binary, ends string"


def _merged_spines(rows: pa.Table) -> pa.Table:
    """Adds up the parts of every spine node over all shards."""
    rows = rows.sort_by([("shard", "ascending"), ("side", "ascending"), ("depth", "ascending")])
    depth = rows["depth"].to_numpy()
    heads = np.flatnonzero(depth == 0)
    lengths = np.diff(np.append(heads, len(depth))) - 1
    names = rows["name"].to_pylist()
    trie = Trie(np.frombuffer(b"".join(names), np.uint64).reshape(-1, 2)[depth > 0], lengths)
    node_of = np.zeros(len(depth), np.int64)
    current, opened = np.zeros(int(lengths.max()) + 1, np.int64), 1
    for head, length, shared in zip(heads, lengths, trie.shared):
        current[shared + 1:length + 1] = np.arange(opened, opened + length - shared)
        opened += length - shared
        node_of[head:head + length + 1] = current[:length + 1]
    total = {}
    for part in _PARTS:
        total[part] = np.zeros(len(trie.depth), np.int64)
        np.add.at(total[part], node_of, rows[part].to_numpy())
    lowest = np.full(len(trie.depth), _LARGEST)
    np.minimum.at(lowest, node_of, rows["conv_id"].to_numpy())
    place = np.zeros(len(trie.depth), np.int64)
    place[node_of] = np.arange(len(depth))
    total["n_children"] += trie.children
    total["n_leaves"] += trie.subtree_sums(total["n_children"] == 0)
    total["saved_tokens"] += trie.subtree_sums((total["n_convs"] - 1) * rows["weight"].to_numpy()[place])
    return pa.table({
        "conv_id": lowest, "depth": trie.depth,
        "parent_conv_id": pa.array(lowest[trie.parent], mask=trie.parent < 0), **total,
        "name": pa.array([names[i] for i in place], pa.binary())})


def _hash_in_order(batches):
    """Digests of texts that come in pieces, sorted by name and shard; no more than a piece is held."""
    name, state = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch["name"].to_pylist(), batch["ends"].to_pylist()):
            if key != name:
                if state:
                    done.append((name, state.hexdigest()))
                name, state, between = key, hashlib.sha256(), b""
            state.update(between + piece.encode())
            between = b","
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                         ["name", "digest"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([state.hexdigest()])], ["name", "digest"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of a conversation, and what storing it once would save.

    A conversation is the sequence of its turns' roles and texts, ordered by ``turn_col`` (null
    first, equal ones by role and text); null counts as empty.  ``conversations`` may add ids that
    have no turns.  Returns one row per node: ``conv_id``, the smallest member, that is conversation
    starting with the node's turns; ``depth``; ``parent_conv_id``; ``n_convs`` members;
    ``n_children``; ``n_leaves`` of its subtree; ``saved_tokens``, the UTF-8 bytes of repeated texts
    summed over its subtree; and ``ends_sha256`` of the ascending, comma-joined ids that end there.
    Ids are whole numbers; rows without an id are left out.  Repeated rows are turns of their own.
    No conversations give no nodes.  A conversation's fingerprints, 24 bytes a turn, must fit a row.
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    told = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.struct(
        F.col(turn_col).alias("turn"), F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))).alias("key"),
        F.octet_length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        known = conversations.select(F.col(id_col).cast("long").alias("conv_id"))
        told = told.unionByName(known.withColumn("t", F.lit(None).cast(told.schema["t"].dataType)))
    paths = told.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    paths = stored(paths.select("conv_id", F.col("t.key").alias("path"), F.col("t.size").alias("sizes")), "prefix-trie")
    total = paths.agg(F.sum(F.size("path") + 1).alias("n")).first()["n"] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(total // shard_turns) + 1)

    def build(batches):
        rows = [b for b in batches if b.num_rows]
        if rows:
            yield from _shard_nodes(pa.Table.from_batches(rows), TaskContext.get().partitionId()).to_batches()

    ordered = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = stored(ordered.mapInArrow(build, _SHARD), "prefix-trie")
    spines, done = parts.filter("side is not null"), parts.filter("side is null")

    # two paths per shard, whatever the number of conversations
    merged = spines.drop("ends").groupBy().applyInArrow(_merged_spines, f"{_NODE}, name binary")
    merged = stored(merged, "prefix-trie")
    digests = spines.filter("ends <> ''").select("name", "shard", "side", "ends").repartition("name").sortWithinPartitions("name", "shard", "side")
    digests = digests.mapInArrow(_hash_in_order, "name binary, digest string")
    digest = F.coalesce("digest", F.lit(hashlib.sha256().hexdigest()))

    columns = ["conv_id", "depth", "parent_conv_id", *_PARTS, "ends_sha256"]
    done = done.withColumnRenamed("ends", "ends_sha256")
    parents = merged.select(F.col("name").alias("above"), F.col("conv_id").alias("parent"))
    hanging = done.filter("above is not null").join(parents, "above").withColumn("parent_conv_id", F.col("parent"))
    return (done.filter("above is null").select(columns).unionByName(hanging.select(columns))
            .unionByName(merged.join(digests, "name", "left").withColumn("ends_sha256", digest).select(columns)))
