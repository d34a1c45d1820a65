"""Connects similar sets, given keys of which every two similar sets share at least one.

The smallest id with a key leads all sets that have it.  Each set is first compared with its most
frequent leader, which connects most copies.  Groups that are still in several parts are compared in
blocks: all sets outside the largest part with every set of the group.  A block first gets bitmaps of
its sets, which rule out most pairs.  Only sets with a pair left are sent whole, and those pairs are
compared exactly, skipping sets that are connected by then.  Only links leave a block, so neither
pairs nor a whole group are ever in one place.

Leaders, candidates and their sets grow with the corpus, so they are merged and never broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.components import components, stored

BLOCK_ELEMENTS = 1 << 18  # of either side of a block, on average
_BIN_ELEMENTS = 1 << 21  # of the blocks that a task holds at a time, on average
_MAP_BITS = 1024


def _maps(sets: list[np.ndarray]) -> np.ndarray:
    """A bitmap for every set in which each element flips one bit.

    Two maps never differ in more bits than their sets differ in elements.
    """
    out = np.empty((len(sets), _MAP_BITS // 64), np.uint64)
    for low in range(0, len(sets), 512):
        part = sets[low:low + 512]
        row = np.repeat(np.arange(len(part)), [len(s) for s in part])
        place = row * _MAP_BITS + (np.concatenate(part) % np.uint64(_MAP_BITS)).astype(np.int64)
        odd = (np.bincount(place, minlength=len(part) * _MAP_BITS) & 1).astype(np.uint8)
        out[low:low + 512] = np.packbits(odd).view(np.uint64).reshape(len(part), -1)
    return out


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _near(a: int, right: np.ndarray, parts: np.ndarray, sizes: np.ndarray, maps: np.ndarray, percent: int) -> np.ndarray:
    """Those of ``right`` in another part than ``a`` whose bitmaps allow a link with it, nearest first."""
    right = right[parts[right] != parts[a]]
    right = right[100 * np.minimum(sizes[a], sizes[right]) >= percent * np.maximum(sizes[a], sizes[right])]
    apart = np.bitwise_count(maps[right] ^ maps[a]).sum(axis=1, dtype=np.int64)
    near = np.flatnonzero((100 + percent) * apart <= (100 - percent) * (sizes[a] + sizes[right]))
    return right[near[np.argsort(apart[near], kind="stable")]]


def _block_links(parts: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                 percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all parts that any pair of ``left`` and ``right`` connects."""
    found = []
    sizes, maps = np.array([len(s) for s in sets]), _maps(sets)
    parts = np.unique(parts, return_inverse=True)[1]
    for a in left:
        for b in _near(a, right, parts, sizes, maps, percent):
            if parts[a] != parts[b] and _similar(sets[a], sets[b], percent):
                found.append((a, b))
                parts[parts == parts[b]] = parts[a]
    return found


def _blocks(rows: pa.Table):
    """Places of the rows of every block, those on the left and those on the right."""
    block, is_left = rows["block"].to_numpy(), rows["is_left"].to_numpy()
    order = np.argsort(block, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
        yield places, np.flatnonzero(is_left[places]), np.flatnonzero(~is_left[places])


def with_maps(sets: DataFrame) -> DataFrame:
    """``id, n, map`` of all sets."""
    def draw(batches):
        for batch in batches:
            maps = _maps([np.frombuffer(x.as_buffer(), np.uint64) for x in batch["elements"]])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n"], pa.array([m.tobytes() for m in maps], pa.binary())],
                                             ["id", "n", "map"])

    kind = sets.schema["id"].dataType.simpleString()
    return stored(sets.select("id", "n", "elements").mapInArrow(draw, f"id {kind}, n long, map binary"), "linked-sets")


def _in_bins(rows: DataFrame, sets: DataFrame):
    """Rows of blocks with what ``sets`` holds for their ids, grouped so that a task gets a few whole blocks at a time."""
    bins = int((rows.agg(F.sum("n").alias("n")).first()["n"] or 0) // _BIN_ELEMENTS) + 1
    return rows.join(sets.hint("merge"), "id").withColumn("bin", F.pmod("block", F.lit(bins))).groupBy("bin")


def with_near(placed: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """Those rows ``id, part, n, is_left, block`` whose bitmaps allow a link with another part in their block."""
    columns = ["id", "part", "n", "is_left", "block"]

    def narrow(rows: pa.Table) -> pa.Table:
        sizes = rows["n"].to_numpy()
        parts = np.unique(rows["part"].to_numpy(), return_inverse=True)[1]
        drawn = np.frombuffer(b"".join(rows["map"].to_pylist()), np.uint64).reshape(len(rows), -1)
        kept = np.zeros(len(rows), bool)
        for block, on_left, on_right in _blocks(rows):
            for a in block[on_left]:
                near = _near(a, block[on_right], parts, sizes, drawn, percent)
                kept[near] = True
                kept[a] |= len(near) > 0
        return rows.select(columns).filter(pa.array(kept))

    placed = placed.select(columns)
    return _in_bins(placed, maps.select("id", "map")).applyInArrow(narrow, placed.schema)


def _compared(left: DataFrame, right: DataFrame, sets: DataFrame, maps: DataFrame, percent: int, block_elements: int) -> DataFrame:
    """Links (a, b) between the sets of both sides of each group; rows are ``group, id, part``."""
    sized = maps.select("id", "n")
    sides = [side.join(sized, "id") for side in (left, right)]
    blocks = [side.groupBy("group").agg((F.sum("n") / block_elements + 1).cast("long").alias(name))
              for side, name in zip(sides, ("rows", "columns"))]
    grid = blocks[0].join(blocks[1], "group")
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    placed = (sides[0].join(grid, "group").select("group", "id", "part", "n", F.lit(True).alias("is_left"), own("rows").alias("i"),
                                                  every("columns").alias("j"))
              .unionByName(sides[1].join(grid, "group").select("group", "id", "part", "n", F.lit(False).alias("is_left"),
                                                               own("columns").alias("j"), every("rows").alias("i"))))
    placed = stored(placed.withColumn("block", F.xxhash64("group", "i", "j")).drop("group", "i", "j"), "linked-sets")
    kind = sets.schema["id"].dataType.simpleString()

    def link(rows: pa.Table) -> pa.Table:
        parts = rows["part"].to_numpy()
        values = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["elements"]]
        found = []
        for block, on_left, on_right in _blocks(rows):
            links = _block_links(parts[block], [values[i] for i in block], on_left, on_right, percent)
            found += [(block[a], block[b]) for a, b in links]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": rows["id"].take(pa.array(a)), "b": rows["id"].take(pa.array(b))})

    near = stored(with_near(placed, maps, percent), "linked-sets")
    return _in_bins(near, sets.select("id", "elements")).applyInArrow(link, f"a {kind}, b {kind}")


def connect(spokes: DataFrame, sets: DataFrame, percent: int, block_elements: int = BLOCK_ELEMENTS) -> DataFrame:
    """``id, component`` of all sets that are linked with another one; the component is its smallest id.

    ``spokes`` are those of :func:`led`, written out; ``sets`` has ``id``, the number ``n`` of elements
    and ``elements``, distinct sorted 64-bit numbers as bytes, for every id in them.  Two sets are
    linked if their Jaccard similarity is at least ``percent`` hundredths.
    """
    maps = with_maps(sets)
    nearest = spokes.filter("id <> leader").groupBy("id").agg(F.min_by("leader", F.struct(-F.col("times"), F.col("leader"))).alias("nearest"))
    nearest = stored(nearest, "linked-sets")
    members = nearest.select(F.col("nearest").alias("group"), "id", F.col("id").alias("part"))
    leaders = nearest.select(F.col("nearest").alias("group"), F.col("nearest").alias("id"), F.col("nearest").alias("part")).distinct()
    links = stored(_compared(members, leaders, sets, maps, percent, block_elements), "linked-sets")

    grouped = spokes.join(components(links), "id", "left").join(nearest, "id", "left").select(
        F.col("leader").alias("group"), "id", F.coalesce("component", "id").alias("part"),
        ((F.col("id") == F.col("leader")) | F.col("leader").eqNullSafe(F.col("nearest"))).alias("compared"))
    grouped = stored(grouped, "linked-sets")
    by_part = grouped.groupBy("group", "part").agg(F.count("*").alias("n"), F.min("compared").alias("compared"))
    apart = by_part.groupBy("group").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("parts"),
                                         F.sum("n").alias("n"), F.min("compared").alias("compared"))
    # a leader and one follower that were compared already have nothing left to find
    open_groups = grouped.join(apart.filter("parts > 1 and (n > 2 or not compared)").select("group", "main"), "group")
    rest = _compared(open_groups.filter("part <> main").select("group", "id", "part"), open_groups.select("group", "id", "part"),
                     sets, maps, percent, block_elements)
    return components(links.unionByName(rest))


def led(keys: DataFrame) -> DataFrame:
    """From rows ``id, key``, the smallest id with each key that ids share: ``id, leader, times``."""
    leaders = keys.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    return keys.join(leaders.hint("merge"), "key").groupBy("id", "leader").agg(F.count("*").alias("times"))
