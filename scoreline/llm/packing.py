"""Packing of tokenized documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths matters for how pieces fit together, and it never has more
rows than a sequence has tokens.  A configuration linear program over it asks how often to use
each way of filling a sequence.  Multiplicative weights price the lengths; a knapsack dynamic
program finds the best filling for every length at those prices; lengths that come out covered
too often get cheaper.  The solution is rounded down and the few pieces left over are placed by
best fit.  Pieces are then numbered within their length, and the number tells each its place.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.tokens import word_ids
from scoreline.session import ship_package, work_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps a row's place in its partition in 33 bits
Filling = tuple[tuple[int, int], ...]  # (length, how many) of the pieces in one sequence


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best value for every capacity, and the piece (by index) to take first; -1 for none."""
    best, take = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(lengths, room, "right")
        best[room], take[room] = best[room - 1], -2  # -2: leave one token free
        if fits:
            values = best[room - lengths[:fits]] + prices[:fits]
            k = int(values.argmax())
            if values[k] > best[room]:
                best[room], take[room] = values[k], k
    return best, take


def _fractional(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int) -> Counter:
    """How often to use each filling, by multiplicative weights."""
    use: Counter[Filling] = Counter()
    covered, prices = np.zeros(len(lengths)), lengths / capacity
    for step in range(1, rounds + 1):
        _, take = _knapsack(lengths, prices, capacity)
        due = counts * step / rounds
        for k in range(len(lengths) - 1, -1, -1):
            if covered[k] >= due[k]:
                continue
            chosen, room = Counter({k: 1}), capacity - lengths[k]
            while room > 0 and take[room] != -1:
                if take[room] == -2:
                    room -= 1
                else:
                    chosen[int(take[room])] += 1
                    room -= lengths[take[room]]
            times = (due[k] - covered[k]) / chosen[k]
            for i, n in chosen.items():
                covered[i] += times * n
            use[tuple(sorted((int(lengths[i]), n) for i, n in chosen.items()))] += times
        prices = lengths / capacity * np.exp(-0.25 * np.clip((covered - due) / counts * rounds, -4, 4) / 4)
    return use


def _best_fit(left: dict[int, int], capacity: int) -> Counter:
    """Places whole groups of equal pieces, longest first, where they fill a sequence best."""
    open_: dict[int, Counter[Filling]] = {}  # free tokens: how many sequences of each filling

    def add(room: int, filling: Filling, times: int, length: int, size: int) -> None:
        if times and size:
            open_.setdefault(room - size * length, Counter())[(*filling, (length, size))] += times

    for length in sorted(left, reverse=True):
        n = left[length]
        for room in sorted(r for r in open_ if r >= length):
            each = room // length
            for filling, there in list(open_[room].items()):
                full = min(there, n // each)
                add(room, filling, full, length, each)
                n -= full * each
                last = int(full < there and n > 0)  # fewer pieces are left than fit
                add(room, filling, last, length, n)
                n -= last * n
                open_[room][filling] -= full + last
            open_[room] = +open_[room]
            if not n:
                break
        each = capacity // length
        add(capacity, (), n // each, length, each)
        add(capacity, (), 1, length, n % each)
    return sum(open_.values(), Counter())


def fillings(histogram: dict[int, int], capacity: int, rounds: int = 24) -> dict[Filling, int]:
    """Fillings of sequences and how many sequences get each; uses every piece exactly once."""
    left = {length: n for length, n in histogram.items() if length < capacity and n}
    plan: Counter[Filling] = Counter()
    if left:
        lengths = np.array(sorted(left))
        counts = np.array([left[length] for length in lengths.tolist()], float)
        for filling, times in _fractional(lengths, counts, capacity, rounds).most_common():
            whole = min([int(times), *(left[length] // n for length, n in filling)])
            if whole:
                plan[filling] += whole
                for length, n in filling:
                    left[length] -= whole * n
        plan += _best_fit({length: n for length, n in left.items() if n}, capacity)
        plain = _best_fit({length: n for length, n in histogram.items() if length < capacity and n}, capacity)
        plan = min(plan, plain, key=lambda p: p.total())
    if histogram.get(capacity):
        plan[((capacity, 1),)] += histogram[capacity]
    return dict(plan)


def _slots(plan: dict[Filling, int]) -> dict[str, np.ndarray]:
    """Places by length: from which piece number on, in which sequences, at which offset."""
    rows, used, sequence = [], Counter(), 0
    for filling, times in plan.items():
        offset = 0
        for length, n in filling:
            rows.append((length, used[length], sequence, n, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "number", "sequence", "each", "offset"), table.T.copy()))


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows whose lengths are 1 .. ``capacity``.

    Each sequence holds pieces side by side from offset 0, without gaps, up to ``capacity``
    tokens.  Equal rows are separate pieces.  An empty table stays empty.  The plan sent to
    the workers is bounded by ``capacity`` alone, whatever the number of rows.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    path = work_dir(spark, "packing")
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    kept = spark.read.parquet(path).withColumn("_part", F.shiftright("_row", _ROW_BITS))
    length = F.col(length_col)
    groups = kept.groupBy("_part", length.alias("_length")).agg(F.count("*").alias("_n"))
    histogram = {r["_length"]: r["n"] for r in groups.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(_slots(fillings(histogram, capacity)))

    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("_part", "_length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_part", "_length").orderBy("_row")) - 1
    numbered = (kept.withColumn("_length", length).withColumn("_own", own).join(starts, ["_part", "_length"])
                .withColumn("_number", F.col("_before") + F.col("_own")).select(*pieces.columns, "_number"))

    def place(batches):
        s = slots.value
        key = s["length"] * (1 << 50) + s["number"]
        for batch in batches:
            sizes = batch.column(length_col).to_numpy().astype(np.int64)
            number = batch.column("_number").to_numpy()
            at = np.searchsorted(key, sizes * (1 << 50) + number, "right") - 1
            turn, seat = np.divmod(number - s["number"][at], s["each"][at])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(s["sequence"][at] + turn), pa.array(s["offset"][at] + seat * sizes)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{types}, sequence_id long, offset long")


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text followed by ``end_id``, cut only where longer than ``capacity``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (ids of the text before the piece),
    ``length`` and ``ids_crc32`` (of the ids as little-endian 32-bit numbers).  Null and empty
    texts give one piece with the end id alone; ids only carry rows through.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches):
        encoder = word_ids(definition.value)
        for batch in batches:
            row, start, length, crc = [], [], [], []
            for k, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                for at in range(0, len(ids), step):
                    part = ids[at:at + step]
                    row.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            start = np.array(start, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array((start // capacity).astype(np.int32)),
                 pa.array(start), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                [id_col, "piece", "start", "length", "ids_crc32"])

    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, "
             "piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack(token_pieces(docs, tokenizer_file, end_id, capacity, id_col, text_col), capacity)
