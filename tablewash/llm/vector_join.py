"""Cosine similarity join of vectors in epsilon grid order.

Unit vectors with a cosine of at least ``t`` lie within ``sqrt(2 - 2t)`` of each other.  The vectors
are sorted by their grid cells of that width on the leading principal axes and cut into blocks.
Blocks form a tree of sequence intervals, each with its bounding box.  The join descends from pairs
of large intervals to pairs of blocks and leaves out those whose boxes are further apart than that.
The pairs left are compared in square tiles, so that a block is sent once a tile and not once a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.rows import components, in_slices, store

AXES = 6
BLOCK_ROWS = 1024
FAN_OUT = 8
TILE_BLOCKS = 8  # a task holds up to twice as many blocks


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return np.array(column.to_pylist(), np.float64)


def _usable(column: str) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def _unit(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.sqrt((values * values).sum(1, keepdims=True))


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of x x' over the unit vectors of one task."""
    total = 0
    for batch in in_slices(batches, 4096):
        unit = _unit(_matrix(batch.column("vector")))
        total = total + unit.T @ unit
    if not np.isscalar(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])


def _leading_axes(vectors: DataFrame, size: int) -> np.ndarray:
    sums = vectors.select("vector").mapInArrow(_products, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(size * size)
    total[sums["place"].to_numpy(np.int64)] = sums["value"]
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1][:, :AXES]


def _place(axes: np.ndarray, reach: float):
    """Coordinates on the leading axes, and their grid cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 4096):
            if batch.num_rows:
                at = _unit(_matrix(batch.column("vector"))) @ axes
                cells = np.floor(at / reach).astype(np.int32)
                columns = [*(batch.column(c) for c in ("node", "copies", "vector")), pa.array(list(at)), pa.array(list(cells))]
                yield pa.RecordBatch.from_arrays(columns, ["node", "copies", "vector", "at", "cells"])

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows of one task in blocks, each with its box."""
    types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
    names = ["task", "number", "nodes", "copies", "vectors", "low", "high"]
    task, number, held = TaskContext.get().partitionId(), 0, []

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        at = _matrix(rows.column("at"))
        values = [task, number, rows.column("node").to_numpy().tobytes(), rows.column("copies").to_numpy().tobytes(),
                  _unit(_matrix(rows.column("vector"))).tobytes(), at.min(0), at.max(0)]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

    for batch in in_slices(batches, BLOCK_ROWS // 4):
        held.append(batch)
        if len(held) == 4:
            yield block()
            number, held = number + 1, []
    if sum(b.num_rows for b in held):
        yield block()


def _near_blocks(boxes: DataFrame, reach: float, job: str) -> DataFrame:
    """Pairs ``a <= b`` of blocks whose boxes are within ``reach``, found from large intervals down."""
    facts = boxes.agg(F.max("block").alias("last"), F.max(F.size("low")).alias("axes")).first()
    if facts["last"] is None:
        return boxes.select(F.col("block").alias("a"), F.col("block").alias("b"))
    last, axes = facts["last"], range(facts["axes"])
    levels = [boxes]
    while last >= FAN_OUT:
        last //= FAN_OUT
        sides = [F.array(*(pick(F.col(side)[k]) for k in axes)).alias(side) for side, pick in (("low", F.min), ("high", F.max))]
        levels.append(store(levels[-1].groupBy(F.floor(F.col("block") / FAN_OUT).alias("block")).agg(*sides), job))
    gaps = [F.greatest(F.col("low_b")[k] - F.col("high_a")[k], F.col("low_a")[k] - F.col("high_b")[k], F.lit(0.0)) for k in axes]
    near = sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]) <= reach * reach
    pairs = levels[-1].select(F.col("block").alias("a"), F.explode(F.sequence("block", F.lit(last))).alias("b"))
    for level in reversed(levels):
        for end in ("a", "b"):
            pairs = pairs.join(level.select("block", "low", "high").toDF(end, f"low_{end}", f"high_{end}"), end)
        pairs = store(pairs.where(near).select("a", "b"), job)
        if level is not boxes:
            inner = lambda end: F.explode(F.sequence(F.col(end) * FAN_OUT, F.col(end) * FAN_OUT + FAN_OUT - 1)).alias(end)
            pairs = pairs.select(inner("a"), "b").select("a", inner("b")).where("a <= b")
    return pairs


def _links(least: float):
    """Links within one tile: for each linked vector their number and its group's first vector.

    A tile holds its blocks, each once, and the ``pairs`` of them to compare.
    """

    def compare(left: dict, right: dict, same: bool) -> list[np.ndarray] | None:
        linked = left["vectors"] @ right["vectors"].T >= least
        if not linked.any():
            return None
        everything = np.concatenate((left["nodes"], right["nodes"]))
        first, second = left["nodes"], right["nodes"]
        while True:  # the smallest vector reached spreads along the links until nothing changes
            wider = np.minimum(first, np.where(linked, second, everything.max()).min(1))
            back = np.minimum(second, np.where(linked, wider[:, None], everything.max()).min(0))
            if (wider == first).all() and (back == second).all():
                break
            first, second = wider, back
        counts = np.concatenate((linked @ right["copies"], linked.T @ left["copies"]))
        if same:
            counts[len(left["nodes"]) :] = 0
        some = counts > 0
        return [x[some] for x in (everything, np.concatenate((first, second)), counts)]

    def run(tile: pa.Table) -> pa.Table:
        blocks = {}
        for row in tile.select(["block", "nodes", "copies", "vectors"]).to_pylist():
            nodes, copies = (np.frombuffer(row[c], np.int64) for c in ("nodes", "copies"))
            blocks[row["block"]] = {"nodes": nodes, "copies": copies, "vectors": np.frombuffer(row["vectors"], np.float64).reshape(len(nodes), -1)}
        found = [compare(blocks[p["a"]], blocks[p["b"]], p["a"] == p["b"]) for p in tile.column("pairs")[0].as_py()]
        found = [f for f in found if f] or [[np.zeros(0, np.int64)] * 3]
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "b", "n_links"])

    return run


def _of_one_length(rows: DataFrame, size: int, least: float) -> DataFrame:
    """Links and groups of usable vectors with ``size`` components each."""
    job, reach = "vector_join", float(np.sqrt(2 - 2 * least)) + 1e-9
    distinct = store(rows.groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("smallest"))
                     .withColumn("node", F.monotonically_increasing_id()), job)

    placed = distinct.select("node", "copies", "vector").mapInArrow(
        _place(_leading_axes(distinct, size), reach),
        f"node long, copies long, vector {distinct.schema['vector'].dataType.simpleString()}, at array<double>, cells array<int>")
    placed = store(placed, job)
    parts = max(1, placed.count() // (8 * BLOCK_ROWS))
    blocks = placed.repartitionByRange(parts, "cells", "node").sortWithinPartitions("cells", "node").mapInArrow(
        _blocks, "task int, number int, nodes binary, copies binary, vectors binary, low array<double>, high array<double>")
    blocks = store(blocks, job)
    # a row for each task, so that blocks get consecutive numbers
    before = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.groupBy("task").agg(F.count("*").alias("n")).select("task", F.coalesce(before, F.lit(0)).alias("start"))
    blocks = blocks.join(F.broadcast(starts), "task").withColumn("block", (F.col("start") + F.col("number")).cast("long"))

    pairs = _near_blocks(store(blocks.select("block", "low", "high"), job), reach, job)
    tile = [F.floor(F.col(end) / TILE_BLOCKS).alias(f"tile_{end}") for end in ("a", "b")]
    tiles = pairs.groupBy(*tile).agg(F.collect_list(F.struct("a", "b")).alias("pairs"))
    needed = tiles.withColumn("block", F.explode(F.array_distinct(F.concat("pairs.a", "pairs.b"))))
    # a fixed number of partitions: small tiles are still long work, so they must not be put together by size
    dealt = needed.join(blocks.select("block", "nodes", "copies", "vectors"), "block").repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "tile_a", "tile_b")
    links = store(dealt.groupBy("tile_a", "tile_b").applyInArrow(_links(least), "a long, b long, n_links long"), job)

    groups = components(links.select("a", "b"), job)
    counted = links.groupBy(F.col("a").alias("node")).agg((F.sum("n_links") - 1).alias("n_links"))
    known = distinct.join(counted, "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = known.groupBy("component").agg(F.min("smallest").alias("smallest_id"))
    known = known.join(smallest, "component").select("vector", "n_links", "smallest_id")
    return rows.join(known, "vector").select("id", "n_links", F.coalesce("smallest_id", "id").alias("component"))


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """Links and linked groups of vectors with a cosine of at least ``least``, in double precision.

    Returns one row per vector: ``id``, ``n_links`` (other rows linked directly) and ``component``
    (the smallest id reachable by links, its own included).  Equal vectors are joined once and
    counted with their copies.  Only vectors of one length are compared with each other.  Those that
    are NULL, zero, or hold NULL or non-finite components link with nothing.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable, size = _usable("vector"), F.size("vector")
    found = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    for length in sorted(r["size"] for r in rows.where(usable).select(size.alias("size")).distinct().collect()):
        found = _of_one_length(rows.where(usable & (size == length)), length, least).union(found)
    return found
