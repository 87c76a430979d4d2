"""Packing of token sequences of limited length, by exact complements and then best fit.

Only the number of items of each length decides the packing, so the plan is made from that
histogram, which has at most ``capacity`` rows however many items there are.  From the longest
length down, each gap is filled exactly where it can be: by one other item, by two whose lengths
add up to it, or by three.  What is left goes where it leaves the least space.  Where best fit alone
needs fewer sequences, its plan is taken.  The plan lists runs of equal sequences; items are numbered
within their length and find their places by those numbers.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.bpe import byte_pairs
from tablewash.llm.rows import in_slices, store, text_bytes

PIECES = "piece int, start long, length long, ids_crc32 long"


def _pairs(counts: np.ndarray, gap: int) -> np.ndarray:
    """Lengths ``a <= gap - a`` that are both available, the most uneven first."""
    a = np.arange(1, gap // 2 + 1)
    enough = (counts[a] > 0) & (counts[gap - a] > 0)
    if gap % 2 == 0 and len(a):
        enough[-1] = counts[gap // 2] > 1
    return a[enough]


def _complements(counts: np.ndarray, gap: int) -> Iterator[tuple[int, ...]]:
    """Available combinations of one, two or three lengths that add up to ``gap``."""
    if counts[gap] > 0:
        yield (gap,)
    for a in _pairs(counts, gap):
        yield int(gap - a), int(a)
    for a in range(gap - 2, 0, -1):
        if counts[a] > 0:
            for b in _pairs(counts, gap - a):
                yield a, int(gap - a - b), int(b)
            if counts[a] > 0 and gap - a > a * 2:
                break


def _exact(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences without a gap, from the longest length down; their items are taken off ``counts``."""
    plan: list[tuple[int, tuple[int, ...]]] = []
    if counts[capacity]:
        plan.append((int(counts[capacity]), (capacity,)))
        counts[capacity] = 0
    for length in range(capacity - 1, 0, -1):
        if counts[length] == 0:
            continue
        for others in _complements(counts, capacity - length):
            lengths, uses = np.unique((length, *others), return_counts=True)
            n = int((counts[lengths] // uses).min())
            if n:
                plan.append((n, (length, *others)))
                counts[lengths] -= n * uses
            if counts[length] == 0:
                break
    return plan


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences for all items in ``counts``, from the longest length down, each in the smallest gap that takes it."""
    gaps: list[int] = []  # gaps that some sequences have, ascending
    open_: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def leave(gap: int, n: int, lengths: tuple[int, ...]) -> None:
        if gap not in open_:
            bisect.insort(gaps, gap)
        open_.setdefault(gap, []).append((n, lengths))

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                n, lengths = open_[gap].pop()
                if n > left:
                    open_[gap].append((n - left, lengths))
                if not open_[gap]:
                    del open_[gap], gaps[at]
                n = min(n, left)
                leave(gap - length, n, (*lengths, length))
                left -= n
            else:
                each = capacity // length
                n = left // each or 1
                lengths = (length,) * min(each, left)
                leave(capacity - length * len(lengths), n, lengths)
                left -= n * len(lengths)
    return [x for gap in gaps for x in open_[gap]]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences to fill with which lengths.

    Exact complements can use up the short items that later gaps need, as with evenly spread
    lengths.  So best fit alone is tried too, and the plan with fewer sequences counts.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    plain = _best_fit(counts, capacity)
    plan = _exact(counts, capacity)
    plan += _best_fit(counts, capacity)
    return min(plan, plain, key=lambda found: sum(n for n, _ in found))


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """For each slot of the plan: its length, the items it takes by number, where they go."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for n, lengths in plan:
        offset = 0
        for length in lengths:
            first = used.get(length, 0)
            rows.append((length, first, first + n, sequence, offset))
            used[length] = first + n
            offset += length
        sequence += n
    return pd.DataFrame(rows, columns=["length", "from_item", "to_item", "from_sequence", "offset"]).astype("int64")


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``, packed into few sequences of ``capacity``.

    ``items`` has a column ``length`` from 1 to ``capacity``; the new columns replace those of the
    same name.  Sequences have no gaps and no order.  Equal rows are packed one by one.
    """
    spark, columns = items.sparkSession, [c for c in items.columns if c not in ("sequence_id", "offset")]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    items = items.select(*columns, F.xxhash64(*columns).alias("__order"))
    items = items.withColumn("__bucket", F.pmod("__order", F.lit(buckets)))
    # lengths times buckets, however many items there are
    sizes = items.groupBy("length", "__bucket").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = store(sizes.withColumn("__before", before), "packing")
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(histogram, capacity))
    places = spark.createDataFrame(places, "length long, from_item long, to_item long, from_sequence long, offset long")
    number = F.row_number().over(Window.partitionBy("length", "__bucket").orderBy("__order")) - 1
    numbered = items.withColumn("__number", number).join(sizes.drop("n"), ["length", "__bucket"])
    numbered = numbered.withColumn("__item", F.col("__number") + F.col("__before"))
    inside = (F.col("__item") >= F.col("from_item")) & (F.col("__item") < F.col("to_item"))
    return (numbered.join(F.broadcast(places.withColumnRenamed("length", "__length")), (F.col("length") == F.col("__length")) & inside)
            .select(*columns, (F.col("from_sequence") + F.col("__item") - F.col("from_item")).alias("sequence_id"), "offset"))


def token_pieces(docs: DataFrame, path: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's tokens and ``end_id``, cut at every ``capacity`` tokens.

    Returns ``id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers).  NULL and empty texts are one piece with the end alone.
    """
    last = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(path)
        for batch in in_slices(batches, 1024):
            rows, owner = [], []
            for row, text in enumerate(batch.column("bytes").to_pylist()):
                ids = encoder.encode(text.decode()) + last if text else last
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    owner.append(row)
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owner)), *columns], ["id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("bytes"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, {PIECES}")


def pack_documents(docs: DataFrame, path: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each tokenized document goes; see ``token_pieces`` and ``pack``."""
    return pack(store(token_pieces(docs, path, capacity, end_id, id_col, text_col), "packing"), capacity)
