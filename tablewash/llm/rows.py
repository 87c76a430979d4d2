"""Helpers shared by the corpus operators: row keys, stored steps, Arrow batches, linked groups."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.sources.tables import load_table, store

KEY = ["key_hi", "key_lo"]
_kept: dict[tuple, Any] = {}


def kept_in_worker(build: Callable[[Any], Any], source: Any) -> Any:
    """``build(source)``, kept from one task to the next until something else is asked for.

    Encoders and scorers remember the words they met.  A Python worker serves one stage after
    another, so what an earlier stage left there is let go before the next one's is built.
    """
    if (build, source) not in _kept:
        _kept.clear()
        gc.collect()  # they refer to themselves
        _kept[build, source] = build(source)
    return _kept[build, source]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document table of ``folder``."""
    return load_table(spark, folder, "documents")


def text_bytes(text_col: str) -> Column:
    """UTF-8 bytes of a text column; NULL counts as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` reduced to a 128-bit row key, the id and the text bytes.

    The key depends on the row's values alone, so it is the same in every pass over the table and
    after every retry.  Only rows that repeat in both id and text share a key.
    """
    text = text_bytes(text_col)
    return docs.select(
        F.xxhash64(F.col(id_col), text, F.lit(1)).alias("key_hi"),
        F.xxhash64(F.col(id_col), text, F.lit(2)).alias("key_lo"),
        F.col(id_col).alias("id"),
        text.alias("bytes"),
    )


def with_row(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``keyed`` with the whole row beside it, in the struct column ``row``."""
    text = text_bytes(text_col)
    return docs.select(
        F.xxhash64(F.col(id_col), text, F.lit(1)).alias("key_hi"),
        F.xxhash64(F.col(id_col), text, F.lit(2)).alias("key_lo"),
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        text.alias("bytes"),
    )


def add_columns(rows: DataFrame, function, added: str) -> DataFrame:
    """Pass ``rows`` through an Arrow function that returns ``row`` and the ``added`` columns.

    The result has the columns of ``row`` again and the added ones, which replace those of the
    same name.
    """
    new = StructType.fromDDL(added)
    out = rows.mapInArrow(function, StructType([rows.schema["row"], *new.fields]))
    old = [F.col("row").getField(c).alias(c) for c in rows.schema["row"].dataType.names if c not in new.names]
    return out.select(*old, *new.names)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary or string column as one array, and the offsets of its values."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = column.buffers()[2]
    values = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return values, offsets


def numbers(column: pa.Array) -> np.ndarray:
    """A fixed-width Arrow column without NULLs as a numpy array."""
    return column.to_numpy(zero_copy_only=False)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that work arrays stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def components(links: DataFrame, job: str) -> DataFrame:
    """Connected groups of a link table with columns ``a`` and ``b`` of one type.

    Returns ``node`` and ``component``, its group's smallest node, for each node with a link to
    another node.  Each round hooks every node on its smallest neighbour, follows those hooks to
    their ends by pointer doubling, and keeps the links between different ends.  All steps are
    joins and aggregations; the number of rounds follows the logarithm of the longest path.
    """
    ends = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    left = store(links.where("a <> b").select(*ends).distinct(), job)
    labels = None
    while not left.isEmpty():
        both = left.select("a", "b").union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy("a").agg(F.min("b").alias("b"))
        hooks = store(hooks.select(F.col("a").alias("node"), F.least("a", "b").alias("root")), job)
        while True:
            further = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            jumped = store(hooks.join(further, "root").select("node", F.col("next").alias("root"),
                                                               (F.col("root") != F.col("next")).alias("moved")), job)
            hooks = jumped.select("node", "root")
            if jumped.where("moved").isEmpty():
                break
        if labels is None:
            labels = hooks
        else:
            further = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = store(labels.join(further, "root", "left")
                           .select("node", F.coalesce("next", "root").alias("root")), job)
        for end in ("a", "b"):
            left = left.join(hooks.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        left = store(left.where("a <> b").select(*ends).distinct(), job)
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.select("node", F.col("root").alias("component"))
