"""Running totals over tables of any size, also where one group holds most of the rows.

A window puts each of its groups in one task.  Here the rows are first sorted into pieces of similar
size, so that a large group spans several of them.  Each piece is totalled on its own, and a group
that goes on from earlier pieces gets their totals added.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.sources.tables import store


def in_pieces(rows: DataFrame, order: Sequence[str], job: str) -> DataFrame:
    """``rows`` sorted by ``order`` (NULLs first) into stored pieces, numbered in the column ``piece``.

    The column ``serial`` is different in every row.  Rows equal in all of ``order`` share a piece.
    """
    ranged = rows.repartitionByRange(*order)
    return store(ranged.select("*", F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().alias("serial")), job)


def running(pieces: DataFrame, group: Sequence[str], order: Sequence[str], totals: Mapping[str, Column]) -> DataFrame:
    """Stored ``pieces`` with running totals, each over the group's rows up to and with this one.

    The pieces must be sorted by ``group`` and then ``order``; NULL is a group of its own.  At most
    one group goes on from one piece to the next, so what is carried over has a row a piece at most
    and can be broadcast.
    """
    up_to_here = Window.partitionBy("piece", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = pieces.select("*", *(F.sum(c).over(up_to_here).alias(name) for name, c in totals.items()))
    sums = pieces.groupBy("piece", *group).agg(*(F.sum(c).alias(name) for name, c in totals.items()))
    by_piece = Window.partitionBy(*group).orderBy("piece")
    earlier = by_piece.rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(F.col("piece").alias("_piece"), *(F.col(g).alias(f"_group_{g}") for g in group), F.row_number().over(by_piece).alias("_nth"),
                          *(F.sum(name).over(earlier).alias(f"_before_{name}") for name in totals)).where("_nth > 1")
    same = F.col("piece") == F.col("_piece")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_group_{g}"))
    added = [(F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))).cast(within.schema[name].dataType).alias(name) for name in totals]
    return within.join(F.broadcast(carried), same, "left").select(*pieces.columns, *added)


def rows_below(df: DataFrame, value: str, out: str) -> DataFrame:
    """``df`` with the number of its rows whose ``value`` is smaller, however many values there are.

    Equal values are counted once and totalled in pieces, so no task orders all rows.  NULL counts
    as the smallest value.
    """
    counts = in_pieces(df.groupBy(F.col(value).alias("_value")).agg(F.count("*").alias("_rows")), ["_value"], "rows_below")
    below = store(running(counts, [], ["_value"], {"_until": F.col("_rows")}).select("_value", (F.col("_until") - F.col("_rows")).alias(out)), "rows_below")
    return df.join(below, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")
