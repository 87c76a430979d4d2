"""Reusable analytics: period totals, shares, shares of means, ranks, repeats.

Grouping under a collation is done in two stages.  Stage one aggregates on
the stored (binary) values, which Spark runs as a hash aggregate with a
map-side combine, so a hot key is reduced before it is shuffled.  Stage two
re-groups only those pre-aggregated rows under the collation and labels each
group with its binary-smallest spelling.  Totals used as denominators are
window sums over the aggregated rows, or a scalar subquery where the total
is not a sum of the groups; no query joins a table to its own total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.dates import month_key
from tablewash.functions.numeric import rounded_ratio
from tablewash.functions.text import fold
from tablewash.operators.edit import require_columns
from tablewash.sources.tables import materialize


def _resum(partial: DataFrame, col: str) -> Column:
    """Sum of partial sums, kept at the type of a single-stage sum of the raw values."""
    return F.sum(col).cast(partial.schema[col].dataType)


#: Texts of these characters alone are equal under the collation if their lower-case forms are.
PLAIN = r"\A[ -~]*\z"


def with_folded_key(df: DataFrame, name: str, out: str) -> DataFrame:
    """Add ``out``, a binary key that is equal where ``name`` is equal ignoring case and accents.

    Rows are sorted and grouped by such a key much faster than under the collation.  If all values
    are plain ASCII, the key is their lower-case form.  Otherwise it is the binary-smallest spelling,
    found among the distinct values.  Keys are written backwards, as ids mostly differ at their ends
    and sorting compares the first bytes fastest.  ``df`` is read more than once, so it should be stored.
    """
    if df.filter(~F.col(name).rlike(PLAIN)).isEmpty():
        return df.withColumn(out, F.reverse(F.lower(name)))
    spellings = df.filter(F.col(name).isNotNull()).select(name).distinct()
    spellings = spellings.withColumn(out, F.reverse(F.min(name).over(Window.partitionBy(fold(name)))))
    return df.join(spellings, name, "left").select(*df.columns, out)


def labelled_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    *,
    folded: Sequence[str] = (),
    collation: str | None = None,
    sums: Sequence[str] = (),
    counts: Sequence[str] = (),
    rows: str | None = "rows",
) -> DataFrame:
    """Group on ``keys`` with the ``folded`` ones compared under ``collation``.

    Output: the keys (each folded key labelled by the binary-smallest value of its own group,
    whatever the other keys are),
    ``rows`` (row count), ``sum_<m>`` for each of ``sums`` (NULL if all NULL)
    and ``count_<m>`` (non-NULL count) for each of ``counts``.
    """
    require_columns(df, [*keys, *sums, *counts])
    stage1 = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(m).alias(f"_sum_{m}") for m in sums],
        *[F.count(m).alias(f"_count_{m}") for m in counts],
    )
    measures = [
        *([F.sum("_rows").alias(rows)] if rows else []),
        *[_resum(stage1, f"_sum_{m}").alias(f"sum_{m}") for m in sums],
        *[F.sum(f"_count_{m}").alias(f"count_{m}") for m in counts],
    ]
    fold_set = set(folded) if collation else set()
    if not fold_set:
        return stage1.groupBy(*keys).agg(*measures)
    group = [fold(k, collation).alias(f"_g_{k}") if k in fold_set else F.col(k) for k in keys]
    labels = [F.min(k).alias(k) for k in keys if k in fold_set]
    out = stage1.groupBy(*group).agg(*labels, *measures)
    if len(keys) > 1:
        out = out.withColumns({k: F.min(k).over(Window.partitionBy(f"_g_{k}")) for k in keys if k in fold_set})
    return out.select(*keys, *[c for c in out.columns if c not in keys and not c.startswith("_g_")])


def period_totals(df: DataFrame, date: str, measure: str, grain: str,
                  key: str, total: str) -> DataFrame:
    """Sum of ``measure`` per year (``grain="year"``) or ``yyyy-MM`` month, NULL dates left out."""
    require_columns(df, [date, measure])
    if grain == "year":
        period = F.year(date)
    elif grain == "month":
        period = month_key(date)
    else:
        raise ValueError("grain must be 'year' or 'month'")
    return (df.filter(F.col(date).isNotNull()).groupBy(period.alias(key))
            .agg(F.sum(measure).alias(total)))


def with_share(grouped: DataFrame, value: str, out: str, *, scale: int,
               total: Column | None = None, within: Sequence[str] = (),
               precision: int = 10, places: int = 0) -> DataFrame:
    """Add ``out`` = 100 × ``value`` / total, rounded half away from zero.

    The total is ``total`` when given (for instance a scalar subquery), else
    the sum of ``value`` over the grouped rows, per ``within`` parent when
    given.  ``grouped`` is already aggregated, so the window is small.
    """
    if total is None:
        total = F.sum(value).over(Window.partitionBy(*within))
    # the total is a column of its own, so it is computed once per row
    with_total = grouped.withColumn("_share_total", total)
    return with_total.withColumn(
        out, rounded_ratio(value, "_share_total", scale=scale, factor=100, places=places,
                           precision=precision)
    ).drop("_share_total")


def mean_of(sum_col: str, count_col: str, *, scale: int = 6, places: int = 2,
            precision: int = 16) -> Column:
    """Exact mean from a pre-aggregated sum and non-NULL count, rounded half away from zero."""
    return rounded_ratio(sum_col, count_col, scale=scale, places=places, precision=precision)


def dense_rank_desc(df: DataFrame, value: str, out: str, *, split: bool = False) -> DataFrame:
    """Dense rank of ``value`` descending; equal values share a rank and NULL takes the last.

    By default one window ranks all rows in a single task, which suits
    aggregated rows (one per group).  With ``split`` the distinct values are
    range-partitioned into pieces instead: equal values never straddle two
    pieces, so a value's rank is the number of distinct values in earlier
    pieces plus its position in its own piece.  The piece sizes form a
    summary of one row per piece, joined back as a bounded broadcast.
    """
    if not split:
        w = Window.orderBy(F.col(value).desc_nulls_last())
        return df.withColumn(out, F.dense_rank().over(w))
    spark = df.sparkSession
    n_pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("_value").desc_nulls_last()
    values = df.select(F.col(value).alias("_value")).distinct()
    stored = materialize(values.repartitionByRange(n_pieces, order)
                         .withColumn("_piece", F.spark_partition_id()))
    sizes = sorted((r["_piece"], r["count"]) for r in stored.groupBy("_piece").count().collect())
    offsets, before = [], 0
    for piece, size in sizes:
        offsets.append((piece, before))
        before += size
    offset_df = spark.createDataFrame(offsets, "_piece int, _offset long")
    local = F.row_number().over(Window.partitionBy("_piece").orderBy(order))
    ranks = (stored.join(F.broadcast(offset_df), "_piece")
             .select("_value", (F.col("_offset") + local).cast("int").alias(out)))
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_value"]), "left")
    return joined.drop("_value")


def distinct_per_group(
    df: DataFrame,
    group: str,
    entity: str,
    *,
    collation: str | None = None,
    sums: Sequence[str] = (),
    out: str = "num_distinct",
) -> DataFrame:
    """Distinct non-NULL ``entity`` values per ``group`` (both under ``collation``), plus sums.

    Stage one reduces the rows to distinct stored ``(group, entity)`` pairs
    with partial sums; stage two counts collated distinct entities per
    collated group over those pairs only.
    """
    require_columns(df, [group, entity, *sums])
    if sums:
        pairs = df.groupBy(group, entity).agg(*[F.sum(m).alias(f"_sum_{m}") for m in sums])
    else:
        pairs = df.select(group, entity).distinct()
    return distinct_from_pairs(pairs, group, entity, collation=collation, sums=sums, out=out)


def distinct_from_pairs(pairs: DataFrame, group: str, entity: str, *, collation: str | None,
                        sums: Sequence[str] = (), out: str = "num_distinct") -> DataFrame:
    """Second stage of :func:`distinct_per_group` over pre-aggregated pairs."""
    return pairs.groupBy(fold(group, collation).alias("_g")).agg(
        F.min(group).alias(group),
        F.count_distinct(fold(entity, collation)).alias(out),
        *[_resum(pairs, f"_sum_{m}").alias(f"sum_{m}") for m in sums],
    ).drop("_g")


def repeat_entities(df: DataFrame, key: str, *, min_count: int = 2, collation: str | None = None,
                    out: str = "count") -> DataFrame:
    """Entities with at least ``min_count`` rows, and their row counts."""
    grouped = labelled_aggregate(df, [key], folded=[key], collation=collation, rows=out)
    return grouped.filter(F.col(out) >= min_count)


def distinct_estimate(c: Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-NULL values (relative error ``rsd``)."""
    return F.approx_count_distinct(c, rsd)
