"""Profiling and data-quality operators.

Every profile is one pass over the input: several columns are profiled by a
single aggregate (or by stacking the columns into rows before one distinct),
never by one scan per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tablewash.functions.numeric import rounded_ratio
from tablewash.functions.text import fold, starts_with
from tablewash.operators.clean import INLINE_LOOKUP_LIMIT, folded_keys
from tablewash.operators.edit import repeat_rows, require_columns


def _stack(df: DataFrame, cols: Sequence[str], value: str = "value") -> DataFrame:
    """One row per (input row, column): ``column_name`` and the value as text."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias(value))
        for c in cols
    ]
    return df.select(F.inline(F.array(*structs)))


def distinct_values(df: DataFrame, cols: Sequence[str], prefix: str | None = None,
                    collation: str | None = None) -> DataFrame:
    """Distinct stored values of each column, binary, NULL kept once: ``column_name, value``.

    With ``prefix`` only values that start with it under ``collation``.
    """
    require_columns(df, cols)
    values = _stack(df, cols)
    if prefix is not None:
        values = values.filter(starts_with("value", prefix, collation))
    return values.distinct()


def inspect_rows(
    df: DataFrame,
    col: str,
    *,
    prefix: str | None = None,
    values: Sequence[str] | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Full rows whose ``col`` starts with ``prefix`` or equals one of ``values``."""
    require_columns(df, [col])
    if (prefix is None) == (values is None):
        raise ValueError("give exactly one of prefix or values")
    if prefix is not None:
        return df.filter(starts_with(col, prefix, collation))
    return df.filter(fold(col, collation).isin(list(values)))


def rows_matching(
    df: DataFrame,
    col: str,
    lookup: DataFrame,
    lookup_col: str,
    collation: str | None = None,
    inline_limit: int = INLINE_LOOKUP_LIMIT,
) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals some ``lookup_col`` value.

    A lookup of at most ``inline_limit`` distinct keys (checked by fetching at
    most one more) becomes an ``isin`` filter, so the large side is not
    shuffled; a larger one is a semi join.
    """
    require_columns(df, [col])
    keys = lookup.filter(F.col(lookup_col).isNotNull()).select(
        fold(lookup_col, collation).alias("_lk")).distinct()
    head = [r["_lk"] for r in keys.limit(inline_limit + 1).collect()]
    if len(head) <= inline_limit:
        return df.filter(fold(col, collation).isin(head)) if head else df.limit(0)
    return df.join(keys, fold(col, collation) == F.col("_lk"), "left_semi")


def preview_change(df: DataFrame, col: str, cleaned: Column, name: str = "cleaned") -> DataFrame:
    """A value beside its cleaned form, without changing the table."""
    require_columns(df, [col])
    return df.select(F.col(col), cleaned.alias(name))


def missing_predicate(df: DataFrame, col: str, *, blank_is_missing: bool = True,
                      zero_is_missing: bool = False) -> Column:
    """NULL, or ``''`` for text, or ``0`` for integers when asked."""
    c = F.col(col)
    dtype = df.schema[col].dataType
    pred = c.isNull()
    if blank_is_missing and isinstance(dtype, StringType):
        pred = pred | (c == F.lit(""))
    if zero_is_missing and isinstance(dtype, IntegralType):
        pred = pred | (c == F.lit(0))
    return pred


def missing_rows(df: DataFrame, col: str, *, blank_is_missing: bool = True,
                 zero_is_missing: bool = False) -> DataFrame:
    """Rows whose ``col`` is missing (see :func:`missing_predicate`)."""
    require_columns(df, [col])
    return df.filter(
        missing_predicate(df, col, blank_is_missing=blank_is_missing, zero_is_missing=zero_is_missing)
    )


def _unpivot(one_row: DataFrame, cols: Sequence[str], value: str) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias(value)) for c in cols]
    return one_row.select(F.inline(F.array(*structs)))


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None, *,
                   blank_is_missing: bool = True, zero_is_missing: bool = False) -> DataFrame:
    """One aggregate over the table: ``column_name, missing_count`` per column."""
    cols = list(cols or df.columns)
    require_columns(df, cols)
    agg = df.agg(*[
        F.count_if(missing_predicate(df, c, blank_is_missing=blank_is_missing,
                                     zero_is_missing=zero_is_missing)).alias(c)
        for c in cols
    ])
    return _unpivot(agg, cols, "missing_count")


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None, threshold: int = 70) -> DataFrame:
    """NULL share per column and whether it is strictly above ``threshold`` percent.

    ``column_name, missing_count, missing_percentage decimal(10,4),
    exceeds_threshold``; one scan, nothing dropped.
    """
    cols = list(cols or df.columns)
    require_columns(df, cols)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_count"),
                 F.col("_rows").alias("_rows"))
        for c in cols
    ]
    stacked = agg.select(F.inline(F.array(*structs)))
    pct = rounded_ratio("missing_count", "_rows", scale=4, factor=100, precision=10)
    return stacked.select(
        "column_name",
        "missing_count",
        pct.alias("missing_percentage"),
        (pct > F.lit(threshold)).alias("exceeds_threshold"),
    )


def value_changes(df: DataFrame, cols: Sequence[str], before: str) -> DataFrame:
    """How often each column was filled, emptied or changed since ``before``, a struct of its earlier values.

    ``column_name, filled, emptied, changed``; one pass.  Values compare in binary.  Where the type
    differs, the column was converted, and a value that survived that counts as unchanged.
    """
    require_columns(df, [*cols, before])
    counts = []
    for c in cols:
        old, new = F.col(before).getField(c), F.col(c)
        converted = df.schema[before].dataType[c].dataType != df.schema[c].dataType
        counts.append(F.struct(F.count_if(old.isNull() & new.isNotNull()).alias("filled"), F.count_if(old.isNotNull() & new.isNull()).alias("emptied"),
                               (F.lit(0).cast("long") if converted else F.count_if(old != new)).alias("changed")).alias(c))
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}.filled"), F.col(f"{c}.emptied"), F.col(f"{c}.changed")) for c in cols]
    return df.agg(*counts).select(F.inline(F.array(*rows)))


def long_form(df: DataFrame, keys: Mapping[str, str | None], name: str, value_type: str) -> DataFrame:
    """A report as one row per row and measure: ``report``, the keys as text, ``measure`` and ``value``.

    ``keys`` maps an output name to a key column, or to None where the report has no such key.
    """
    measures = [c for c in df.columns if c not in keys.values()]
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast(value_type).alias("value")) for c in measures])
    found = [(F.col(c) if c else F.lit(None)).cast("string").alias(out) for out, c in keys.items()]
    return df.select(F.lit(name).alias("report"), *found, F.inline(values))


def find_donors(
    df: DataFrame,
    keys: Sequence[str],
    lacks: Column,
    has: Column,
    out: Mapping[str, tuple[str, str]],
    collation: str | None = None,
) -> DataFrame:
    """Pair every row where ``lacks`` holds with every row where ``has`` holds and keys are equal.

    NULL keys never match.  ``out`` maps an output name to ``("a" | "b", expr
    column)``.  Identical projected rows on each side are counted first and
    the pair multiplicity restored after the join, so repeated rows cost one
    join row, not a product of copies.
    """
    require_columns(df, keys)
    a_cols = {n: e for n, (side, e) in out.items() if side == "a"}
    b_cols = {n: e for n, (side, e) in out.items() if side == "b"}
    named = [f"_k{i}" for i in range(len(keys))]
    folded = folded_keys(df, keys, collation)
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()

    def side(pred: Column, cols: Mapping[str, str], tag: str) -> DataFrame:
        proj = [f.alias(n) for f, n in zip(folded, named)]
        proj += [F.col(e).alias(f"_{tag}_{n}") for n, e in cols.items()]
        return (df.filter(pred & non_null).select(*proj)
                .groupBy(*named, *[f"_{tag}_{n}" for n in cols])
                .agg(F.count(F.lit(1)).alias(f"_{tag}_n")))

    a = side(lacks, a_cols, "a")
    b = side(has, b_cols, "b").withColumnsRenamed({n: f"{n}_b" for n in named})
    cond = None
    for n in named:
        term = F.col(n) == F.col(f"{n}_b")
        cond = term if cond is None else cond & term
    pairs = a.join(b, cond, "inner")
    found = pairs.select(*[F.col(f"_{side_tag}_{n}").alias(n) for n, (side_tag, _) in out.items()],
                         (F.col("_a_n") * F.col("_b_n")).alias("_pairs"))
    return repeat_rows(found, F.col("_pairs"), "_rep").drop("_rep", "_pairs")


def distinct_pairs(df: DataFrame, parent: str, child: str) -> DataFrame:
    """Distinct ``(parent, child)`` combinations as stored, ordered by both."""
    require_columns(df, [parent, child])
    return df.select(parent, child).distinct().orderBy(
        F.col(parent).asc_nulls_first(), F.col(child).asc_nulls_first()
    )


def check_product(
    df: DataFrame,
    id_col: str,
    total: str,
    quantity: str,
    price: str,
    *,
    tolerance: str = "0.01",
    scale: int = 2,
) -> DataFrame:
    """Rows whose rounded total differs from rounded quantity × price by more than ``tolerance``.

    Exact decimal arithmetic; rows with a NULL input are skipped.  Returns
    ``id_col, quantity, price, total, expected_total``.
    """
    require_columns(df, [id_col, total, quantity, price])
    expected = F.col(quantity).cast("decimal(10,0)") * F.col(price)
    gap = F.abs(F.round(F.col(total), scale) - F.round(expected, scale))
    flagged = df.filter(
        F.col(total).isNotNull() & F.col(quantity).isNotNull() & F.col(price).isNotNull()
        & (gap > F.lit(tolerance).cast(f"decimal(10,{scale})"))
    )
    return flagged.select(id_col, quantity, price, total, expected.alias("expected_total"))


def value_range(df: DataFrame, col: str) -> DataFrame:
    """``minimum, maximum, age_range``-style spread of a numeric column."""
    require_columns(df, [col])
    return df.agg(F.min(col).alias("minimum"), F.max(col).alias("maximum")).select(
        "minimum", "maximum", (F.col("maximum") - F.col("minimum")).alias("range")
    )


def row_count_audit(stages: Mapping[str, DataFrame]) -> DataFrame:
    """One row per stage: ``stage, row_count``."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("stage"), "row_count") for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spelling_variants(df: DataFrame, col: str, collation: str) -> DataFrame:
    """Values that are one under ``collation`` but stored in several spellings.

    Rows are first counted per exact spelling (hash aggregate), so only the
    distinct spellings are compared under the collation.  Returns
    ``label, spelling, row_count`` where ``label`` is the group's binary-smallest
    spelling; NULLs are ignored.
    """
    require_columns(df, [col])
    spellings = (df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("row_count")))
    w = Window.partitionBy(fold("spelling", collation))
    return (spellings
            .withColumn("label", F.min("spelling").over(w))
            .withColumn("_variants", F.count(F.lit(1)).over(w))
            .filter(F.col("_variants") > 1)
            .select("label", "spelling", "row_count"))
