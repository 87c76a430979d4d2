"""Cleaning operators.

Text keys compare under ``collation`` (binary when ``None``); pass
:data:`tablewash.functions.FOLDED` to ignore case and accents.  Whenever one
row must be chosen from a group, the choice is the first row in binary order
of all columns, NULLs last, so results never depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewash.functions.dates import DateFormat, is_unparsable, parse_date
from tablewash.functions.text import fold, starts_with, strip_trailing, trim_spaces
from tablewash.operators.edit import repeat_rows, require_columns
from tablewash.sources.tables import materialize

#: Lookups with at most this many rows are applied as an inline CASE expression
#: instead of a join (a collated join cannot be broadcast).
INLINE_LOOKUP_LIMIT = 100

#: Copies of a row that stay together while rows are numbered.  A row with more is cut into parts,
#: so that pieces with a similar number of parts also hold a similar number of copies.
COPIES_TOGETHER = 16


def _string_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}


def folded_keys(df: DataFrame, keys: Sequence[str], collation: str | None) -> list[Column]:
    """Key expressions: string columns under ``collation``, others as they are."""
    strings = _string_columns(df)
    return [fold(k, collation) if k in strings else F.col(k) for k in keys]


def binary_order(df: DataFrame, order_by: Sequence[str] | None = None) -> list[Column]:
    """Deterministic tiebreak: the columns in schema order, ascending, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in (order_by or df.columns)]


def _cut_copies(copies: DataFrame) -> DataFrame:
    """Rows with at most ``COPIES_TOGETHER`` in ``_copies``; ``_start`` tells the parts of a row apart."""
    def starts(first: Column, end: Column, step: int) -> Column:
        return F.explode(F.sequence(first, end - 1, F.lit(step).cast("long")))

    long_part = COPIES_TOGETHER * 65_536  # so that no array gets long
    total = copies.withColumnRenamed("_copies", "_total").withColumn("_long", starts(F.lit(0).cast("long"), F.col("_total"), long_part))
    parts = total.withColumn("_start", starts(F.col("_long"), F.least(F.col("_long") + long_part, F.col("_total")), COPIES_TOGETHER))
    return parts.withColumn("_copies", F.least(F.col("_total") - F.col("_start"), F.lit(COPIES_TOGETHER))).drop("_total", "_long")


def _number_in_pieces(keyed: DataFrame, groups: list[str], order: list[Column]) -> DataFrame:
    """Number rows of large groups without putting any group in one task.

    Rows are range-partitioned on (group, order) into pieces, so a large
    group spans several contiguous pieces, and the piece index is stored with
    the rows (a checkpoint), so every later use sees the same pieces.  Rows are
    then numbered inside their piece.  Only the first group of a piece can have
    rows in earlier pieces.  A one-row-per-piece summary (bounded by the number
    of pieces: first and last group, rows of the last group) gives that
    carry-over, which is broadcast and joined on the piece id.
    """
    spark = keyed.sparkSession
    n_pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # NULLs first everywhere, the order in which struct keys compare below
    group_order = [F.col(g).asc_nulls_first() for g in groups]
    ranged = keyed.repartitionByRange(n_pieces, *group_order, *order)
    stored = materialize(ranged.withColumn("_piece", F.spark_partition_id()))
    key = F.struct(*[F.col(g) for g in groups])

    ends = stored.groupBy("_piece").agg(F.min(key).alias("_first_key"), F.max(key).alias("_last_key"))
    last_rows = (stored.join(F.broadcast(ends.select("_piece", "_last_key")), "_piece")
                 .filter(key.eqNullSafe(F.col("_last_key")))
                 .groupBy("_piece").agg(F.sum("_copies").alias("_last_rows")))
    summary = ends.join(last_rows, "_piece").withColumn(
        "_prev_key", F.lag("_last_key").over(Window.orderBy("_piece")))
    summary = summary.select(
        "_piece", "_last_rows",
        F.col("_first_key").eqNullSafe(F.col("_last_key")).alias("_single"),
        (F.col("_prev_key").isNotNull() & F.col("_prev_key").eqNullSafe(F.col("_first_key")))
        .alias("_continues"))
    carry, last_total = {}, 0
    for row in sorted(summary.collect(), key=lambda r: r["_piece"]):
        into_first = last_total if row["_continues"] else 0
        if into_first:
            carry[row["_piece"]] = into_first
        last_total = row["_last_rows"] + (into_first if row["_single"] else 0)

    in_piece = Window.partitionBy("_piece").orderBy(*group_order)
    in_group = Window.partitionBy("_piece", *groups).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    numbered = (stored
                .withColumn("_gord", F.dense_rank().over(in_piece))
                .withColumn("_before", F.coalesce(F.sum("_copies").over(in_group), F.lit(0))))
    if not carry:
        return numbered.withColumn("_first", (F.col("_before") + 1).cast("int"))
    # at most one row per piece, so the broadcast has a proven size bound
    carried = spark.createDataFrame(sorted(carry.items()), "_piece int, _carry long")
    joined = numbered.join(F.broadcast(carried), "_piece", "left")
    offset = F.when(F.col("_gord") == 1, F.coalesce("_carry", F.lit(0))).otherwise(F.lit(0))
    return joined.withColumn("_first", (offset + F.col("_before") + 1).cast("int"))


def number_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    *,
    order_by: Sequence[str] | None = None,
    collation: str | None = None,
    id_col: str = "ID",
    split_groups: bool = True,
) -> DataFrame:
    """Number the rows of each key group 1, 2, ... in ``order_by`` order (``ROW_NUMBER``).

    NULL keys are equal.  Identical rows are first collapsed into one row with
    a copy count (a hash aggregate with map-side combine), numbered once and
    expanded back, so a group made of many copies never reaches one task.

    With ``split_groups`` (the default) even a group of many distinct rows is
    spread over tasks: see :func:`_number_in_pieces`.
    Without ``split_groups`` one window per group does the numbering, which
    is one shuffle fewer but puts a whole group in one task.

    Returns ``id_col`` followed by the input columns.
    """
    require_columns(df, list(keys))
    cols = df.columns
    order = binary_order(df, order_by)
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    if split_groups:
        copies = _cut_copies(copies)
    groups = [f"_g{i}" for i in range(len(keys))]
    keyed = copies.select("*", *[f.alias(g) for f, g in zip(folded_keys(copies, keys, collation), groups)])
    if split_groups:
        numbered = _number_in_pieces(keyed, groups, [*order, F.col("_start")])
        last = (F.col("_first") + F.col("_copies") - 1).cast("int")
        return numbered.select(F.explode(F.sequence("_first", last)).alias(id_col), *[F.col(c) for c in cols])
    w = Window.partitionBy(*groups).orderBy(*order)
    before = F.sum("_copies").over(w.rowsBetween(Window.unboundedPreceding, -1))
    numbered = keyed.withColumn("_first", (F.coalesce(before, F.lit(0)) + 1).cast("int"))
    numbered = repeat_rows(numbered.select(*cols, "_first", "_copies"), F.col("_copies"), "_copy")
    return numbered.select((F.col("_first") + F.col("_copy")).cast("int").alias(id_col), *[F.col(c) for c in cols])


def find_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    *,
    order_by: Sequence[str] | None = None,
    collation: str | None = None,
    id_col: str = "ID",
) -> DataFrame:
    """The surplus rows of each key group (number above 1): the rows deduplication removes."""
    numbered = number_duplicates(df, keys, order_by=order_by, collation=collation, id_col=id_col)
    return numbered.filter(F.col(id_col) > 1)


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    *,
    order_by: Sequence[str] | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Keep the first row of each key group in ``order_by`` order; NULL keys are equal.

    Exact duplicates over all columns compared in binary are a plain
    ``dropDuplicates`` (hash aggregate).  Otherwise ``row_number() = 1`` plans a
    ``WindowGroupLimit`` that keeps one row per group on the map side, before
    the shuffle, so hot groups do not travel.
    """
    keys = list(keys or df.columns)
    require_columns(df, keys)
    if collation is None and set(keys) == set(df.columns) and order_by is None:
        return df.dropDuplicates()
    w = Window.partitionBy(*folded_keys(df, keys, collation)).orderBy(
        *binary_order(df, order_by)
    )
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip spaces (U+0020) from both ends of each column."""
    require_columns(df, cols)
    return df.withColumns({c: trim_spaces(c) for c in cols})


def strip_trailing_chars(df: DataFrame, col: str, chars: str) -> DataFrame:
    """Remove every trailing character from ``chars`` (``TRIM(TRAILING '.' FROM x)``)."""
    require_columns(df, [col])
    return df.withColumn(col, strip_trailing(col, chars))


def canonicalize_prefix(
    df: DataFrame, col: str, rules: Mapping[str, str], collation: str | None = None
) -> DataFrame:
    """Map every value starting with a prefix to that prefix's label; the first rule wins."""
    require_columns(df, [col])
    expr: Column | None = None
    for prefix, label in rules.items():
        hit = starts_with(col, prefix, collation)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return df if expr is None else df.withColumn(col, expr.otherwise(F.col(col)))


def blank_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn exactly ``''`` into NULL; ``' '`` is left alone."""
    require_columns(df, cols)
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def replace_values(
    df: DataFrame, col: str, lookup: DataFrame, bad: str, good: str
) -> DataFrame:
    """Whole-value correction from a lookup, matched as stored (binary).

    The lookup is reduced to one row per key first, so the row count never
    changes.  It is an ordinary equi-join: Spark broadcasts the lookup when
    its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
    falls back to a shuffle join otherwise.
    """
    require_columns(df, [col])
    fixes = lookup.groupBy(F.col(bad).alias("_bad")).agg(F.min(good).alias("_good"))
    joined = df.join(fixes, F.col(col) == F.col("_bad"), "left")
    return joined.select(
        *[F.coalesce("_good", col).alias(col) if c == col else F.col(c) for c in df.columns]
    )


def convert_date(df: DataFrame, col: str, fmt: DateFormat, out: str | None = None,
                 on_invalid: str = "null") -> DataFrame:
    """Parse a text date column to ``DateType``, in place or into ``out``.

    Invalid text becomes NULL, or fails the job with ``on_invalid="error"``.
    """
    require_columns(df, [col])
    if on_invalid not in ("null", "error"):
        raise ValueError("on_invalid is 'null' or 'error'")
    parsed = parse_date(col, fmt)
    if on_invalid == "error":
        message = F.concat(F.lit(f"invalid date in {col}: "), F.col(col))
        parsed = F.when(is_unparsable(col, fmt), F.raise_error(message).cast("date")).otherwise(parsed)
    return df.withColumn(out or col, parsed)


def impute_from_peers(
    df: DataFrame, col: str, keys: Sequence[str], collation: str | None = None
) -> DataFrame:
    """Hot-deck fill: a NULL in ``col`` takes a value from rows with the same keys.

    The donor is the binary-smallest non-NULL value among rows whose keys are
    all non-NULL and equal; with no donor the value stays NULL and the row
    count never changes.  Donors are aggregated to one row per key (partial
    aggregation first), and only the rows that lack a value are joined, so
    rows that already have one are not shuffled a second time.
    """
    require_columns(df, [col, *keys])
    folded = folded_keys(df, keys, collation)
    named = [f"_k{i}" for i in range(len(keys))]
    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    donors = (
        df.filter(F.col(col).isNotNull() & has_keys)
        .groupBy(*[f.alias(n) for f, n in zip(folded, named)])
        .agg(F.min(col).alias("_donor"))
    )
    present = df.filter(F.col(col).isNotNull())
    lacking = df.filter(F.col(col).isNull())
    cond = None
    for f, n in zip(folded_keys(lacking, keys, collation), named):
        term = f == F.col(n)
        cond = term if cond is None else cond & term
    filled = lacking.join(donors, cond, "left").select(
        *[F.col("_donor").alias(col) if c == col else F.col(c) for c in df.columns]
    )
    return present.unionByName(filled)


def override_values(
    df: DataFrame,
    col: str,
    key: str,
    lookup: DataFrame,
    lookup_key: str,
    lookup_value: str,
    collation: str | None = None,
    inline_limit: int = INLINE_LOOKUP_LIMIT,
) -> DataFrame:
    """Set ``col`` from a lookup on ``key``, replacing any value (a manual fix list).

    Keys that collate equal are reduced to the binary-smallest one.  A lookup of
    at most ``inline_limit`` rows (checked by fetching at most one row more)
    becomes a CASE expression, so the large side is neither shuffled nor
    joined; a larger one is a left join.
    """
    require_columns(df, [col, key])
    folded_key = fold(lookup_key, collation)
    reduced = (
        lookup.filter(F.col(lookup_key).isNotNull())
        .groupBy(folded_key.alias("_fk"))
        .agg(F.min_by(F.col(lookup_value), F.col(lookup_key)).alias("_value"),
             F.min(lookup_key).alias("_key"))
    )
    # one job fetches at most inline_limit + 1 rows: enough to know whether to inline
    head = reduced.select("_key", "_value").limit(inline_limit + 1).collect()
    if len(head) <= inline_limit:
        pairs = sorted(head, key=lambda r: r["_key"])
        expr: Column | None = None
        target = fold(key, collation)
        for r in pairs:
            hit = target == F.lit(r["_key"])
            expr = F.when(hit, F.lit(r["_value"])) if expr is None else expr.when(hit, F.lit(r["_value"]))
        if expr is None:
            return df
        return df.withColumn(col, expr.otherwise(F.col(col)))
    joined = df.join(reduced, fold(key, collation) == F.col("_fk"), "left")
    return joined.select(
        *[F.when(F.col("_fk").isNotNull(), F.col("_value")).otherwise(F.col(c)).alias(c)
          if c == col else F.col(c) for c in df.columns]
    )


def drop_all_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows in which every listed column is NULL (NaN and '' are values)."""
    require_columns(df, cols)
    all_null = F.lit(True)
    for c in cols:
        all_null = all_null & F.col(c).isNull()
    return df.filter(~all_null)


def band(c: str | Column, bins: Sequence[tuple[int | None, int | None, str]], default: str | None) -> Column:
    """Label inclusive ranges ``(lo, hi, label)``; ``None`` leaves an end open."""
    col = F.col(c) if isinstance(c, str) else c
    expr: Column | None = None
    for lo, hi, label in bins:
        if lo is None and hi is None:
            raise ValueError("a bin needs at least one end")
        if lo is None:
            hit = col <= hi
        elif hi is None:
            hit = col >= lo
        else:
            hit = col.between(lo, hi)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def bucketize(
    df: DataFrame,
    col: str,
    bins: Sequence[tuple[int | None, int | None, str]],
    out: str,
    default: str | None = None,
) -> DataFrame:
    """Add column ``out`` labelling ``col`` by inclusive ranges; others get ``default``."""
    require_columns(df, [col])
    return df.withColumn(out, band(col, bins, default))
