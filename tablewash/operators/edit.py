"""Row and schema changes as pure transforms.

Parquet tables cannot be updated in place, so each edit returns a new
DataFrame; chained edits collapse into one projection under Catalyst.
Column names are checked against the schema first, because Spark's own
``drop`` and ``withColumnsRenamed`` silently ignore unknown names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``ValueError`` unless every name is a column of ``df`` (case-insensitive)."""
    have = {c.lower() for c in df.columns}
    missing = [n for n in names if n.lower() not in have]
    if missing:
        raise ValueError(f"unknown column(s) {missing}; columns are {df.columns}")


def update(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """``UPDATE``: set columns on every row, or only where ``where`` is TRUE."""
    require_columns(df, list(assignments))
    if where is None:
        return df.withColumns(dict(assignments))
    hit = F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def update_from(
    df: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, str],
    where: Column | None = None,
) -> DataFrame:
    """``UPDATE t JOIN s ON keys SET t.c = s.v [WHERE ...]`` without changing the row count.

    ``source`` is first reduced to one row per key (the binary-smallest value
    of each assigned column), so a key with several source rows never
    multiplies target rows.  ``assignments`` maps a target column to a source
    column; rows without a matching key, or where ``where`` is not TRUE, keep
    their values.  NULL keys never match.
    """
    require_columns(df, [*keys, *assignments])
    named = {k: f"_key_{i}" for i, k in enumerate(keys)}
    values = {c: f"_value_{i}" for i, c in enumerate(assignments)}
    reduced = source.groupBy(*[F.col(k).alias(named[k]) for k in keys]).agg(
        *[F.min(v).alias(values[c]) for c, v in assignments.items()],
        F.max(F.lit(True)).alias("_matched"))
    cond = None
    for k in keys:
        term = F.col(k) == F.col(named[k])
        cond = term if cond is None else cond & term
    joined = df.join(reduced, cond, "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    return joined.select(*[
        F.when(hit, F.col(values[c])).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in df.columns
    ])


def delete(df: DataFrame, where: Column) -> DataFrame:
    """``DELETE``: drop rows where ``where`` is TRUE; a NULL predicate keeps the row."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def add_column(df: DataFrame, name: str, data_type: str, value: Column | None = None) -> DataFrame:
    """Append a typed column, NULL unless ``value`` is given."""
    if name.lower() in {c.lower() for c in df.columns}:
        raise ValueError(f"column {name!r} already exists")
    expr = F.lit(None) if value is None else value
    return df.withColumn(name, expr.cast(data_type))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns, failing on an unknown name."""
    require_columns(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns (names may contain spaces), failing on an unknown name."""
    require_columns(df, list(mapping))
    return df.withColumnsRenamed(dict(mapping))


def change_type(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Retype a column in place (``MODIFY COLUMN``)."""
    require_columns(df, [name])
    return df.withColumn(name, F.col(name).cast(data_type))


def move_last(df: DataFrame, name: str) -> DataFrame:
    """Move a column to the end of the schema."""
    require_columns(df, [name])
    rest = [F.col(c) for c in df.columns if c != name]
    return df.select(*rest, F.col(name))


def enum_values(df: DataFrame, name: str) -> list[str]:
    """The ordered label set stored on a column by :func:`as_enum`."""
    return list(df.schema[name].metadata.get("enum", []))


def as_enum(df: DataFrame, name: str, labels: Sequence[str], on_invalid: str = "error") -> DataFrame:
    """Restrict a string column to an ordered label set.

    A value outside the set raises at evaluation (``on_invalid="error"``) or
    becomes NULL (``"null"``).  The order is kept in the column metadata so
    that :func:`enum_order` can sort by declared position.
    """
    require_columns(df, [name])
    if on_invalid not in ("error", "null"):
        raise ValueError("on_invalid must be 'error' or 'null'")
    c = F.col(name)
    valid = c.isin(list(labels))
    if on_invalid == "error":
        fallback = F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
            F.raise_error(F.concat(F.lit(f"value outside the labels of {name}: "), c))
        )
        checked = F.when(valid, c).otherwise(fallback)
    else:
        checked = F.when(valid, c)
    return df.withColumn(name, checked.alias(name, metadata={"enum": list(labels)}))


def enum_order(c: str | Column, labels: Sequence[str]) -> Column:
    """Sort key of an enum value: its 1-based position, NULL for NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), F.array_position(F.array(*[F.lit(v) for v in labels]), col))


#: Most copies that one array holds while rows are repeated.
REPEAT_PIECE = 65_536


def repeat_rows(df: DataFrame, count: Column, number: str) -> DataFrame:
    """``count`` copies of each row, numbered from 0 in the bigint column ``number``.

    A large count is first cut into pieces, which are dealt out to tasks and expanded there.
    """
    counted = df.withColumn("_total", count.cast("long"))
    starts = F.sequence(F.lit(0).cast("long"), F.col("_total") - 1, F.lit(REPEAT_PIECE).cast("long"))
    pieces = counted.withColumn("_start", F.explode(starts))
    end = F.least(F.col("_total"), F.col("_start") + REPEAT_PIECE) - 1
    dealt = pieces.repartition("_start", *df.columns)
    return dealt.select(*df.columns, F.explode(F.sequence("_start", end)).alias(number))
