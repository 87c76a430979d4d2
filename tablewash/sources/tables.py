"""Scans, working copies and schema listings.

Working tables are written as external Parquet tables under a run folder in
the cluster's shared checkpoint directory (``spark.checkpoint.dir``).  Each run
writes to fresh paths, so a replaced table never has its files deleted by this
library, and a failed run leaves earlier copies untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(source_dir: str, name: str) -> str:
    """Path of the one-file-per-table Parquet layout used by the feeds."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, source: str, name: str | None = None) -> DataFrame:
    """Full scan of a catalog table, a Parquet path, or ``name`` inside folder ``source``."""
    if name is not None:
        return spark.read.parquet(table_path(source, name))
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; working tables and stream "
            "checkpoints need a folder shared by all executors"
        )
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint directory and cut its lineage.

    Later branches of the plan read the stored rows instead of recomputing
    (and reshuffling) them, and a lost executor does not send the job back to
    the source.  The SparkContext's checkpoint directory is taken from
    ``spark.checkpoint.dir`` when it has not been set yet.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/tablewash/{job}/{run_id or uuid.uuid4().hex}"


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder of the shared checkpoint directory and read it back.

    Unlike a checkpoint, the result is read by column, and its measured size tells Spark whether it
    can be broadcast.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def working_database(spark: SparkSession, database: str) -> str:
    """Create ``database`` if absent, stored under the shared checkpoint directory.

    An explicit location keeps the catalog's files on shared storage rather
    than in the session's local warehouse folder.
    """
    location = f"{checkpoint_root(spark)}/tablewash/warehouse/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{location}'")
    return database


def _take_name(spark: SparkSession, filled: str, full: str) -> None:
    """Give the table ``filled`` the name ``full``; an older table of that name is dropped last."""
    aside = f"{full}_{uuid.uuid4().hex}" if spark.catalog.tableExists(full) else None
    if aside:
        spark.sql(f"ALTER TABLE {_quote(full)} RENAME TO {_quote(aside)}")
    try:
        spark.sql(f"ALTER TABLE {_quote(filled)} RENAME TO {_quote(full)}")
    except Exception:
        if aside:
            spark.sql(f"ALTER TABLE {_quote(aside)} RENAME TO {_quote(full)}")
        raise
    if aside:
        spark.sql(f"DROP TABLE {_quote(aside)}")


def _register(spark: SparkSession, paths: Mapping[str, str], database: str) -> dict[str, DataFrame]:
    """Make written Parquet folders tables of ``database``, in place of older ones of the same names."""
    working_database(spark, database)
    filled = {name: f"{database}.{name}_{uuid.uuid4().hex}" for name in paths}
    for name, path in paths.items():
        spark.catalog.createTable(filled[name], path=path, source="parquet", schema=spark.read.parquet(path).schema)
    for name in paths:
        _take_name(spark, filled[name], f"{database}.{name}")
    return {name: spark.table(f"{database}.{name}") for name in paths}


def publish(tables: Mapping[str, DataFrame], database: str, folder: str, written: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Write each of ``tables`` into ``database`` under its name, replacing those of an earlier run.

    All tables are written, under fresh paths in ``folder``, before the first older one is replaced,
    so a failed write leaves the earlier set whole and no table is ever added to.  ``written`` maps
    further names to the Parquet folders that already hold them.  Returns the tables read back.
    """
    paths = dict(written or {})
    for name, df in tables.items():
        paths[name] = f"{folder}/{name}"
        df.write.parquet(paths[name])
    return _register(next(iter(tables.values())).sparkSession, paths, database)


def snapshot(df: DataFrame, database: str, table: str, location: str) -> DataFrame:
    """Copy ``df`` verbatim into ``database.table`` (``CREATE TABLE AS``), replacing an old copy.

    The database is created if absent.  The table is external, stored at the
    fresh ``location``; an older table of the same name is replaced in the
    catalog, never appended to.  All rows are written before that, so a failed
    write leaves the older table in place.  Returns the table read back.
    """
    df.write.parquet(location)
    return _register(df.sparkSession, {table: location}, database)[table]


def clone_table(df: DataFrame, database: str, table: str, location: str) -> DataFrame:
    """An empty table shaped like ``df``, to which every row of it is then appended.

    The table is filled under a temporary name and then replaces an older one, so contents are
    never doubled and a failed write leaves the older table.  Returns the table read back.
    """
    spark = df.sparkSession
    working_database(spark, database)
    full, filling = f"{database}.{table}", f"{database}.{table}_{uuid.uuid4().hex}"
    spark.catalog.createTable(filling, path=location, source="parquet", schema=df.schema)
    try:
        df.write.insertInto(filling)
    except Exception:
        spark.sql(f"DROP TABLE {_quote(filling)}")
        raise
    _take_name(spark, filling, full)
    return spark.table(full)


def insert_typed(
    df: DataFrame, schema: StructType, database: str, table: str, location: str
) -> DataFrame:
    """Create ``database.table`` with a declared schema and fill it by position from ``df``."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"query has {len(df.columns)} columns but the table declares {len(schema.fields)}"
        )
    typed = df.toDF(*schema.fieldNames()).to(schema)
    return snapshot(typed, database, table, location)


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows for a quick look; with ``order_by`` the same rows every time.

    Without an order Spark stops reading as soon as ``n`` rows are found
    (limit pushdown), so the preview does not scan the whole table.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def describe_columns(df: DataFrame) -> DataFrame:
    """One row per column: ``ordinal`` (1-based), ``column_name``, ``data_type``, ``nullable``."""
    rows = [
        (i, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return df.sparkSession.createDataFrame(
        rows, "ordinal int, column_name string, data_type string, nullable boolean"
    )
