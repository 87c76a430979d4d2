"""Groups of identical texts, by distributed radix partitioning from the first byte on.

Texts start in groups of equal length and equal first bytes.  Each further pass splits the groups
by the next bytes, eight times as many as before, and lets go of texts that are alone.  A group
whose texts have ended holds copies: every byte has been compared, so no digest decides equality.
Groups are counted before the shuffle, so a text repeated in a third of all rows is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.rows import KEY, keyed, store

FIRST_BYTES = 32
GROWTH = 8

EXACT_DEDUP_SQL = """
SELECT doc_id, keep_id, group_size,
       doc_id = keep_id AND row_number() OVER (PARTITION BY doc_id, body) = 1 AS kept,
       sha256(body) AS text_sha256
FROM (SELECT doc_id, body, max(doc_id) OVER (PARTITION BY body) AS keep_id,
             count(*) OVER (PARTITION BY body) AS group_size
      FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents))
"""


def _split(open_groups: DataFrame, digits: list[str], job: str) -> DataFrame:
    """Members that share their group and next bytes with others, under a new group."""
    again = open_groups.groupBy(*digits).agg(F.count("*").alias("n"), F.min(F.struct(*KEY)).alias("smaller"))
    return open_groups.join(again.where("n > 1").drop("n"), digits).drop("group").withColumnRenamed("smaller", "group")


def identical_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of texts identical to its own.

    Returns the row key, ``id``, ``keep_id`` (the largest id of the group; a NULL id is smallest),
    ``group_size``, ``kept`` (true for one row of each group) and ``text_sha256``.  NULL counts as
    empty.  The row key only serves to find a row again.
    """
    job = "exact_dedup"
    source = keyed(docs, id_col, text_col)
    rows = store(source.select(*KEY, "id", F.length("bytes").alias("size"), F.substring("bytes", 1, FIRST_BYTES).alias("next"),
                               F.sha2("bytes", 256).alias("text_sha256")), job)

    first = _split(rows.select(*KEY, "size", "next", F.lit(None).alias("group")), ["size", "next"], job)
    groups = store(first.select(*KEY, "size", "group").distinct(), job)
    ended = groups.where(F.col("size") <= FIRST_BYTES).select(*KEY, "group")
    done, width = FIRST_BYTES, FIRST_BYTES * GROWTH
    left = groups.where(F.col("size") > FIRST_BYTES)
    left = store(source.select(*KEY, "bytes").join(left.hint("shuffle_hash"), KEY)
                 .select(*KEY, "size", "group", F.expr(f"substring(bytes, {done + 1})").alias("rest")), job)
    while not left.isEmpty():
        # identical rows come twice here, which keeps their group open as it should
        cut = left.withColumn("next", F.substring("rest", 1, width)).withColumn("rest", F.expr(f"substring(rest, {width + 1})"))
        cut = store(_split(cut, ["group", "next"], job).drop("next"), job)
        done += width
        width *= GROWTH
        ended = ended.union(cut.where(F.col("size") <= done).select(*KEY, "group"))
        left = cut.where(F.col("size") > done)

    copies = store(rows.select(*KEY, "id").join(ended.distinct(), KEY), job)
    kept = copies.groupBy("group").agg(F.count("*").alias("group_size"), F.max(F.struct("id", *KEY)).alias("kept_row"))
    copies = copies.select(*KEY, "group").distinct().join(kept, "group").drop("group")
    same_row = F.row_number().over(Window.partitionBy(*KEY).orderBy("size"))
    first_row = F.col("kept_row").isNull() | ((F.col("kept_row.key_hi") == F.col("key_hi")) & (F.col("kept_row.key_lo") == F.col("key_lo")))
    return rows.join(copies, KEY, "left").withColumn("same_row", same_row).select(
        *KEY, "id", F.when(F.col("kept_row").isNull(), F.col("id")).otherwise(F.col("kept_row.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), (first_row & (F.col("same_row") == 1)).alias("kept"), "text_sha256")
