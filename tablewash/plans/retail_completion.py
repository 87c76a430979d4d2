"""The retail completion job: missing values filled from what the table already knows.

A missing amount is the quantity times the unit price.  A missing gender or age comes from the same
customer's nearest transaction that has one.  A customer's transactions are first reduced to one
donor a day, so even the account with a tenth of all rows has only as many donors as there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.operators import analytics, clean, edit
from tablewash.plans.retail import AGE_BANDS, AGE_LABELS, BAND_SQL, PREPARE_RETAIL_SQL, PREPARED_COLUMNS, prepared_from
from tablewash.plans.sqltext import fold as sql_fold
from tablewash.sources.tables import run_folder, store

#: Columns filled from the nearest transaction of the same customer.
PERSONAL = ["gender", "age"]


def _first_of_day(col: str) -> Column:
    """The value of the day's smallest transaction id that has one."""
    return F.min(F.when(F.col(col).isNotNull(), F.struct("transaction_id", col))).alias(col)


def _nearest(col: str) -> Column:
    """Of the customer's days with a value, the nearest one's; of two equally near, the earlier one's."""
    days = Window.partitionBy("_customer")
    donor = F.when(F.col(col).isNotNull(), F.struct("date", F.col(col)[col].alias("value")))
    before = F.last(donor, ignorenulls=True).over(days.orderBy("date"))
    after = F.last(donor, ignorenulls=True).over(days.orderBy(F.col("date").desc()))
    earlier = after.isNull() | (F.datediff("date", before["date"]) <= F.datediff(after["date"], "date"))
    return F.when(before.isNotNull() & earlier, before["value"]).otherwise(after["value"]).alias(f"_{col}")


def complete_retail(prepared: DataFrame) -> DataFrame:
    """One row a transaction, with missing amounts, genders and ages filled where the table tells them.

    Rows without a customer or date neither give nor receive personal values.  Only values of the
    input are given, so completing the result again fills nothing more.
    """
    once = store(prepared.dropDuplicates(["transaction_id"]), "complete_retail")
    product = F.col("quantity").cast("decimal(10,0)") * F.col("price_per_unit")
    amount = F.coalesce("total_amount", product.try_cast(once.schema["total_amount"].dataType))
    once = once.withColumn("total_amount", amount)

    known = F.col("customer_id").isNotNull() & F.col("date").isNotNull()
    lacks = known & (F.col("gender").isNull() | F.col("age").isNull())
    once = analytics.with_folded_key(once, "customer_id", "_customer")
    by_day = once.filter(known).groupBy("_customer", "date").agg(*map(_first_of_day, PERSONAL))
    donors = by_day.select("_customer", "date", *map(_nearest, PERSONAL))
    lacking = once.filter(lacks)
    filled = lacking.join(donors, ["_customer", "date"], "left")
    filled = filled.withColumns({c: F.coalesce(c, f"_{c}") for c in PERSONAL}).select(*PREPARED_COLUMNS)
    out = once.filter(~lacks).select(*PREPARED_COLUMNS).union(filled)
    return edit.as_enum(out.withColumn("age_group", clean.band("age", AGE_BANDS, None)), "age_group", AGE_LABELS, on_invalid="null")


def complete_retail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepare and complete the retail feed in ``source_dir``; the completed table, written and read back."""
    path = f"{run_folder(spark, 'complete_retail')}/completed"
    complete_retail(prepared_from(spark, source_dir)).write.parquet(path)
    return spark.read.parquet(path)


def _nearest_sql(col: str) -> str:
    return f"""
  SELECT a.transaction_id, first(d.{col} ORDER BY abs(a.date - d.date), d.date, d.transaction_id) AS {col}
  FROM t a JOIN t d ON a.k = d.k WHERE a.{col} IS NULL AND d.{col} IS NOT NULL AND a.date IS NOT NULL AND d.date IS NOT NULL GROUP BY 1"""


#: The completed transactions, by comparing each with all others of its customer.
COMPLETE_RETAIL_SQL = f"""
WITH t AS (SELECT DISTINCT *, {sql_fold('customer_id')} AS k FROM ({PREPARE_RETAIL_SQL})),
g AS ({_nearest_sql('gender')}), n AS ({_nearest_sql('age')}),
c AS (SELECT t.* REPLACE (coalesce(t.gender, g.gender) AS gender, coalesce(t.age, n.age) AS age,
                          coalesce(t.total_amount, TRY_CAST(t.quantity * t.price_per_unit AS DECIMAL(12,2))) AS total_amount)
      FROM t LEFT JOIN g USING (transaction_id) LEFT JOIN n USING (transaction_id))
SELECT transaction_id, customer_id, gender, age, product_category, quantity, price_per_unit, total_amount, date, {BAND_SQL} AS age_group FROM c"""
