"""Customers over time: cohorts, first and last purchases, and scores.

All reports read the prepared retail table.  Customer ids compare ignoring case and accents, and a
customer is labelled by the binary-smallest spelling.  Rows are first reduced to one per stored id
(and month), so the account that holds a tenth of all transactions is small before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions.numeric import rounded_ratio
from tablewash.functions.text import fold
from tablewash.operators import analytics
from tablewash.operators.running import rows_below
from tablewash.plans.retail import PREPARE_RETAIL_SQL, prepared_from
from tablewash.plans.sqltext import fold as sql_fold, ratio
from tablewash.sources.tables import store


def _identified(prepared: DataFrame) -> DataFrame:
    return prepared.filter(F.col("customer_id").isNotNull() & F.col("date").isNotNull())


def customer_retention(prepared: DataFrame) -> DataFrame:
    """``cohort_month, months_later, active_customers, retention_percentage``.

    A cohort is the customers who first bought in one month; the share is of all of them.
    """
    months = store(_identified(prepared).select("customer_id", F.trunc("date", "month").alias("month")).distinct(), "customer_retention")
    active = analytics.with_folded_key(months, "customer_id", "_customer").select("_customer", "month").distinct()
    first = F.min("month").over(Window.partitionBy("_customer"))
    later = F.months_between("month", "cohort").cast("int")
    counts = active.withColumn("cohort", first).groupBy("cohort", later.alias("months_later")).agg(F.count("*").alias("active_customers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_later", "active_customers",
        rounded_ratio("active_customers", "size", scale=2, factor=100).alias("retention_percentage"),
    ).orderBy("cohort_month", "months_later")


def customer_first_last(prepared: DataFrame) -> DataFrame:
    """``customer_id, first_purchase, last_purchase, days_between``; the NULL customer is one group."""
    stored = prepared.groupBy("customer_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    return stored.groupBy(fold("customer_id").alias("_customer")).agg(
        F.min("customer_id").alias("customer_id"), F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"),
    ).select("customer_id", "first_purchase", "last_purchase", F.datediff("last_purchase", "first_purchase").alias("days_between"))


def customer_scores(prepared: DataFrame) -> DataFrame:
    """How recently, how often and for how much each customer bought, each scored from 1 to 5.

    A score is 1 plus the whole part of five times the share of customers who do strictly worse, so
    equal values share a score.  A transaction sent twice counts once.
    """
    once = _identified(prepared).select("transaction_id", "customer_id", "date", "total_amount").dropDuplicates(["transaction_id"])
    stored = once.groupBy("customer_id").agg(F.max("date").alias("last"), F.count("*").alias("rows"), F.sum("total_amount").alias("spend"))
    customers = store(stored.groupBy(fold("customer_id").alias("_customer")).agg(
        F.min("customer_id").alias("customer_id"), F.max("last").alias("last"), F.sum("rows").alias("num_of_transactions"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(22,2)").alias("total_spend")).drop("_customer"), "customer_scores")
    newest, everyone = customers.agg(F.max("last"), F.count("*")).first()
    scored = customers.withColumn("days_since_last", F.datediff(F.lit(newest), "last"))
    for value, score in (("last", "recency_score"), ("num_of_transactions", "frequency_score"), ("total_spend", "monetary_score")):
        scored = rows_below(scored, value, "_worse").withColumn(score, F.expr(f"CAST(1 + 5 * _worse DIV {max(everyone, 1)} AS INT)")).drop("_worse")
    return scored.select("customer_id", "days_since_last", "num_of_transactions", "total_spend", "recency_score", "frequency_score", "monetary_score")


# -- queries over a folder of feeds ------------------------------------------------------

def run_customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts of the retail feed in ``source_dir``."""
    return customer_retention(prepared_from(spark, source_dir))


def run_customer_first_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last purchases in the retail feed in ``source_dir``."""
    return customer_first_last(prepared_from(spark, source_dir))


def run_customer_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of the customers in the retail feed in ``source_dir``."""
    return customer_scores(prepared_from(spark, source_dir))


# -- DuckDB statements of the same results ------------------------------------------

_KNOWN = f"SELECT {sql_fold('customer_id')} AS k, * FROM ({PREPARE_RETAIL_SQL}) WHERE customer_id IS NOT NULL AND date IS NOT NULL"

#: Customers of each first month who buy again in later months.
CUSTOMER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT k, date_trunc('month', date) AS m FROM ({_KNOWN})),
c AS (SELECT k, m, min(m) OVER (PARTITION BY k) AS c FROM m),
n AS (SELECT c, date_diff('month', c, m) AS later, count(*) AS active FROM c GROUP BY 1, 2)
SELECT strftime(n.c, '%Y-%m') AS cohort_month, CAST(n.later AS INTEGER) AS months_later, n.active AS active_customers,
       {ratio('n.active', 's.active', scale=2, factor=100)} AS retention_percentage
FROM n JOIN n s ON s.c = n.c AND s.later = 0 ORDER BY 1, 2"""

#: First and last purchase of each customer.
CUSTOMER_FIRST_LAST_SQL = f"""
SELECT min(customer_id) AS customer_id, min(date) AS first_purchase, max(date) AS last_purchase,
       CAST(max(date) - min(date) AS INTEGER) AS days_between
FROM ({PREPARE_RETAIL_SQL}) GROUP BY {sql_fold('customer_id')}"""

#: Customers scored by recency, frequency and spend.
CUSTOMER_SCORES_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM ({_KNOWN})),
c AS (SELECT min(customer_id) AS customer_id, max(date) AS last, count(*) AS n, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS spend
      FROM t GROUP BY k)
SELECT customer_id, CAST((SELECT max(last) FROM c) - last AS INTEGER) AS days_since_last, n AS num_of_transactions, spend AS total_spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c"""
