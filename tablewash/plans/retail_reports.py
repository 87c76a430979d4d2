"""Customer and spending reports over the prepared retail table.

Gender, category and customer values compare ignoring case and accents and
each group is labelled by its binary-smallest spelling.  Shares are rounded
half away from zero.  "Share of average" reports divide a group mean by the
sum of the sibling means, not by an overall mean; some round the means
first, as each report states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.dates import month_key
from tablewash.functions.numeric import rounded_ratio
from tablewash.functions.text import FOLDED
from tablewash.operators import analytics, clean, edit, profile
from tablewash.plans import retail as job
from tablewash.plans.sqltext import cents, fold as sql_fold, ratio
from tablewash.sources.schemas import RETAIL_COLUMNS
from tablewash.sources.tables import describe_columns

AMOUNT = "total_amount"


def _folded_counts(df: DataFrame, keys: list[str], folded: list[str], rows: str) -> DataFrame:
    return analytics.labelled_aggregate(df, keys, folded=folded, collation=FOLDED, rows=rows)


def _folded_means(df: DataFrame, keys: list[str], folded: list[str], mean: str) -> DataFrame:
    """Group means of the amount, exact and rounded half away from zero to 6 places."""
    grouped = analytics.labelled_aggregate(df, keys, folded=folded, collation=FOLDED,
                                           sums=[AMOUNT], counts=[AMOUNT], rows=None)
    return grouped.withColumn(mean, analytics.mean_of(f"sum_{AMOUNT}", f"count_{AMOUNT}"))


def repeat_customers(prepared: DataFrame) -> DataFrame:
    """``customer_id, num_of_transactions`` for customers with more than one row."""
    out = analytics.repeat_entities(prepared, "customer_id", min_count=2, collation=FOLDED,
                                    out="num_of_transactions")
    return out.orderBy(F.col("num_of_transactions").desc(), F.col("customer_id").asc_nulls_first())


def age_range(prepared: DataFrame) -> DataFrame:
    """``minimum, maximum, age_range`` over non-NULL ages."""
    return profile.value_range(prepared, "age").withColumnRenamed("range", "age_range")


def gender_share(prepared: DataFrame) -> DataFrame:
    """Transactions per gender as a share of all rows, NULL genders in the denominator only."""
    counts = _folded_counts(prepared, ["gender"], ["gender"], "transactions_by_gender")
    shared = analytics.with_share(counts, "transactions_by_gender", "percentage_of_total", scale=2)
    return shared.filter(F.col("gender").isNotNull()).orderBy(
        F.col("transactions_by_gender").desc(), "gender")


def category_gender_mix(prepared: DataFrame) -> DataFrame:
    """Gender mix within each category, NULL groups kept."""
    keys = ["product_category", "gender"]
    counts = _folded_counts(prepared, keys, keys, "total_transactions")
    shared = analytics.with_share(counts, "total_transactions", "percentage_within_category",
                                  scale=2, within=["product_category"])
    return shared.orderBy(F.col("product_category").asc_nulls_first(), F.col("gender").asc_nulls_first())


def category_gender_share(prepared: DataFrame) -> DataFrame:
    """Gender share within each category after removing rows lacking either."""
    keys = ["product_category", "gender"]
    known = prepared.filter(F.col("gender").isNotNull() & F.col("product_category").isNotNull())
    counts = _folded_counts(known, keys, keys, "transactions_by_category_and_gender")
    shared = analytics.with_share(counts, "transactions_by_category_and_gender",
                                  "percentage_of_category_total", scale=2, within=["product_category"])
    return shared.orderBy("product_category", F.col("transactions_by_category_and_gender").desc(),
                          "gender")


def category_gender_spend(prepared: DataFrame) -> DataFrame:
    """Mean spend per gender in each category as a share of the category's summed means."""
    keys = ["product_category", "gender"]
    known = prepared.filter(F.col("gender").isNotNull() & F.col("product_category").isNotNull())
    means = _folded_means(known, keys, keys, "avg_by_category_and_gender")
    shared = analytics.with_share(means, "avg_by_category_and_gender", "percentage_of_category_total",
                                  scale=2, within=["product_category"], places=6)
    return shared.select("product_category", "gender", "avg_by_category_and_gender",
                         "percentage_of_category_total").orderBy(
        "product_category", F.col("avg_by_category_and_gender").desc_nulls_last(), "gender")


def _round2(c: str) -> Column:
    return F.round(F.col(c), 2).cast("decimal(14,2)")


def gender_spend(prepared: DataFrame) -> DataFrame:
    """Each gender's mean spend, rounded to 2 places, as a share of the summed rounded means."""
    known = prepared.filter(F.col("gender").isNotNull())
    means = _folded_means(known, ["gender"], ["gender"], "_mean6")
    rounded = means.withColumn("avg_spending", _round2("_mean6"))
    shared = analytics.with_share(rounded, "avg_spending", "percentage_of_total_avg", scale=2, places=2)
    return shared.select("gender", "avg_spending", "percentage_of_total_avg").orderBy(
        F.col("avg_spending").desc_nulls_last(), "gender")


def age_band_from_age() -> Column:
    """Band computed from the age itself: the four bands, 'N/A' for any other age, NULL for NULL."""
    return F.when(F.col("age").isNotNull(), clean.band("age", job.AGE_BANDS, "N/A"))


def age_group_share(prepared: DataFrame) -> DataFrame:
    """Transactions per band computed from age, as a share of all rows (NULL ages included)."""
    banded = prepared.select(age_band_from_age().alias("age_group"))
    counts = banded.groupBy("age_group").agg(F.count(F.lit(1)).alias("num_of_transactions"))
    shared = analytics.with_share(counts, "num_of_transactions", "percentage_per_grp", scale=2)
    return shared.filter(F.col("age_group").isNotNull()).orderBy(
        edit.enum_order("age_group", [*job.AGE_LABELS, "N/A"]))


def age_group_spend(prepared: DataFrame) -> DataFrame:
    """Mean spend per band (NULL band kept) as a share of the summed band means."""
    grouped = prepared.groupBy("age_group").agg(F.sum(AMOUNT).alias("_sum"),
                                                F.count(AMOUNT).alias("_count"))
    means = grouped.withColumn("average_per_group", analytics.mean_of("_sum", "_count"))
    shared = analytics.with_share(means, "average_per_group", "percentage_of_total_avg",
                                  scale=2, places=6)
    return shared.select("age_group", "average_per_group", "percentage_of_total_avg").orderBy(
        edit.enum_order("age_group", job.AGE_LABELS).asc_nulls_first())


def age_gender_spend(prepared: DataFrame) -> DataFrame:
    """Rounded mean spend per gender within each band, as a share of the band's summed means."""
    banded = prepared.filter(F.col("age_group").isNotNull())
    means = _folded_means(banded, ["age_group", "gender"], ["gender"], "_mean6")
    rounded = means.withColumn("average_per_group", _round2("_mean6"))
    shared = analytics.with_share(rounded, "average_per_group", "percentage_of_total_avg",
                                  scale=2, within=["age_group"], places=2)
    return shared.select("age_group", "gender", "average_per_group", "percentage_of_total_avg").orderBy(
        edit.enum_order("age_group", job.AGE_LABELS), F.col("gender").asc_nulls_first())


def quantity_gender_share(prepared: DataFrame) -> DataFrame:
    """Gender share of transactions per quantity, 4 places, NULL groups kept."""
    counts = _folded_counts(prepared, ["quantity", "gender"], ["gender"], "num_of_transactions")
    shared = analytics.with_share(counts, "num_of_transactions", "percentage", scale=4,
                                  within=["quantity"])
    return shared.orderBy(F.col("quantity").asc_nulls_first(), F.col("num_of_transactions").desc(),
                          F.col("gender").asc_nulls_first())


def quantity_age_share(prepared: DataFrame) -> DataFrame:
    """Band share of transactions per quantity, 4 places, NULL groups kept."""
    counts = prepared.groupBy("quantity", "age_group").agg(
        F.count(F.lit(1)).alias("num_of_transactions"))
    shared = analytics.with_share(counts, "num_of_transactions", "percentage", scale=4,
                                  within=["quantity"])
    return shared.orderBy(F.col("quantity").asc_nulls_first(), F.col("num_of_transactions").desc(),
                          edit.enum_order("age_group", job.AGE_LABELS).asc_nulls_first())


def category_revenue_share(prepared: DataFrame) -> DataFrame:
    """Revenue per category and its share of all revenue, NULL category kept."""
    grouped = analytics.labelled_aggregate(prepared, ["product_category"], folded=["product_category"],
                                           collation=FOLDED, sums=[AMOUNT], rows=None)
    grouped = grouped.withColumnRenamed(f"sum_{AMOUNT}", "total")
    shared = analytics.with_share(grouped, "total", "percentage", scale=2, places=2)
    return shared.orderBy(F.col("total").desc_nulls_last(), F.col("product_category").asc_nulls_first())


def total_amount_mismatches(prepared: DataFrame) -> DataFrame:
    """Rows whose total differs from quantity × unit price by more than one cent."""
    return profile.check_product(prepared, "transaction_id", AMOUNT, "quantity", "price_per_unit")


def retail_monthly_revenue(prepared: DataFrame) -> DataFrame:
    """Transactions and revenue per ``yyyy-MM`` month of the parsed date."""
    dated = prepared.filter(F.col("date").isNotNull())
    return dated.groupBy(month_key("date").alias("the_month_year")).agg(
        F.count(F.lit(1)).alias("num_of_transactions"), F.sum(AMOUNT).alias("total_revenue"),
    ).orderBy("the_month_year")


def customer_spend_rank(prepared: DataFrame) -> DataFrame:
    """Spend per distinct customer in each category, rounded to cents, dense-ranked."""
    per = analytics.distinct_per_group(prepared, "product_category", "customer_id", collation=FOLDED,
                                       sums=[AMOUNT], out="num_of_customers")
    per = per.withColumnRenamed(f"sum_{AMOUNT}", "total_spend")
    per = per.withColumn("avg_spend", rounded_ratio("total_spend", "num_of_customers", scale=2,
                                                    places=2, precision=24))
    ranked = analytics.dense_rank_desc(per, "avg_spend", "spend_rank")
    return ranked.select("product_category", "num_of_customers", "total_spend", "avg_spend",
                         "spend_rank").orderBy("spend_rank", F.col("product_category").asc_nulls_first())


def approx_monthly_customers(prepared: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct customers per month (collation-aware hashing)."""
    dated = prepared.filter(F.col("date").isNotNull())
    return dated.groupBy(month_key("date").alias("the_month_year")).agg(
        analytics.distinct_estimate(F.collate("customer_id", FOLDED)).cast("bigint")
        .alias("approx_customers"))


def distinct_retail_values(raw: DataFrame) -> DataFrame:
    """Distinct stored values of gender and product category."""
    return profile.distinct_values(raw, ["gender", "product_category"])


def retail_missing_profile(raw: DataFrame) -> DataFrame:
    """NULL share of every raw column and the 70% drop flag."""
    return profile.missing_profile(raw, RETAIL_COLUMNS)


def repeated_transaction_ids(raw: DataFrame) -> DataFrame:
    """Transaction ids sent more than once, with their occurrence counts."""
    counts = raw.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("occurrences") > 1).orderBy(F.col("occurrences").desc(), "transaction_id")


# -- queries over a folder of feeds ------------------------------------------------------

def _prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    return job.prepared_from(spark, source_dir)


def run_repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """``customer_id, num_of_transactions`` for customers with more than one row, over the feeds in
    ``source_dir``.
    """
    return repeat_customers(_prepared(spark, source_dir))


def run_age_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """``minimum, maximum, age_range`` over non-NULL ages, over the feeds in ``source_dir``."""
    return age_range(_prepared(spark, source_dir))


def run_gender_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions per gender as a share of all rows, NULL genders in the denominator only, over
    the feeds in ``source_dir``.
    """
    return gender_share(_prepared(spark, source_dir))


def run_category_gender_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender mix within each category, NULL groups kept, over the feeds in ``source_dir``."""
    return category_gender_mix(_prepared(spark, source_dir))


def run_category_gender_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender share within each category after removing rows lacking either, over the feeds in
    ``source_dir``.
    """
    return category_gender_share(_prepared(spark, source_dir))


def run_category_gender_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean spend per gender in each category as a share of the category's summed means, over the
    feeds in ``source_dir``.
    """
    return category_gender_spend(_prepared(spark, source_dir))


def run_gender_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each gender's mean spend, rounded to 2 places, as a share of the summed rounded means, over
    the feeds in ``source_dir``.
    """
    return gender_spend(_prepared(spark, source_dir))


def run_age_group_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions per band computed from age, as a share of all rows (NULL ages included), over
    the feeds in ``source_dir``.
    """
    return age_group_share(_prepared(spark, source_dir))


def run_age_group_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean spend per band (NULL band kept) as a share of the summed band means, over the feeds in
    ``source_dir``.
    """
    return age_group_spend(_prepared(spark, source_dir))


def run_age_gender_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded mean spend per gender within each band, as a share of the band's summed means, over
    the feeds in ``source_dir``.
    """
    return age_gender_spend(_prepared(spark, source_dir))


def run_quantity_gender_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender share of transactions per quantity, 4 places, NULL groups kept, over the feeds in
    ``source_dir``.
    """
    return quantity_gender_share(_prepared(spark, source_dir))


def run_quantity_age_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Band share of transactions per quantity, 4 places, NULL groups kept, over the feeds in
    ``source_dir``.
    """
    return quantity_age_share(_prepared(spark, source_dir))


def run_category_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category and its share of all revenue, NULL category kept, over the feeds in
    ``source_dir``.
    """
    return category_revenue_share(_prepared(spark, source_dir))


def run_total_amount_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose total differs from quantity × unit price by more than one cent, over the feeds in
    ``source_dir``.
    """
    return total_amount_mismatches(_prepared(spark, source_dir))


def run_retail_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions and revenue per ``yyyy-MM`` month of the parsed date, over the feeds in
    ``source_dir``.
    """
    return retail_monthly_revenue(_prepared(spark, source_dir))


def run_customer_spend_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per distinct customer in each category, rounded to cents, dense-ranked, over the feeds
    in ``source_dir``.
    """
    return customer_spend_rank(_prepared(spark, source_dir))


def run_approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers per month (collation-aware hashing), over the
    feeds in ``source_dir``.
    """
    return approx_monthly_customers(_prepared(spark, source_dir))


def run_distinct_retail_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct stored values of gender and product category, over the feeds in ``source_dir``."""
    return distinct_retail_values(job.read_raw(spark, source_dir))


def run_describe_prepared_retail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the prepared retail table, built from ``source_dir``, with their types."""
    return describe_columns(_prepared(spark, source_dir))


def run_retail_missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL share of every raw column and the 70% drop flag, over the feeds in ``source_dir``."""
    return retail_missing_profile(job.read_raw(spark, source_dir))


def run_repeated_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids sent more than once, with their occurrence counts, over the feeds in
    ``source_dir``.
    """
    return repeated_transaction_ids(job.read_raw(spark, source_dir))


# -- DuckDB statements of the same results --------------------------------------------------

_P = f"WITH p AS ({job.PREPARE_RETAIL_SQL})\n"


def _mean6() -> str:
    """Mean amount in millionths (integer), rounded half away from zero."""
    return ratio(f"sum({cents(AMOUNT)})", f"100 * count({AMOUNT})", scale=0, factor=10**6)


def _to_cents(micro: str) -> str:
    return ratio(micro, "10000", scale=0)


def _money(units: str, scale: int, precision: int) -> str:
    unit = f"CAST(0.{'0' * (scale - 1)}1 AS DECIMAL({scale + 1},{scale}))"
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{scale}))"


_BAND_ORDER = ("CASE age_group WHEN 'Young Adult' THEN 1 WHEN 'Adult' THEN 2 "
               "WHEN 'Middle Age' THEN 3 WHEN 'Senior' THEN 4 END")

#: Customers with more than one row.
REPEAT_CUSTOMERS_SQL = _P + f"""
SELECT min(customer_id) AS customer_id, CAST(count(*) AS BIGINT) AS num_of_transactions
FROM p GROUP BY {sql_fold('customer_id')} HAVING count(*) > 1
ORDER BY num_of_transactions DESC, customer_id NULLS FIRST"""

#: Age spread.
AGE_RANGE_SQL = _P + "SELECT min(age) AS minimum, max(age) AS maximum, max(age) - min(age) AS age_range FROM p"

#: Gender share of all rows.
GENDER_SHARE_SQL = _P + f""", g AS (
  SELECT min(gender) AS gender, count(*) AS n FROM p WHERE gender IS NOT NULL GROUP BY {sql_fold('gender')}
), t AS (SELECT count(*) AS total FROM p)
SELECT gender, CAST(n AS BIGINT) AS transactions_by_gender,
       {ratio('n', 'total', scale=2, factor=100)} AS percentage_of_total
FROM g, t ORDER BY n DESC, gender"""


def _label_sql(key: str) -> str:
    """Smallest spelling of a folded key, over all groups that have it."""
    return f"min(min({key})) OVER (PARTITION BY {sql_fold(key)}) AS {key}"


def _within_sql(keys: list[str], where: str, count_name: str, pct_name: str, parent: str,
                scale: int, folded: list[str], order: str) -> str:
    group = ", ".join(sql_fold(k) if k in folded else k for k in keys)
    labels = ", ".join(_label_sql(k) if k in folded else k for k in keys)
    return _P + f""", g AS (
  SELECT {labels}, count(*) AS n FROM p {where} GROUP BY {group}
)
SELECT {', '.join(keys)}, CAST(n AS BIGINT) AS {count_name},
       {ratio('n', f'sum(n) OVER (PARTITION BY {parent})', scale=scale, factor=100)} AS {pct_name}
FROM g ORDER BY {order}"""


#: Gender mix within each category, NULL groups kept.
CATEGORY_GENDER_MIX_SQL = _within_sql(
    ["product_category", "gender"], "", "total_transactions", "percentage_within_category",
    "product_category", 2, ["product_category", "gender"],
    "product_category NULLS FIRST, gender NULLS FIRST")
#: Gender share within each category, NULL rows removed.
CATEGORY_GENDER_SHARE_SQL = _within_sql(
    ["product_category", "gender"], "WHERE gender IS NOT NULL AND product_category IS NOT NULL",
    "transactions_by_category_and_gender", "percentage_of_category_total", "product_category", 2,
    ["product_category", "gender"], "product_category, n DESC, gender")
#: Gender share per quantity.
QUANTITY_GENDER_SHARE_SQL = _within_sql(
    ["quantity", "gender"], "", "num_of_transactions", "percentage", "quantity", 4, ["gender"],
    "quantity NULLS FIRST, n DESC, gender NULLS FIRST")
#: Band share per quantity.
QUANTITY_AGE_SHARE_SQL = _within_sql(
    ["quantity", "age_group"], "", "num_of_transactions", "percentage", "quantity", 4, [],
    f"quantity NULLS FIRST, n DESC, {_BAND_ORDER} NULLS FIRST")

#: Mean spend per gender in each category as a share of the category's means.
CATEGORY_GENDER_SPEND_SQL = _P + f""", g AS (
  SELECT {_label_sql('product_category')}, {_label_sql('gender')}, {_mean6()} AS m
  FROM p WHERE gender IS NOT NULL AND product_category IS NOT NULL
  GROUP BY {sql_fold('product_category')}, {sql_fold('gender')}
)
SELECT product_category, gender, {_money('m', 6, 16)} AS avg_by_category_and_gender,
       {ratio('m', 'sum(m) OVER (PARTITION BY product_category)', scale=2, factor=100)}
         AS percentage_of_category_total
FROM g ORDER BY product_category, m DESC NULLS LAST, gender"""

#: Rounded mean spend per gender as a share of the summed rounded means.
GENDER_SPEND_SQL = _P + f""", g AS (
  SELECT min(gender) AS gender, {_to_cents(_mean6())} AS c
  FROM p WHERE gender IS NOT NULL GROUP BY {sql_fold('gender')}
)
SELECT gender, {_money('c', 2, 14)} AS avg_spending,
       {ratio('c', 'sum(c) OVER ()', scale=2, factor=100)} AS percentage_of_total_avg
FROM g"""

#: Band share computed from age, NULL ages in the denominator only.
AGE_GROUP_SHARE_SQL = _P + """, b AS (
  SELECT CASE WHEN age IS NULL THEN NULL WHEN age BETWEEN 18 AND 25 THEN 'Young Adult'
              WHEN age BETWEEN 26 AND 44 THEN 'Adult' WHEN age BETWEEN 45 AND 59 THEN 'Middle Age'
              WHEN age >= 60 THEN 'Senior' ELSE 'N/A' END AS age_group FROM p
), g AS (SELECT age_group, count(*) AS n FROM b GROUP BY 1), t AS (SELECT count(*) AS total FROM b)
SELECT age_group, CAST(n AS BIGINT) AS num_of_transactions, """ + ratio(
    "n", "total", scale=2, factor=100) + """ AS percentage_per_grp
FROM g, t WHERE age_group IS NOT NULL"""

#: Mean spend per band as a share of the summed band means.
AGE_GROUP_SPEND_SQL = _P + f""", g AS (SELECT age_group, {_mean6()} AS m FROM p GROUP BY 1)
SELECT age_group, {_money('m', 6, 16)} AS average_per_group,
       {ratio('m', 'sum(m) OVER ()', scale=2, factor=100)} AS percentage_of_total_avg
FROM g"""

#: Rounded mean spend per gender within each band.
AGE_GENDER_SPEND_SQL = _P + f""", g AS (
  SELECT age_group, {_label_sql('gender')}, {_to_cents(_mean6())} AS c
  FROM p WHERE age_group IS NOT NULL GROUP BY age_group, {sql_fold('gender')}
)
SELECT age_group, gender, {_money('c', 2, 14)} AS average_per_group,
       {ratio('c', 'sum(c) OVER (PARTITION BY age_group)', scale=2, factor=100)} AS percentage_of_total_avg
FROM g ORDER BY {_BAND_ORDER}, gender NULLS FIRST"""

#: Revenue per category group and its share.
CATEGORY_REVENUE_SHARE_SQL = _P + f""", g AS (
  SELECT min(product_category) AS product_category, sum({cents(AMOUNT)}) AS c
  FROM p GROUP BY {sql_fold('product_category')}
)
SELECT product_category, {_money('c', 2, 22)} AS total,
       {ratio('c', 'sum(c) OVER ()', scale=2, factor=100)} AS percentage
FROM g"""

#: Rows whose total is off by more than a cent.
TOTAL_AMOUNT_MISMATCHES_SQL = _P + """
SELECT transaction_id, quantity, price_per_unit, total_amount,
       CAST(quantity * price_per_unit AS DECIMAL(23,2)) AS expected_total
FROM p WHERE quantity IS NOT NULL AND price_per_unit IS NOT NULL AND total_amount IS NOT NULL
  AND abs(CAST(total_amount * 100 AS HUGEINT) - CAST(quantity * price_per_unit * 100 AS HUGEINT)) > 1"""

#: Transactions and revenue per month.
RETAIL_MONTHLY_REVENUE_SQL = _P + f"""
SELECT strftime(date, '%Y-%m') AS the_month_year, CAST(count(*) AS BIGINT) AS num_of_transactions,
       {_money(f'sum({cents(AMOUNT)})', 2, 22)} AS total_revenue
FROM p WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1"""

#: Spend per distinct customer in each category, dense-ranked.
CUSTOMER_SPEND_RANK_SQL = _P + f""", g AS (
  SELECT min(product_category) AS product_category,
         count(DISTINCT {sql_fold('customer_id')}) AS num_of_customers,
         sum({cents(AMOUNT)}) AS c
  FROM p GROUP BY {sql_fold('product_category')}
), a AS (SELECT *, {ratio('c', '100 * num_of_customers', scale=2)} AS avg_spend FROM g)
SELECT product_category, CAST(num_of_customers AS BIGINT) AS num_of_customers,
       {_money('c', 2, 22)} AS total_spend, CAST(avg_spend AS DECIMAL(24,2)) AS avg_spend,
       CAST(dense_rank() OVER (ORDER BY avg_spend DESC NULLS LAST) AS INTEGER) AS spend_rank
FROM a ORDER BY spend_rank, product_category NULLS FIRST"""

#: Distinct stored gender and category values.
DISTINCT_RETAIL_VALUES_SQL = ("SELECT 'gender' AS column_name, gender AS value FROM retail_transactions\n"
                              "UNION\nSELECT 'product_category', product_category FROM retail_transactions")

#: NULL share of every raw column.
RETAIL_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing_count, "
    f"{ratio(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)', scale=4, factor=100)} AS missing_percentage, "
    f"{ratio(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)', scale=4, factor=100)} > 70 AS exceeds_threshold "
    f"FROM retail_transactions" for c in RETAIL_COLUMNS)

#: Transaction ids occurring more than once.
REPEATED_TRANSACTION_IDS_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS occurrences FROM retail_transactions
GROUP BY 1 HAVING count(*) > 1 ORDER BY occurrences DESC, transaction_id"""

#: The prepared schema as rows.
DESCRIBE_PREPARED_RETAIL_SQL = """
SELECT * FROM (VALUES (1, 'transaction_id', 'bigint', true), (2, 'customer_id', 'string', true),
  (3, 'gender', 'string', true), (4, 'age', 'int', true), (5, 'product_category', 'string', true),
  (6, 'quantity', 'int', true), (7, 'price_per_unit', 'decimal(12,2)', true),
  (8, 'total_amount', 'decimal(12,2)', true), (9, 'date', 'date', true), (10, 'age_group', 'string', true))
  AS t(ordinal, column_name, data_type, nullable)"""


# -- all reports over one prepared table -----------------------------------------------

#: Reports over the prepared table, by output folder name.
PREPARED_REPORTS = {
    "repeat_customers": repeat_customers,
    "age_range": age_range,
    "gender_share": gender_share,
    "category_gender_mix": category_gender_mix,
    "category_gender_share": category_gender_share,
    "category_gender_spend": category_gender_spend,
    "gender_spend": gender_spend,
    "age_group_share": age_group_share,
    "age_group_spend": age_group_spend,
    "age_gender_spend": age_gender_spend,
    "quantity_gender_share": quantity_gender_share,
    "quantity_age_share": quantity_age_share,
    "category_revenue_share": category_revenue_share,
    "total_amount_mismatches": total_amount_mismatches,
    "retail_monthly_revenue": retail_monthly_revenue,
    "customer_spend_rank": customer_spend_rank,
    "approx_monthly_customers": approx_monthly_customers,
}


def write_retail_reports(prepared: DataFrame, folder: str) -> dict[str, str]:
    """Write every prepared-table report as Parquet under ``folder``; returns name -> path.

    ``prepared`` should be the stored table written by
    :func:`tablewash.plans.retail.run_prepare_retail`.
    """
    paths = {}
    for name, report in PREPARED_REPORTS.items():
        paths[name] = f"{folder}/{name}"
        report(prepared).write.parquet(paths[name])
    return paths
