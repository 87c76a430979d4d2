"""Physical plans: no Python in the hot path, one scan per profile, map-side reductions."""

from tablewash.plans import layoff_reports, layoffs, retail, retail_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf001):
    clean = layoffs.clean_layoffs(layoffs.read_sources(spark, sf001))
    prepared = retail.prepare_retail(spark.read.parquet(f"{sf001}/retail_transactions.parquet"))
    for df in [clean, layoff_reports.companies_by_country(clean),
               retail_reports.age_gender_spend(prepared), retail_reports.repeat_customers(prepared)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_deduplication_limits_before_the_shuffle(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/layoffs.parquet")
    plan = _plan(layoffs.remove_duplicates(raw))
    assert "WindowGroupLimit" in plan


def test_missing_profile_is_one_scan(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/retail_transactions.parquet")
    plan = _plan(retail_reports.retail_missing_profile(raw))
    assert plan.count("FileScan") == 1


def test_column_pruning_reaches_the_scan(spark, sf001):
    prepared = retail.prepare_retail(spark.read.parquet(f"{sf001}/retail_transactions.parquet"))
    plan = _plan(retail_reports.age_range(prepared))
    assert "ReadSchema: struct<age:int>" in plan


def test_collated_counts_pre_aggregate_on_stored_values(spark, sf001):
    prepared = retail.prepare_retail(spark.read.parquet(f"{sf001}/retail_transactions.parquet"))
    plan = _plan(retail_reports.repeat_customers(prepared))
    assert "HashAggregate" in plan


def _single_partition_inputs_are_aggregated(plan: str) -> bool:
    """Below every single-partition exchange, an aggregate comes before the next exchange or scan."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1:]:
            if len(below) - len(below.lstrip(" :+-")) <= depth:
                break
            if "Aggregate" in below:
                break
            if "Exchange" in below or "Scan" in below:
                return False
        else:
            return False
    return True


def test_global_windows_only_see_aggregated_rows(spark, sf001):
    clean = layoffs.clean_layoffs(layoffs.read_sources(spark, sf001))
    prepared = retail.prepare_retail(spark.read.parquet(f"{sf001}/retail_transactions.parquet"))
    reports = [layoff_reports.layoffs_month_share(clean), layoff_reports.layoffs_industry_share(clean),
               layoff_reports.companies_by_country(clean), layoff_reports.industry_funding_rank(clean),
               retail_reports.gender_share(prepared), retail_reports.gender_spend(prepared),
               retail_reports.age_group_share(prepared), retail_reports.age_group_spend(prepared),
               retail_reports.category_revenue_share(prepared), retail_reports.customer_spend_rank(prepared)]
    for df in reports:
        assert _single_partition_inputs_are_aggregated(_plan(df))


def test_the_window_check_rejects_raw_rows(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{sf001}/retail_transactions.parquet")
    unaggregated = raw.withColumn("total", F.sum("age").over(Window.partitionBy()))
    assert not _single_partition_inputs_are_aggregated(_plan(unaggregated))


def test_small_collated_lookups_are_inlined(spark, sf001):
    src = layoffs.read_sources(spark, sf001)
    review = layoff_reports.override_company_rows(src.layoffs, src.overrides)
    assert "Join" not in _plan(review)
    overridden = layoffs.fill_industry(src.layoffs, src.overrides)
    # one join: the rows lacking an industry against their donors; the override list is inline
    assert _plan(overridden).count("SortMergeJoin") == 1
