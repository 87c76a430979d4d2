"""Every query with a DuckDB statement returns the same rows as that statement."""

import pytest

from tablewash.plans import customers as cu
from tablewash.plans import layoff_audits as la
from tablewash.plans import layoff_history as lh
from tablewash.plans import layoff_reports as lr
from tablewash.plans import layoffs as lj
from tablewash.plans import name_matching as nm
from tablewash.plans import retail as rj
from tablewash.plans import retail_completion as rc
from tablewash.plans import retail_reports as rr
from tests.oracle import as_bag, diff, duck

CASES = {
    "clean_layoffs": (lj.clean_layoffs_job, lj.CLEAN_LAYOFFS_SQL),
    "clean_layoffs_full_key": (lj.clean_layoffs_full_key_job, lj.CLEAN_LAYOFFS_FULL_KEY_SQL),
    "snapshot_layoffs": (lj.snapshot_layoffs, lj.SNAPSHOT_LAYOFFS_SQL),
    "number_layoff_duplicates": (lj.number_layoff_duplicates, lj.NUMBER_LAYOFF_DUPLICATES_SQL),
    "layoff_duplicates": (lj.layoff_duplicates, lj.LAYOFF_DUPLICATES_SQL),
    "deduplicate_layoffs": (lj.deduplicate_layoffs, lj.DEDUPLICATE_LAYOFFS_SQL),
    "standardize_layoff_labels": (lj.standardize_layoff_labels, lj.STANDARDIZE_LAYOFF_LABELS_SQL),
    "impute_industry": (lj.impute_industry, lj.IMPUTE_INDUSTRY_SQL),
    "fix_location_encoding": (lj.fix_location_encoding, lj.FIX_LOCATION_ENCODING_SQL),
    "drop_unmeasured_layoffs": (lj.drop_unmeasured_layoffs, lj.DROP_UNMEASURED_LAYOFFS_SQL),
    "layoff_date_errors": (lj.layoff_date_errors, lj.LAYOFF_DATE_ERRORS_SQL),
    "date_parse_preview": (lj.date_parse_preview, lj.DATE_PARSE_PREVIEW_SQL),
    "company_trim_preview": (lj.company_trim_preview, lj.COMPANY_TRIM_PREVIEW_SQL),
    "layoff_row_count_audit": (lj.layoff_row_count_audit, lj.LAYOFF_ROW_COUNT_AUDIT_SQL),
    "entry_layoffs_by_year": (lr.run_entry_layoffs_by_year, lr.ENTRY_LAYOFFS_BY_YEAR_SQL),
    "layoffs_by_year": (lr.run_layoffs_by_year, lr.LAYOFFS_BY_YEAR_SQL),
    "layoffs_month_share": (lr.run_layoffs_month_share, lr.LAYOFFS_MONTH_SHARE_SQL),
    "layoff_months": (lr.run_layoff_months, lr.LAYOFF_MONTHS_SQL),
    "company_count": (lr.run_company_count, lr.COMPANY_COUNT_SQL),
    "layoffs_total": (lr.run_layoffs_total, lr.LAYOFFS_TOTAL_SQL),
    "layoffs_industry_share": (lr.run_layoffs_industry_share, lr.LAYOFFS_INDUSTRY_SHARE_SQL),
    "companies_by_country": (lr.run_companies_by_country, lr.COMPANIES_BY_COUNTRY_SQL),
    "companies_by_industry": (lr.run_companies_by_industry, lr.COMPANIES_BY_INDUSTRY_SQL),
    "industry_funding_rank": (lr.run_industry_funding_rank, lr.INDUSTRY_FUNDING_RANK_SQL),
    "describe_layoff_columns": (lr.run_describe_layoff_columns, lr.DESCRIBE_LAYOFF_COLUMNS_SQL),
    "distinct_layoff_values": (lr.run_distinct_layoff_values, lr.DISTINCT_LAYOFF_VALUES_SQL),
    "crypto_industry_rows": (lr.run_crypto_industry_rows, lr.CRYPTO_INDUSTRY_ROWS_SQL),
    "override_company_rows": (lr.run_override_company_rows, lr.OVERRIDE_COMPANY_ROWS_SQL),
    "missing_industry_rows": (lr.run_missing_industry_rows, lr.MISSING_INDUSTRY_ROWS_SQL),
    "layoff_missing_counts": (lr.run_layoff_missing_counts, lr.LAYOFF_MISSING_COUNTS_SQL),
    "layoff_missing_profile": (lr.run_layoff_missing_profile, lr.LAYOFF_MISSING_PROFILE_SQL),
    "date_donor_pairs": (lr.run_date_donor_pairs, lr.DATE_DONOR_PAIRS_SQL),
    "industry_donor_pairs": (lr.run_industry_donor_pairs, lr.INDUSTRY_DONOR_PAIRS_SQL),
    "country_location_pairs": (lr.run_country_location_pairs, lr.COUNTRY_LOCATION_PAIRS_SQL),
    "company_name_variants": (lr.run_company_name_variants, lr.COMPANY_NAME_VARIANTS_SQL),
    "company_name_families": (nm.run_company_name_families, nm.COMPANY_NAME_FAMILIES_SQL),
    "layoff_rounds": (lh.run_layoff_rounds, lh.LAYOFF_ROUNDS_SQL),
    "top_companies_by_year": (lh.run_top_companies_by_year, lh.TOP_COMPANIES_BY_YEAR_SQL),
    "layoffs_rolling_total": (lh.run_layoffs_rolling_total, lh.LAYOFFS_ROLLING_TOTAL_SQL),
    "location_country_conflicts": (la.run_location_country_conflicts, la.LOCATION_COUNTRY_CONFLICTS_SQL),
    "audit_clean_layoffs": (la.run_audit_clean_layoffs, la.AUDIT_CLEAN_LAYOFFS_SQL),
    "crypto_label_check": (la.run_crypto_label_check, la.CRYPTO_LABEL_CHECK_SQL),
    "complete_retail": (rc.complete_retail_job, rc.COMPLETE_RETAIL_SQL),
    "customer_retention": (cu.run_customer_retention, cu.CUSTOMER_RETENTION_SQL),
    "customer_first_last": (cu.run_customer_first_last, cu.CUSTOMER_FIRST_LAST_SQL),
    "customer_scores": (cu.run_customer_scores, cu.CUSTOMER_SCORES_SQL),
    "prepare_retail": (rj.prepare_retail_job, rj.PREPARE_RETAIL_SQL),
    "clone_retail": (rj.clone_retail, rj.CLONE_RETAIL_SQL),
    "invalid_age_rows": (rj.run_invalid_age_rows, rj.INVALID_AGE_ROWS_SQL),
    "retail_date_errors": (rj.run_retail_date_errors, rj.RETAIL_DATE_ERRORS_SQL),
    "retail_date_preview": (rj.run_retail_date_preview, rj.RETAIL_DATE_PREVIEW_SQL),
    "repeat_customers": (rr.run_repeat_customers, rr.REPEAT_CUSTOMERS_SQL),
    "age_range": (rr.run_age_range, rr.AGE_RANGE_SQL),
    "gender_share": (rr.run_gender_share, rr.GENDER_SHARE_SQL),
    "category_gender_mix": (rr.run_category_gender_mix, rr.CATEGORY_GENDER_MIX_SQL),
    "category_gender_share": (rr.run_category_gender_share, rr.CATEGORY_GENDER_SHARE_SQL),
    "category_gender_spend": (rr.run_category_gender_spend, rr.CATEGORY_GENDER_SPEND_SQL),
    "gender_spend": (rr.run_gender_spend, rr.GENDER_SPEND_SQL),
    "age_group_share": (rr.run_age_group_share, rr.AGE_GROUP_SHARE_SQL),
    "age_group_spend": (rr.run_age_group_spend, rr.AGE_GROUP_SPEND_SQL),
    "age_gender_spend": (rr.run_age_gender_spend, rr.AGE_GENDER_SPEND_SQL),
    "quantity_gender_share": (rr.run_quantity_gender_share, rr.QUANTITY_GENDER_SHARE_SQL),
    "quantity_age_share": (rr.run_quantity_age_share, rr.QUANTITY_AGE_SHARE_SQL),
    "category_revenue_share": (rr.run_category_revenue_share, rr.CATEGORY_REVENUE_SHARE_SQL),
    "total_amount_mismatches": (rr.run_total_amount_mismatches, rr.TOTAL_AMOUNT_MISMATCHES_SQL),
    "retail_monthly_revenue": (rr.run_retail_monthly_revenue, rr.RETAIL_MONTHLY_REVENUE_SQL),
    "customer_spend_rank": (rr.run_customer_spend_rank, rr.CUSTOMER_SPEND_RANK_SQL),
    "distinct_retail_values": (rr.run_distinct_retail_values, rr.DISTINCT_RETAIL_VALUES_SQL),
    "describe_prepared_retail": (rr.run_describe_prepared_retail, rr.DESCRIBE_PREPARED_RETAIL_SQL),
    "retail_missing_profile": (rr.run_retail_missing_profile, rr.RETAIL_MISSING_PROFILE_SQL),
    "repeated_transaction_ids": (rr.run_repeated_transaction_ids, rr.REPEATED_TRANSACTION_IDS_SQL),
}

#: Queries whose row order is part of their result, checked as sequences.
ORDERED = {"layoffs_by_year", "entry_layoffs_by_year", "retail_monthly_revenue",
           "repeated_transaction_ids", "country_location_pairs", "layoffs_month_share",
           "layoffs_industry_share", "companies_by_country", "companies_by_industry",
           "industry_funding_rank", "repeat_customers", "company_trim_preview",
           "customer_spend_rank", "gender_share", "category_gender_mix", "category_gender_share",
           "company_name_families", "layoff_rounds", "top_companies_by_year", "layoffs_rolling_total",
           "location_country_conflicts", "crypto_label_check", "customer_retention",
           "category_gender_spend", "quantity_gender_share", "quantity_age_share", "age_gender_spend"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder, sf001, odd_dir):
    source = sf001 if folder == "sf0.01" else odd_dir
    run, sql = CASES[name]
    got = [tuple(r) for r in run(spark, source).collect()]
    expected = duck(source).sql(sql).fetchall()
    assert as_bag(got) == as_bag(expected), diff(got, expected)
    if name in ORDERED:
        assert got == expected
