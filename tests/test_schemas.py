"""Output column names and types of the reports, which value comparisons alone would not catch."""

import pytest

from tablewash.plans import layoff_reports as lr
from tablewash.plans import layoffs as lj
from tablewash.plans import retail as rj
from tablewash.plans import retail_reports as rr

EXPECTED = {
    lr.run_layoffs_month_share: "the_month_year string, total_layoffs bigint, percentage bigint",
    lr.run_layoffs_by_year: "the_year int, total_layoffs bigint",
    lr.run_industry_funding_rank: ("industry string, num_of_companies bigint, total_funds bigint, "
                                   "avg_funds bigint, avg_funds_rank int"),
    lr.run_layoff_missing_profile: ("column_name string, missing_count bigint, "
                                    "missing_percentage decimal(10,4), exceeds_threshold boolean"),
    lj.layoff_duplicates: ("ID int, company string, location string, industry string, total_laid_off int, "
                           "percentage_laid_off string, date string, stage string, country string, "
                           "funds_raised_millions int"),
    rj.prepare_retail_job: ("transaction_id bigint, customer_id string, gender string, age int, "
                            "product_category string, quantity int, price_per_unit decimal(12,2), "
                            "total_amount decimal(12,2), date date, age_group string"),
    rr.run_category_revenue_share: "product_category string, total decimal(22,2), percentage decimal(10,2)",
    rr.run_customer_spend_rank: ("product_category string, num_of_customers bigint, total_spend decimal(22,2), "
                                 "avg_spend decimal(24,2), spend_rank int"),
    rr.run_category_gender_spend: ("product_category string, gender string, "
                                   "avg_by_category_and_gender decimal(16,6), "
                                   "percentage_of_category_total decimal(10,2)"),
    rr.run_gender_spend: "gender string, avg_spending decimal(14,2), percentage_of_total_avg decimal(10,2)",
    rr.run_age_gender_spend: ("age_group string, gender string, average_per_group decimal(14,2), "
                              "percentage_of_total_avg decimal(10,2)"),
    rr.run_quantity_gender_share: ("quantity int, gender string, num_of_transactions bigint, "
                                   "percentage decimal(10,4)"),
    rr.run_total_amount_mismatches: ("transaction_id bigint, quantity int, price_per_unit decimal(12,2), "
                                     "total_amount decimal(12,2), expected_total decimal(23,2)"),
    rr.run_retail_monthly_revenue: "the_month_year string, num_of_transactions bigint, total_revenue decimal(22,2)",
}


@pytest.mark.parametrize("run", list(EXPECTED), ids=lambda f: f.__name__)
def test_output_schema(spark, sf001, run):
    df = run(spark, sf001)
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == EXPECTED[run]
