"""Declared schemas of the raw feeds and lookups.

Streaming readers need them up front, and typed staging tables are written
with them, so a feed that drifts fails loudly instead of being re-inferred.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LAYOFFS_SCHEMA = StructType(
    [
        StructField("company", StringType()),
        StructField("location", StringType()),
        StructField("industry", StringType()),
        StructField("total_laid_off", IntegerType()),
        StructField("percentage_laid_off", StringType()),
        StructField("date", StringType()),
        StructField("stage", StringType()),
        StructField("country", StringType()),
        StructField("funds_raised_millions", IntegerType()),
    ]
)

RETAIL_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("sale_date", StringType()),
        StructField("customer_id", StringType()),
        StructField("gender", StringType()),
        StructField("age", IntegerType()),
        StructField("product_category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price_per_unit", DecimalType(12, 2)),
        StructField("total_amount", DecimalType(12, 2)),
    ]
)

INDUSTRY_OVERRIDES_SCHEMA = StructType(
    [StructField("company", StringType()), StructField("industry", StringType())]
)

LOCATION_FIXES_SCHEMA = StructType(
    [StructField("bad_location", StringType()), StructField("good_location", StringType())]
)

LAYOFFS_COLUMNS = LAYOFFS_SCHEMA.fieldNames()
RETAIL_COLUMNS = RETAIL_SCHEMA.fieldNames()
