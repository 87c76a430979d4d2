import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tablewash.functions import ISO_DATE, US_DATE, fold, parse_date, rounded_ratio, trim_spaces


def test_rounded_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1, 8), (-1, 8), (3, 8), (1, 3), (2, 3), (5, 0), (None, 4), (1, -8)], "n long, d long")
    got = df.select(
        rounded_ratio("n", "d", scale=2, factor=100, precision=10).alias("p2"),
        rounded_ratio("n", "d", scale=0, factor=100).alias("p0"),
    ).collect()
    assert [r.p2 for r in got] == [Decimal("12.50"), Decimal("-12.50"), Decimal("37.50"),
                                   Decimal("33.33"), Decimal("66.67"), None, None, Decimal("-12.50")]
    # 12.5 and 37.5 round away from zero, not to even
    assert [r.p0 for r in got] == [13, -13, 38, 33, 67, None, None, -13]


def test_rounded_ratio_on_decimals(spark):
    df = spark.createDataFrame([(Decimal("0.05"), Decimal("0.10"))], "a decimal(12,2), b decimal(12,2)")
    got = df.select(rounded_ratio("a", "b", scale=4, factor=100, places=2).alias("p")).first().p
    assert got == Decimal("50.0000")


def test_us_dates_are_strict(spark):
    rows = [("3/6/2022",), ("03/06/2022",), ("2/30/2022",), ("13/5/2021",), ("3/6/22",),
            ("2022-03-06",), ("",), (None,), ("003/6/2022",), (" 3/6/2022",), ("2/29/2024",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.d for r in df.select(parse_date("s", US_DATE).alias("d")).collect()]
    day = datetime.date(2022, 3, 6)
    assert got == [day, day, None, None, None, None, None, None, None, None, datetime.date(2024, 2, 29)]


def test_iso_dates_are_strict(spark):
    rows = [("2023-4-7",), ("2023-04-07",), ("2023-02-30",), ("2022/07/15",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.d for r in df.select(parse_date("s", ISO_DATE).alias("d")).collect()]
    assert got == [datetime.date(2023, 4, 7)] * 2 + [None] * 4


def test_fold_ignores_case_and_accents_but_not_spaces(spark):
    df = spark.createDataFrame([("Acme", "ACMÉ"), ("Acme", "Acme "), ("Ranbro", "Ranbrø")], "a string, b string")
    got = [r.eq for r in df.select((fold("a") == F.col("b")).alias("eq")).collect()]
    assert got == [True, False, True]


def test_trim_strips_spaces_only(spark):
    df = spark.createDataFrame([("  a b  ",), ("\ta\t",), (None,)], "s string")
    assert [r.t for r in df.select(trim_spaces("s").alias("t")).collect()] == ["a b", "\ta\t", None]
