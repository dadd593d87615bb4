"""Column expressions on small hand-made vectors, including awkward values."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions import calendar, numeric, parse, text


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_amount_parsing(spark):
    got = _eval(spark, ["1e3", "abc", "NaN", "1,200", " 649.00 ", "-5", None], parse.coerce_amount)
    assert got == [decimal.Decimal("1000.0000"), None, None, None, decimal.Decimal("649.0000"),
                   decimal.Decimal("-5.0000"), None]


def test_quantity_parsing(spark):
    assert _eval(spark, ["2.7", "0.5", "few", None, "-1", "1.0", "-2.7"], parse.coerce_quantity) == \
        [2, 0, 0, 0, -1, 1, -2]


def test_date_parsing(spark):
    got = _eval(spark, ["4-3-22", "04-30-68", "04-30-69", "02-30-22", "04-30-2022", "2022-04-30",
                        "13-45-22", "00-00-00", "unknown", None, " 4-3-22"], parse.parse_order_date)
    assert got == [datetime.date(2022, 4, 3), datetime.date(2068, 4, 30), datetime.date(1969, 4, 30),
                   None, None, None, None, None, None, None, None]


def test_title_case(spark):
    got = _eval(spark, ["PUNJAB/MOHALI", "navi-mumbai", "2nd", "o'neil", "new  delhi", "ālīgarh",
                        "nan"], text.title_case)
    assert got == ["Punjab/Mohali", "Navi-Mumbai", "2Nd", "O'Neil", "New  Delhi", "Ālīgarh", "Nan"]


def test_strip_uses_full_unicode_whitespace(spark):
    got = _eval(spark, ["\t Delhi  ", "　x ", None, "  "], text.strip_text)
    assert got == ["Delhi", "x", "nan", ""]


def test_fold_spaces_lower(spark):
    got = _eval(spark, [" Uttar\t  Marwa ", "UTTAR MARWA", "SP"], text.fold_spaces_lower)
    assert got == ["uttar marwa", "uttar marwa", "sp"]


def test_cancelled_flag(spark):
    got = _eval(spark, ["CANCELLED by buyer", "Canceled", None, "cancelled - payment failed",
                        "Shipped"], parse.is_cancelled)
    assert got == [True, False, False, True, False]


def test_na_tokens(spark):
    got = _eval(spark, ["", "NA", "N/A", "nan", "<NA>", "null", " NA", "Na", "ok"], text.null_na_tokens)
    assert got == [None] * 6 + [" NA", "Na", "ok"]


def test_customer_key(spark):
    got = _eval(spark, ["810200.0", "810200", "099999", "N/A", None, "abc"],
                lambda c: parse.customer_key(parse.postal_code_number(c)))
    assert got == ["810200", "810200", "99999", "<NA>", "<NA>", "<NA>"]


def test_b2b(spark):
    assert _eval(spark, ["True", "False", "true", None], parse.b2b_flag) == [1, 0, None, None]


@pytest.mark.parametrize("num,den,places,expected", [
    ("965.125", 1, 2, 965.13), ("-965.125", 1, 2, -965.13), ("1", 3, 2, 0.33), ("2", 3, 2, 0.67),
    ("850.25", 5, 2, 170.05), ("215", 3, 2, 71.67), ("0.05", 1, 1, 0.1), ("5", 0, 2, None),
])
def test_exact_ratio_rounding(spark, num, den, places, expected):
    df = spark.createDataFrame([(decimal.Decimal(num), den)], "n decimal(18,4), d bigint")
    assert df.select(numeric.ratio_rounded("n", "d", places)).first()[0] == expected


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(decimal.Decimal("965.125"),), (decimal.Decimal("-0.005"),)], "v decimal(18,4)")
    assert [r[0] for r in df.select(numeric.money("v")).collect()] == [965.13, -0.01]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(datetime.date(2022, 4, 3),), (datetime.date(2022, 4, 4),)], "d date")
    rows = df.select(calendar.year_month("d"), calendar.day_of_week("d"), calendar.day_number("d"),
                     calendar.month_label(F.year("d"), F.month("d"))).collect()
    assert [tuple(r) for r in rows] == [("2022-04", "Sunday", 7, "Apr 2022"),
                                        ("2022-04", "Monday", 1, "Apr 2022")]
