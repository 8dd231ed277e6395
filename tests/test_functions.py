"""Safe casts, labels and measures, under ANSI mode on and off."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from starline.functions import (
    amount,
    full_name,
    int_key_failed,
    item_number,
    lax_int,
    lenient_double,
    quantity_remaining,
    quarter_label,
    safe_int,
)

# Key and quantity spellings below are made up for the test, deliberately malformed ones included.
INT_CASES = {
    "0020000005": 20000005,
    " 22000005": 22000005,
    "22000005 ": 22000005,
    "+22000005": 22000005,
    "-7": -7,
    "2147483647": 2147483647,
    "-2147483648": -2147483648,
    "2147483648": None,
    "22000005.0": None,
    "x22000005": None,
    "R24000453": None,
    "1e5": None,
    "": None,
    " ": None,
    "n/a": None,
    "\t12": None,
    "12.": None,
    "1_000": None,
    "0x1F": None,
}

LAX_CASES = {
    "21000005": 21000005,
    "21000005.0": 21000005,
    "21000005.7": 21000005,
    " 21000005 ": 21000005,
    "-3.9": -3,
    "PO21000005": None,
    "": None,
    "2147483648.0": None,
    "5.": None,
    ".5": None,
}

DOUBLE_CASES = {
    " 40 ": 40.0,
    "12.5": 12.5,
    "-3": -3.0,
    "1e3": 1000.0,
    "2.5E-1": 0.25,
    "n/a": None,
    "": None,
    "-": None,
    "1,200": None,
    "5 pcs": None,
    "1.5d": None,
    "NaN": None,
    "Infinity": None,
}


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in [*values, None]], "v string")


def _check(spark, cases, fn):
    df = _one_column(spark, cases)
    got = {r["v"]: r["out"] for r in df.select("v", fn(F.col("v")).alias("out")).collect()}
    for text, want in cases.items():
        assert got[text] == want, (text, got[text], want)
    assert got[None] is None


def test_safe_int(spark, ansi):
    _check(spark, INT_CASES, safe_int)


def test_lax_int(spark, ansi):
    _check(spark, LAX_CASES, lax_int)


def test_lenient_double(spark, ansi):
    _check(spark, DOUBLE_CASES, lenient_double)


def test_int_key_failed(spark, ansi):
    df = _one_column(spark, ["5", " 5", "5.0", "x"])
    got = {r["v"]: r["f"] for r in df.select("v", int_key_failed("v").alias("f")).collect()}
    assert got == {"5": False, " 5": False, "5.0": True, "x": True, None: False}


def test_numeric_columns_skip_text_rules(spark, ansi):
    schema = StructType([StructField("n", LongType()), StructField("d", DoubleType())])
    df = spark.createDataFrame([(5, 5.0), (2**31, 12.7), (None, None)], schema)
    out = df.select(
        safe_int("n", LongType()).alias("a"),
        safe_int("d", DoubleType()).alias("b"),
        lax_int("n", LongType()).alias("c"),
        lenient_double("n", LongType()).alias("e"),
    ).collect()
    assert [tuple(r) for r in out] == [(5, 5, 5, 5.0), (None, None, None, float(2**31)), (None, None, None, None)]


def test_labels_propagate_null(spark):
    schema = StructType([StructField(c, StringType()) for c in ("a", "b")])
    df = spark.createDataFrame([("Ann ", "Lee"), ("Bo", None), ("P1", ""), (None, "x")], schema)
    names = [r[0] for r in df.select(full_name("a", "b")).collect()]
    items = [r[0] for r in df.select(item_number("a", "b")).collect()]
    assert names == ["Ann  Lee", None, "P1 ", None]
    assert items == ["Ann -Lee", None, "P1-", None]


def test_quarter_label(spark):
    df = spark.createDataFrame([(1,), (4,), (None,)], "q int")
    assert [r[0] for r in df.select(quarter_label("q")).collect()] == ["Q1", "Q4", None]


def test_measures(spark, ansi):
    df = spark.createDataFrame([(10.0, 4.0, 2.5), (5.0, 7.0, 2.5), (None, 0.0, 1.0), (3.0, 1.0, None)], "o double, s double, p double")
    out = [tuple(r) for r in df.select(quantity_remaining("o", "s"), amount("o", "p")).collect()]
    assert out == [(6.0, 25.0), (-2.0, 12.5), (None, None), (2.0, None)]


def test_amount_with_text_price(spark, ansi):
    df = spark.createDataFrame([(2.0, "1.5"), (2.0, "abc")], "o double, p string")
    assert [r[0] for r in df.select(amount("o", "p")).collect()] == [3.0, None]
