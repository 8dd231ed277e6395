"""A tiny hand-worked star schema: every dimension and the fact, row by row.

The input exercises a zero-padded shipment key, a release on two shipments, an
over-shipped release on a period boundary, a release with no ship date, unknown part
and customer, a fractional line key that drops a release, and a line without releases.
"""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import bag, rows_of
from starline.operators import SkewPolicy
from starline.plans import (
    customer_dimension,
    fact_from_sources,
    part_dimension,
    po_dimension,
    release_dimension,
    shipper_dimension,
)
from starline.plans.fact import FACT_COLUMNS


def d(y, m, day):
    return dt.datetime(y, m, day)


def golden_sources(spark):
    # Every row here is made up for the test, dirty keys included.
    mk = spark.createDataFrame
    return {
        "src_customer_address": mk([(1, "A"), (1, "A"), (2, "B")], "customer_address_no int, customer_address_code string"),
        "src_po": mk(
            [
                ("10", "SO-10", d(2024, 1, 2), "C-1", "rush", "1", 7, 1, 1),
                ("11", "SO-11", d(2024, 1, 3), "C-2", None, "n/a", 8, 9, 3),
            ],
            "po_key string, order_no string, po_date timestamp_ntz, po_no string, note string, "
            "po_status_key string, inside_sales int, po_type_key int, customer_address_no int",
        ),
        "src_po_status": mk([(1, "Open")], "po_status_key int, po_status string"),
        "src_po_type": mk([(1, "Std")], "po_type_key int, po_type string"),
        "src_user": mk([(7, "Ann", "Lee"), (8, "Bo", None)], "user_no int, first_name string, last_name string"),
        "src_part": mk([(100, "P100", "bolt", "A"), (101, "P101", "nut", None)], "part_key int, part_no string, name string, revision string"),
        "src_po_line": mk([(1, "10", "100"), (2, "11", "999"), (3, "10", "101")], "po_line_key int, po_key string, part_key string"),
        "src_release": mk(
            [
                ("1000", "1", d(2024, 1, 31), d(2024, 2, 5), "10", "4"),
                ("1001", "1", d(2024, 2, 1), d(2024, 2, 5), "5", "7"),
                ("1002", "2", None, d(2024, 3, 1), "n/a", "0"),
                ("1003", "1.0", d(2024, 1, 15), d(2024, 1, 20), "1", "1"),
            ],
            "release_key string, po_line_key string, ship_date timestamp_ntz, due_date timestamp_ntz, "
            "quantity string, quantity_shipped string",
        ),
        "src_price": mk([(1, 2.5)], "po_line_key int, price double"),
        "src_shipper": mk([("5", 9.0), ("6", 4.0), ("7", 1.0)], "shipper_key string, freight_amount double"),
        "src_shipper_line": mk([("005", 1000), ("6", 1000)], "shipper_key string, release_key int"),
        "src_period": mk(
            [(d(2024, 1, 1), d(2024, 2, 1), "2024-01", 1), (d(2024, 2, 1), d(2024, 3, 1), "2024-02", 1)],
            "begin_date timestamp_ntz, end_date timestamp_ntz, period_display string, quarter_group int",
        ),
    }


def golden_dimensions(s):
    return {
        "dim_customer": customer_dimension(s["src_customer_address"]),
        "dim_shipper": shipper_dimension(s["src_shipper"], s["src_shipper_line"]),
        "dim_po": po_dimension(s["src_po"], s["src_po_status"], s["src_user"], s["src_po_type"]),
        "dim_part": part_dimension(s["src_part"]),
        "dim_release": release_dimension(s["src_release"]),
    }


EXPECTED_DIMS = {
    "dim_customer": [(1, "A"), (2, "B")],
    "dim_shipper": [("5", 9.0, 1000), ("6", 4.0, 1000), ("7", 1.0, None)],
    "dim_po": [
        ("10", "SO-10", d(2024, 1, 2), "C-1", "rush", "Open", "Ann Lee", "Std"),
        ("11", "SO-11", d(2024, 1, 3), "C-2", None, None, None, None),
    ],
    "dim_part": [(100, "P100", "bolt", "A", "P100-A"), (101, "P101", "nut", None, None)],
    "dim_release": [
        ("1000", d(2024, 1, 31), d(2024, 2, 5), "1", 10.0, 4.0),
        ("1001", d(2024, 2, 1), d(2024, 2, 5), "1", 5.0, 7.0),
        ("1002", None, d(2024, 3, 1), "2", None, 0.0),
        ("1003", d(2024, 1, 15), d(2024, 1, 20), "1.0", 1.0, 1.0),
    ],
}

EXPECTED_FACT = [
    ("11", None, None, None, "1002", None, 0.0, None, None, None, None, d(2024, 3, 1), None, None),
    ("10", 100, 1, "5", "1000", 10.0, 4.0, 6.0, 2.5, 25.0, d(2024, 1, 31), d(2024, 2, 5), "2024-01", "Q1"),
    ("10", 100, 1, "6", "1000", 10.0, 4.0, 6.0, 2.5, 25.0, d(2024, 1, 31), d(2024, 2, 5), "2024-01", "Q1"),
    ("10", 100, 1, None, "1001", 5.0, 7.0, -2.0, 2.5, 12.5, d(2024, 2, 1), d(2024, 2, 5), "2024-02", "Q1"),
]


@pytest.mark.parametrize("name", list(EXPECTED_DIMS))
def test_dimension(spark, ansi, name):
    dims = golden_dimensions(golden_sources(spark))
    assert rows_of(dims[name]) == bag(EXPECTED_DIMS[name])


@pytest.mark.parametrize("bin_days", [1, None])
def test_fact(spark, ansi, bin_days):
    s = golden_sources(spark)
    fact = fact_from_sources(s, golden_dimensions(s), period_bin_days=bin_days)
    rows = fact.collect()
    assert tuple(fact.columns) == FACT_COLUMNS
    assert bag(rows) == bag(EXPECTED_FACT)
    assert rows[0]["release_key"] == "1002"
    ship = [r["ship_date"] for r in rows]
    assert ship[0] is None and ship[1:] == sorted(ship[1:])


def test_fact_with_every_key_salted(spark):
    s = golden_sources(spark)
    policy = SkewPolicy(hot_rows=0)
    fact = fact_from_sources(s, golden_dimensions(s), policy=policy)
    assert rows_of(fact) == bag(EXPECTED_FACT)


def test_repeated_po_row_multiplies_by_four(spark):
    s = golden_sources(spark)
    s["src_po"] = s["src_po"].unionByName(s["src_po"].where("po_key = '10'"))
    fact = fact_from_sources(s, golden_dimensions(s))
    per_release = {r["release_key"]: 0 for r in fact.collect()}
    for r in fact.collect():
        per_release[r["release_key"]] += 1
    # Release 1000 was on two shipments; the PO copy is met through the header and the PO dimension.
    assert per_release == {"1000": 8, "1001": 4, "1002": 1}


def test_overlapping_periods_fan_out(spark):
    s = golden_sources(spark)
    extra = spark.createDataFrame([(d(2024, 1, 16), d(2024, 2, 6), "2024-ADJ", None)], s["src_period"].schema)
    s["src_period"] = s["src_period"].unionByName(extra)
    fact = fact_from_sources(s, golden_dimensions(s))
    periods = sorted((r["release_key"], r["shipper_key"] or "", r["period"], r["quarter"]) for r in fact.collect() if r["period"])
    assert periods == [
        ("1000", "5", "2024-01", "Q1"), ("1000", "5", "2024-ADJ", None),
        ("1000", "6", "2024-01", "Q1"), ("1000", "6", "2024-ADJ", None),
        ("1001", "", "2024-02", "Q1"), ("1001", "", "2024-ADJ", None),
    ]


def test_out_of_range_and_padded_keys(spark):
    s = golden_sources(spark)
    extra = spark.createDataFrame(
        [("2147483648", "1", d(2024, 1, 5), None, "1", "0"), ("1004", " 01 ", d(2024, 1, 6), None, "2", "0")],
        s["src_release"].schema,
    )
    s["src_release"] = s["src_release"].unionByName(extra)
    fact = fact_from_sources(s, golden_dimensions(s))
    keys = sorted(r["release_key"] for r in fact.collect())
    # Both meet line 1; the release key beyond 32 bits finds no shipment but stays.
    assert keys == ["1000", "1000", "1001", "1002", "1004", "2147483648"]


def test_text_price_is_read_safely(spark, ansi):
    s = golden_sources(spark)
    s["src_price"] = spark.createDataFrame([(1, "2.5"), (2, "n/a")], "po_line_key int, price string")
    fact = fact_from_sources(s, golden_dimensions(s))
    amounts = sorted((r["release_key"], r["amount"]) for r in fact.collect() if r["release_key"] != "1002")
    assert amounts == [("1000", 25.0), ("1000", 25.0), ("1001", 12.5)]


def test_empty_sources(spark):
    s = golden_sources(spark)
    s = {name: df.limit(0) for name, df in s.items()}
    fact = fact_from_sources(s, golden_dimensions(s))
    assert fact.count() == 0
    assert tuple(fact.columns) == FACT_COLUMNS


def test_fact_plan_stays_in_the_jvm(spark):
    s = golden_sources(spark)
    plan = fact_from_sources(s, golden_dimensions(s))._jdf.queryExecution().executedPlan().toString()
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan
    nested = fact_from_sources(s, golden_dimensions(s), period_bin_days=None)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in nested and "BroadcastNestedLoopJoin" in nested


def test_rows_take_their_places_before_they_carry_periods(spark):
    s = golden_sources(spark)
    fact = fact_from_sources(s, golden_dimensions(s))
    plan = fact._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    at = next(i for i, line in enumerate(plan) if "RepartitionByExpression" in line)
    end = next((i for i in range(at + 1, len(plan)) if depths[i] <= depths[at]), len(plan))
    assert any("period_display" in line for line in plan[end:])
    assert not any("period_display" in line for line in plan[at:end])
    dates = [r["ship_date"] for r in fact.collect()]
    assert dates == sorted(dates, key=lambda d: (d is not None, d))
