"""Key joins, salting, interval joins and row operators against brute-force results."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import bag, rows_of
from starline.operators import (
    SkewPolicy,
    distinct_rows,
    hot_keys,
    interval_coverage,
    interval_join,
    key_join,
    lookup_key,
    project,
    sort_nulls_first,
)

# A policy that counts any key with more than two rows as hot, so small inputs are salted.
TINY = SkewPolicy(hot_rows=2, null_spread=4)


def test_cast_modes(spark, ansi):
    # Made-up keys for the test, padded and malformed on purpose.
    left = spark.createDataFrame([("005", 1), ("5", 2), ("5.0", 3), ("x5", 4), (None, 5)], "lk string, lid int")
    right = spark.createDataFrame([("5", "a"), ("0005", "b"), (None, "c")], "rk string, rv string")

    def match(cast):
        out = key_join(left, right, "lk", "rk", "left", cast=cast).collect()
        return Counter((r["lid"], r["rv"]) for r in out)

    # Text compared as text: only the identical spelling matches.
    assert match("none") == Counter({(1, None): 1, (2, "a"): 1, (3, None): 1, (4, None): 1, (5, None): 1})
    # Both read as integers: '005', '5', '0005' are all 5.
    assert match("both") == Counter({(1, "a"): 1, (1, "b"): 1, (2, "a"): 1, (2, "b"): 1, (3, None): 1, (4, None): 1, (5, None): 1})


def test_text_meets_number_leniently(spark, ansi):
    left = spark.createDataFrame([("12.0",), ("12.7",), ("12",), ("abc",), (" 12 ",)], "k string")
    right = spark.createDataFrame([(12, "x")], "n bigint, v string")
    out = key_join(left, right, "k", "n", "left").collect()
    assert sorted((r["k"], r["v"]) for r in out) == [(" 12 ", "x"), ("12", "x"), ("12.0", "x"), ("12.7", "x"), ("abc", None)]


def test_inner_cast_drops_unmatched(spark, ansi):
    lines = spark.createDataFrame([(1,), (2,), (3,)], "line bigint")
    releases = spark.createDataFrame([("r1", "1"), ("r2", "01"), ("r3", "1.0"), ("r4", "9"), ("r5", None)], "rel string, lt string")
    out = key_join(releases, lines, "lt", "line", "inner", cast="left").collect()
    assert sorted((r["rel"], r["line"]) for r in out) == [("r1", 1), ("r2", 1)]


def test_name_clash_is_rejected(spark):
    a = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError):
        key_join(a, a, "k", "k")


def _brute_left(left_rows, right_rows):
    out = Counter()
    for lk, lv in left_rows:
        matches = [(rk, rv) for rk, rv in right_rows if lk is not None and rk is not None and lk == rk]
        if matches:
            for m in matches:
                out[(lk, lv, *m)] += 1
        else:
            out[(lk, lv, None, None)] += 1
    return out


keys = st.one_of(st.none(), st.integers(0, 4))
pairs = st.lists(st.tuples(keys, st.integers(0, 3)), max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs, pairs, st.sampled_from(["left", "right", None]))
def test_salted_left_join_equals_brute_force(spark, left_rows, right_rows, hot):
    left = spark.createDataFrame(left_rows, "lk int, lv int")
    right = spark.createDataFrame(right_rows, "rk int, rv int")
    out = key_join(left, right, "lk", "rk", "left", hot=hot, policy=TINY)
    assert rows_of(out) == _brute_left(left_rows, right_rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs, pairs, st.sampled_from(["left", "right"]))
def test_salted_inner_join_equals_brute_force(spark, left_rows, right_rows, hot):
    left = spark.createDataFrame(left_rows, "lk int, lv int")
    right = spark.createDataFrame(right_rows, "rk int, rv int")
    out = key_join(left, right, "lk", "rk", "inner", hot=hot, policy=TINY)
    want = Counter({k: n for k, n in _brute_left(left_rows, right_rows).items() if k[2] is not None})
    assert rows_of(out) == want


def test_hot_keys_are_bounded_and_found(spark):
    df = spark.createDataFrame([(1,)] * 7 + [(2,)] * 3 + [(3,)], "k int")
    hot = hot_keys(df, "k", SkewPolicy(hot_rows=2, hot_keys=3))
    assert [tuple(r) for r in hot.collect()] == [(1, 3)]
    assert hot_keys(df, "k", SkewPolicy(hot_rows=100)) is None


def test_salted_plan_really_salts(spark):
    left = spark.createDataFrame([(1, i) for i in range(20)], "lk int, lv int")
    right = spark.createDataFrame([(1, "x")], "rk int, rv string")
    plan = key_join(left, right, "lk", "rk", "left", hot="left", policy=TINY)._jdf.queryExecution().optimizedPlan().toString()
    assert "__left_salt" in plan and "__right_salt" in plan


def test_lookup_key_takes_key_from_dimension(spark):
    rows = spark.createDataFrame([(1, "100"), (2, "999"), (3, "n/a"), (4, None), (5, "100.0")], "line bigint, part string")
    dim = spark.createDataFrame([(100, "bolt")], "part_key bigint, name string")
    out = lookup_key(rows, dim, "part", "part_key", ["part_key"], cast="left").collect()
    assert sorted((r["line"], r["part_key"]) for r in out) == [(1, 100), (2, None), (3, None), (4, None), (5, None)]


def ts(day, hour=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


def _brute_intervals(points, intervals):
    out = Counter()
    for pid, t in points:
        hits = [iv for iv in intervals if t is not None and iv[0] is not None and iv[1] is not None and iv[0] <= t < iv[1]]
        for b, e, name in hits or [(None, None, None)]:
            out[(pid, t, b, e, name)] += 1
    return out


point_times = st.one_of(st.none(), st.builds(ts, st.integers(-3, 40), st.sampled_from([0, 0, 13])))
bounds = st.one_of(st.none(), st.builds(ts, st.integers(-5, 45), st.sampled_from([0, 0, 6])))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(point_times, max_size=15),
    st.lists(st.tuples(bounds, bounds), max_size=6),
    st.sampled_from([None, 1, 3, 31, 366]),
    st.sampled_from([200_000, 1]),
)
def test_interval_join_equals_brute_force(spark, times, spans, bin_days, broadcast_rows):
    points = [(i, t) for i, t in enumerate(times)]
    intervals = [(b, e, f"p{i}") for i, (b, e) in enumerate(spans)]
    pdf = spark.createDataFrame(points, "pid int, t timestamp_ntz")
    idf = spark.createDataFrame(intervals, "b timestamp_ntz, e timestamp_ntz, name string")
    out = interval_join(pdf, idf, "t", "b", "e", bin_days=bin_days, broadcast_rows=broadcast_rows, policy=TINY)
    assert rows_of(out) == _brute_intervals(points, intervals)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(point_times, max_size=15), st.lists(st.tuples(bounds, bounds), max_size=6), st.sampled_from([200_000, 1]))
def test_interval_coverage_equals_brute_force(spark, times, spans, broadcast_rows):
    points = [(i, t) for i, t in enumerate(times)]
    intervals = [(b, e, f"p{i}") for i, (b, e) in enumerate(spans)]
    pdf = spark.createDataFrame(points, "pid int, t timestamp_ntz")
    idf = spark.createDataFrame(intervals, "b timestamp_ntz, e timestamp_ntz, name string")
    out = interval_coverage(pdf, idf, "t", "b", "e", count_name="n", broadcast_rows=broadcast_rows)
    want = Counter()
    for pid, t in points:
        n = sum(1 for b, e, _ in intervals if t is not None and b is not None and e is not None and b <= t < e)
        want[(pid, t, n)] += 1
    assert rows_of(out) == want


def test_interval_end_is_exclusive(spark):
    pdf = spark.createDataFrame([(1, ts(31)), (2, ts(30, 13))], "pid int, t timestamp_ntz")
    idf = spark.createDataFrame([(ts(0), ts(31), "jan"), (ts(31), ts(60), "feb")], "b timestamp_ntz, e timestamp_ntz, name string")
    for width in (None, 1, 7):
        got = sorted((r["pid"], r["name"]) for r in interval_join(pdf, idf, "t", "b", "e", bin_days=width).collect())
        assert got == [(1, "feb"), (2, "jan")]


def test_bin_width_is_checked(spark):
    pdf = spark.createDataFrame([(1, ts(0))], "pid int, t timestamp_ntz")
    idf = spark.createDataFrame([(ts(0), ts(1), "d")], "b timestamp_ntz, e timestamp_ntz, name string")
    for bad in (0, 367, 1.5):
        with pytest.raises(ValueError):
            interval_join(pdf, idf, "t", "b", "e", bin_days=bad)


def test_distinct_rows_keeps_one_copy_per_whole_row(spark):
    df = spark.createDataFrame([(1, "A"), (1, "A"), (1, "a"), (1, None), (1, None), (2, "B ")], "n bigint, c string")
    assert rows_of(distinct_rows(df, ["n", "c"])) == bag([(1, "A"), (1, "a"), (1, None), (2, "B ")])


def test_project_renames_in_order(spark):
    df = spark.createDataFrame([("k", "o", "n")], "po_key string, order_no string, note string")
    out = project(df, ["po_key", ("order", "order_no"), ("shout", F.upper("note"))])
    assert out.columns == ["po_key", "order", "shout"] and tuple(out.first()) == ("k", "o", "N")


def test_sort_nulls_first(spark):
    df = spark.createDataFrame([(ts(3), "a"), (None, "b"), (ts(1), "c"), (None, "d"), (ts(2), "e")], "t timestamp_ntz, k string")
    got = [r["t"] for r in sort_nulls_first(df, "t", ["k"]).collect()]
    assert got == [None, None, ts(1), ts(2), ts(3)]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_coverage_keeps_every_point_row(spark, broadcast_rows):
    points = spark.createDataFrame([(1, "2024-01-05"), (1, "2024-01-05"), (1, "2024-03-05"), (None, None)], "k int, t string")
    points = points.withColumn("t", F.to_timestamp_ntz("t"))
    periods = spark.sql("SELECT TIMESTAMP_NTZ '2024-01-01' AS b, TIMESTAMP_NTZ '2024-02-01' AS e")
    found = interval_coverage(points, periods, "t", "b", "e", count_name="n", broadcast_rows=broadcast_rows)
    assert sorted((r["k"] or 0, r["n"]) for r in found.collect()) == [(0, 0), (1, 0), (1, 1), (1, 1)]


def test_open_ended_period_keeps_points_in_place(spark):
    points = spark.createDataFrame([(1, "2024-01-05"), (2, "2500-01-01"), (3, "1900-01-01")], "k int, t string")
    points = points.withColumn("t", F.to_timestamp_ntz("t"))
    periods = spark.sql(
        "SELECT TIMESTAMP_NTZ '2020-01-01' AS b, TIMESTAMP_NTZ '9999-12-31' AS e, 'open' AS name "
        "UNION ALL SELECT TIMESTAMP_NTZ '2024-01-01', TIMESTAMP_NTZ '2024-02-01', 'january'"
    )
    joined = interval_join(points, periods, "t", "b", "e", bin_days=1, broadcast_rows=5000)
    assert "Exchange hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["k"], r["name"] or "") for r in joined.collect()) == [(1, "january"), (1, "open"), (2, "open"), (3, "")]
