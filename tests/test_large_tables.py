"""What is shuffled, and how often: on large tables that decides the time and the disk a job takes."""

from __future__ import annotations

import pytest

from starline.plans import jobs


@pytest.fixture
def shuffled(spark):
    """A function that gives the columns of each shuffle in a DataFrame's plan, with no table taken for small."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def columns(df) -> list[set[str]]:
        found, plans = [], [df._jdf.queryExecution().executedPlan()]
        while plans:
            plan = plans.pop()
            if plan.nodeName() == "AdaptiveSparkPlan":
                plan = plan.initialPlan()
            if plan.nodeName() == "Exchange":
                found.append({plan.output().apply(i).name() for i in range(plan.output().size())})
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
        return found

    yield columns
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_late_releases_are_shuffled_once(spark, data_dir, shuffled):
    late = jobs.late_releases(spark, str(data_dir / "sf0.001"))
    assert sum("release_key" in columns for columns in shuffled(late)) == 1


def test_open_orders_shuffle_no_release_keys(spark, data_dir, shuffled):
    orders = jobs.customer_open_orders(spark, str(data_dir / "sf0.001"))
    assert not any("release_key" in columns for columns in shuffled(orders))


def test_cube_shuffles_no_release_keys(spark, data_dir, shuffled):
    cube = jobs.sales_cube(spark, str(data_dir / "sf0.001"))
    assert not any("release_key" in columns for columns in shuffled(cube))


def test_backlog_is_laid_out_over_the_calendar_after_its_last_shuffle(spark, data_dir, shuffled):
    backlog = jobs.period_backlog(spark, str(data_dir / "sf0.001"))
    assert not any({"nth", "part_key"} <= columns for columns in shuffled(backlog))


def test_fact_is_ordered_before_columns_are_computed_from_others(spark, data_dir, shuffled):
    fact = jobs.fact_sales_release(spark, str(data_dir / "sf0.001"))
    assert not any(columns & {"quantity_remaining", "amount", "quarter"} for columns in shuffled(fact))
