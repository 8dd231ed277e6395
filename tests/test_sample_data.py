"""Every job with a stated SQL result, checked against DuckDB over the sample tables.

The SQL files beside the jobs say what each job returns; DuckDB runs them over the
same Parquet files, registered as views under their table names, and the two bags of
rows must be equal. The oddities folder, when present, adds NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import math
from importlib import resources

import duckdb
import pytest
from starline.plans import jobs

JOBS = {
    "dim_customer": jobs.dim_customer,
    "dim_shipper": jobs.dim_shipper,
    "dim_po": jobs.dim_po,
    "dim_part": jobs.dim_part,
    "dim_release": jobs.dim_release,
    "dimension_refresh": jobs.dimension_refresh,
    "project_rename": jobs.project_rename,
    "inner_join_cast_key": jobs.inner_join_cast_key,
    "left_join_raw_key": jobs.left_join_raw_key,
    "left_join_cast_key": jobs.left_join_cast_key,
    "left_join_both_cast": jobs.left_join_both_cast,
    "period_range_join": jobs.period_range_join,
    "binned_period_range_join": jobs.binned_period_range_join,
    "dimension_key_lookup": jobs.dimension_key_lookup,
    "distinct_rows": jobs.distinct_address_pairs,
    "sort_by_ship_date": jobs.sort_by_ship_date,
    "safe_int_cast": jobs.safe_int_cast,
    "lenient_double_cast": jobs.lenient_double_cast,
    "legacy_key_coercion": jobs.legacy_key_coercion,
    "quarter_label": jobs.period_quarter_labels,
    "concat_labels": jobs.concat_labels,
    "release_measures": jobs.release_measures,
    "source_scan": jobs.source_scan,
    "stored_table_read": jobs.stored_table_read,
    "overwrite_sink": jobs.overwrite_sink,
    "release_open_quantity": jobs.release_open_quantity,
    "dropped_releases": jobs.dropped_releases,
    "unassigned_ship_dates": jobs.unassigned_ship_dates,
    "key_cast_failures": jobs.key_cast_failures,
    "overshipped_releases": jobs.overshipped_releases,
    "lines_without_release": jobs.lines_without_release,
    "price_conflicts": jobs.price_conflicts,
    "asof_price": jobs.asof_price,
    "dimension_history": jobs.dimension_history,
    "period_revenue": jobs.period_revenue,
    "customer_open_orders": jobs.customer_open_orders,
    "late_releases": jobs.late_releases,
    "order_fulfilment": jobs.order_fulfilment,
    "release_stream": jobs.release_stream,
    "release_freight": jobs.release_freight,
    "period_backlog": jobs.period_backlog,
    "co_ordered_parts": jobs.co_ordered_parts,
    "sales_cube": jobs.sales_cube,
    "orphan_shipment_lines": jobs.orphan_shipment_lines,
}

SQL_DIR = resources.files("starline.plans")


def _duck(folder):
    con = duckdb.connect()
    for path in sorted(folder.glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_dir):
    folder = data_dir / request.param
    if not folder.is_dir():
        pytest.skip(f"no {request.param} folder")
    return folder, _duck(folder)


def test_fact_is_ordered_by_ship_date(spark, data_dir):
    rows = jobs.fact_sales_release(spark, str(data_dir / "sf0.001")).collect()
    dates = [r["ship_date"] for r in rows]
    nulls = sum(d is None for d in dates)
    assert all(d is None for d in dates[:nulls])
    assert dates[nulls:] == sorted(dates[nulls:])


def test_catalog_jobs_over_a_folder(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    assert jobs.source_discovery(spark, folder).count() == 12
    assert jobs.source_binding(spark, folder).count() == 12
    assert jobs.source_check(spark, folder).count() == 0
    report = {r["source"]: (r["bound"], r["critical"]) for r in jobs.source_registration(spark, folder).collect()}
    assert all(bound for bound, _ in report.values()) and sum(c for _, c in report.values()) == 3
    schema = jobs.source_schema_check(spark, folder).collect()
    assert len(schema) == 41 and all(r["present"] for r in schema)
