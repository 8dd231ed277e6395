"""Source discovery, binding, checks, Parquet folders and the two-buffer table sink."""

from __future__ import annotations

import logging
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import bag, rows_of
from starline.sources import (
    SourceSchemaError,
    bind_sources,
    check_source_schemas,
    discover_sources,
    missing_sources,
    read_stored,
    read_stored_files,
    register_folder,
    register_sources,
    replace_table,
    scan_source,
    stored_properties,
)
from starline.sources.tables import live_version, new_version, old_versions, table_type


def fresh(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


@pytest.fixture
def namespace(spark):
    ns = fresh("ns")
    spark.sql(f"CREATE DATABASE {ns}")
    return ns


def test_discovery_matches_case_only_and_skips_temp_views(spark, namespace):
    spark.range(1).write.saveAsTable(f"{namespace}.SRC_PO")
    spark.range(1).write.saveAsTable(f"{namespace}.src_part")
    spark.range(1).write.saveAsTable(f"{namespace}.src_po_line_old")
    spark.range(1).createOrReplaceTempView("src_po_line")
    allow = {"src_po": "SalesPo", "SRC_PART": "src_part", "src_po_line": "src_po_line"}
    found = sorted(discover_sources(spark, namespace, allow))
    assert found == [("src_part", "src_part"), ("src_po", "SalesPo")]


def test_discovery_fails_on_missing_namespace(spark):
    with pytest.raises(Exception):
        discover_sources(spark, fresh("absent"))


def test_binding_registers_name_and_alias(spark, namespace):
    spark.createDataFrame([(1, "a")], "k int, v string").write.saveAsTable(f"{namespace}.src_po")
    binding = bind_sources(spark, namespace, [("src_po", "Sales_PO"), ("src_gone", "src_gone")])
    assert binding.views == {"src_po": "src_po", "Sales_PO": "src_po"}
    assert list(binding.failed) == ["src_gone"]
    assert rows_of(spark.table("Sales_PO")) == bag([(1, "a")])
    assert rows_of(spark.sql("select * from SRC_PO")) == bag([(1, "a")])


def test_binding_one_view_when_alias_differs_by_case(spark, namespace):
    spark.range(2).write.saveAsTable(f"{namespace}.src_user")
    binding = bind_sources(spark, namespace, [("src_user", "SRC_User")])
    assert binding.views == {"src_user": "src_user"}


def test_missing_sources_warns(caplog):
    with caplog.at_level(logging.WARNING, logger="starline"):
        assert missing_sources(["SRC_PO", "src_part"]) == ["src_po_line"]
    assert "src_po_line" in caplog.text
    assert missing_sources(["src_po", "src_po_line", "src_part"]) == []


def test_registration_report(spark, namespace, caplog):
    spark.range(1).write.saveAsTable(f"{namespace}.src_po")
    with caplog.at_level(logging.WARNING, logger="starline"):
        report = {r[0]: r[1:] for r in register_sources(spark, namespace)}
    assert report["src_po"] == ("src_po", True, True)
    assert report["src_part"] == (None, False, True)
    assert report["src_price"] == (None, False, False)
    assert len(report) == 12
    assert "src_part" in caplog.text


def test_schema_check(spark, namespace):
    spark.createDataFrame([(1, "x")], "PO_LINE_KEY bigint, po_key string").write.saveAsTable(f"{namespace}.src_po_line")
    rows = {(t, c): (p, ty) for t, c, p, ty in check_source_schemas(spark, namespace)}
    assert rows[("src_po_line", "po_line_key")] == (True, "bigint")
    assert rows[("src_po_line", "part_key")] == (False, None)
    assert rows[("src_release", "ship_date")] == (False, None)
    assert len(rows) == 41


def test_scan_source_requires_declared_columns(spark, tmp_path):
    good = spark.createDataFrame([(1, 2.5, "x")], "po_line_key bigint, price double, extra string")
    good.write.parquet(str(tmp_path / "src_price.parquet"))
    assert scan_source(spark, str(tmp_path), "src_price").columns == ["po_line_key", "price"]
    spark.createDataFrame([("1",)], "shipper_key string").write.parquet(str(tmp_path / "src_shipper.parquet"))
    with pytest.raises(SourceSchemaError):
        scan_source(spark, str(tmp_path), "src_shipper")


def test_register_folder_skips_absent_files(spark, tmp_path):
    spark.createDataFrame([(1, 2.5)], "po_line_key bigint, price double").write.parquet(str(tmp_path / "src_price.parquet"))
    ns = fresh("folder")
    assert register_folder(spark, str(tmp_path), ns) == ["src_price"]
    assert table_type(spark, f"{ns}.src_price") == "EXTERNAL"
    assert rows_of(spark.table(f"{ns}.src_price")) == bag([(1, 2.5)])


def test_replace_table_shows_the_new_version(spark, namespace):
    table = f"{namespace}.dim_part"
    first = replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), table, properties={"note": "first"})
    assert live_version(spark, table) == first
    assert stored_properties(spark, table)["note"] == "first"
    replace_table(spark.createDataFrame([(2.5,), (3.5,)], "x double"), table)
    assert old_versions(spark, table) == [first]
    assert read_stored(spark, table).columns == ["x"]
    assert rows_of(read_stored(spark, table)) == bag([(2.5,), (3.5,)])
    assert rows_of(read_stored_files(spark, table)) == bag([(2.5,), (3.5,)])


def test_replace_table_over_an_ordinary_table(spark, namespace):
    table = f"{namespace}.dim_part"
    spark.createDataFrame([("old",)], "s string").write.saveAsTable(table)
    replace_table(spark.createDataFrame([(7,)], "k int"), table)
    assert table_type(spark, table) == "VIEW"
    assert rows_of(read_stored(spark, table)) == bag([(7,)])


def test_failed_write_leaves_previous_table_readable(spark, namespace):
    table = f"{namespace}.dim_part"
    first = replace_table(spark.createDataFrame([(1,), (2,)], "k int"), table)
    broken = spark.createDataFrame([("1",), ("x",)], "k string").select(
        F.when(F.col("k") == "x", F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("k")).alias("k")
    )
    with pytest.raises(Exception):
        replace_table(broken, table)
    assert rows_of(read_stored(spark, table)) == bag([(1,), (2,)])
    assert live_version(spark, table) == first
    replace_table(spark.createDataFrame([(3,)], "k int"), table)
    assert rows_of(read_stored(spark, table)) == bag([(3,)])


def test_read_of_missing_table_fails(spark, namespace):
    with pytest.raises(LookupError):
        read_stored(spark, f"{namespace}.nothing")
    with pytest.raises(LookupError):
        read_stored_files(spark, f"{namespace}.nothing")


def test_version_names(spark):
    assert new_version("a.b.t").startswith("a.b.t__v")
    assert new_version("a.b.t") < new_version("a.b.t")
    with pytest.raises(ValueError):
        new_version("t")


def test_readers_outlive_two_replacements(spark, namespace):
    table = f"{namespace}.dim_part"
    replace_table(spark.createDataFrame([(1,)], "k int"), table)
    reader = read_stored(spark, table)
    for k in (2, 3):
        replace_table(spark.createDataFrame([(k,)], "k int"), table)
    assert rows_of(reader) == bag([(1,)])
    replace_table(spark.createDataFrame([(4,)], "k int"), table)
    assert len(old_versions(spark, table)) == 2


def test_unreadable_source_is_reported(spark, tmp_path):
    (tmp_path / "src_price.parquet").write_bytes(b"made up for the test: not a Parquet file")
    ns = fresh("broken")
    assert register_folder(spark, str(tmp_path), ns) == ["src_price"]
    report = {r[0]: r for r in register_sources(spark, ns)}
    assert report["src_price"][1:3] == ("src_price", False)
    assert report["src_po"][1:3] == (None, False)
