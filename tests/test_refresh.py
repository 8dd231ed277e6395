"""The stored refresh: ordering of writes, missing inputs, idempotence and restart."""

from __future__ import annotations

import uuid

import pytest

from conftest import bag, rows_of
from starline.plans import (
    DIMENSIONS,
    FACT,
    MissingTableError,
    fact_from_sources,
    refresh,
    refresh_dimensions,
    refresh_fact,
    resume_refresh,
)
from starline.plans.refresh import INPUTS_KEY, inputs_fingerprint, load_sources, store_dimension
from starline.sources import MissingSourceError, register_folder, replace_table, stored_properties
from starline.sources.tables import live_version, table_type
from test_golden import EXPECTED_FACT, golden_dimensions, golden_sources


def _namespaces(spark, tmp_path, drop=()):
    """Store the golden sources as Parquet tables of a fresh source namespace."""
    source, target = f"src_{uuid.uuid4().hex[:8]}", f"tgt_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {source}")
    for name, df in golden_sources(spark).items():
        if name not in drop:
            df.write.saveAsTable(f"{source}.{name}")
    return source, target


def test_refresh_stores_six_tables(spark, tmp_path):
    source, target = _namespaces(spark, tmp_path)
    fact = refresh(spark, source, target)
    assert rows_of(fact) == bag(EXPECTED_FACT)
    for name in (*DIMENSIONS, FACT):
        assert table_type(spark, f"{target}.{name}") == "VIEW"
    s = golden_sources(spark)
    for name, df in golden_dimensions(s).items():
        assert rows_of(spark.table(f"{target}.{name}")) == rows_of(df)


def test_refresh_twice_gives_the_same_tables(spark, tmp_path):
    source, target = _namespaces(spark, tmp_path)
    refresh(spark, source, target)
    once = {n: rows_of(spark.table(f"{target}.{n}")) for n in (*DIMENSIONS, FACT)}
    refresh(spark, source, target)
    twice = {n: rows_of(spark.table(f"{target}.{n}")) for n in (*DIMENSIONS, FACT)}
    assert once == twice


def test_missing_source_fails_before_any_write(spark, tmp_path):
    source, target = _namespaces(spark, tmp_path, drop=("src_price",))
    with pytest.raises(MissingSourceError) as err:
        refresh(spark, source, target)
    assert err.value.missing == ["src_price"]
    assert not spark.catalog.databaseExists(target) or not spark.catalog.listTables(target)


def test_fact_stage_needs_stored_dimensions(spark, tmp_path):
    source, target = _namespaces(spark, tmp_path)
    spark.sql(f"CREATE DATABASE {target}")
    with pytest.raises(MissingTableError):
        refresh_fact(spark, source, target)
    assert table_type(spark, f"{target}.{FACT}") is None
    refresh_dimensions(spark, source, target)
    assert rows_of(refresh_fact(spark, source, target)) == bag(EXPECTED_FACT)


def test_resume_after_a_stop_equals_a_clean_run(spark, tmp_path):
    source, target = _namespaces(spark, tmp_path)
    sources = load_sources(spark, source)
    fingerprint = inputs_fingerprint(sources)
    store_dimension(spark, sources, target, "dim_customer", fingerprint)
    # A dimension left by a run on other inputs, and part of a failed fact write.
    replace_table(sources["src_part"], f"{target}.dim_po", properties={INPUTS_KEY: "other-inputs"})
    sources["src_release"].write.saveAsTable(f"{target}.{FACT}__a")
    kept = live_version(spark, f"{target}.dim_customer")
    fact = resume_refresh(spark, source, target)
    assert rows_of(fact) == bag(EXPECTED_FACT)
    assert live_version(spark, f"{target}.dim_customer") == kept
    s = golden_sources(spark)
    for name, df in golden_dimensions(s).items():
        assert rows_of(spark.table(f"{target}.{name}")) == rows_of(df)
        assert stored_properties(spark, f"{target}.{name}")[INPUTS_KEY] == fingerprint
    # Nothing is left to do: a second resume rewrites nothing.
    before = {n: live_version(spark, f"{target}.{n}") for n in (*DIMENSIONS, FACT)}
    resume_refresh(spark, source, target)
    assert {n: live_version(spark, f"{target}.{n}") for n in (*DIMENSIONS, FACT)} == before


def test_fact_from_stored_equals_lazy_fact(spark, tmp_path):
    source, target = _namespaces(spark, tmp_path)
    stored = refresh(spark, source, target)
    s = golden_sources(spark)
    assert rows_of(stored) == rows_of(fact_from_sources(s, golden_dimensions(s)))


def test_new_export_under_the_same_names_is_read_and_rebuilt(spark, tmp_path):
    sources = golden_sources(spark)
    for name, df in sources.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    source, target = f"src_{uuid.uuid4().hex[:8]}", f"tgt_{uuid.uuid4().hex[:8]}"
    register_folder(spark, str(tmp_path), source)
    assert rows_of(refresh(spark, source, target)) == bag(EXPECTED_FACT)
    before = inputs_fingerprint(load_sources(spark, source))
    sources["src_po_line"].union(sources["src_po_line"]).write.mode("overwrite").parquet(f"{tmp_path}/src_po_line.parquet")
    register_folder(spark, str(tmp_path), source)
    assert inputs_fingerprint(load_sources(spark, source)) != before
    doubled = bag(EXPECTED_FACT) + bag(EXPECTED_FACT)
    assert rows_of(resume_refresh(spark, source, target)) == doubled
    assert rows_of(refresh(spark, source, target)) == doubled
