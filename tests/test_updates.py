"""Updates of stored tables: months of the fact, history of parts, changed and text sources."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import bag, rows_of
from starline.operators import SkewPolicy, apply_changes, asof_join
from starline.operators.prefilter import candidates
from starline.plans import DIMENSIONS, build_dimension, fact_from_sources, refresh, resume_refresh
from starline.plans.fact_update import update_fact
from starline.plans.part_history import add_export
from starline.plans.refresh import inputs_fingerprint, load_sources
from starline.plans.release_changes import follow_changes, latest_releases
from starline.sources import read_stored, replace_table, scan_source
from starline.sources.parts import part_versions, read_parts, replace_parts
from starline.sources.tables import RENAMED_KEY, new_version, old_versions, same_rows
from test_golden import EXPECTED_FACT, golden_sources


def _table(spark, name: str) -> str:
    spark.sql("CREATE DATABASE IF NOT EXISTS updates")
    return f"updates.{name}_{uuid.uuid4().hex[:8]}"


def _files(df) -> set[str]:
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}


@pytest.mark.parametrize("policy", [SkewPolicy(), SkewPolicy(hot_rows=20)], ids=["plain", "hot"])
def test_asof_join_matches_a_plain_search(spark, policy):
    rng = random.Random(1)
    day = dt.datetime(2024, 1, 1)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *(day + dt.timedelta(rng.randrange(9)) for _ in range(9))])) for i in range(300)]
    entries = [(rng.choice([1, 2, 4, None]), day + dt.timedelta(rng.randrange(9)), rng.choice([None, 1.0, 2.0, 3.0])) for _ in range(40)]
    entries += entries[:5] + [(1, None, 9.0)]
    wanted = []
    for i, key, at in rows:
        found = [e for e in entries if None not in (key, at, e[0], e[1]) and e[0] == key and e[1] <= at]
        best = max(found, key=lambda e: (e[1], e[2] is not None, e[2] or 0), default=(None, None, None))
        wanted.append((i, key, at, *best))
    joined = asof_join(
        spark.createDataFrame(rows, "id int, k int, at timestamp_ntz"),
        spark.createDataFrame(entries, "entry_k int, since timestamp_ntz, price double"),
        "k", "entry_k", "at", "since", policy=policy,
    )
    assert rows_of(joined) == bag(wanted)


def test_changes_apply_once_in_any_order(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    log = [(1, "update", "a", 9), (3, "update", "a", 7), (2, "delete", "a", None), (5, "delete", "b", None), (4, "insert", "b", 5),
           (6, "insert", "d", 8), (6, "insert", "d", 8), (7, "delete", "e", None)]
    changes = spark.createDataFrame(log[::-1], "n int, what string, k string, v int")
    once = apply_changes(rows, changes, "k", "n", "what")
    assert rows_of(once) == bag([("a", 7), ("c", 3), ("d", 8)])
    assert rows_of(apply_changes(once, changes, "k", "n", "what")) == rows_of(once)


def test_only_rows_that_may_have_changed_are_compared(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
    rows = rows.union(spark.createDataFrame([(None, 2), ("7", 3)], "k string, v int"))
    keys = spark.range(0, 20_000, 100).select(F.col("id").cast("string").alias("changed"))
    found = candidates(rows, "k", keys)
    assert {r["changed"] for r in keys.collect()} <= {r["k"] for r in found.collect()}
    assert found.count() < 400
    changes = keys.select(F.lit(1).alias("n"), F.lit("delete").alias("what"), F.col("changed").alias("k"), F.lit(0).alias("v"))
    assert apply_changes(rows, changes, "k", "n", "what").count() == 20_002 - 200


def test_parts_are_replaced_alone(spark, monkeypatch):
    table = _table(spark, "parts")

    def rows(*values):
        return spark.createDataFrame(list(values), "v int, part string")

    replace_parts(rows((1, "a"), (2, "b"), (3, "it's")), table, "part")
    untouched = _files(spark.table(table).where("v = 2"))
    replace_parts(rows((10, "a")), table, "part", ["a", "it's"])
    assert rows_of(spark.table(table)) == bag([(10,), (2,)])
    assert _files(spark.table(table).where("v = 2")) == untouched
    assert rows_of(read_parts(spark, table, "part", ["a"])) == bag([(10, "a")])
    assert not old_versions(spark, table)
    monkeypatch.setattr("starline.sources.parts.MOST_VERSIONS", 2)
    replace_parts(rows((20, "c")), table, "part", ["c"])
    assert len(part_versions(spark, table)) == 1 and len(old_versions(spark, table)) == 2
    assert rows_of(spark.table(table)) == bag([(10,), (2,), (20,)])


def test_fact_update_writes_only_changed_months(spark, tmp_path):
    def stored(sources: dict, name: str) -> dict:
        for source, df in sources.items():
            df.write.parquet(f"{tmp_path}/{name}/{source}")
        return {source: spark.read.parquet(f"{tmp_path}/{name}/{source}") for source in sources}

    sources, table = stored(golden_sources(spark), "one"), _table(spark, "fact")
    dimensions = {d: build_dimension(d, sources) for d in DIMENSIONS if d != "dim_release"}
    assert len(update_fact(sources, dimensions, table)) == 3
    assert rows_of(read_stored(spark, table)) == bag(EXPECTED_FACT)
    assert update_fact(sources, dimensions, table) == []
    february = _files(read_stored(spark, table).where("ship_date >= '2024-02-01'"))
    log = [(1, "update", "1000", "1", dt.datetime(2024, 1, 30), None, "11", "4"), (2, "insert", "1009", "3", None, None, "2", "1")]
    schema = "n int, what string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sources["src_release"].schema)
    releases = apply_changes(sources["src_release"], spark.createDataFrame(log, schema), "release_key", "n", "what")
    changed = {**sources, "src_release": releases}
    assert update_fact(changed, dimensions, table) == ["2024-01", "none"]
    clean = fact_from_sources(changed, {d: build_dimension(d, changed) for d in DIMENSIONS})
    assert rows_of(read_stored(spark, table)) == rows_of(clean) != bag(EXPECTED_FACT)
    assert _files(read_stored(spark, table).where("ship_date >= '2024-02-01'")) == february
    # Any other source concerns every month.
    prices = stored({"src_price": sources["src_price"].withColumn("price", F.lit(1.0))}, "two")
    assert len(update_fact({**changed, **prices}, dimensions, table)) == 3


def _shuffles_of(node, column: str) -> int:
    """How many shuffles of a physical plan carry the column."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return _shuffles_of(node.initialPlan(), column)
    below = sum(_shuffles_of(node.children().apply(i), column) for i in range(node.children().size()))
    return below + (node.nodeName() == "Exchange" and f"{column}#" in node.output().mkString(","))


def test_releases_are_shuffled_whole_once_to_meet_lines_and_shipments(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sources = golden_sources(spark)
        fact = fact_from_sources(sources, {d: build_dimension(d, sources) for d in DIMENSIONS}, ordered=False)
        assert _shuffles_of(fact._jdf.queryExecution().executedPlan(), "r_ship_date") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_every_export_can_be_rebuilt_from_the_history(spark):
    rng, table = random.Random(3), _table(spark, "history")
    schema = "part_key bigint, part_no string, name string, revision string"
    exports = {
        dt.datetime(2024, month, 1): [(rng.randrange(12), "P", rng.choice([None, "nut"]), rng.choice(["A", "B", None])) for _ in range(15)]
        for month in range(1, 7)
    }
    for at, rows in exports.items():
        add_export(spark.createDataFrame(rows, schema), at, table)
        add_export(spark.createDataFrame(rows[:1], schema), at, table)  # A repeated run changes nothing.
    history = read_stored(spark, table)
    for at, rows in exports.items():
        then = history.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        assert rows_of(then.select("part_key", "part_no", "name", "revision")) == bag(set(rows))


def _as_text(df):
    """Every number and time as text, NULL as 'n/a', made up to stand for an untyped export."""
    return df.select(*[
        F.col(f.name) if f.dataType.simpleString() == "string" else F.coalesce(F.col(f.name).cast("string"), F.lit("n/a")).alias(f.name)
        for f in df.schema
    ])


def test_fact_from_text_sources(spark, ansi):
    sources = {name: _as_text(df) for name, df in golden_sources(spark).items()}
    for name in ("src_price", "src_po_line"):
        unreadable = sources[name].limit(1).select(*[F.lit("n/a").alias(c) for c in sources[name].columns])
        sources[name] = sources[name].unionByName(unreadable)
    fact = fact_from_sources(sources, {d: build_dimension(d, sources) for d in DIMENSIONS})
    assert rows_of(fact) == bag(EXPECTED_FACT)
    assert dict(fact.dtypes)["ship_date"] == "timestamp_ntz"


def test_refresh_reads_files_that_were_replaced(spark, tmp_path):
    source, target = f"src_{uuid.uuid4().hex[:8]}", f"tgt_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {source}")
    sources = golden_sources(spark)
    for name, df in sources.items():
        df.write.parquet(f"{tmp_path}/{name}")
        spark.catalog.createTable(f"{source}.{name}", path=f"{tmp_path}/{name}", source="parquet")
    assert rows_of(refresh(spark, source, target)) == bag(EXPECTED_FACT)
    for name, df in sources.items():
        df.union(df if name == "src_po_line" else df.limit(0)).write.mode("overwrite").parquet(f"{tmp_path}/{name}")
    assert rows_of(refresh(spark, source, target)) == bag(EXPECTED_FACT) + bag(EXPECTED_FACT)


def test_restart_with_an_empty_source_keeps_the_dimensions(spark):
    source, target = f"src_{uuid.uuid4().hex[:8]}", f"tgt_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {source}")
    for name, df in golden_sources(spark).items():
        (df.limit(0) if name == "src_price" else df).write.saveAsTable(f"{source}.{name}")
    assert inputs_fingerprint(load_sources(spark, source)) == inputs_fingerprint(load_sources(spark, source))
    refresh(spark, source, target)
    before = {d: spark.sql(f"SHOW TBLPROPERTIES {target}.{d}").collect() for d in DIMENSIONS}
    resume_refresh(spark, source, target)
    assert {d: spark.sql(f"SHOW TBLPROPERTIES {target}.{d}").collect() for d in DIMENSIONS} == before


def test_direct_refresh_writes_ordinary_tables(spark):
    source, target = f"src_{uuid.uuid4().hex[:8]}", f"tgt_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {source}")
    for name, df in golden_sources(spark).items():
        df.write.saveAsTable(f"{source}.{name}")
    assert rows_of(refresh(spark, source, target, direct=True)) == bag(EXPECTED_FACT)
    assert {t.tableType for t in spark.catalog.listTables(target) if not t.isTemporary} == {"MANAGED"}


def test_table_of_a_killed_run_is_shown_again(spark):
    table = _table(spark, "renamed")
    spark.range(3).write.saveAsTable(table)
    # The state that a run leaves when it is killed between renaming the table and creating the view.
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{RENAMED_KEY}' = '{table}')")
    spark.sql(f"ALTER TABLE {table} RENAME TO {new_version(table)}")
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(2).select(F.raise_error(F.lit("made to fail")).alias("id")), table)
    assert read_stored(spark, table).count() == 3
    replace_table(spark.range(5), table)
    assert read_stored(spark, table).count() == 5


def test_same_rows_counts_copies(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a int, b string")
    assert same_rows(rows, rows.orderBy(F.desc("a")))
    assert not same_rows(rows, rows.distinct())
    assert not same_rows(rows, rows.where("a = 2").union(rows.where("a = 2")).union(rows.limit(1)))


def test_followed_changes_survive_stops_and_any_order(spark, data_dir, tmp_path):
    changes = scan_source(spark, str(data_dir / "odd"), "src_release_change")
    whole = rows_of(latest_releases(changes))
    arriving, log = str(tmp_path / "arriving"), str(tmp_path / "log")
    # The latest changes arrive first, and every batch brings some changes again.
    for part in (2, 1, 0):
        arrived = changes.where((F.col("change_no") % 3 == part) | (F.col("change_no") % 10 == 0))
        arrived.repartition(2).write.mode("append").parquet(arriving)
        logged = follow_changes(spark, arriving, log, files_per_batch=1)
    assert rows_of(latest_releases(logged)) == whole
    before = logged.count()
    assert follow_changes(spark, arriving, log).count() == before
