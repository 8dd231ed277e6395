"""Data-quality reports on the sources and the fact.

The star schema keeps every row the joins produce and drops only what cannot match,
so its totals depend on the dirt in the sources. These reports say where: which
releases and lines the fact leaves out and why, which releases it counts more than
once, which keys cannot be read, which ship dates have no single fiscal period.
Each is a distributed Spark job over whole tables; counts are pre-aggregated before
any shuffle, and hot keys are salted as in the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.functions.casts import int_key_failed, safe_int
from starline.functions.labels import quarter_label
from starline.functions.measures import amount, quantity_remaining
from starline.operators.intervals import BROADCAST_ROWS, interval_coverage, interval_join
from starline.operators.joins import key_join
from starline.operators.skew import DEFAULT_POLICY, SkewPolicy, hot_keys
from starline.plans.dimensions import release_dimension

# The text keys the jobs read as integers, as (table, column).
INT_READ_KEYS = (
    ("src_shipper", "shipper_key"),
    ("src_shipper_line", "shipper_key"),
    ("src_po", "po_status_key"),
    ("src_po", "po_key"),
    ("src_po_line", "po_key"),
    ("src_po_line", "part_key"),
    ("src_release", "po_line_key"),
    ("src_release", "release_key"),
)

FACT_KEYS = ("part_key", "po_key", "customer_address_no", "shipper_key")


def _line_key(release: DataFrame, name: str) -> DataFrame:
    return release.withColumn(name, safe_int("po_line_key", release.schema["po_line_key"].dataType))


def release_open_quantity(
    po_line: DataFrame,
    release: DataFrame,
    price: DataFrame,
    period: DataFrame,
    *,
    period_bin_days: int | None = 1,
    broadcast_rows: int = BROADCAST_ROWS,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Per release that meets a line: quantity still to ship, its worth, its fiscal period.

    Columns ``release_key, po_line_key, quantity_ordered, quantity_shipped,
    quantity_remaining, price, amount, ship_date, period, quarter``; one row per
    matching price and period, NULLs where none matches.
    """
    lines = po_line.select(F.col("po_line_key").alias("o_line"))
    prices = price.select(F.col("po_line_key").alias("o_price_line"), F.col("price").alias("o_price"))
    priced = key_join(lines, prices, "o_line", "o_price_line", "left", policy=policy).drop("o_price_line")
    dim = release_dimension(release)
    releases = _line_key(dim, "o_release_line").where(F.col("o_release_line").isNotNull())
    hot = hot_keys(releases, "o_release_line", policy)
    joined = key_join(
        releases.select("release_key", "o_release_line", "quantity_ordered", "quantity_shipped", "ship_date"),
        priced, "o_release_line", "o_line", "inner",
        hot="left", hot_table=hot, salt_by=["release_key"], policy=policy,
    )
    periods = period.select(
        F.col("begin_date").alias("o_begin"), F.col("end_date").alias("o_end"),
        F.col("period_display").alias("period"), F.col("quarter_group").alias("o_quarter"),
    )
    with_period = interval_join(
        joined, periods, "ship_date", "o_begin", "o_end",
        bin_days=period_bin_days, broadcast_rows=broadcast_rows, policy=policy,
    )
    return with_period.select(
        "release_key",
        F.col("o_line").alias("po_line_key"),
        "quantity_ordered",
        "quantity_shipped",
        quantity_remaining("quantity_ordered", "quantity_shipped").alias("quantity_remaining"),
        F.col("o_price").alias("price"),
        amount("quantity_ordered", "o_price").alias("amount"),
        "ship_date",
        "period",
        quarter_label("o_quarter").alias("quarter"),
    )


def fact_fanout(fact: DataFrame) -> DataFrame:
    """``(release_key, fact_rows)`` for releases carried by more than one fact row."""
    return (
        fact.groupBy("release_key")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
        .where(F.col("fact_rows") > 1)
    )


def dropped_releases(release: DataFrame, po_line: DataFrame, *, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Releases that meet no PO line: ``release_key, po_line_key, reason``.

    ``reason`` is ``'bad_key'`` when the line key cannot be read as an integer, else
    ``'no_line'``.
    """
    releases = _line_key(release.select("release_key", "po_line_key"), "d_release_line")
    lines = po_line.select(F.col("po_line_key").alias("d_line")).distinct()
    joined = key_join(
        releases, lines, "d_release_line", "d_line", "left",
        hot="left", salt_by=["release_key"], policy=policy,
    )
    return joined.where(F.col("d_line").isNull()).select(
        "release_key",
        "po_line_key",
        F.when(F.col("d_release_line").isNull(), F.lit("bad_key")).otherwise(F.lit("no_line")).alias("reason"),
    )


def unassigned_ship_dates(
    release: DataFrame, period: DataFrame, *, broadcast_rows: int = BROADCAST_ROWS, policy: SkewPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Releases whose ship date lies in no fiscal period or in several: ``release_key, ship_date, periods``."""
    points = release.select("release_key", "ship_date")
    covered = interval_coverage(
        points, period, "ship_date", "begin_date", "end_date",
        count_name="periods", broadcast_rows=broadcast_rows, policy=policy,
    )
    return covered.where(F.col("periods") != 1)


def key_cast_failures(sources: dict[str, DataFrame]) -> DataFrame:
    """Per integer-read text key: ``table_name, column_name, total_rows, null_rows, failed_rows``.

    ``failed_rows`` counts non-NULL values that can never match because they are not
    integer text in the 32-bit range. One aggregation pass per table.
    """
    by_table: dict[str, list[str]] = {}
    for table, column in INT_READ_KEYS:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, columns in by_table.items():
        df = sources[table]
        aggs = [F.count(F.lit(1)).alias("total_rows")]
        for i, c in enumerate(columns):
            dtype = df.schema[c].dataType
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{i}"))
            aggs.append(F.count_if(int_key_failed(c, dtype)).alias(f"failed_{i}"))
        totals = df.agg(*aggs)
        rows = F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"null_{i}").alias("null_rows"),
                F.col(f"failed_{i}").alias("failed_rows"),
            )
            for i, c in enumerate(columns)
        ])
        parts.append(
            totals.select(F.lit(table).alias("table_name"), "total_rows", F.explode(rows).alias("k")).select(
                "table_name", "k.column_name", "total_rows", "k.null_rows", "k.failed_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overshipped_releases(release: DataFrame) -> DataFrame:
    """Releases shipped beyond their ordered quantity, with the negative remainder."""
    dim = release_dimension(release)
    return dim.where(F.col("quantity_shipped") > F.col("quantity_ordered")).select(
        "release_key",
        "quantity_ordered",
        "quantity_shipped",
        quantity_remaining("quantity_ordered", "quantity_shipped").alias("quantity_remaining"),
    )


def lines_without_release(po_line: DataFrame, release: DataFrame) -> DataFrame:
    """PO lines that no release names: ``po_line_key, po_key, part_key`` as stored.

    The releases' line keys are de-duplicated before the shuffle, so a line with very
    many releases sends one key per task, then an anti join keeps the unnamed lines.
    """
    named = (
        _line_key(release.select("po_line_key"), "w_line")
        .select("w_line")
        .where(F.col("w_line").isNotNull())
        .distinct()
    )
    lines = po_line.select("po_line_key", "po_key", "part_key")
    return lines.join(named, lines["po_line_key"] == named["w_line"], "left_anti")


def price_conflicts(price: DataFrame) -> DataFrame:
    """PO lines with two or more price rows: ``po_line_key, price_rows, distinct_prices``."""
    return (
        price.groupBy("po_line_key")
        .agg(F.count(F.lit(1)).alias("price_rows"), F.countDistinct("price").alias("distinct_prices"))
        .where(F.col("price_rows") >= 2)
    )


def orphan_shipment_lines(
    shipper: DataFrame, shipper_line: DataFrame, *, policy: SkewPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Shipment lines whose key matches no shipment header: ``shipper_key, release_key``."""
    key_type = shipper.schema["shipper_key"].dataType
    headers = (
        shipper.select(safe_int("shipper_key", key_type).alias("o_header"))
        .where(F.col("o_header").isNotNull())
        .distinct()
    )
    lines = shipper_line.select("shipper_key", "release_key")
    joined = key_join(lines, headers, "shipper_key", "o_header", "left", cast="left", hot="left", policy=policy)
    return joined.where(F.col("o_header").isNull()).select("shipper_key", "release_key")


def fact_unresolved_keys(fact: DataFrame) -> DataFrame:
    """Per fact key column: ``key_column, fact_rows, null_rows`` (rows whose key came back NULL)."""
    totals = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        *[F.count_if(F.col(k).isNull()).alias(f"null_{k}") for k in FACT_KEYS],
    )
    rows = F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(f"null_{k}").alias("null_rows")) for k in FACT_KEYS])
    return totals.select("fact_rows", F.explode(rows).alias("k")).select("k.key_column", "fact_rows", "k.null_rows")
