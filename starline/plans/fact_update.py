"""Bringing the stored fact up to date after releases changed, without writing it all again.

The fact is stored in parts, one per month of ship date. With it goes a checksum of each
month's releases. An update computes the checksums anew, which reads the releases once and
returns a row per month; only months whose checksum differs are built and replaced. A
release that moved to another month changes both. If any other source has changed, every
month is built again.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starline.functions.casts import safe_int
from starline.operators.prefilter import candidates
from starline.operators.skew import DEFAULT_POLICY, SkewPolicy
from starline.plans.dimensions import build_dimension
from starline.plans.fact import fact_from_sources
from starline.plans.refresh import INPUTS_KEY, inputs_fingerprint
from starline.sources.parts import replace_parts
from starline.sources.schemas import typed_source
from starline.sources.tables import replace_table, stored_properties, table_type

log = logging.getLogger("starline")

MONTH, NO_DATE = "ship_month", "none"


def ship_month(date: Column | str) -> Column:
    """The part of the fact that a ship date belongs to, as ``yyyy-MM``."""
    return F.coalesce(F.date_format(F.to_date(date), "yyyy-MM"), F.lit(NO_DATE))


def month_checksums(releases: DataFrame) -> dict[str, str]:
    """Per ship month, the number of releases and a checksum that no order of rows changes."""
    row = F.xxhash64(*releases.columns)
    totals = releases.groupBy(ship_month("ship_date").alias("month")).agg(
        F.count("*").alias("n"), F.sum(row.cast("decimal(38,0)")).alias("rows")
    )
    return {r["month"]: f"{r['n']}:{r['rows']}" for r in totals.collect()}


def _checksum_table(table: str) -> str:
    return f"{table}_months"


def _stored_checksums(spark, table: str, others: str) -> dict[str, str] | None:
    """The checksums that the stored fact was built from; None if it must be built whole."""
    known = _checksum_table(table)
    if table_type(spark, table) is None or table_type(spark, known) is None:
        return None
    if stored_properties(spark, known).get(INPUTS_KEY) != others:
        return None
    return {r["month"]: r["checksum"] for r in spark.table(known).collect()}


def _near(rows: DataFrame, key: str, releases: DataFrame, release_column: str) -> DataFrame:
    """The rows without most of those whose key no release names in this column, read as an integer."""
    key_type = rows.schema[key].dataType
    if not isinstance(key_type, IntegralType):
        return rows
    named = safe_int(release_column, releases.schema[release_column].dataType).try_cast(key_type)
    return candidates(rows, key, releases.select(named.alias("named")).distinct())


def update_fact(
    sources: dict[str, DataFrame],
    dimensions: dict[str, DataFrame],
    table: str,
    *,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> list[str]:
    """Make the stored fact equal to one built anew from the sources; returns the months written.

    ``dimensions`` has all dimensions but ``dim_release``, which is built here from the
    releases of the changed months. The first call stores the whole fact. If a run stops
    before the checksums are stored, the next one replaces the same months again.
    """
    releases = typed_source(sources["src_release"], "src_release")
    spark = releases.sparkSession
    others = inputs_fingerprint({name: df for name, df in sources.items() if name != "src_release"})
    current, known = month_checksums(releases), _stored_checksums(spark, table, others)
    months = sorted(m for m in {*current, *(known or {})} if known is None or current.get(m) != known.get(m))
    if not months:
        return []
    changed, built = {**sources, "src_release": releases}, dict(dimensions)
    if known is not None:
        touched = releases.where(ship_month("ship_date").isin(months))
        changed["src_release"] = touched
        # Lines, prices and shipments of other releases can't be in these months.
        for name in ("src_po_line", "src_price"):
            changed[name] = _near(typed_source(sources[name], name), "po_line_key", touched, "po_line_key")
        built["dim_shipper"] = _near(dimensions["dim_shipper"], "release_key", touched, "release_key")
    built["dim_release"] = build_dimension("dim_release", changed, policy=policy)
    # A task has one range of ship dates, so a month has few files.
    fact = fact_from_sources(changed, built, part=(MONTH, ship_month("ship_date")), policy=policy)
    replace_parts(fact, table, MONTH, None if known is None else months)
    checksums = spark.createDataFrame([*current.items()], "month string, checksum string")
    replace_table(checksums.coalesce(1), _checksum_table(table), properties={INPUTS_KEY: others})
    log.info("stored %d months of %s", len(months), table)
    return months
