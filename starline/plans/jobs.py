"""Ready-to-run jobs over a folder of source exports.

Each job takes a Spark session and a folder holding the twelve sources as
``<name>.parquet`` and returns a DataFrame. The pure builders read the files directly
with their declared schemas. The catalog jobs first register the folder as a
namespace of external tables (no data is copied) and write their output tables to a
namespace in the session catalog's warehouse:

* sources: ``src_<digest of the folder path>``;
* outputs: ``star_<digest>_<application>``. The application id keeps a session whose
  catalog lives in memory from colliding with table folders an earlier session left
  in the warehouse; within one application every run replaces the same tables.

To run against real catalog namespaces instead, call ``starline.plans.refresh`` and
``starline.sources.catalog`` directly.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from starline.functions.casts import lax_int, lenient_double, safe_int
from starline.functions.labels import full_name, quarter_label
from starline.functions.measures import amount, quantity_remaining
from starline.operators.changes import apply_changes
from starline.operators.intervals import interval_join
from starline.operators.joins import key_join, lookup_key
from starline.operators.rows import distinct_rows, project, sort_nulls_first
from starline.plans import audits, backlog, baskets, reports
from starline.plans import sales_cube as cube
from starline.plans.dimensions import (
    DIMENSIONS,
    build_dimension,
    customer_dimension,
    part_dimension,
    po_dimension,
    release_dimension,
    shipper_dimension,
)
from starline.plans.fact import fact_from_sources
from starline.plans.fact_update import update_fact
from starline.plans.part_history import add_exports
from starline.plans.refresh import (
    refresh,
    refresh_dimensions,
    stored_row_counts,
)
from starline.plans.release_changes import follow_changes, latest_releases
from starline.sources.catalog import (
    bind_sources,
    check_source_schemas,
    default_allow_list,
    discover_sources,
    missing_sources,
    register_sources,
)
from starline.sources.files import read_folder, register_folder, scan_source
from starline.sources.schemas import SOURCES
from starline.sources.tables import read_stored, read_stored_files, replace_table, same_rows

_PROCESS_RUN = uuid.uuid4().hex[:12]


def _digest(folder: str) -> str:
    return hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]


def source_namespace(spark: SparkSession, folder: str) -> str:
    """Register the folder's sources as external tables and return their namespace."""
    namespace = f"src_{_digest(folder)}"
    register_folder(spark, folder, namespace)
    return namespace


def target_namespace(spark: SparkSession, folder: str) -> str:
    """The namespace this application writes the folder's star schema to."""
    try:
        app = spark.sparkContext.applicationId
    except Exception:
        app = _PROCESS_RUN
    return f"star_{_digest(folder)}_{re.sub(r'[^A-Za-z0-9]', '_', app).lower()}"


def _sources(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return read_folder(spark, folder, names or SOURCES)


def _dimensions(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: build_dimension(name, sources) for name in DIMENSIONS}


def _fact(spark: SparkSession, folder: str, ordered: bool = True) -> DataFrame:
    sources = _sources(spark, folder)
    return fact_from_sources(sources, _dimensions(sources), ordered=ordered)


def _rows(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# Table builders ---------------------------------------------------------------------------


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: distinct (ship-to number, address code) pairs."""
    return customer_dimension(scan_source(spark, folder, "src_customer_address"))


def dim_shipper(spark: SparkSession, folder: str) -> DataFrame:
    """Shipper dimension: shipments with the releases their lines carry and their freight."""
    s = _sources(spark, folder, "src_shipper", "src_shipper_line")
    return shipper_dimension(s["src_shipper"], s["src_shipper_line"])


def dim_po(spark: SparkSession, folder: str) -> DataFrame:
    """PO dimension: each PO with status, inside salesperson and order type."""
    s = _sources(spark, folder, "src_po", "src_po_status", "src_user", "src_po_type")
    return po_dimension(s["src_po"], s["src_po_status"], s["src_user"], s["src_po_type"])


def dim_part(spark: SparkSession, folder: str) -> DataFrame:
    """Part dimension: each part with its item number."""
    return part_dimension(scan_source(spark, folder, "src_part"))


def dim_release(spark: SparkSession, folder: str) -> DataFrame:
    """Release dimension: each scheduled delivery with numeric quantities."""
    return release_dimension(scan_source(spark, folder, "src_release"))


def fact_sales_release(spark: SparkSession, folder: str) -> DataFrame:
    """Sales-release fact, built lazily from the sources, ordered by ship date."""
    return _fact(spark, folder)


# Operators on the sources -------------------------------------------------------------------


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """PO columns selected, ordered and renamed as the PO dimension shows them."""
    po = scan_source(spark, folder, "src_po")
    return project(po, ["po_key", "order_no", ("order_date", "po_date"), ("customer_po", "po_no"), "note"])


def inner_join_cast_key(spark: SparkSession, folder: str) -> DataFrame:
    """PO lines inner-joined to releases on the release's line key read as an integer."""
    s = _sources(spark, folder, "src_po_line", "src_release")
    lines = s["src_po_line"].select("po_line_key")
    releases = s["src_release"].select("release_key", F.col("po_line_key").alias("r_line_text"))
    joined = key_join(releases, lines, "r_line_text", "po_line_key", "inner", cast="left",
                      hot="left", salt_by=["release_key"])
    return joined.select("po_line_key", "release_key")


def left_join_raw_key(spark: SparkSession, folder: str) -> DataFrame:
    """POs left-joined to users on the inside-sales number, keys compared as stored."""
    s = _sources(spark, folder, "src_po", "src_user")
    po = s["src_po"].select("po_key", "inside_sales")
    users = s["src_user"].select(F.col("user_no").alias("u_user_no"), "first_name", "last_name")
    return key_join(po, users, "inside_sales", "u_user_no", "left").select(
        "po_key", "inside_sales", "first_name", "last_name"
    )


def left_join_cast_key(spark: SparkSession, folder: str) -> DataFrame:
    """POs left-joined to statuses on the PO's text status key read as an integer."""
    s = _sources(spark, folder, "src_po", "src_po_status")
    po = s["src_po"].select("po_key", "po_status_key")
    statuses = s["src_po_status"].select(F.col("po_status_key").alias("s_status_key"), "po_status")
    return key_join(po, statuses, "po_status_key", "s_status_key", "left", cast="left").select(
        "po_key", "po_status_key", "po_status"
    )


def left_join_both_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments left-joined to shipment lines with both text keys read as integers."""
    s = _sources(spark, folder, "src_shipper", "src_shipper_line")
    headers = s["src_shipper"].select(F.col("shipper_key").alias("header_key"))
    lines = s["src_shipper_line"].select(F.col("shipper_key").alias("line_key"), "release_key")
    return key_join(headers, lines, "header_key", "line_key", "left", cast="both", hot="right",
                    salt_by=["release_key"])


def _period_points(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    s = _sources(spark, folder, "src_release", "src_period")
    points = s["src_release"].select("release_key", "ship_date")
    periods = s["src_period"].select(
        F.col("begin_date").alias("p_begin"), F.col("end_date").alias("p_end"), "period_display", "quarter_group"
    )
    return points, periods


def period_range_join(spark: SparkSession, folder: str) -> DataFrame:
    """Releases assigned to the fiscal periods holding their ship date (broadcast nested loop)."""
    points, periods = _period_points(spark, folder)
    joined = interval_join(points, periods, "ship_date", "p_begin", "p_end")
    return joined.select("release_key", "ship_date", "period_display", "quarter_group")


def binned_period_range_join(spark: SparkSession, folder: str, bin_days: int = 1) -> DataFrame:
    """The same period assignment computed as an equi-join on day bins of ``bin_days``."""
    points, periods = _period_points(spark, folder)
    joined = interval_join(points, periods, "ship_date", "p_begin", "p_end", bin_days=bin_days)
    return joined.select("release_key", "ship_date", "period_display", "quarter_group")


def dimension_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """PO lines with the part key taken from the part dimension (NULL when unknown)."""
    s = _sources(spark, folder, "src_po_line", "src_part")
    lines = s["src_po_line"].select("po_line_key", F.col("part_key").alias("l_part_text"))
    return lookup_key(lines, part_dimension(s["src_part"]), "l_part_text", "part_key", ["part_key"],
                      cast="left", hot="left", salt_by=["po_line_key"]).select("po_line_key", "part_key")


def distinct_address_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (address number, address code) rows of the customer addresses."""
    addresses = scan_source(spark, folder, "src_customer_address")
    return distinct_rows(addresses, ["customer_address_no", "customer_address_code"])


def sort_by_ship_date(spark: SparkSession, folder: str) -> DataFrame:
    """The release dimension globally ordered by ship date, NULLs first."""
    return sort_nulls_first(dim_release(spark, folder), "ship_date", ["release_key"])


def safe_int_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Each release's text line key read as a 32-bit integer, NULL when malformed."""
    r = scan_source(spark, folder, "src_release")
    return r.select("release_key", "po_line_key", safe_int("po_line_key", r.schema["po_line_key"].dataType).alias("line_key_int"))


def lenient_double_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Each release's text quantity read as a double, NULL when not a number."""
    r = scan_source(spark, folder, "src_release")
    return r.select("release_key", "quantity", lenient_double("quantity", r.schema["quantity"].dataType).alias("quantity_value"))


def legacy_key_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's text PO key read the lenient way, a fractional part dropped."""
    lines = scan_source(spark, folder, "src_po_line")
    return lines.select("po_line_key", "po_key", lax_int("po_key", lines.schema["po_key"].dataType).alias("po_key_int"))


def period_quarter_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each fiscal period with its quarter label 'Q<n>'."""
    p = scan_source(spark, folder, "src_period")
    return p.select("period_display", "quarter_group", quarter_label("quarter_group").alias("quarter"))


def concat_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's full name, 'first last', NULL when either part is NULL."""
    u = scan_source(spark, folder, "src_user")
    return u.select("user_no", full_name("first_name", "last_name").alias("full_name"))


def release_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Each release's remaining quantity and amount at each of its line's prices."""
    s = _sources(spark, folder, "src_release", "src_price")
    dim = release_dimension(s["src_release"])
    releases = dim.select(
        "release_key", F.col("po_line_key").alias("r_line_text"), "quantity_ordered", "quantity_shipped"
    )
    prices = s["src_price"].select(F.col("po_line_key").alias("p_line"), "price")
    joined = key_join(releases, prices, "r_line_text", "p_line", "left", cast="left",
                      hot="left", salt_by=["release_key"])
    return joined.select(
        "release_key",
        "quantity_ordered",
        "quantity_shipped",
        quantity_remaining("quantity_ordered", "quantity_shipped").alias("quantity_remaining"),
        "price",
        amount("quantity_ordered", "price").alias("amount"),
    )


# Catalog jobs ------------------------------------------------------------------------------

_DISCOVERY = StructType([StructField("table_name", StringType()), StructField("alias", StringType())])
_VIEWS = StructType([StructField("view_name", StringType()), StructField("table_name", StringType())])
_MISSING = StructType([StructField("source", StringType())])
_REGISTRATION = StructType([
    StructField("source", StringType()),
    StructField("table_name", StringType()),
    StructField("bound", BooleanType()),
    StructField("critical", BooleanType()),
])
_SCHEMA_CHECK = StructType([
    StructField("table_name", StringType()),
    StructField("column_name", StringType()),
    StructField("present", BooleanType()),
    StructField("data_type", StringType()),
])


def source_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """The allow-listed source tables found in the folder's namespace, with their aliases."""
    namespace = source_namespace(spark, folder)
    return _rows(spark, discover_sources(spark, namespace, default_allow_list()), _DISCOVERY)


def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The release source read whole with its declared schema."""
    return scan_source(spark, folder, "src_release")


def source_binding(spark: SparkSession, folder: str) -> DataFrame:
    """Session views registered for each discovered source, with the table each shows."""
    namespace = source_namespace(spark, folder)
    binding = bind_sources(spark, namespace, discover_sources(spark, namespace))
    return _rows(spark, sorted(binding.views.items()), _VIEWS)


def source_check(spark: SparkSession, folder: str) -> DataFrame:
    """Required sources (PO, PO line, part) that are not bound; empty when all are."""
    namespace = source_namespace(spark, folder)
    binding = bind_sources(spark, namespace, discover_sources(spark, namespace))
    return _rows(spark, [(m,) for m in missing_sources(binding.views)], _MISSING)


def source_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Discovery, binding and the required-source check in one report per allow-listed source."""
    namespace = source_namespace(spark, folder)
    return _rows(spark, register_sources(spark, namespace), _REGISTRATION)


def source_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Presence and type of every column the jobs read, per source."""
    namespace = source_namespace(spark, folder)
    return _rows(spark, check_source_schemas(spark, namespace), _SCHEMA_CHECK)


def stored_table_read(spark: SparkSession, folder: str) -> DataFrame:
    """Store the release dimension, then read it back by name.

    The read by name is checked against a load of the stored files with their format:
    both must give the same rows.
    """
    table = f"{target_namespace(spark, folder)}.dim_release"
    replace_table(dim_release(spark, folder), table)
    by_name = read_stored(spark, table)
    if not same_rows(by_name, read_stored_files(spark, table)):
        raise RuntimeError(f"{table}: the name and the files disagree on the rows")
    return by_name


def overwrite_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a stored part dimension whole with freshly built rows; returns it read back."""
    table = f"{target_namespace(spark, folder)}.dim_part"
    replace_table(dim_part(spark, folder), table)
    return read_stored(spark, table)


def dimension_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the five dimensions; returns each one's row count read back."""
    target = target_namespace(spark, folder)
    refresh_dimensions(spark, source_namespace(spark, folder), target)
    return stored_row_counts(spark, target)


def star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The full refresh: five dimensions stored, then the fact from them; returns the stored fact."""
    return refresh(spark, source_namespace(spark, folder), target_namespace(spark, folder))


def fact_delta_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact, then bring it up to date with the changes of its releases; returns it read back."""
    sources = _sources(spark, folder)
    dimensions = {name: build_dimension(name, sources) for name in DIMENSIONS if name != "dim_release"}
    table = f"{target_namespace(spark, folder)}.fact_by_month"
    update_fact(sources, dimensions, table)
    changes = scan_source(spark, folder, "src_release_change")
    changed = apply_changes(sources["src_release"], changes, "release_key", "change_no", "change_kind")
    update_fact({**sources, "src_release": changed}, dimensions, table)
    return read_stored(spark, table)


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history of the part dimension after all exports of the part master."""
    return add_exports(scan_source(spark, folder, "src_part_export"), f"{target_namespace(spark, folder)}.dim_part_history")


# Reports ---------------------------------------------------------------------------------


def release_open_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Per release: quantity still to ship, its worth at the line price, its fiscal period."""
    s = _sources(spark, folder, "src_po_line", "src_release", "src_price", "src_period")
    return audits.release_open_quantity(s["src_po_line"], s["src_release"], s["src_price"], s["src_period"])


def fact_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Releases counted by more than one fact row."""
    return audits.fact_fanout(_fact(spark, folder, ordered=False))


def dropped_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Releases the fact leaves out, with the reason."""
    s = _sources(spark, folder, "src_release", "src_po_line")
    return audits.dropped_releases(s["src_release"], s["src_po_line"])


def unassigned_ship_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Releases whose ship date lies in no fiscal period or in several."""
    s = _sources(spark, folder, "src_release", "src_period")
    return audits.unassigned_ship_dates(s["src_release"], s["src_period"])


def key_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per integer-read text key: rows, NULL rows and rows that can never match."""
    names = tuple(dict.fromkeys(t for t, _ in audits.INT_READ_KEYS))
    return audits.key_cast_failures(_sources(spark, folder, *names))


def overshipped_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Releases shipped beyond their ordered quantity."""
    return audits.overshipped_releases(scan_source(spark, folder, "src_release"))


def lines_without_release(spark: SparkSession, folder: str) -> DataFrame:
    """PO lines that no release names."""
    s = _sources(spark, folder, "src_po_line", "src_release")
    return audits.lines_without_release(s["src_po_line"], s["src_release"])


def price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """PO lines with more than one price row."""
    return audits.price_conflicts(scan_source(spark, folder, "src_price"))


def orphan_shipment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Shipment lines the shipper dimension drops for want of a header."""
    s = _sources(spark, folder, "src_shipper", "src_shipper_line")
    return audits.orphan_shipment_lines(s["src_shipper"], s["src_shipper_line"])


def fact_unresolved_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact key column, how many fact rows came back with it NULL."""
    return audits.fact_unresolved_keys(_fact(spark, folder, ordered=False))


def asof_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each release valued at the price in force when it ships."""
    return reports.valued_releases(read_folder(spark, folder, ["src_release", "src_po_line", "src_dated_price"]))


def period_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per fiscal period and quarter, each release counted once."""
    return reports.period_revenue(read_folder(spark, folder, [*SOURCES, "src_dated_price"]))


def customer_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Open quantity and value per ship-to customer."""
    return reports.customer_open_orders(read_folder(spark, folder, [*SOURCES, "src_dated_price"]))


def late_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Releases shipped after their due day, with totals per customer and part."""
    return reports.late_releases(read_folder(spark, folder))


def order_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    """Order book: each PO with what was ordered, shipped and is due next."""
    return reports.order_fulfilment(read_folder(spark, folder))


def release_freight(spark: SparkSession, folder: str) -> DataFrame:
    """Freight cost per release, split by shipped quantity."""
    return reports.release_freight(read_folder(spark, folder, ["src_shipper", "src_shipped_quantity"]))


def period_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Releases open at the end of each fiscal period, per part."""
    return backlog.period_backlog(read_folder(spark, folder))


def co_ordered_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of parts that are on the same orders more than now and then."""
    s = _sources(spark, folder, "src_po_line", "src_part")
    return baskets.co_ordered_parts(s["src_po_line"], s["src_part"])


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by customer, part and fiscal period, with all subtotals."""
    return cube.sales_cube(read_folder(spark, folder, [*SOURCES, "src_dated_price"]))


def release_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each release as its changes left it, the changes followed as a stream.

    Later calls in the same application go on from where the last one stopped.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    log = f"{warehouse}/{target_namespace(spark, folder)}_changes"
    return latest_releases(follow_changes(spark, f"{folder}/src_release_change*.parquet", log))
