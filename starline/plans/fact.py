"""The sales-release fact.

One row per (PO line, release) pair whose keys match, where the release's text line
key is read as an integer, times every match of each lookup:

* the PO header, matched on its integer-read key against the line's PO key read
  leniently (``'5.0'`` finds PO 5), giving the ship-to number;
* the line's prices (a line with two prices gives two rows);
* the fiscal periods holding the ship date (overlapping periods give several rows);
* the part, PO, customer and shipper dimensions, from which the output keys are
  taken, so an unknown member gives a NULL key.

A lookup without a match gives one row with NULLs; nothing is de-duplicated, so
summing quantities or amounts over the fact can count a release more than once (the
fan-out audit lists such releases). Rows come ordered by ship date, NULLs first.

Plan shape, chosen for very large inputs:

* Every lookup that depends only on the PO line (header and customer, PO, part,
  price) is joined at line level *before* the releases are attached; lines are a
  fraction of the releases. The customer lookup is joined to the PO headers, at PO
  level, before they meet the lines. Left joins whose conditions touch only the line
  side commute with the line-release join, so the rows are the same.
* Release rows are shuffled whole once before the final order, by line. Shipments come to
  them there: a shuffle of the releases' keys alone finds the line of each shipment.
* Both lookups of a line's PO use one shuffle, by the PO key read leniently.
* No shuffle carries periods, which are looked up once the rows are where the final order
  has them, nor columns computed from others.
* Hot keys (a blanket order's line, a part on many lines, a ship-to on many POs) are
  counted on the source tables and salted; NULL keys of preserved sides are spread.
* Periods are joined by day bins against a broadcast copy of the (size-checked)
  calendar, so a release costs one hash probe, not one comparison per period.
* The final order adds the release key as a tie-breaker so one busy ship date, or all
  NULL ship dates, can be cut over several range partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starline.functions.casts import lax_int, safe_int
from starline.functions.labels import quarter_label
from starline.functions.measures import amount, quantity_remaining
from starline.operators.intervals import BROADCAST_ROWS, interval_join, keeps_points_in_place
from starline.operators.joins import key_join
from starline.operators.skew import DEFAULT_POLICY, SkewPolicy, hot_keys_many, replicate_rows, salt_rows, zero_salt
from starline.sources.schemas import typed_source

FACT_COLUMNS = (
    "po_key",
    "part_key",
    "customer_address_no",
    "shipper_key",
    "release_key",
    "quantity_ordered",
    "quantity_shipped",
    "quantity_remaining",
    "price",
    "amount",
    "ship_date",
    "customer_due_date",
    "period",
    "quarter",
)


def enriched_lines(
    po_line: DataFrame,
    po: DataFrame,
    price: DataFrame,
    part_dim: DataFrame,
    po_dim: DataFrame,
    customer_dim: DataFrame,
    *,
    hot_customers: DataFrame | None = None,
    hot_parts: DataFrame | None = None,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """PO lines with every line-level lookup of the fact attached.

    Columns ``f_line, f_po_key, f_part_key, f_customer, f_price``: the line key, and the
    PO key, part key, customer key and price as the fact reports them. ``hot_customers``
    and ``hot_parts`` are the hot ship-to numbers of the PO headers and the hot part
    keys of the lines, as ``hot_keys`` finds them.
    """
    po_key_type = po.schema["po_key"].dataType
    headers = po.select(
        safe_int("po_key", po_key_type).alias("s_po"),
        F.col("customer_address_no").alias("s_customer"),
        F.col("po_key").alias("s_po_text"),
    ).where(F.col("s_po").isNotNull())
    customers = customer_dim.select(F.col("customer_key").alias("c_key"))
    header_customer = key_join(
        headers, customers, "s_customer", "c_key", "left",
        hot="left", hot_table=hot_customers, salt_by=["s_po_text"], policy=policy,
    ).select("s_po", "c_key")

    line_po_type = po_line.schema["po_key"].dataType
    lines = po_line.select(
        F.col("po_line_key").alias("f_line"),
        lax_int("po_key", line_po_type).alias("l_po"),
        safe_int("po_key", line_po_type).isNotNull().alias("l_po_whole"),
        F.col("part_key").alias("l_part_text"),
    )
    lines = salt_rows(lines, "l_po", "l_salt", None, policy=policy)
    # PO header on int(header key) = lenient(line key), for the ship-to customer.
    header_customer = header_customer.withColumn("s_salt", zero_salt("s_po"))
    same_header = (F.col("l_po") == F.col("s_po")) & (F.col("l_salt") == F.col("s_salt"))
    lines = lines.join(header_customer, same_header, "left")
    # PO dimension on lenient(dimension key) = int(line key). A key that is an integer reads
    # the same leniently, so the lines are already where this join has them.
    pos = po_dim.select(
        F.col("po_key").alias("f_po_key"), lax_int("po_key", po_dim.schema["po_key"].dataType).alias("d_po")
    ).where(F.col("d_po").isNotNull())
    pos = pos.withColumn("d_salt", zero_salt("d_po"))
    same_po = (F.col("l_po") == F.col("d_po")) & (F.col("l_salt") == F.col("d_salt")) & F.col("l_po_whole")
    lines = lines.join(pos, same_po, "left").select("f_line", "l_part_text", "s_po", "c_key", "f_po_key")
    # Part dimension on part_key = int(line part key); one part can be on many lines.
    parts = part_dim.select(F.col("part_key").alias("f_part_key"))
    lines = key_join(
        lines, parts, "l_part_text", "f_part_key", "left", cast="left",
        hot="left", hot_table=hot_parts, salt_by=["f_line", "s_po", "f_po_key"], policy=policy,
    )
    # Prices last, on the plain line key (never NULL), so the lines leave this join
    # hash-partitioned by line and the line-release join can reuse that partitioning.
    prices = price.select(F.col("po_line_key").alias("p_line"), F.col("price").alias("f_price"))
    lines = lines.join(prices, F.col("f_line") == F.col("p_line"), "left")
    return lines.select(
        "f_line",
        "f_po_key",
        "f_part_key",
        F.col("c_key").alias("f_customer"),
        "f_price",
    )


def shipped_releases(
    release_dim: DataFrame, shipper_dim: DataFrame, hot_lines: DataFrame | None = None, *, policy: SkewPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Releases that can meet a line, with their shipments, partitioned by line.

    A release whose line key cannot be read as an integer can never meet a line, so
    it is dropped here, before any shuffle. The releases of
    ``hot_lines`` are split further, by ``r_salt``.
    """
    line_type = release_dim.schema["po_line_key"].dataType
    releases = release_dim.select(
        F.col("release_key").alias("r_release_key"),
        # In the type of the lines' own key: rows of another type would be placed elsewhere.
        safe_int("po_line_key", line_type).cast("bigint").alias("r_line"),
        F.col("quantity_ordered").alias("r_ordered"),
        F.col("quantity_shipped").alias("r_shipped"),
        F.col("ship_date").alias("r_ship_date"),
        F.col("due_date").alias("r_due_date"),
    ).where(F.col("r_line").isNotNull())
    place = ["r_line"]
    if hot_lines is not None:
        releases = salt_rows(releases, "r_line", "r_salt", hot_lines, [F.col("r_release_key")], spread_nulls=False, policy=policy)
        place.append("r_salt")
    release_key = safe_int("r_release_key", release_dim.schema["release_key"].dataType)
    # Each key once for each place, so that repeated releases don't multiply their shipments.
    keys = releases.select(release_key.alias("k_release"), *place).where(F.col("k_release").isNotNull()).repartition("k_release").distinct()
    shipment_key = lax_int("release_key", shipper_dim.schema["release_key"].dataType)
    shipments = shipper_dim.select(shipment_key.alias("h_release"), F.struct("shipper_key").alias("h_shipment"))
    placed = keys.join(shipments, F.col("k_release") == F.col("h_release")).drop("h_release")
    # Gathered by a window, as a join by line and release would shuffle both by the two keys,
    # and then the releases once more to meet the lines.
    both = releases.unionByName(placed, allowMissingColumns=True).repartition(*place)
    both = both.withColumn("k_release", F.coalesce("k_release", release_key))
    of_release = F.collect_list("h_shipment").over(Window.partitionBy(*place, "k_release"))
    joined = both.withColumn("r_shipments", of_release).where(F.col("h_shipment").isNull())
    joined = joined.withColumn("r_shipment", F.explode_outer("r_shipments"))
    return joined.withColumn("r_shipper_key", F.col("r_shipment.shipper_key")).drop("k_release", "h_shipment", "r_shipments", "r_shipment")


def sales_release_fact(
    po_line: DataFrame,
    release_dim: DataFrame,
    po: DataFrame,
    price: DataFrame,
    period: DataFrame,
    part_dim: DataFrame,
    po_dim: DataFrame,
    customer_dim: DataFrame,
    shipper_dim: DataFrame,
    *,
    ordered: bool = True,
    part: tuple[str, Column] | None = None,
    period_bin_days: int | None = 1,
    broadcast_rows: int = BROADCAST_ROWS,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """The sales-release fact from the line, PO, price and period sources and four dimensions.

    ``ordered=False`` skips the final sort, for callers that aggregate the rows.
    ``part`` names and computes one more column, which rises with the ship date; each task's
    rows are ordered by it first. ``period_bin_days=None`` assigns periods with a broadcast
    nested loop instead of bins.
    """
    line_type = release_dim.schema["po_line_key"].dataType
    hot = hot_keys_many(
        {
            "customers": (po, "customer_address_no"),
            "parts": (po_line, safe_int("part_key", po_line.schema["part_key"].dataType)),
            "lines": (release_dim, safe_int("po_line_key", line_type)),
        },
        policy,
    )
    lines = enriched_lines(
        po_line, po, price, part_dim, po_dim, customer_dim,
        hot_customers=hot["customers"], hot_parts=hot["parts"], policy=policy,
    )
    releases = shipped_releases(release_dim, shipper_dim, hot["lines"], policy=policy)
    same_line = F.col("r_line") == F.col("f_line")
    if hot["lines"] is not None:
        lines = replicate_rows(lines, "f_line", "f_salt", hot["lines"])
        same_line = same_line & (F.col("r_salt") == F.col("f_salt"))
    joined = releases.join(lines, same_line, "inner")
    periods = period.select(
        F.col("begin_date").alias("c_begin"),
        F.col("end_date").alias("c_end"),
        F.col("period_display").alias("r_period"),
        F.col("quarter_group").alias("r_quarter_group"),
    )
    rows = joined.select(
        F.col("f_po_key").alias("po_key"),
        F.col("f_part_key").alias("part_key"),
        F.col("f_customer").alias("customer_address_no"),
        F.col("r_shipper_key").alias("shipper_key"),
        F.col("r_release_key").alias("release_key"),
        F.col("r_ordered").alias("quantity_ordered"),
        F.col("r_shipped").alias("quantity_shipped"),
        F.col("f_price").alias("price"),
        F.col("r_ship_date").alias("ship_date"),
        F.col("r_due_date").alias("customer_due_date"),
    )

    def with_periods(rows: DataFrame) -> DataFrame:
        return interval_join(
            rows, periods, "ship_date", "c_begin", "c_end",
            bin_days=period_bin_days, broadcast_rows=broadcast_rows, policy=policy,
        )

    if not ordered:
        rows = with_periods(rows)
    else:
        # Ranges first and their order last: a sort below a join would be dropped.
        ranges = F.col("ship_date").asc_nulls_first(), F.col("release_key").asc_nulls_first()
        if keeps_points_in_place(periods, "c_begin", "c_end", bin_days=period_bin_days, broadcast_rows=broadcast_rows):
            rows = with_periods(rows.repartitionByRange(*ranges))
        else:
            rows = with_periods(rows).repartitionByRange(*ranges)
        if part is not None:
            rows = rows.withColumn(*part)
        rows = rows.sortWithinPartitions(*([part[0]] if part else []), *ranges)
    computed = {
        "quantity_remaining": quantity_remaining("quantity_ordered", "quantity_shipped"),
        "amount": amount("quantity_ordered", "price"),
        "period": F.col("r_period"),
        "quarter": quarter_label("r_quarter_group"),
    }
    columns = [computed[c].alias(c) if c in computed else c for c in FACT_COLUMNS]
    return rows.select(*columns, *([part[0]] if ordered and part else []))


def fact_from_sources(
    sources: dict[str, DataFrame],
    dimensions: dict[str, DataFrame],
    **options,
) -> DataFrame:
    """The fact from mappings of source name and dimension name to DataFrame.

    Numbers and times of the sources may be text.
    """
    typed = {name: typed_source(sources[name], name) for name in ("src_po_line", "src_po", "src_price", "src_period")}
    return sales_release_fact(
        typed["src_po_line"],
        dimensions["dim_release"],
        typed["src_po"],
        typed["src_price"],
        typed["src_period"],
        dimensions["dim_part"],
        dimensions["dim_po"],
        dimensions["dim_customer"],
        dimensions["dim_shipper"],
        **options,
    )
