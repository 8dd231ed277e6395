"""Sales reports straight from the sources, in which every release counts once.

The fact repeats a release for every price, shipment and copy of its PO. These reports
take one price per release, the one in force on its ship date, and join customers and
periods as distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.functions.casts import lax_int, lenient_double, safe_int
from starline.functions.labels import quarter_label
from starline.functions.measures import amount
from starline.operators.asof import asof_join
from starline.operators.intervals import interval_join
from starline.operators.joins import key_join
from starline.operators.skew import hot_keys
from starline.plans.dimensions import po_dimension


def _releases(sources: dict[str, DataFrame]) -> DataFrame:
    """The releases of existing PO lines, with readable quantities and their line's PO and part."""
    releases = sources["src_release"].select(
        "release_key",
        safe_int("po_line_key").alias("line"),
        "ship_date",
        "due_date",
        lenient_double("quantity").alias("ordered"),
        lenient_double("quantity_shipped").alias("shipped"),
    )
    lines = sources["src_po_line"].select(
        F.col("po_line_key").alias("of_line"), lax_int("po_key").alias("po"), safe_int("part_key").alias("part")
    )
    return key_join(releases, lines, "line", "of_line", "inner", hot="left").drop("of_line")


def _priced(releases: DataFrame, prices: DataFrame) -> DataFrame:
    """The releases with `price`: the line's latest by ship date, of equal dates the highest, else NULL."""
    known = prices.where("price is not null").select(
        F.col("po_line_key").alias("priced_line"), "effective_from", F.col("price").alias("any_price")
    )
    in_force = F.col("effective_from") <= F.col("ship_date")
    joined = key_join(releases, known, "line", "priced_line", "left", hot="left", extra=in_force)
    latest = F.max(F.when(F.col("any_price").isNotNull(), F.struct("effective_from", "any_price")))
    return joined.groupBy(*releases.columns).agg(latest["any_price"].alias("price"))


def valued_releases(
    sources: dict[str, DataFrame], lines: DataFrame | None = None, keep: tuple[str, ...] = ("release_key",)
) -> DataFrame:
    """Each release of a known PO line, valued at the line's price in force when it ships.

    That is the latest dated price up to the ship date, of equal dates the highest. `lines`
    may give the PO lines by `po_line_key`, with further columns that their releases get;
    `keep` names the columns of the releases to keep besides ship date and quantity.
    """
    releases = sources["src_release"].select(
        *keep, safe_int("po_line_key").alias("line"), "ship_date", lenient_double("quantity").alias("quantity_ordered")
    ).where("line is not null")
    lines = sources["src_po_line"].select("po_line_key") if lines is None else lines
    prices = sources["src_dated_price"].where("price is not null").withColumnRenamed("po_line_key", "priced_line")
    hot = hot_keys(releases, "line")
    priced = asof_join(releases, prices, "line", "priced_line", "ship_date", "effective_from", hot_table=hot)
    # Lines come last, so that their further columns aren't sorted with the prices.
    known = key_join(priced.drop("priced_line"), lines, "line", "po_line_key", "inner", hot="left", hot_table=hot)
    return known.select(
        *keep, "po_line_key", "ship_date", "quantity_ordered", "effective_from", "price",
        amount("quantity_ordered", "price").alias("amount"), *[c for c in lines.columns if c != "po_line_key"],
    )


def order_customers(sources: dict[str, DataFrame]) -> DataFrame:
    """Distinct (order, customer_address_no) of the POs with a readable key; unknown customers are NULL."""
    numbers = sources["src_customer_address"].select(F.col("customer_address_no").alias("known")).distinct()
    orders = sources["src_po"].select(safe_int("po_key").alias("order"), "customer_address_no").distinct()
    placed = orders.where(F.col("order").isNotNull()).join(numbers, F.col("customer_address_no") == F.col("known"), "left")
    return placed.select("order", F.col("known").alias("customer_address_no")).distinct()


def period_revenue(sources: dict[str, DataFrame]) -> DataFrame:
    """Releases, remaining quantity and amount per fiscal period and quarter.

    Overlapping periods both count a release; those in no period form a row of NULLs.
    """
    priced = _priced(_releases(sources), sources["src_dated_price"])
    placed = interval_join(priced, sources["src_period"], "ship_date", "begin_date", "end_date", bin_days=1)
    labelled = placed.select(
        "release_key", "ordered", "shipped", "price",
        F.col("period_display").alias("period"), quarter_label("quarter_group").alias("quarter"),
    ).distinct()
    return labelled.groupBy("period", "quarter").agg(
        F.count("*").alias("releases"),
        F.sum(F.col("ordered") - F.col("shipped")).alias("quantity_remaining"),
        F.sum(F.col("ordered") * F.col("price")).alias("amount"),
    )


def line_customers(lines: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """The PO lines, with their PO in `po`, and the distinct `customers` of it, NULL among them if unknown."""
    customers = order_customers(sources).groupBy("order").agg(
        F.sort_array(F.collect_set(F.struct("customer_address_no"))).alias("customers")
    )
    # Counted on the lines as the source has them, so that what they were joined to isn't joined twice.
    hot = hot_keys(sources["src_po_line"].select(lax_int("po_key").alias("po")), "po")
    owned = key_join(lines, customers, "po", "order", "left", hot="left", hot_table=hot)
    return owned.select(*lines.columns, F.col("customers.customer_address_no").alias("customers"))


def customer_open_orders(sources: dict[str, DataFrame]) -> DataFrame:
    """Number, quantity and value of the releases not yet shipped in full, per ship-to customer.

    Releases are summed per line before anything but their price is looked up.
    """
    releases = sources["src_release"].select(
        safe_int("po_line_key").alias("line"),
        "ship_date",
        lenient_double("quantity").alias("ordered"),
        lenient_double("quantity_shipped").alias("shipped"),
    )
    still_open = releases.where("line is not null and ordered > shipped").select(
        "line", "ship_date", (F.col("ordered") - F.col("shipped")).alias("left")
    )
    prices = sources["src_dated_price"].where("price is not null").withColumnRenamed("po_line_key", "priced_line")
    priced = asof_join(still_open, prices, "line", "priced_line", "ship_date", "effective_from")
    per_line = priced.groupBy("line").agg(
        F.count("*").alias("releases"), F.sum("left").alias("quantity"), F.sum(F.col("left") * F.col("price")).alias("value")
    )
    lines = sources["src_po_line"].select("po_line_key", lax_int("po_key").alias("po"))
    owned = line_customers(key_join(lines, per_line, "po_line_key", "line", "inner"), sources)
    return owned.withColumn("customer_address_no", F.explode_outer("customers")).groupBy("customer_address_no").agg(
        F.sum("releases").alias("open_releases"),
        F.sum("quantity").alias("open_quantity"),
        F.sum("value").alias("open_value"),
    )


def late_releases(sources: dict[str, DataFrame]) -> DataFrame:
    """Releases shipped on a later day than they were due, with the totals of their customer and part.

    Customers, parts and totals are found for PO lines, from the sums of their late releases;
    the releases themselves are joined once, to lines that have all of it.
    """
    days = F.datediff(F.to_date("ship_date"), F.to_date("due_date"))
    late = sources["src_release"].select(
        safe_int("po_line_key").alias("line"), "release_key", "due_date", "ship_date", days.alias("days_late")
    ).where("line is not null and days_late > 0")
    per_line = late.groupBy(F.col("line").alias("late_line")).agg(F.count("*").alias("n"), F.sum("days_late").alias("days"))
    lines = sources["src_po_line"].select(
        "po_line_key", lax_int("po_key").alias("po"), safe_int("part_key").alias("part")
    )
    counted = key_join(lines, per_line, "po_line_key", "late_line", "inner")
    known = key_join(
        counted, sources["src_part"].select("part_key"), "part", "part_key", "left", hot="left", hot_table=hot_keys(lines, "part")
    )
    owned = line_customers(known, sources).select(
        "po_line_key", F.explode_outer("customers").alias("customer_address_no"), "part_key", "n", "days"
    )
    totals = owned.groupBy(F.col("customer_address_no").alias("c"), F.col("part_key").alias("p")).agg(
        F.sum("n").alias("pair_releases"), F.sum("days").alias("pair_days_late")
    )
    same = F.col("customer_address_no").eqNullSafe(F.col("c")) & F.col("part_key").eqNullSafe(F.col("p"))
    summed = owned.join(totals, same).select(
        "po_line_key", "customer_address_no", "part_key", "pair_releases", "pair_days_late"
    )
    return key_join(late, summed, "line", "po_line_key", "inner", hot="left").select(
        "customer_address_no", "part_key", "release_key", "due_date", "ship_date", "days_late", "pair_releases", "pair_days_late"
    )


def order_fulfilment(sources: dict[str, DataFrame]) -> DataFrame:
    """Order book: each PO with its lines and releases, quantities and the next due date still open.

    Releases are summed per line and lines per order before anything is joined, so a line
    or an order that holds much of the table is never gathered in one task.
    """
    orders = po_dimension(sources["src_po"], sources["src_po_status"], sources["src_user"], sources["src_po_type"])
    orders = orders.select("po_key", "order_no", "customer_po", "po_status", "inside_sales", "po_type").distinct()
    releases = sources["src_release"].select(
        safe_int("po_line_key").alias("line"),
        "due_date",
        lenient_double("quantity").alias("ordered"),
        lenient_double("quantity_shipped").alias("shipped"),
    )
    still_open = F.col("ordered") > F.col("shipped")
    per_line = releases.where("line is not null").groupBy("line").agg(
        F.count("*").alias("n_releases"),
        F.sum("ordered").alias("ordered"),
        F.sum("shipped").alias("shipped"),
        F.count_if(still_open).alias("n_open"),
        F.min(F.when(still_open, F.col("due_date"))).alias("next_due"),
    )
    lines = sources["src_po_line"].select("po_line_key", safe_int("po_key").alias("order")).where("order is not null")
    per_order = key_join(lines, per_line, "po_line_key", "line", "left").groupBy("order").agg(
        F.count("*").alias("n_lines"),
        F.sum("n_releases").alias("n_releases"),
        F.sum("ordered").alias("quantity_ordered"),
        F.sum("shipped").alias("quantity_shipped"),
        F.sum("n_open").alias("n_open"),
        F.min("next_due").alias("next_due_date"),
    )
    book = key_join(orders.withColumn("number", lax_int("po_key")), per_order, "number", "order", "left")
    counts = {"po_lines": "n_lines", "releases": "n_releases", "open_releases": "n_open"}
    found = book.withColumns({name: F.coalesce(n, F.lit(0).cast("long")) for name, n in counts.items()})
    return found.select(
        *orders.columns, "po_lines", "releases", "quantity_ordered", "quantity_shipped", "open_releases", "next_due_date"
    )


def release_freight(sources: dict[str, DataFrame]) -> DataFrame:
    """Freight per release: each shipment's is split over what it carries, by quantity, and none is lost.

    What can't be put on a release, such as the freight of an empty shipment, is on release NULL.
    """
    headers = sources["src_shipper"].where("freight_amount is not null").groupBy(safe_int("shipper_key").alias("shipment"))
    freight = headers.agg(F.count("*").alias("headers"), F.sum("freight_amount").alias("freight"))
    carried = sources["src_shipped_quantity"].distinct().where("quantity > 0").select(
        safe_int("shipper_key").alias("carrier"), "release_key", "quantity"
    )
    shares = carried.where("carrier is not null").groupBy("carrier", "release_key").agg(F.sum("quantity").alias("quantity"))
    totals = shares.groupBy(F.col("carrier").alias("loaded")).agg(F.sum("quantity").alias("load"))
    loads = key_join(freight, totals, "shipment", "loaded", "left")
    split = key_join(shares, loads.where("load is not null"), "carrier", "shipment", "inner", hot="left").select(
        "release_key", "headers", (F.col("freight") * F.col("quantity") / F.col("load")).alias("freight")
    )
    empty = loads.where("load is null").select(F.lit(None).cast("long").alias("release_key"), "headers", "freight")
    return split.union(empty).groupBy("release_key").agg(
        F.sum("headers").alias("shipments"), F.sum("freight").alias("freight_amount")
    )
