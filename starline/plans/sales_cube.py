"""Sales by customer, part and fiscal period, with all subtotals and the grand total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starline.functions.casts import lax_int, safe_int
from starline.operators.intervals import interval_join
from starline.operators.joins import key_join
from starline.plans.reports import line_customers, valued_releases

#: For each column of the cube, the flag that tells subtotals over it from its unknown member.
MEMBERS = {"customer_address_no": "by_customer", "part_key": "by_part", "period": "by_period"}


def calendar_stretches(periods: DataFrame) -> DataFrame:
    """The calendar cut wherever a period begins or ends: (starts, stops, periods), the names covering each stretch.

    A date lies in one stretch at most, so finding its periods doesn't repeat its row.
    """
    cuts = periods.select(F.col("begin_date").alias("starts")).union(periods.select("end_date")).distinct()
    # One task, but only over the fiscal calendar.
    stretches = cuts.withColumn("stops", F.lead("starts").over(Window.orderBy("starts")))
    covered = interval_join(stretches, periods, "starts", "begin_date", "end_date").where("period_display is not null")
    return covered.groupBy("starts", "stops").agg(F.sort_array(F.collect_set("period_display")).alias("periods"))


def _lines(sources: dict[str, DataFrame]) -> DataFrame:
    """The PO lines with their known part and the distinct `customers` of their PO, NULL among them if unknown."""
    lines = sources["src_po_line"].select(
        "po_line_key", lax_int("po_key").alias("po"), safe_int("part_key").alias("part")
    )
    known = key_join(lines, sources["src_part"].select("part_key"), "part", "part_key", "left", hot="left")
    return line_customers(known, sources).select("po_line_key", "part_key", "customers")


def _members_and_total(members: Column) -> Column:
    """An entry for each member of an array, NULL if it has none, and one for the total over all."""
    unknown = F.when(F.size(members) > 0, members).otherwise(F.array(F.lit(None)))
    each = F.transform(unknown, lambda m: F.struct(F.lit(True).alias("by"), m.alias("member")))
    total = F.struct(F.lit(False).alias("by"), F.get(members, F.lit(-1)).alias("member"))
    return F.concat(each, F.array(total))


def sales_cube(sources: dict[str, DataFrame]) -> DataFrame:
    """Releases, quantity and amount for every combination of customer, part and period and every subtotal.

    A release counts once in each group, however many customers or periods it has. Its entries
    for the subtotals are summed where they are made, before anything is shuffled.
    """
    valued = valued_releases(sources, _lines(sources), keep=())
    cells = interval_join(valued, calendar_stretches(sources["src_period"]), "ship_date", "starts", "stops", bin_days=1)
    columns = dict(zip(MEMBERS, (F.col("customers"), F.array("part_key"), F.col("periods")), strict=True))
    cells = cells.select("quantity_ordered", "amount", *[_members_and_total(m).alias(f"{n}_entries") for n, m in columns.items()])
    for name in MEMBERS:
        cells = cells.withColumn(f"{name}_entry", F.explode(f"{name}_entries")).drop(f"{name}_entries")
    flags = [F.col(f"{name}_entry.by").alias(flag) for name, flag in MEMBERS.items()]
    keys = [F.col(f"{name}_entry.member").alias(name) for name in MEMBERS]
    return cells.groupBy(*flags, *keys).agg(
        F.count("*").alias("releases"), F.sum("quantity_ordered").alias("quantity"), F.sum("amount").alias("amount")
    )
