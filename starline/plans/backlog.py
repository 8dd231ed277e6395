"""Order backlog: what was ordered but not yet shipped at the end of each fiscal period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starline.functions.casts import lax_int, lenient_double, safe_int
from starline.operators.intervals import BROADCAST_ROWS, interval_join
from starline.operators.joins import fits_broadcast, key_join

#: PO lines to a task when the backlog is laid out over the calendar.
LINES_PER_TASK = 100_000


def _period_ends(periods: DataFrame) -> DataFrame:
    """(since, until, nth): each period end, numbered, with the one before it.

    A date from `since` up to `until` has passed at the nth end, and at none before.
    """
    # One task, but only over the fiscal calendar.
    order = Window.orderBy("until")
    ends = periods.select(F.col("end_date").alias("until")).distinct()
    before = F.coalesce(F.lag("until").over(order), F.lit("0001-01-01").cast("timestamp_ntz"))
    return ends.select(before.alias("since"), "until", F.row_number().over(order).alias("nth"))


def _passed_by(rows: DataFrame, date: str, ends: DataFrame, name: str) -> DataFrame:
    """The rows with the number of the first period end after a date, NULL if there is none."""
    return interval_join(rows, ends, date, "since", "until", bin_days=1).withColumnRenamed("nth", name).drop("since", "until")


def _open(quantity: Column, prefix: str) -> list[Column]:
    """Number and sum of the quantities above 0."""
    return [
        F.count_if(quantity > 0).alias(f"{prefix}_releases"),
        F.sum(F.when(quantity > 0, quantity)).alias(f"{prefix}_quantity"),
    ]


def period_backlog(sources: dict[str, DataFrame]) -> DataFrame:
    """Number and quantity of each part's open releases at every period end.

    A release is open from its order's date on, with its whole quantity until it ships and
    with what is left of it afterwards. No release is repeated per period: those of a line
    are summed by the period end they have shipped by, then those of a part by the run of
    period ends at which they are open, and only these sums are laid out over the calendar.
    Unknown parts share a row per period, with part_key NULL.
    """
    ends = _period_ends(sources["src_period"])
    last = ends.count()
    ordered, shipped = lenient_double("quantity"), lenient_double("quantity_shipped")
    releases = _passed_by(sources["src_release"], "ship_date", ends, "shipped_by").groupBy(
        safe_int("po_line_key").alias("line"), F.coalesce("shipped_by", F.lit(last + 1)).alias("shipped_by")
    )
    per_line = releases.agg(*_open(ordered, "whole"), *_open(ordered - shipped, "left"))
    dated = sources["src_po"].groupBy(safe_int("po_key").alias("order")).agg(F.min("po_date").alias("po_date"))
    orders = _passed_by(dated, "po_date", ends, "ordered_by").where("ordered_by is not null")
    lines = sources["src_po_line"].select("po_line_key", lax_int("po_key").alias("po"), safe_int("part_key").alias("part"))
    known = key_join(lines, sources["src_part"].select("part_key"), "part", "part_key", "left", hot="left")
    placed = key_join(known, orders, "po", "order", "inner", hot="left")
    backlog = key_join(placed, per_line, "po_line_key", "line", "inner")

    def run(first: Column, end: Column, prefix: str) -> Column:
        counts = [F.col(f"{prefix}_{c}").alias(c) for c in ("releases", "quantity")]
        return F.struct(first.alias("first"), end.alias("last"), *counts)

    until_shipped = run(F.col("ordered_by"), F.col("shipped_by") - 1, "whole")
    afterwards = run(F.greatest("ordered_by", "shipped_by"), F.lit(last), "left")
    runs = backlog.select("part_key", F.inline(F.array(until_shipped, afterwards))).where("releases > 0 and first <= last")
    sums = [F.sum("releases").alias("releases"), F.sum("quantity").alias("quantity")]
    alike = runs.groupBy("part_key", "first", "last").agg(*sums)
    # A part's runs are put in one task before they are laid out, and a task gets no more parts on larger tables.
    tasks = 1 + lines.count() // LINES_PER_TASK
    laid_out = alike.repartition(tasks, "part_key").withColumn("nth", F.explode(F.sequence("first", "last"))).groupBy("nth", "part_key").agg(*sums)
    names = sources["src_period"].select(F.col("period_display").alias("period"), "end_date").distinct()
    named = names.join(ends, F.col("end_date") == F.col("until")).select("period", "end_date", "nth")
    # The calendar's names go to the backlog, not the backlog to them.
    named = F.broadcast(named) if fits_broadcast(named, BROADCAST_ROWS) else named
    return laid_out.join(named, "nth").select(
        "period", "end_date", "part_key", F.col("releases").alias("open_releases"), F.col("quantity").alias("open_quantity")
    )
