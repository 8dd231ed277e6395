"""Assigning points in time to half-open intervals ``[begin, end)``.

``interval_join`` is a left join of points to every interval that holds them. A point
equal to an interval's end belongs only to the interval that begins there. Overlapping
intervals give one row each; a NULL point, or one in a gap or outside all intervals,
gives one row with NULL interval columns. Intervals with a NULL bound, or whose end is
not after their begin, hold nothing.

Spark has no range-join operator, so there are two plans:

* **Nested loop** (``bin_days=None``): the interval table is broadcast and each point
  is compared with every interval. Only used when the interval table has at most
  ``broadcast_rows`` rows, which is checked with a count first. A monthly calendar has
  under a hundred.
* **Binned** (``bin_days=w``): time is cut into bins of ``w`` whole days. Each interval
  is repeated once for every bin it touches, each point has exactly one bin, and the
  join becomes an equi-join on the bin followed by the exact inequalities, so no
  point meets an interval twice. The repeated intervals are broadcast when they
  number at most ``broadcast_rows``; otherwise both sides are shuffled on the bin,
  with hot bins salted like any other hot key.

When the nested loop is asked for but the interval table is too large to broadcast,
the binned plan is used instead, with ``fallback_bin_days``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starline.operators.joins import fits_broadcast, key_join
from starline.operators.skew import DEFAULT_POLICY, SkewPolicy

BROADCAST_ROWS = 200_000
_BIN = "__bin"
_P_BIN = "__point_bin"


def _day_number(c: Column) -> Column:
    # Days since 1970-01-01 of the calendar day of a date or timestamp. Going through
    # a date keeps this free of the session time zone for timestamp_ntz values.
    return F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date"))


def _check_bin_days(bin_days: int) -> int:
    if not isinstance(bin_days, int) or isinstance(bin_days, bool) or not 1 <= bin_days <= 366:
        raise ValueError(f"bin_days must be a whole number of days from 1 to 366, not {bin_days!r}")
    return bin_days


def _valid_intervals(intervals: DataFrame, begin: str, end: str) -> DataFrame:
    return intervals.where(F.col(begin).isNotNull() & F.col(end).isNotNull() & (F.col(end) > F.col(begin)))


def _holds(at: str, begin: str, end: str) -> Column:
    return (F.col(at) >= F.col(begin)) & (F.col(at) < F.col(end))


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    at: str,
    begin: str,
    end: str,
    *,
    bin_days: int | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
    fallback_bin_days: int = 1,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Left join of ``points`` to the ``intervals`` with ``begin <= at < end``.

    Returns the point columns followed by the interval columns; names must not clash.
    """
    clash = {c.lower() for c in points.columns} & {c.lower() for c in intervals.columns}
    if clash:
        raise ValueError(f"both sides have columns {sorted(clash)}; rename them before joining")
    valid = _valid_intervals(intervals, begin, end)
    if bin_days is None:
        if fits_broadcast(valid, broadcast_rows):
            return points.join(F.broadcast(valid), _holds(at, begin, end), "left")
        bin_days = fallback_bin_days
    return _binned_join(points, valid, at, begin, end, _check_bin_days(bin_days), broadcast_rows, policy)


def keeps_points_in_place(
    intervals: DataFrame, begin: str, end: str, *, bin_days: int | None = None, broadcast_rows: int = BROADCAST_ROWS
) -> bool:
    """Whether ``interval_join`` broadcasts these intervals, so that no point changes its partition."""
    valid = _valid_intervals(intervals, begin, end)
    if bin_days is None and fits_broadcast(valid, broadcast_rows):
        return True
    return _bins(valid, begin, end, bin_days or 1)[2] <= broadcast_rows


def _bin(column: str, width: int) -> Column:
    return F.floor(_day_number(F.col(column)) / width)


def _clamped(column: str, width: int, low: int, high: int) -> Column:
    return F.when(_bin(column, width).isNotNull(), F.least(F.greatest(_bin(column, width), F.lit(low)), F.lit(high)))


def _bins(valid: DataFrame, begin: str, end: str, width: int) -> tuple[int, int, int]:
    """The first and the last bin, and the number of (interval, bin) rows, counted without building them."""
    # Days before the first end or after the last begin are all alike, so they share a bin:
    # an open-ended interval then has no more bins than the calendar between the two.
    span = valid.select(F.min(_bin(end, width)).alias("a"), F.max(_bin(begin, width)).alias("b")).first()
    low, high = sorted((span["a"] or 0, span["b"] or 0))
    length = _clamped(end, width, low, high) - _clamped(begin, width, low, high) + 1
    return low, high, valid.select(F.coalesce(F.sum(length), F.lit(0)).alias("n")).first()["n"]


def _binned_join(points, valid, at, begin, end, width, broadcast_rows, policy) -> DataFrame:
    point_cols, interval_cols = list(points.columns), list(valid.columns)
    low, high, bins = _bins(valid, begin, end, width)
    first, last = _clamped(begin, width, low, high), _clamped(end, width, low, high)
    keyed = points.withColumn(_P_BIN, _clamped(at, width, low, high))
    binned = valid.withColumn(_BIN, F.explode(F.sequence(first, last)))
    if bins <= broadcast_rows:
        cond = (F.col(_P_BIN) == F.col(_BIN)) & _holds(at, begin, end)
        return keyed.join(F.broadcast(binned), cond, "left").select(*point_cols, *interval_cols)
    # Too many bins to broadcast: both sides are joined on the bin with the exact bounds
    # in the join condition, so a point that no interval of its bin holds keeps one NULL row.
    joined = key_join(keyed, binned, _P_BIN, _BIN, "left", hot="left", extra=_holds(at, begin, end), policy=policy)
    return joined.select(*point_cols, *interval_cols)


def interval_coverage(
    points: DataFrame,
    intervals: DataFrame,
    at: str,
    begin: str,
    end: str,
    *,
    count_name: str = "intervals",
    bin_days: int = 1,
    broadcast_rows: int = BROADCAST_ROWS,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """The points with the number of intervals holding each one (0 for NULL or uncovered).

    For a size-checked interval table the intervals are first cut into disjoint
    segments, each with a constant coverage count: +1 at every begin, -1 at every end,
    summed in time order over the (small) boundary list. Each point then meets at most
    one segment through a broadcast bin join, so the points are never shuffled. A
    larger interval table is joined to the points and the matches are counted. Either way
    every point row gives one row.
    """
    valid = _valid_intervals(intervals, begin, end)
    if fits_broadcast(valid, broadcast_rows):
        starts = valid.select(F.col(begin).alias("__t"), F.lit(1).alias("__d"))
        stops = valid.select(F.col(end).alias("__t"), F.lit(-1).alias("__d"))
        order = Window.orderBy("__t")
        segments = (
            starts.unionByName(stops)
            .groupBy("__t")
            .agg(F.sum("__d").alias("__d"))
            .withColumn("__cover", F.sum("__d").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("__next", F.lead("__t").over(order))
            .where(F.col("__next").isNotNull() & (F.col("__cover") > 0))
            .select(F.col("__t").alias("__seg_begin"), F.col("__next").alias("__seg_end"), "__cover")
        )
        joined = interval_join(
            points, segments, at, "__seg_begin", "__seg_end",
            bin_days=bin_days, broadcast_rows=broadcast_rows, policy=policy,
        )
        counted = joined.withColumn(count_name, F.coalesce(F.col("__cover"), F.lit(0)).cast("bigint"))
        return counted.select(*points.columns, count_name)
    # Points equal in all columns are counted once and repeated afterwards.
    points_once = points.groupBy(*points.columns).agg(F.count("*").alias("__copies"))
    marks = valid.select(F.col(begin).alias("__b"), F.col(end).alias("__e"), F.lit(1).alias("__hit"))
    joined = interval_join(
        points_once, marks, at, "__b", "__e", bin_days=bin_days, broadcast_rows=broadcast_rows, policy=policy
    )
    counted = joined.groupBy(*points_once.columns).agg(F.count("__hit").alias(count_name))
    copies = F.explode(F.sequence(F.lit(1), F.col("__copies")))
    return counted.withColumn("__copy", copies).select(*points.columns, count_name)
