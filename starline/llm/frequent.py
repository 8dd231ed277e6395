"""The values that a large share of a table's rows have, found in one pass with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewer values than this are frequent; counters of the sketch that finds them.
MOST, COUNTERS = 2_000, 1 << 14
#: The tasks' sketches are merged in so many groups before one task merges the groups'.
GROUPS = 256


def frequent_values(rows: DataFrame, column: str) -> DataFrame:
    """The values on more than one in MOST rows of a column of long integers, NULL left out.

    There are fewer than MOST of them, so they are safe to broadcast. Spark's sketch of
    frequent items, a mergeable form of Misra and Gries' counters, finds them.
    """
    group = F.pmod(F.spark_partition_id(), F.lit(GROUPS))
    sketch = F.expr(f"approx_top_k_accumulate(`{column}`, {COUNTERS})")
    sketches = rows.groupBy(group.alias("group")).agg(sketch.alias("sketch"), F.count("*").alias("n"))
    # Grouped by a constant, so that an empty table gives no row.
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {COUNTERS})").alias("sketch"), F.sum("n").alias("n"))
    found = merged.select(F.expr(f"approx_top_k_estimate(sketch, {MOST})").alias("top"), "n").first()
    values = [(r["item"],) for r in found["top"] if r["count"] * MOST > found["n"]] if found else []
    return rows.sparkSession.createDataFrame(values, f"`{column}` long")
