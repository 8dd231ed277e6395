"""Parts that are ordered together, and how much more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.functions.casts import lax_int, safe_int
from starline.operators.joins import key_join
from starline.operators.skew import hot_keys_many


def co_ordered_parts(po_lines: DataFrame, parts: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of known parts on at least `min_orders` common orders, with their lift.

    Two things keep the pairs few, and neither loses one. Parts on fewer orders are left out
    before pairing. And the `min_orders - 1` orders with the most parts aren't paired up:
    a pair on enough orders is also on another one, so these only add to the counts of
    pairs found elsewhere. An order that lists much of the catalogue costs no more than its lines.
    """
    if min_orders < 1:
        raise ValueError(f"min_orders must be at least 1, not {min_orders}")
    lines = po_lines.select(lax_int("po_key").alias("order"), safe_int("part_key").cast("long").alias("part")).dropna()
    hot = hot_keys_many({key: (lines, key) for key in ("part", "order")})
    listed = lines.distinct()
    longest = listed.groupBy("order").count().orderBy(F.desc("count"), "order").limit(min_orders - 1)
    longest = F.broadcast(longest.select(F.col("order").alias("long_order")))
    listed = listed.join(longest, F.col("order") == F.col("long_order"), "left")
    counts = listed.groupBy(F.col("part").alias("counted")).agg(
        F.count("*").alias("orders"), F.collect_list("long_order").alias("long_orders")
    )
    counts = counts.join(parts, F.col("counted") == F.col("part_key"), "left_semi")
    known = key_join(listed, counts, "part", "counted", "inner", hot="left", hot_table=hot["part"])
    all_orders = known.select(F.count_distinct("order")).scalar()

    paired = known.where((F.col("orders") >= min_orders) & F.col("long_order").isNull())
    one, other = (
        paired.select(*[F.col(c).alias(f"{c}_{side}") for c in ("order", "part", "orders", "long_orders")]) for side in "ab"
    )
    pairs = key_join(
        one, other, "order_a", "order_b", "inner", hot="left", hot_table=hot["order"], extra=F.col("part_a") < F.col("part_b")
    )
    common_long = F.size(F.array_intersect("long_orders_a", "long_orders_b"))
    together = pairs.groupBy("part_a", "part_b").agg(
        (F.count("*") + F.max(common_long)).alias("orders"),
        F.max("orders_a").alias("orders_a"),
        F.max("orders_b").alias("orders_b"),
    )
    lift = F.col("orders") * all_orders / (F.col("orders_a") * F.col("orders_b"))
    return together.where(F.col("orders") >= min_orders).withColumn("lift", lift)
