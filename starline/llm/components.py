"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.llm.scratch import stored


def _attach_to_smallest(links: DataFrame, near: DataFrame, by: str) -> DataFrame:
    """Link both ends of each link to the smallest node known beside its `by` end.

    The minimum is pre-aggregated before the shuffle and stored, so that the join reads
    two plain tables and a node with very many links can be split over tasks.
    """
    smallest = stored(near.groupBy("node").agg(F.min("other").alias("root")), "roots")
    joined = links.join(smallest, links[by] == smallest["node"])
    ends = F.explode(F.array("low", "high")).alias("high")
    return joined.select("root", ends).where("high > root").select(F.col("root").alias("low"), "high").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, component) per node of the links; component is its smallest reachable node.

    Every round hangs each node's larger neighbours, then its smaller ones, below the
    smallest node it knows, until every component is a star around its smallest node.
    The number of rounds grows with the logarithm of the longest chain. Only a count and
    a checksum per round reach the driver program. Links with a NULL end and links of a
    node to itself connect nothing; no links give no rows.
    """
    links = links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
    links = stored(links.where(F.col("low") < F.col("high")).distinct(), "links")
    before = _state(links)
    while True:
        both = links.select(F.col("low").alias("node"), F.least("low", "high").alias("other")).union(
            links.select(F.col("high").alias("node"), F.col("low").alias("other"))
        )
        links = stored(_attach_to_smallest(links, both, "low"), "links")
        upward = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
        links = stored(_attach_to_smallest(links, upward, "high"), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
