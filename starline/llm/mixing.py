"""Mixing a corpus to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic. Starting from the tokens that
each cell has, the cells are scaled to the wanted weight of every source, then of every
language, then of every topic, over and over, until all three agree. A cell's scaled
weight over its tokens gives the probability with which its documents are drawn.
Everything is DataFrame expressions. Texts are searched once; sums and draws follow from
the stored result.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starline.llm.scratch import stored, unused_name

log = logging.getLogger("starline")

#: What targets can be given for.
DIMENSIONS = ("source", "lang", "topic")

#: Topics by what a text holds; the first that fits counts, else "general".
TOPICS = {
    "licensing": r"(?i)\b(licen[cs]ed|copyright|released under)\b",
    "contact": r"\w@\w[\w-]*\.\w|\+\d[\d ()-]{7}",
    "tabular": r"\|",
}
#: A cell counts towards the target weights with its tokens to this power: under 1 levels them out.
TEMPER = 0.9
#: Up to so many cells are scaled in one task, which is quicker; more are scaled by grouped sums.
ONE_TASK_CELLS = 100_000
#: Rounds between two looks at the fit, and the relative error at which it is done.
ROUNDS, TOLERANCE, MOST_LOOKS = 4, 1e-6, 25


def token_count(text: Column | str) -> Column:
    """Number of words in a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def topic(text: str) -> Column:
    """Topic of a text column by TOPICS."""
    rules = [F.when(F.col(text).rlike(pattern), F.lit(name)) for name, pattern in TOPICS.items()]
    return F.coalesce(*rules, F.lit("general"))


def tempered_targets(cells: DataFrame, dimension: str) -> DataFrame:
    """(dimension, target): sums of the cells' levelled tokens.

    All dimensions sum up the same cells, so their targets can be met together, even where
    a source has nearly all of a language. Otherwise a few stray documents would have to
    make up the difference, and to weigh so much that hardly any others are drawn.
    """
    return cells.groupBy(dimension).agg(F.sum(F.pow("tokens", F.lit(TEMPER))).alias("target"))


def _sums(cells: DataFrame, dimensions: list[str]) -> DataFrame:
    """(dimension, value, target, weight) for every value of every dimension."""
    return reduce(
        DataFrame.unionByName,
        (
            cells.groupBy(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"), F.col(f"{d}_target").alias("target"))
            .agg(F.sum("weight").alias("weight"))
            for d in dimensions
        ),
    )


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """The cells with `weight`, whose sums meet the targets of every dimension.

    `cells` has a row per combination with its `tokens`; `targets` has a table (dimension,
    target) per dimension. Targets are relative to the others of their dimension; cells
    whose value has none are left out. Weights add up to 1. Targets that no weights can
    meet (a source that exists in one language only, say) are met as nearly as the rounds
    allow; `unmet_targets` lists them, and a warning is logged.
    """
    cells = cells.where("tokens > 0")
    for dimension, wanted in targets.items():
        cells = cells.join(wanted.where("target > 0").withColumnRenamed("target", f"{dimension}_target"), dimension)
    cells = stored(cells.withColumn("weight", F.col("tokens").cast("double")), "cells")
    # Targets count relative to those whose values are there.
    for row in _sums(cells, [*targets]).groupBy("dimension").agg(F.sum("target").alias("total")).collect():
        name = f"{row['dimension']}_target"
        cells = cells.withColumn(name, F.col(name) / F.lit(row["total"]))
    scaled = _scaled_in_one_task if cells.count() <= ONE_TASK_CELLS else _scaled_by_sums
    for _ in range(MOST_LOOKS):
        cells = stored(scaled(cells, [*targets] * ROUNDS), "cells")
        unmet = unmet_targets(cells, [*targets]).count()
        if not unmet:
            return cells
    log.warning("%d mixing targets can't be met together with the others", unmet)
    return cells


def unmet_targets(fitted: DataFrame, dimensions: list[str]) -> DataFrame:
    """(dimension, value, target, weight) of the values whose share `rake` left off its target."""
    return _sums(fitted, dimensions).where(F.abs(F.col("weight") / F.col("target") - 1) >= TOLERANCE)


def _scaled_in_one_task(cells: DataFrame, dimensions: list[str]) -> DataFrame:
    """The cells with `weight` scaled to the targets of one dimension after the other."""
    cells = cells.coalesce(1)
    for dimension in dimensions:
        total = F.sum("weight").over(Window.partitionBy(dimension))
        cells = cells.withColumn("weight", F.col("weight") * F.col(f"{dimension}_target") / total)
    return cells


def _scaled_by_sums(cells: DataFrame, dimensions: list[str]) -> DataFrame:
    """The same for any number of cells: only a factor per value of each dimension is stored on the way."""
    factors = {}
    for dimension in dimensions:
        others = _weighted(cells, {d: f for d, f in factors.items() if d != dimension})
        sums = others.groupBy(dimension, f"{dimension}_target").agg(F.sum("weight").alias("total"))
        factor = (F.col(f"{dimension}_target") / F.col("total")).alias("factor")
        factors[dimension] = stored(sums.select(dimension, factor), "factors")
    return _weighted(cells, factors)


def _weighted(cells: DataFrame, factors: dict[str, DataFrame]) -> DataFrame:
    for dimension, factor in factors.items():
        cells = cells.join(factor, dimension).withColumn("weight", F.col("weight") * F.col("factor")).drop("factor")
    return cells


def mixed_sample(
    documents: DataFrame, seed: int = 0, targets: DataFrame | None = None, topics: Column | None = None
) -> DataFrame:
    """The drawn documents, with `topic`, `n_tokens` and the `probability` with which each was drawn.

    `targets` has the wanted weights: rows (dimension, value, target), where dimension is
    "source", "lang" or "topic" and targets are shares of tokens, relative to the others of
    their dimension. A dimension without targets is left as it comes out; where it has some, documents
    of other values aren't drawn. Without targets, all three dimensions are levelled by
    TEMPER. `topics` gives each document's topic in place of the rules of `topic`.

    The sample is the largest that has the target mix. A document's draw depends on its
    doc_id, its text and the seed alone, so a rerun draws the same, and repeated rows stay
    or go together. NULL sources, languages and topics count as empty names. Texts without
    words have no weight and are left out. Columns that already have the new names are
    replaced. An empty table gives an empty result.
    """
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    values = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic("text") if topics is None else topics}
    groups = {d: unused_name(documents, f"{d}_group") for d in DIMENSIONS}
    drawn = unused_name(documents, "draw")
    named = {groups[d]: F.coalesce(v.cast("string"), F.lit("")) for d, v in values.items()}
    others = [c for c in documents.columns if c not in ("topic", "n_tokens", "probability")]
    marked = documents.withColumns({**named, drawn: draw}).select(
        *[f"`{c}`" for c in others], *named, drawn, token_count("text").alias("n_tokens")
    )
    marked = stored(marked.where("n_tokens > 0"), "marked")
    cells = stored(marked.groupBy(*named).agg(F.sum("n_tokens").alias("tokens")), "cells")
    if targets is None:
        wanted = {g: tempered_targets(cells, g) for g in groups.values()}
    else:
        given = {r[0] for r in targets.select("dimension").distinct().collect()}
        if not given or not given <= set(DIMENSIONS):
            raise ValueError(f"targets are for {', '.join(DIMENSIONS)}, not {sorted(given)}")
        wanted = {
            groups[d]: targets.where(F.col("dimension") == d).select(F.coalesce("value", F.lit("")).alias(groups[d]), "target")
            for d in sorted(given)
        }
    fitted = rake(cells, wanted)
    ratio = F.col("weight") / F.col("tokens")
    most = fitted.agg(F.max(ratio)).first()[0]
    chances = stored(fitted.select(*named, (ratio / F.lit(most)).alias("probability")), "chances")
    sample = marked.join(chances, [*named]).where(F.col(drawn) < F.col("probability"))
    return sample.select(*[f"`{c}`" for c in others], F.col(groups["topic"]).alias("topic"), "n_tokens", "probability")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents drawn to the target mix, without their texts."""
    return mixed_sample(spark.read.parquet(f"{folder}/documents.parquet")).drop("text")
