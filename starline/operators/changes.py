"""Applying a log of changes to the table that it belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from starline.operators.prefilter import mark_candidates


def _without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not among the keys; rows that can't have one of them stay where they are."""
    types = {df.schema[key].dataType for df in (rows, keys)}
    if len(types) > 1 or not types <= {StringType(), LongType(), IntegerType()}:
        return rows.join(keys, key, "left_anti").select(rows.columns)
    marked = mark_candidates(rows, key, keys, "__candidate")
    compared = marked.where("__candidate").join(keys, key, "left_anti")
    return marked.where("NOT __candidate").select(rows.columns).unionByName(compared.select(rows.columns))


def apply_changes(
    rows: DataFrame, changes: DataFrame, key: str, number: str, kind: str, deleted: str = "delete"
) -> DataFrame:
    """The rows as they stand after all changes.

    For each ``key`` the change with the highest ``number`` decides: if its ``kind`` is
    ``deleted``, the rows of that key go, otherwise the change's own columns take their
    place or add a row. Order of arrival, repeated changes and overtaken ones make no
    difference, so applying a log twice is the same as once. The rows are read twice, so that
    only those that may have changed are shuffled.
    """
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*changes.columns), number).alias("change"))
    kept = _without_keys(rows, changes.select(key).distinct(), key)
    standing = latest.where(F.col(f"change.{kind}") != deleted)
    return kept.unionByName(standing.select(*[F.col(f"change.{c}").alias(c) for c in rows.columns]))
