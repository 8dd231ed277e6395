"""Relational operators for dirty keys: key joins, interval joins, skew handling, row operators."""

from starline.operators.asof import asof_join
from starline.operators.changes import apply_changes
from starline.operators.intervals import interval_coverage, interval_join
from starline.operators.joins import fits_broadcast, fits_broadcast_many, join_keys, key_join, lookup_key
from starline.operators.rows import distinct_rows, project, sort_nulls_first
from starline.operators.skew import DEFAULT_POLICY, SkewPolicy, hot_keys, hot_keys_many

__all__ = [
    "DEFAULT_POLICY",
    "SkewPolicy",
    "apply_changes",
    "asof_join",
    "distinct_rows",
    "fits_broadcast",
    "fits_broadcast_many",
    "hot_keys",
    "hot_keys_many",
    "interval_coverage",
    "interval_join",
    "join_keys",
    "key_join",
    "lookup_key",
    "project",
    "sort_nulls_first",
]
