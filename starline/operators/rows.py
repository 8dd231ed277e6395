"""Row-level operators: projection with renames, whole-row de-duplication, global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Sequence[str | tuple[str, str | Column]]) -> DataFrame:
    """Select columns in order; a pair ``(output_name, source)`` renames or computes one.

    ``source`` is a column name or a Column expression. Values, types and NULLs of
    plain columns pass through unchanged, and repeated rows stay repeated.
    """
    out = []
    for item in columns:
        if isinstance(item, str):
            out.append(F.col(item))
        else:
            name, source = item
            out.append((F.col(source) if isinstance(source, str) else source).alias(name))
    return df.select(*out)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct value of the whole (projected) row; NULL equals NULL here.

    Planned as a partial aggregate before the shuffle and a final one after it, so
    repeated rows are collapsed map-side and a hot group moves one row per task.
    It does not make any single column unique.
    """
    return (df.select(*columns) if columns else df).distinct()


def sort_nulls_first(df: DataFrame, by: str, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Global ascending order on ``by`` with NULLs first.

    Spark range-partitions on sampled bounds and sorts each partition. Rows that tie
    on ``by`` may come in any order; extra ``tie_breakers`` let the sampler cut a long
    run of one value (one busy ship date, or all the NULLs) over several partitions
    instead of leaving it to one task.
    """
    return df.orderBy(F.col(by).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_breakers])
