"""Stored tables of which single parts can be replaced.

Each row belongs to a part, named by one text column (a month, say). The table is a view
over version tables partitioned by that column. Replacing parts writes one more version
with the new rows and, in one catalog call, makes the view take those parts from it and
all others from where they were: untouched parts keep their files, a failed write changes
nothing, and readers never see half an update. After ``MOST_VERSIONS`` updates the next one
writes all parts anew, so that the view stays short.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.sources.catalog import quote_name
from starline.sources.tables import PARTS_KEY, new_version, show_rows, storage_options, stored_properties, text_literal

MOST_VERSIONS = 30


def part_versions(spark: SparkSession, table: str) -> list[tuple[str, list[str] | None]]:
    """(version, its parts) of a table stored in parts, oldest first; None stands for all parts."""
    return [tuple(v) for v in json.loads(stored_properties(spark, table).get(PARTS_KEY, "[]"))]


def replace_parts(
    df: DataFrame, table: str, part: str, parts: list[str] | None = None, properties: dict[str, str] | None = None
) -> None:
    """Replace the named parts of ``table`` by the rows of ``df``, which belong to no others.

    A part without rows is emptied. ``parts=None`` replaces the whole table. The column
    ``part`` is text without NULLs and is not shown by the table. ``properties`` are stored
    on the table in place of earlier ones.
    """
    spark = df.sparkSession
    if parts == []:
        return
    versions = part_versions(spark, table) if parts is not None else []
    if len(versions) >= MOST_VERSIONS:
        df = df.unionByName(_rows(spark, versions, part).where(~F.col(part).isin(parts)))
        parts, versions = None, []
    namespace, _ = table.rsplit(".", 1)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(namespace)}")
    physical = new_version(table)
    df.write.format("parquet").options(**storage_options("parquet")).partitionBy(part).saveAsTable(physical)
    versions = [*versions, (physical, parts)]
    columns = ", ".join(quote_name(c) for c in df.columns if c != part)
    selects = [
        f"SELECT {columns} FROM {quote_name(version)}" + (f" WHERE {condition}" if condition else "")
        for version, condition in _conditions(versions, part)
    ]
    show_rows(spark, table, " UNION ALL ".join(selects), {**(properties or {}), PARTS_KEY: json.dumps(versions)})


def _conditions(versions: list[tuple[str, list[str] | None]], part: str) -> list[tuple[str, str]]:
    """What to read of each version: all that no later one replaced. Spark skips the other folders."""
    result, later = [], set()
    for version, written in reversed(versions):
        replaced = ", ".join(map(text_literal, sorted(later)))
        result.append((version, f"{quote_name(part)} NOT IN ({replaced})" if replaced else ""))
        later |= set(written or [])
    return result[::-1]


def _rows(spark: SparkSession, versions: list[tuple[str, list[str] | None]], part: str) -> DataFrame:
    selects = [f"SELECT * FROM {quote_name(v)}" + (f" WHERE {c}" if c else "") for v, c in _conditions(versions, part)]
    return spark.sql(" UNION ALL ".join(selects))


def read_parts(spark: SparkSession, table: str, part: str, parts: list[str]) -> DataFrame:
    """The rows of the named parts, with the column ``part``; no other part's files are read."""
    return _rows(spark, part_versions(spark, table), part).where(F.col(part).isin(parts))
