"""Storing output tables so that a failed write never costs the previous version.

A plain ``saveAsTable(mode="overwrite")`` on a Parquet table drops the old table before
it writes the new one, so a write that fails part-way leaves nothing readable. Here
each output name is a view over a version table, ``<name>__v...``:

1. the new rows are written to a version with a name of its own, so that neither readers
   nor anything a killed write left behind is in the way;
2. only when that write has committed is the view re-pointed at it, in one catalog
   call, with table properties recording the live version and any caller properties
   (such as a fingerprint of the inputs).

A failed write leaves the view and its version untouched. A version stays readable for
the next ``KEPT_VERSIONS - 1`` replacements, then it is dropped by the application that
wrote it; versions of earlier applications are left for the catalog's owner, who finds
them with ``old_versions``. An ordinary table under the name becomes a version once the
new rows are safely written. It is renamed just before the view is created, so a run that
is killed between the two leaves no table under the name; its rows are safe in the
version, and the next ``replace_table`` shows them again before it writes. The swap is not a transaction across tables, and two
writers of one name at the same time are not supported. For catalogs with an atomic
replace (Iceberg, Delta), ``replace_table`` can write the name directly with
``direct=True``.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.sources.catalog import quote_name

VERSION_KEY = "starline.version"
FORMAT_KEY = "starline.format"
#: On a view over several versions, these, oldest first, each with the parts written to it.
PARTS_KEY = "starline.parts"
#: On a renamed table, the name it had.
RENAMED_KEY = "starline.renamed"
#: Versions of a table that stay readable, the live one included.
KEPT_VERSIONS = 3
_written: dict[tuple[str, str], list[str]] = {}


def _split(table: str) -> tuple[str, str]:
    if "." not in table:
        raise ValueError(f"give the table with its namespace, e.g. 'sales.dim_part', not {table!r}")
    namespace, name = table.rsplit(".", 1)
    return namespace, name


def new_version(table: str) -> str:
    """A name for a version of ``table`` that nothing else has; later ones sort after earlier ones."""
    namespace, name = _split(table)
    return f"{namespace}.{name}__v{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"


def table_type(spark: SparkSession, table: str) -> str | None:
    """``"VIEW"``, ``"MANAGED"`` or ``"EXTERNAL"`` for an existing table, None if absent.

    Temporary views do not count: only tables stored in the catalog are looked up.
    """
    namespace, _ = _split(table)
    if not spark.catalog.databaseExists(namespace) or not spark.catalog.tableExists(table):
        return None
    found = spark.catalog.getTable(table)
    return None if found.isTemporary else found.tableType


def stored_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Table properties of a stored table or view; empty if it does not exist."""
    if table_type(spark, table) is None:
        return {}
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote_name(table)}").collect()
    return {r["key"]: r["value"] for r in rows}


def live_version(spark: SparkSession, table: str) -> str | None:
    """The version that the view ``table`` shows, or None if it is not such a view."""
    return stored_properties(spark, table).get(VERSION_KEY) if table_type(spark, table) == "VIEW" else None


def old_versions(spark: SparkSession, table: str) -> list[str]:
    """All versions of ``table`` that it doesn't show, oldest first."""
    namespace, name = _split(table)
    properties = stored_properties(spark, table)
    live = {properties.get(VERSION_KEY), *(version for version, _ in json.loads(properties.get(PARTS_KEY, "[]")))}
    found = [f"{namespace}.{t.name}" for t in spark.catalog.listTables(namespace) if t.name.startswith(f"{name.lower()}__v")]
    return sorted(v for v in found if v not in live)


def text_literal(value: str) -> str:
    """A SQL literal for a text."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _set_properties(spark: SparkSession, table: str, properties: dict[str, str]) -> None:
    spark.sql(f"ALTER TABLE {quote_name(table)} SET TBLPROPERTIES ({_listing(properties)})")


def _listing(properties: dict[str, str]) -> str:
    return ", ".join(f"{text_literal(k)} = {text_literal(v)}" for k, v in properties.items())


def _show(spark: SparkSession, table: str, query: str, properties: dict[str, str]) -> None:
    """Point the view ``table`` at what the query selects, in one catalog call."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(table)} TBLPROPERTIES ({_listing(properties)}) AS {query}")


def show_renamed(spark: SparkSession, table: str) -> None:
    """Show the rows of an ordinary table again that a killed run had renamed but not replaced."""
    if table_type(spark, table) is not None:
        return
    for version in reversed(old_versions(spark, table)):
        if stored_properties(spark, version).get(RENAMED_KEY) == table:
            _show(spark, table, f"SELECT * FROM {quote_name(version)}", {VERSION_KEY: version})
            return


def show_rows(spark: SparkSession, table: str, query: str, properties: dict[str, str]) -> None:
    """Make ``table`` a view of the query; an ordinary table under the name becomes a version."""
    if table_type(spark, table) not in (None, "VIEW"):
        _set_properties(spark, table, {RENAMED_KEY: table})
        spark.sql(f"ALTER TABLE {quote_name(table)} RENAME TO {quote_name(new_version(table))}")
    _show(spark, table, query, properties)


def storage_options(format: str) -> dict[str, str]:
    """How the files of a stored table are written: Parquet with zstd, which takes less room than Spark's default."""
    return {"compression": "zstd"} if format == "parquet" else {}


def replace_table(
    df: DataFrame,
    table: str,
    *,
    format: str = "parquet",
    properties: dict[str, str] | None = None,
    direct: bool = False,
) -> str:
    """Create ``table`` or replace it whole with the rows and schema of ``df``.

    Returns the physical table that now holds the rows. ``properties`` are stored on
    the table and can be read back with ``stored_properties``.
    """
    spark = df.sparkSession
    namespace, _ = _split(table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(namespace)}")
    props = {FORMAT_KEY: format, **(properties or {})}
    if direct:
        writer = df.write.format(format).options(**storage_options(format)).mode("overwrite")
        writer.saveAsTable(table)
        _set_properties(spark, table, props)
        return table

    show_renamed(spark, table)
    physical = new_version(table)
    df.write.format(format).options(**storage_options(format)).saveAsTable(physical)

    show_rows(spark, table, f"SELECT * FROM {quote_name(physical)}", {**props, VERSION_KEY: physical})
    written = _written.setdefault((spark.sparkContext.applicationId, table), [])
    written.append(physical)
    while len(written) > KEPT_VERSIONS:
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(written.pop(0))}")
    return physical


def physical_table(spark: SparkSession, table: str) -> str:
    """The table holding the stored rows: the live version of a view, else the table."""
    return live_version(spark, table) or table


def read_stored(spark: SparkSession, table: str) -> DataFrame:
    """Read a stored table by name; fails if it is not stored."""
    if table_type(spark, table) is None:
        raise LookupError(f"table {table} is not stored")
    return spark.read.table(quote_name(table))


def stored_location(spark: SparkSession, table: str) -> tuple[str, str]:
    """``(format, location)`` of the files that hold a stored table's rows."""
    physical = physical_table(spark, table)
    if table_type(spark, physical) is None:
        raise LookupError(f"table {table} is not stored")
    info = {
        r["col_name"]: r["data_type"]
        for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(physical)}").collect()
    }
    fmt = stored_properties(spark, table).get(FORMAT_KEY) or info.get("Provider", "parquet")
    return fmt, info["Location"]


def read_stored_files(spark: SparkSession, table: str) -> DataFrame:
    """Read a stored table by loading its files with an explicit format."""
    fmt, location = stored_location(spark, table)
    return spark.read.format(fmt).load(location)


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two DataFrames hold the same rows, each as often, in any order.

    Compared by number and by sums of two hashes of every row, so nothing is shuffled.
    """

    def totals(df: DataFrame) -> tuple:
        rows = df.select(F.xxhash64(*df.columns).alias("a"), F.hash(*df.columns).alias("b"))
        return tuple(rows.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum("b")).first())

    return one.schema == other.schema and totals(one) == totals(other)
