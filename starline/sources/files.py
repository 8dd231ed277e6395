"""Sources kept as a folder of Parquet files, one ``<name>.parquet`` per table.

``scan_source`` reads one file set with its declared schema. ``register_folder`` makes
the folder a catalog namespace of external tables, so the catalog-driven jobs
(discovery, binding, the refresh) can run on exported files. Registering copies
nothing and dropping such a table never deletes the files.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starline.sources.catalog import check_identifier, quote_name
from starline.sources.schemas import SOURCES, source_schema

log = logging.getLogger("starline")


class SourceSchemaError(ValueError):
    """A stored source lacks a declared column or stores it with another type."""


def source_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType, what: str) -> DataFrame:
    """Select the declared columns in declared order; fail if one is missing or retyped."""
    stored = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        got = stored.get(field.name.lower())
        if got is None:
            problems.append(f"{field.name} is missing")
        elif got.dataType != field.dataType:
            problems.append(f"{field.name} is {got.dataType.simpleString()}, not {field.dataType.simpleString()}")
    if problems:
        raise SourceSchemaError(f"{what}: " + "; ".join(problems))
    return df.select(*[F.col(stored[f.name.lower()].name).alias(f.name) for f in schema.fields])


def scan_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source read whole with its declared columns and types, values unchanged."""
    path = source_path(folder, name)
    return conform(spark.read.parquet(path), source_schema(name), path)


def read_folder(spark: SparkSession, folder: str, names: Iterable[str] = SOURCES) -> dict[str, DataFrame]:
    """Lazy reads of the named sources of a folder, keyed by source name.

    Only file metadata is read here (each source's footer, for its schema); the
    sources are resolved concurrently because each is a separate round trip.
    """
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(names)))) as pool:
        frames = list(pool.map(lambda n: scan_source(spark, folder, n), names))
    return dict(zip(names, frames))


def register_folder(spark: SparkSession, folder: str, namespace: str, names: Iterable[str] = SOURCES) -> list[str]:
    """Register ``<folder>/<name>.parquet`` as external table ``namespace.name`` for each name.

    Tables already registered are kept, and their files are listed anew, as an export may
    have replaced them. A name whose files are absent is skipped, so the namespace simply
    lacks it. Files that can't be read are registered with the declared schema: the
    namespace has the table, and binding reports that it fails to load. Returns the names registered or already present.
    """
    check_identifier(namespace)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(namespace)}")
    present = []
    for name in names:
        table = f"{namespace}.{name}"
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
            present.append(name)
            continue
        path = source_path(folder, name)
        try:  # With the schema given, this looks only for the path.
            spark.read.schema(source_schema(name)).parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            log.info("no source %s under %s", name, folder)
            continue
        try:
            spark.catalog.createTable(table, path=path, source="parquet")
        except Exception as exc:
            log.warning("source %s under %s can't be read: %s", name, folder, exc)
            spark.catalog.createTable(table, path=path, source="parquet", schema=source_schema(name))
        present.append(name)
    return present
