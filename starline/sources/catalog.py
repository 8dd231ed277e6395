"""Finding, binding and checking source tables in a Spark catalog.

The jobs read their sources from one namespace. Discovery lists it and keeps the
stored tables whose lower-cased name is in an allow-list that maps each source name to
an alias. Binding registers every discovered table as a session view under its listed
name and under its alias, so SQL written against either spelling resolves. A table
that fails to load is skipped and reported; the others still bind. The required-source
check reports what is missing and warns, and never stops the run.

Apart from one row per bound table, only catalog metadata is read.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starline.sources.schemas import CRITICAL_SOURCES, SOURCES, required_columns

log = logging.getLogger("starline")

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def quote_name(name: str) -> str:
    """A multi-part table or namespace name with each part back-quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def check_identifier(name: str) -> str:
    """Raise unless every part of ``name`` is a plain identifier."""
    if not all(_IDENT.match(p) for p in name.split(".")):
        raise ValueError(f"not a plain table or namespace name: {name!r}")
    return name


def default_allow_list() -> dict[str, str]:
    """The twelve source names, each its own alias."""
    return {name: name for name in SOURCES}


def _normalise(allow: Mapping[str, str] | None) -> dict[str, str]:
    return {k.lower(): v for k, v in (allow or default_allow_list()).items()}


def list_namespace(spark: SparkSession, namespace: str) -> list[str]:
    """Names of the stored tables and views of a namespace, temporary views excluded.

    Fails when the namespace cannot be listed.
    """
    return [t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary]


def discover_sources(
    spark: SparkSession, namespace: str, allow: Mapping[str, str] | None = None
) -> list[tuple[str, str]]:
    """``(table_name, alias)`` for each stored table whose lower-cased name is allow-listed.

    Matching ignores case only; any other difference in spelling does not match.
    """
    allowed = _normalise(allow)
    return [(name, allowed[name.lower()]) for name in list_namespace(spark, namespace) if name.lower() in allowed]


@dataclass
class Binding:
    """What ``bind_sources`` registered: view name to the table it shows, and failures."""

    views: dict[str, str] = field(default_factory=dict)
    failed: dict[str, str] = field(default_factory=dict)

    def bound_tables(self) -> set[str]:
        return set(self.views.values())


def bind_sources(spark: SparkSession, namespace: str, discovered: Iterable[tuple[str, str]]) -> Binding:
    """Register each discovered table as a temporary view under its name and its alias.

    When the two names differ only by case, one view serves both (view names are
    case-insensitive). A table that fails to load is logged, recorded in
    ``Binding.failed`` and skipped; to find out, its first row is read.
    """
    binding = Binding()
    for table_name, alias in discovered:
        try:
            df = spark.read.table(f"{quote_name(namespace)}.{quote_name(table_name)}")
            df.head(1)
            df.createOrReplaceTempView(table_name)
            binding.views[table_name] = table_name
            if alias.lower() != table_name.lower():
                df.createOrReplaceTempView(alias)
                binding.views[alias] = table_name
        except Exception as exc:
            log.error("source %s.%s failed to load: %s", namespace, table_name, exc)
            binding.failed[table_name] = str(exc).splitlines()[0] if str(exc) else type(exc).__name__
    return binding


def missing_sources(bound_views: Iterable[str], required: Iterable[str] = CRITICAL_SOURCES) -> list[str]:
    """Required names with no bound view of that name, compared case-insensitively; warns."""
    have = {v.lower() for v in bound_views}
    missing = [r for r in required if r.lower() not in have]
    if missing:
        log.warning("required sources are not bound: %s", ", ".join(missing))
    return missing


def register_sources(spark: SparkSession, namespace: str, allow: Mapping[str, str] | None = None) -> list[tuple]:
    """Discover, bind and check in one step.

    Returns one ``(source, table_name, bound, critical)`` per allow-list entry:
    ``table_name`` is the name as listed (None if absent) and ``bound`` tells whether
    its views were registered. A missing critical source only warns; a namespace that
    cannot be listed fails.
    """
    allowed = _normalise(allow)
    discovered = discover_sources(spark, namespace, allowed)
    binding = bind_sources(spark, namespace, discovered)
    listed = {name.lower(): name for name, _ in discovered}
    missing_sources(binding.views, CRITICAL_SOURCES)
    bound = {t.lower() for t in binding.bound_tables()}
    return [
        (source, listed.get(source), source in bound, source in CRITICAL_SOURCES)
        for source in allowed
    ]


def check_source_schemas(spark: SparkSession, namespace: str) -> list[tuple]:
    """``(table_name, column_name, present, data_type)`` for every column the jobs read.

    A column is present when its table exists in the namespace and has it, names
    compared case-insensitively; ``data_type`` is its lower-case SQL type name.
    """
    listed = {name.lower(): name for name in list_namespace(spark, namespace)}
    types: dict[str, dict[str, str]] = {}
    for table in dict.fromkeys(t for t, _ in required_columns()):
        if table in listed:
            schema = spark.read.table(f"{quote_name(namespace)}.{quote_name(listed[table])}").schema
            types[table] = {f.name.lower(): f.dataType.simpleString() for f in schema.fields}
    out = []
    for table, column in required_columns():
        dtype = types.get(table, {}).get(column.lower())
        out.append((table, column, dtype is not None, dtype))
    return out


def read_source(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """A lazy, whole read of one source table; the catalog supplies format and schema."""
    return spark.read.table(f"{quote_name(namespace)}.{quote_name(name)}")


def require_sources(spark: SparkSession, namespace: str, names: Iterable[str] = SOURCES) -> dict[str, str]:
    """Map each source name to its listed spelling; raise if any is missing."""
    listed = {name.lower(): name for name in list_namespace(spark, namespace)}
    missing = [n for n in names if n.lower() not in listed]
    if missing:
        raise MissingSourceError(namespace, missing)
    return {n: listed[n.lower()] for n in names}


class MissingSourceError(RuntimeError):
    """Sources that a job needs are not in the namespace."""

    def __init__(self, namespace: str, missing: list[str]):
        super().__init__(f"namespace {namespace} lacks sources: {', '.join(missing)}")
        self.namespace = namespace
        self.missing = missing
