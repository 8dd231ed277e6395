"""Refreshing the stored star schema: dimensions, fact, the full run and its restart.

``refresh`` is the whole job: it checks that all twelve sources exist before writing
anything, stores the five dimensions one after another, reads them back and stores
the fact built from them. Every table is replaced whole (see
``starline.sources.tables``), so a failed write leaves the previous table readable
and running twice on the same inputs gives the same tables. There is no transaction
across tables.

Each stored table records a fingerprint of the inputs it was built from: the source
tables' schemas and data files, and the builder version. ``resume_refresh`` uses it
to finish a run that stopped part-way: dimensions already stored from the same
inputs are kept, anything else is rebuilt, and the fact is rebuilt unless it too
was stored from the same inputs. A fact write that failed never became visible, so
nothing of it survives.

With ``direct=True`` every function writes the tables under their own names, for catalogs
that replace a table atomically (see ``replace_table``).
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.operators.skew import DEFAULT_POLICY, SkewPolicy
from starline.plans.dimensions import DIMENSIONS, build_dimension
from starline.plans.fact import fact_from_sources
from starline.sources.catalog import quote_name, read_source, require_sources
from starline.sources.schemas import SOURCES
from starline.sources.tables import read_stored, replace_table, stored_properties, table_type

log = logging.getLogger("starline")

FACT = "fact_sales_release"
INPUTS_KEY = "starline.inputs"
BUILD_VERSION = "1"


class MissingTableError(RuntimeError):
    """A stored table that a stage reads does not exist."""


def load_sources(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """Lazy reads of all twelve sources; fails before any write if one is missing.

    Each table's files are listed anew, as an export may have replaced them since the
    session last read it.
    """
    listed = require_sources(spark, namespace, SOURCES)
    for name in listed.values():
        spark.catalog.refreshTable(f"{quote_name(namespace)}.{quote_name(name)}")
    return {name: read_source(spark, namespace, listed[name]) for name in SOURCES}


def inputs_fingerprint(sources: dict[str, DataFrame]) -> str:
    """A digest of the sources' schemas and data files and of the builder version.

    Files count by path, size and modification time. They are listed without being opened
    and digested on the executors; one row per source comes back. A source without files
    counts as known if it has no rows. Otherwise its rows can't be told from others, and the
    digest is unlike any other, so that what was built from it never counts as current.
    """
    listed = {name: [unquote(f) for f in df.inputFiles()] for name, df in sources.items()}
    found = {name: [0, 0] for name, files in listed.items() if not files and sources[name].isEmpty()}
    spark = next(iter(sources.values())).sparkSession
    file = F.xxhash64("path", "length", "modificationTime")
    digests = [
        spark.read.format("binaryFile").load(files).agg(F.lit(name).alias("name"), F.count("*").alias("n"), F.bit_xor(file).alias("files"))
        for name, files in listed.items()
        if files
    ]
    if digests:
        found |= {r["name"]: [r["n"], r["files"]] for r in reduce(DataFrame.unionByName, digests).collect()}
    digest = hashlib.sha256(BUILD_VERSION.encode())
    for name in sorted(sources):
        known = found.get(name) or uuid.uuid4().hex
        digest.update(json.dumps([name, sources[name].schema.json(), known]).encode())
    return digest.hexdigest()


def _target(namespace: str, name: str) -> str:
    return f"{namespace}.{name}"


def store_dimension(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    target_namespace: str,
    name: str,
    fingerprint: str,
    *,
    format: str = "parquet",
    direct: bool = False,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> str:
    """Build one dimension and replace its stored table; returns the table name."""
    table = _target(target_namespace, name)
    replace_table(
        build_dimension(name, sources, policy=policy), table,
        format=format, properties={INPUTS_KEY: fingerprint}, direct=direct,
    )
    log.info("stored %s", table)
    return table


def refresh_dimensions(
    spark: SparkSession,
    source_namespace: str,
    target_namespace: str,
    *,
    format: str = "parquet",
    direct: bool = False,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> list[str]:
    """Store the five dimensions in order, stopping at the first error.

    Returns the stored table names; tables written before an error stay as written.
    """
    sources = load_sources(spark, source_namespace)
    fingerprint = inputs_fingerprint(sources)
    return [
        store_dimension(spark, sources, target_namespace, name, fingerprint, format=format, direct=direct, policy=policy)
        for name in DIMENSIONS
    ]


def stored_dimensions(spark: SparkSession, target_namespace: str) -> dict[str, DataFrame]:
    """Read the five stored dimensions by name; fails if one is missing."""
    missing = [d for d in DIMENSIONS if table_type(spark, _target(target_namespace, d)) is None]
    if missing:
        raise MissingTableError(f"{target_namespace} lacks stored dimensions: {', '.join(missing)}")
    return {d: read_stored(spark, _target(target_namespace, d)) for d in DIMENSIONS}


def _store_fact(spark, sources, dims, target_namespace, fingerprint, format, direct, policy) -> DataFrame:
    table = _target(target_namespace, FACT)
    fact = fact_from_sources(sources, dims, policy=policy)
    replace_table(fact, table, format=format, properties={INPUTS_KEY: fingerprint}, direct=direct)
    log.info("stored %s", table)
    return read_stored(spark, table)


def refresh_fact(
    spark: SparkSession,
    source_namespace: str,
    target_namespace: str,
    *,
    format: str = "parquet",
    direct: bool = False,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Store the fact built from the sources and the stored dimensions; returns it read back.

    Fails before writing if a source or a stored dimension is missing. The dimension
    tables are not changed.
    """
    sources = load_sources(spark, source_namespace)
    dims = stored_dimensions(spark, target_namespace)
    return _store_fact(spark, sources, dims, target_namespace, inputs_fingerprint(sources), format, direct, policy)


def refresh(
    spark: SparkSession,
    source_namespace: str,
    target_namespace: str,
    *,
    format: str = "parquet",
    direct: bool = False,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """The full star refresh; returns the stored fact read back.

    All twelve sources must exist, otherwise it fails and changes no table.
    """
    sources = load_sources(spark, source_namespace)
    fingerprint = inputs_fingerprint(sources)
    for name in DIMENSIONS:
        store_dimension(spark, sources, target_namespace, name, fingerprint, format=format, direct=direct, policy=policy)
    dims = stored_dimensions(spark, target_namespace)
    return _store_fact(spark, sources, dims, target_namespace, fingerprint, format, direct, policy)


def is_current(spark: SparkSession, table: str, fingerprint: str) -> bool:
    """True when ``table`` is stored and was built from inputs with this fingerprint."""
    return stored_properties(spark, table).get(INPUTS_KEY) == fingerprint


def resume_refresh(
    spark: SparkSession,
    source_namespace: str,
    target_namespace: str,
    *,
    format: str = "parquet",
    direct: bool = False,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Finish a refresh that stopped part-way; returns the stored fact read back.

    Afterwards all six tables equal those of one clean ``refresh`` on the same inputs.
    """
    sources = load_sources(spark, source_namespace)
    fingerprint = inputs_fingerprint(sources)
    rebuilt = False
    for name in DIMENSIONS:
        if is_current(spark, _target(target_namespace, name), fingerprint):
            log.info("keeping %s.%s, stored from the same inputs", target_namespace, name)
            continue
        store_dimension(spark, sources, target_namespace, name, fingerprint, format=format, direct=direct, policy=policy)
        rebuilt = True
    fact_table = _target(target_namespace, FACT)
    if not rebuilt and is_current(spark, fact_table, fingerprint):
        return read_stored(spark, fact_table)
    dims = stored_dimensions(spark, target_namespace)
    return _store_fact(spark, sources, dims, target_namespace, fingerprint, format, direct, policy)


def stored_row_counts(spark: SparkSession, target_namespace: str, names=DIMENSIONS) -> DataFrame:
    """``(table_name, row_count)`` of stored tables, counted on the rows read back."""
    counts = [
        read_stored(spark, _target(target_namespace, n)).groupBy().count().select(
            F.lit(n).alias("table_name"), F.col("count").alias("row_count")
        )
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
