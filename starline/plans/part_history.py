"""The part dimension with history: which version of a part was valid when.

Exports of the part master arrive whole, one after another. The stored history has a row
per version and unbroken run of exports that hold it. Bringing it up to date with the next
export touches only the versions that are still valid: those missing from the export are
closed, new ones are opened. Closed versions lie in parts of their own, one for each
export that closed them, and are never written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.functions.labels import item_number
from starline.sources.parts import read_parts, replace_parts
from starline.sources.tables import read_stored, stored_properties, table_type

VERSION = ("part_key", "part_no", "name", "revision")
#: The part of the stored table that holds the versions still valid, and its newest export.
STILL_VALID, EXPORT_KEY = "valid", "starline.export"
_PART = "closed_by"


def _label(at: dt.datetime) -> str:
    return at.isoformat()


def add_export(export: DataFrame, at: dt.datetime, table: str) -> None:
    """Bring the stored history up to date with the export taken at ``at``.

    Text compares exactly and NULL equals NULL; repeated rows of an export count once.
    Exports must come in the order of their time; one already added is left out, so a run
    that stopped can be repeated from the start.
    """
    spark = export.sparkSession
    listed = export.select(*VERSION, F.lit(True).alias("listed"))
    last = stored_properties(spark, table).get(EXPORT_KEY) if table_type(spark, table) else None
    if last is not None and _label(at) <= last:
        return
    now = F.lit(at).cast("timestamp_ntz")
    seen = listed.withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
    if last is not None:
        valid = read_parts(spark, table, _PART, [STILL_VALID])
        seen = seen.unionByName(valid.select(*VERSION, F.lit(False).alias("listed"), "valid_from"))
    versions = seen.groupBy(*VERSION).agg(F.max("listed").alias("listed"), F.max("valid_from").alias("valid_from"))
    rows = versions.select(
        *VERSION,
        item_number("part_no", "revision").alias("item_no"),
        F.coalesce("valid_from", now).alias("valid_from"),
        F.when(~F.col("listed"), now).alias("valid_to"),
        F.when(F.col("listed"), STILL_VALID).otherwise(_label(at)).alias(_PART),
    )
    parts = [STILL_VALID, _label(at)] if last is not None else None
    replace_parts(rows, table, _PART, parts, {EXPORT_KEY: _label(at)})


def add_exports(exports: DataFrame, table: str) -> DataFrame:
    """Add all exports of a table with ``exported_at``, in time order; returns the stored history.

    Exports are few, so their times are listed; their rows never leave the executors.
    """
    times = sorted(r[0] for r in exports.select("exported_at").distinct().collect())
    for at in times:
        add_export(exports.where(F.col("exported_at") == F.lit(at).cast("timestamp_ntz")), at, table)
    return read_stored(exports.sparkSession, table)
