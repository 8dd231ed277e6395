"""Release changes followed as they arrive, and what each release has come to.

New files of changes are appended to a log by a Structured Streaming query. Its checkpoint
and the log's own record of committed files make a stop at any moment harmless: the next
run goes on with the first batch that isn't complete. Nothing is kept in memory between
batches, so changes may arrive in any order and however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.functions.casts import lenient_double
from starline.sources.schemas import source_schema

FILES_PER_BATCH = 1000


def follow_changes(spark: SparkSession, arriving: str, log: str, *, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append what has arrived since the last run to the log, and return the changes logged so far.

    `arriving` is a folder (or pattern) of Parquet files that are added and never altered;
    `log` is a folder that belongs to this function and lasts from run to run.
    """
    schema = source_schema("src_release_change")
    changes = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(arriving)
    writer = changes.writeStream.format("parquet").option("checkpointLocation", f"{log}/progress")
    writer.trigger(availableNow=True).start(f"{log}/changes").awaitTermination()
    return spark.read.schema(schema).parquet(f"{log}/changes")


def latest_releases(changes: DataFrame) -> DataFrame:
    """Each changed release as its last change left it, and by how many days its ship date has moved.

    Changes with the same number are copies and count once. A deleted release keeps its row.
    """
    remaining = lenient_double("quantity") - lenient_double("quantity_shipped")
    state = F.struct("change_no", "change_kind", "ship_date", remaining.alias("remaining"))
    latest = changes.dropDuplicates(["change_no"]).groupBy("release_key").agg(
        F.count("*").alias("changes"),
        F.max_by(state, "change_no").alias("last"),
        F.min_by(F.struct("ship_date"), "change_no").alias("first"),
    )
    return latest.select(
        "release_key",
        "changes",
        F.col("last.change_no").alias("last_change_no"),
        (F.col("last.change_kind") == "delete").alias("deleted"),
        F.col("last.ship_date").alias("ship_date"),
        F.col("last.remaining").alias("quantity_remaining"),
        F.col("first.ship_date").alias("first_ship_date"),
        F.datediff(F.to_date("last.ship_date"), F.to_date("first.ship_date")).alias("days_moved"),
    )
