"""Intermediate tables in the cluster's shared folder.

A multi-step operator stores what later steps read again: the work is done once, and
after an executor is lost only tables that are still there are read. The folder is the
one the session names in `spark.checkpoint.dir`; where that is unset, a folder beside
the session's warehouse. Stored tables are removed when the application ends, large ones
by `discard` as soon as nothing reads them any more.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def unused_name(documents: DataFrame, name: str) -> str:
    """`name`, made longer until the documents have no such column."""
    taken = {c.lower() for c in documents.columns}
    while name.lower() in taken:
        name += "_"
    return name


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared scratch folder, removed when the application ends."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    root = root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "-scratch"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/starline-{name}-{uuid.uuid4().hex}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return files.makeQualified(path).toString()


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of `df`, written once to the shared folder and read back from there."""
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.mode("append").parquet(path)
    rows = spark.read.schema(df.schema).parquet(path)
    _folders[rows] = path
    return rows


def discard(rows: DataFrame) -> None:
    """Remove the files of what `stored` returned; whatever was to be made of them must be stored by now."""
    path = rows.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(rows))
    path.getFileSystem(rows.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
