"""Exact copies: documents whose texts are the same but for the case of A to Z.

Texts are compared by digest. A few texts may have copies without number (an empty page,
an error message), and a shuffle on digests would send all copies of one to one task. So
frequent digests are found first by Misra-Gries counters, their groups are counted
exactly, and the row that stays in each is broadcast: copies of these texts are settled
where they lie. Only the other digests, none of them frequent, are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starline.llm.frequent import frequent_values
from starline.llm.scratch import stored


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text column with A-Z in lower case, as bytes; NULL counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), 256))


def _groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _frequent_groups(digests: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) of the frequent digests, as many as `frequent_values` allows."""
    marked = digests.withColumn("mark", F.xxhash64("digest"))
    return stored(_groups(marked.join(F.broadcast(frequent_values(marked, "mark")), "mark", "left_semi")), "frequent")


def _settled(digests: DataFrame, frequent: DataFrame) -> DataFrame:
    """The (doc_id, digest) rows with their group's keep_id and group_size."""
    here = digests.join(F.broadcast(frequent), "digest")
    same = Window.partitionBy("digest")
    others = digests.join(F.broadcast(frequent), "digest", "left_anti").withColumns(
        {"keep_id": F.max("doc_id").over(same), "group_size": F.count("*").over(same)}
    )
    return here.unionByName(others)


def exact_copies(documents: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) per document row, dropped ones too.

    Of equal texts the row with the largest doc_id stays; `keep_id` names it in every row of
    its group. Rows that also share that doc_id are one document and stay together. A row
    without doc_id stays only if no row of its group has one. Only the columns doc_id and
    text are read; an empty table gives an empty result.
    """
    digests = stored(documents.select("doc_id", text_digest("text").alias("digest")), "digests")
    return _settled(digests, _frequent_groups(digests)).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """The documents that `exact_copies` keeps, with all their columns.

    Copies of frequent texts go before any text is shuffled.
    """
    digests = stored(documents.select("doc_id", text_digest("text").alias("digest")), "digests")
    frequent = _frequent_groups(digests)
    winners = F.broadcast(frequent).alias("frequent")
    beaten = ~F.col("documents.doc_id").eqNullSafe(F.col("frequent.keep_id"))
    left = documents.alias("documents").join(
        winners, (text_digest("documents.text") == F.col("frequent.digest")) & beaten, "left_anti"
    )
    rare = digests.join(F.broadcast(frequent), "digest", "left_anti")
    copies = _settled(rare, frequent).where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
    # Named by digest too, as rows of one doc_id may have different texts.
    copies = stored(copies.select("doc_id", "digest"), "copies").alias("copies")
    same = F.col("documents.doc_id").eqNullSafe(F.col("copies.doc_id")) & (
        text_digest("documents.text") == F.col("copies.digest")
    )
    return left.join(copies, same, "left_anti")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among the folder's documents: which row of each group stays."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
