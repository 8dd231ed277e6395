"""A training corpus from raw documents: filter, deduplicate, mix and encode.

Every stage takes (spark, docs, folder) and returns a DataFrame. `run` writes what a
stage returns as Parquet to the cluster's shared folder and reads it back as the next
stage's documents, so no stage runs twice and a lost executor costs one stage's tasks.

All columns of the documents are kept, whatever their names. No stage fails on NULLs, empty
texts, repeated rows or an empty table; what each makes of them is said by the operator
that it calls.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starline.llm.bpe import encode_documents, load_vocabulary
from starline.llm.mixing import mixed_sample
from starline.llm.near_duplicates import drop_near_duplicates
from starline.llm.quality_classifier import grade_documents, grades_of_labels, train
from starline.llm.scratch import discard, stored
from starline.llm.sentence_spans import remove_repeated_spans


READ_BY_OPERATORS = ("doc_id", "text", "lang", "source")


def with_own_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What a step leaves of the documents, with their columns; those it doesn't read are out of its way."""
    others = {c: f"column_{i}_of_documents" for i, c in enumerate(docs.columns) if c not in READ_BY_OPERATORS}
    left = step(docs.withColumnsRenamed(others))
    return left.select([F.col(others.get(c, c)).alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier fitted to the folder's labels takes for good; rejected ones go."""
    model = train(docs, grades_of_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    return with_own_columns(docs, lambda d: grade_documents(d, model).where("selected"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with passages left only where they occur first; those with nothing left go.

    Where the documents have their length as n_chars, it follows the text.
    """
    kept = (F.col("removed_chars") == 0) | F.col("text").rlike(r"\S")
    left = with_own_columns(docs, lambda d: remove_repeated_spans(d).where(kept))
    length = F.char_length("text").cast("long")
    return left.withColumn("n_chars", length) if "n_chars" in docs.columns else left


def draw_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that tokens meet the target mix of sources, languages and topics."""
    return with_own_columns(docs, mixed_sample)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their packed `token_ids` and `n_tokens`, the number of them."""
    encoded = encode_documents(docs, load_vocabulary(spark))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_copies),
    ("repeated-passage removal", drop_repeated_passages),
    ("mixing to target weights", draw_mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = None
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
        if before is not None:
            discard(before)
        before = docs
    return docs
