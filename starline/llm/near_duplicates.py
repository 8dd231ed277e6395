"""Near-duplicate documents: SimHash fingerprints linked by the bits in which they differ.

Every distinct fingerprint is listed under all values within half of the allowed
distance of it. Two fingerprints within the whole distance then meet under at least one
common value, so one shuffle on those values finds every link without comparing pairs.
Copies share a fingerprint and count once, and at most (number of listed values)
fingerprints can meet under one value, so no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starline.llm.batches import small_parts
from starline.llm.components import connected_components
from starline.llm.scratch import stored

#: Shingle length in words and the most bits in which linked fingerprints differ.
SHINGLE_WORDS, MAX_BITS = 3, 2
_SEED, _CHUNK = 42, 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A bit is
    set if more than half of the shingles' hashes (XXH64, seed 42) have it. A text
    shorter than one shingle is hashed whole.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False))
    ones, total = np.zeros(64, np.int64), 0
    while hashes := [xxh64_intdigest(s, _SEED) for s in islice(shingles, _CHUNK)]:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) per document row; a NULL text counts as empty."""

    @F.arrow_udf("long")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_parts(batches):
            yield pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return documents.select("doc_id", of_texts("text").alias("fingerprint"))


def _masks(most: int) -> list[int]:
    """All 64-bit values with at most `most` bits set, as signed integers."""
    values = (sum(1 << b for b in c) for n in range(most + 1) for c in combinations(range(64), n))
    return [v - (1 << 64) if v >> 63 else v for v in values]


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) links that connect all fingerprints differing in at most `max_bits` bits.

    `distinct` holds each fingerprint once. Under each common value everything is linked
    to one member that lies within the smaller half of the distance, which joins the same
    fingerprints as listing all their pairs would. Each link's distance is checked.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    listed = distinct.select("fingerprint", F.explode(F.lit(_masks(far))).alias("mask")).select(
        "fingerprint",
        F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"),
        (F.bit_count("mask") <= near).alias("is_near"),
    )
    centre = F.min(F.when(F.col("is_near"), F.col("fingerprint"))).over(Window.partitionBy("value"))
    met = listed.withColumn("centre", centre).where("centre <> fingerprint")
    return (
        met.select(F.col("centre").alias("a"), F.col("fingerprint").alias("b"))
        .distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document row.

    `component_id` is the smallest doc_id that can be reached over links between
    fingerprints at most `max_bits` apart, the document itself included. Only the columns
    doc_id and text are read, so others may have any name. Rows with a NULL doc_id are
    grouped like others but name no group (NULL if a group has no other); repeated rows
    stay repeated; an empty table gives an empty result.
    """
    marked = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    components = connected_components(linked_fingerprints(distinct, max_bits), "a", "b")
    placed = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = stored(placed.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays.

    All columns are kept. Rows sharing a doc_id are one document and stay or go together;
    a row without doc_id can't be named as a copy and stays.
    """
    groups = near_duplicates(documents, shingle_words, max_bits)
    copies = stored(groups.where("component_id < doc_id").select("doc_id").distinct(), "copies")
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the folder's documents, fingerprints as 16 hex digits."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
