"""Telling, without a shuffle, which rows of a large table can't have any of many keys.

A Bloom filter of the keys is built and broadcast. It has at most ``WORDS`` words of 64 bits,
however many keys there are: with very many of them it tells fewer rows, but never a wrong one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 19


def _place(key: str) -> tuple[Column, Column]:
    """The word that a key belongs to, and the two bits that it has there."""
    digest = F.xxhash64(key)
    first, second = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftright(digest, n), F.lit(64)).cast("int")) for n in (24, 32)
    )
    return F.pmod(digest, F.lit(WORDS)), first.bitwiseOR(second)


def mark_candidates(rows: DataFrame, key: str, keys: DataFrame, mark: str) -> DataFrame:
    """The rows with a column ``mark``: false only if ``key`` is surely none of ``keys``.

    ``keys`` has one column, of the same type as ``key``. A NULL key is marked false.
    """
    (column,) = keys.columns
    if keys.schema[column].dataType != rows.schema[key].dataType:
        raise ValueError(f"{key} and {column} differ in type")
    word, bits = _place(column)
    words = keys.where(F.col(column).isNotNull()).groupBy(word.alias("__word")).agg(F.bit_or(bits).alias("__bits"))
    word, bits = _place(key)
    marked = rows.join(F.broadcast(words), word == F.col("__word"), "left")
    found = F.col(key).isNotNull() & (F.col("__bits").bitwiseAND(bits) == bits)
    return marked.select(*rows.columns, F.coalesce(found, F.lit(False)).alias(mark))


def candidates(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose key may be one of ``keys``: all that have one, and few others."""
    return mark_candidates(rows, key, keys, "__candidate").where("__candidate").drop("__candidate")
