"""Finding hot join keys and spreading them over many tasks.

A hash join sends every row of one key to one task. When one key carries a large
share of a table (a blanket order's line holds a tenth of all releases, one ship-to
address a tenth of all POs), that task holds the whole key. Two remedies live here:

* **Salting.** Rows of a hot key on the skewed side get a salt in ``[0, n)`` taken
  from a hash of their own columns, so it is the same on every retry of a task. The
  other side's rows for that key are repeated once per salt. The join then runs on
  ``(key, salt)`` and each hot key is split into ``n`` tasks.
* **Spreading NULL keys.** A NULL key never matches, but a left join still shuffles
  the preserved side's NULL-key rows, and they all hash to one partition. They get a
  negative salt that no other row has, so they spread and still match nothing.

Hot keys are found by counting the skewed side's rows in ``COUNTED_GROUPS`` groups of
keys, which moves no more than that many rows per task. Only the keys of groups that are
large enough to hold a hot key are then counted one by one. Only keys above ``SkewPolicy.hot_rows`` are kept, at most
``hot_keys`` of them, so the table that is broadcast has a proven size bound.
Salting changes only how rows are spread, never which rows are returned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

HOT_KEY = "__hot_key"
HOT_SALTS = "__hot_salts"
COUNTED_GROUPS = 1 << 15


@dataclass(frozen=True)
class SkewPolicy:
    """When a key counts as hot and how far it is split.

    ``hot_rows``: a key with more rows than this on the skewed side is split, into
    ``ceil(rows / hot_rows)`` salts. In tables of more than ``hot_keys * hot_rows`` rows,
    ``hot_rows`` grows with the table, so that no more than ``hot_keys`` keys can be hot
    and their table stays small enough to broadcast. ``null_spread`` is the number of distinct salts given to NULL keys.
    ``detect=False`` turns salting off; NULL spreading stays on.
    """

    hot_rows: int = 1_000_000
    hot_keys: int = 10_000
    null_spread: int = 1024
    detect: bool = True


DEFAULT_POLICY = SkewPolicy()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _row_counts(dfs: dict[str, DataFrame]) -> dict[str, int]:
    """Rows of each DataFrame, counted in one job."""
    branches = [df.groupBy().count().select(F.lit(name).alias("name"), "count") for name, df in dfs.items()]
    return {r["name"]: r["count"] for r in reduce(DataFrame.unionByName, branches).collect()}


def hot_keys(df: DataFrame, key: Column | str, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame | None:
    """Keys of ``df`` heavy enough to split, with their salt counts, or None if there are none.

    Runs one aggregation job now and returns a small local DataFrame of at most
    ``policy.hot_keys`` rows ``(__hot_key, __hot_salts)``, safe to broadcast.
    """
    return hot_keys_many({"key": (df, key)}, policy)["key"]


def hot_keys_many(
    specs: dict[str, tuple[DataFrame, Column | str]], policy: SkewPolicy = DEFAULT_POLICY
) -> dict[str, DataFrame | None]:
    """``hot_keys`` for several (DataFrame, key) pairs, counted together.

    A table of at most ``hot_rows`` rows can't hold a hot key and isn't looked at further.
    """
    out: dict[str, DataFrame | None] = {name: None for name in specs}
    if not policy.detect or not specs:
        return out
    least = {
        name: max(1, policy.hot_rows, rows // policy.hot_keys)
        for name, rows in _row_counts({name: df for name, (df, _) in specs.items()}).items()
        if rows > policy.hot_rows
    }
    specs = {name: specs[name] for name in least}
    if not specs:
        return out
    group = F.pmod(F.xxhash64(HOT_KEY), F.lit(COUNTED_GROUPS))
    keys = {name: df.select(_col(key).alias(HOT_KEY)).where(F.col(HOT_KEY).isNotNull()) for name, (df, key) in specs.items()}
    large = [
        df.groupBy(group.alias("group")).count().where(F.col("count") > least[name]).select(F.lit(name).alias("spec"), "group")
        for name, df in keys.items()
    ]
    groups: dict[str, list[int]] = {}
    for row in reduce(DataFrame.unionByName, large).collect():
        groups.setdefault(row["spec"], []).append(row["group"])
    if not groups:
        return out
    specs = {name: specs[name] for name in groups}
    branches, types = [], {}
    for name in specs:
        types[name] = keys[name].schema[0].dataType
        counts = keys[name].where(group.isin(groups[name])).groupBy(HOT_KEY).count()
        heavy = counts.where(F.col("count") > least[name])
        branches.append(heavy.select(F.lit(name).alias("spec"), F.col(HOT_KEY).cast("string").alias(HOT_KEY), "count"))
    union = branches[0]
    for b in branches[1:]:
        union = union.unionByName(b)
    found: dict[str, list] = {name: [] for name in specs}
    for row in union.collect():
        found[row["spec"]].append((row[HOT_KEY], math.ceil(row["count"] / least[row["spec"]])))
    spark = next(iter(specs.values()))[0].sparkSession
    for name, rows in found.items():
        if not rows:
            continue
        schema = StructType([StructField(HOT_KEY, StringType(), False), StructField(HOT_SALTS, IntegerType(), False)])
        local = spark.createDataFrame(rows, schema)
        out[name] = local.select(F.col(HOT_KEY).cast(types[name]).alias(HOT_KEY), HOT_SALTS)
    return out


def salt_rows(
    df: DataFrame,
    key_name: str,
    salt_name: str,
    hot: DataFrame | None,
    salt_by: list[Column] | None = None,
    spread_nulls: bool = True,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Add ``salt_name`` to the skewed side: a hash salt for hot keys, a negative one for NULLs, else 0."""
    basis = F.xxhash64(*(salt_by or [F.col(c) for c in df.columns if c != key_name]))
    null_salt = -1 - F.pmod(basis, F.lit(policy.null_spread))
    if hot is None:
        if not spread_nulls:
            return df.withColumn(salt_name, F.lit(0))
        return df.withColumn(salt_name, F.when(F.col(key_name).isNull(), null_salt).otherwise(F.lit(0)))
    marked = df.join(F.broadcast(hot), F.col(key_name) == F.col(HOT_KEY), "left")
    salt = F.when(F.col(HOT_SALTS).isNotNull(), F.pmod(basis, F.col(HOT_SALTS)).cast("int"))
    if spread_nulls:
        salt = salt.when(F.col(key_name).isNull(), null_salt.cast("int"))
    return marked.withColumn(salt_name, salt.otherwise(F.lit(0))).drop(HOT_KEY, HOT_SALTS)


def zero_salt(key_name: str) -> Column:
    """A salt that is 0 on every row but is computed from the key.

    A literal 0 would let the optimizer turn ``left_salt = right_salt`` into a filter
    on the left salt, dropping the salt from the shuffle key, and NULL keys would all
    land in one partition again.
    """
    return F.pmod(F.xxhash64(F.col(key_name)), F.lit(1)).cast("int")


def replicate_rows(df: DataFrame, key_name: str, salt_name: str, hot: DataFrame | None) -> DataFrame:
    """Add ``salt_name`` to the other side, repeating each hot-key row once per salt."""
    if hot is None:
        return df.withColumn(salt_name, zero_salt(key_name))
    marked = df.join(F.broadcast(hot), F.col(key_name) == F.col(HOT_KEY), "left")
    salts = F.sequence(F.lit(0), F.coalesce(F.col(HOT_SALTS), F.lit(1)) - 1)
    return marked.withColumn(salt_name, F.explode(salts)).drop(HOT_KEY, HOT_SALTS)
