"""Equi-joins on dirty keys.

``key_join`` joins two DataFrames on one key per side. Either side's key may be read
through ``safe_int`` first (``cast`` = ``"left"``, ``"right"``, ``"both"``). With
``cast="none"`` the keys are compared as stored, and where a text key meets a numeric
key the text side is read with ``lax_int``. This is the comparison Spark's legacy
implicit cast makes, written out, so the result does not depend on the session's ANSI
setting (under ANSI the implicit cast would raise on the first dirty key).

NULL keys never match. Every match is kept: a key repeated on the right repeats the
left row, and a left join gives one NULL-padded row when nothing matches.

Skew handling (see ``starline.operators.skew``):

* Preserved-side NULL keys are spread over many partitions instead of one.
* ``hot="left"``: hot keys of the left side are salted and the matching right rows
  repeated per salt. This is the case where many fact rows point at one dimension member.
* ``hot="right"``: hot keys of the right side are salted and left rows repeated. For
  a left join, the left rows that match nothing are then added by an anti join
  against the right side's distinct keys, which are pre-aggregated before the shuffle.

The result has the left columns followed by the right columns. Column names must not
clash; rename first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from starline.functions.casts import lax_int, safe_int
from starline.operators.skew import DEFAULT_POLICY, SkewPolicy, hot_keys, replicate_rows, salt_rows, zero_salt

_LK, _RK, _LS, _RS = "__left_key", "__right_key", "__left_salt", "__right_salt"
# Default of ``hot_table``: count the hot keys on the joined side itself.
DETECT = "detect"
_CASTS = ("none", "left", "right", "both")


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def join_keys(left: DataFrame, left_key: str, right: DataFrame, right_key: str, cast: str) -> tuple[Column, Column]:
    """The two key expressions ``key_join`` compares for a cast mode."""
    if cast not in _CASTS:
        raise ValueError(f"cast must be one of {_CASTS}, not {cast!r}")
    lt, rt = _dtype(left, left_key), _dtype(right, right_key)
    lk, rk = F.col(left_key), F.col(right_key)
    if cast in ("left", "both"):
        lk = safe_int(lk, lt)
        lt = None
    if cast in ("right", "both"):
        rk = safe_int(rk, rt)
        rt = None
    if cast == "none":
        if isinstance(lt, StringType) and isinstance(rt, NumericType):
            lk = lax_int(lk, lt)
        elif isinstance(rt, StringType) and isinstance(lt, NumericType):
            rk = lax_int(rk, rt)
    elif cast == "left" and isinstance(rt, StringType):
        rk = lax_int(rk, rt)
    elif cast == "right" and isinstance(lt, StringType):
        lk = lax_int(lk, lt)
    return lk, rk


def _check_names(left: DataFrame, right: DataFrame) -> None:
    clash = {c.lower() for c in left.columns} & {c.lower() for c in right.columns}
    if clash:
        raise ValueError(f"both sides have columns {sorted(clash)}; rename them before joining")


def key_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    *,
    cast: str = "none",
    hot: str | None = None,
    salt_by: list[str] | None = None,
    extra: Column | None = None,
    hot_table: DataFrame | None | str = DETECT,
    broadcast: bool = False,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Join ``left`` to ``right`` where ``left_key`` equals ``right_key`` under ``cast``.

    ``how`` is ``"inner"`` or ``"left"``. ``hot`` names the side whose hot keys are
    detected and split (``"left"``, ``"right"`` or None). ``salt_by`` lists the salted
    side's columns that tell its rows apart (default: all of them). ``extra`` is a
    further join condition; a left row whose key matches but fails it counts as
    unmatched. ``hot_table`` supplies the hot keys (the result of ``hot_keys``, None
    when there are none) instead of counting them on the joined side, e.g. from the
    source table a derived side comes from. ``broadcast=True`` broadcasts the right side instead of shuffling both; use
    it only for a side whose size has been checked (see ``fits_broadcast``).
    """
    if extra is not None and hot == "right":
        raise ValueError("an extra condition is not supported with hot='right'")
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    _check_names(left, right)
    lk, rk = join_keys(left, left_key, right, right_key, cast)
    left_cols, right_cols = list(left.columns), list(right.columns)
    lk_df = left.withColumn(_LK, lk)
    rk_df = right.withColumn(_RK, rk).where(F.col(_RK).isNotNull())
    if how == "inner":
        lk_df = lk_df.where(F.col(_LK).isNotNull())

    if broadcast:
        cond = F.col(_LK) == F.col(_RK)
        if extra is not None:
            cond = cond & extra
        return lk_df.join(F.broadcast(rk_df), cond, how).select(*left_cols, *right_cols)
    if hot == "right":
        hot_df = hot_keys(rk_df, _RK, policy) if isinstance(hot_table, str) else hot_table
        return _right_hot_join(lk_df, rk_df, how, left_cols, right_cols, salt_by, hot_df, policy)

    hot_df = None
    if hot == "left":
        hot_df = hot_keys(lk_df, _LK, policy) if isinstance(hot_table, str) else hot_table
    salt_basis = [F.col(c) for c in salt_by] if salt_by else None
    ls = salt_rows(lk_df, _LK, _LS, hot_df, salt_basis, spread_nulls=(how == "left"), policy=policy)
    rs = replicate_rows(rk_df, _RK, _RS, hot_df)
    cond = (F.col(_LK) == F.col(_RK)) & (F.col(_LS) == F.col(_RS))
    if extra is not None:
        cond = cond & extra
    return ls.join(rs, cond, how).select(*left_cols, *right_cols)


def _right_hot_join(lk_df, rk_df, how, left_cols, right_cols, salt_by, hot_df, policy) -> DataFrame:
    salt_basis = [F.col(c) for c in salt_by] if salt_by else None
    if hot_df is None:
        ls = salt_rows(lk_df, _LK, _LS, None, spread_nulls=(how == "left"), policy=policy)
        rs = rk_df.withColumn(_RS, zero_salt(_RK))
        cond = (F.col(_LK) == F.col(_RK)) & (F.col(_LS) == F.col(_RS))
        return ls.join(rs, cond, how).select(*left_cols, *right_cols)
    rs = salt_rows(rk_df, _RK, _RS, hot_df, salt_basis, spread_nulls=False, policy=policy)
    ls = replicate_rows(lk_df.where(F.col(_LK).isNotNull()), _LK, _LS, hot_df)
    cond = (F.col(_LK) == F.col(_RK)) & (F.col(_LS) == F.col(_RS))
    matched = ls.join(rs, cond, "inner").select(*left_cols, *right_cols)
    if how == "inner":
        return matched
    right_keys = rk_df.select(F.col(_RK)).distinct().withColumn(_RS, zero_salt(_RK))
    spread = salt_rows(lk_df, _LK, _LS, None, spread_nulls=True, policy=policy)
    key_cond = (F.col(_LK) == F.col(_RK)) & (F.col(_LS) == F.col(_RS))
    unmatched = spread.join(right_keys, key_cond, "left_anti")
    padding = [F.lit(None).cast(rk_df.schema[c].dataType).alias(c) for c in right_cols]
    return matched.unionByName(unmatched.select(*left_cols, *padding))


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return fits_broadcast_many({"df": df}, max_rows)["df"]


def fits_broadcast_many(dfs: dict[str, DataFrame], max_rows: int) -> dict[str, bool]:
    """``fits_broadcast`` for several DataFrames, counted together in one job."""
    branches = [
        df.groupBy().count().select(F.lit(name).alias("name"), "count")
        for name, df in dfs.items()
    ]
    union = branches[0]
    for b in branches[1:]:
        union = union.unionByName(b)
    counts = {r["name"]: r["count"] for r in union.collect()}
    return {name: counts[name] <= max_rows for name in dfs}


def lookup_key(
    rows: DataFrame,
    dimension: DataFrame,
    row_key: str,
    dimension_key: str,
    take: list[str] | dict[str, str],
    *,
    cast: str = "none",
    hot: str | None = None,
    salt_by: list[str] | None = None,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Left-join a dimension and take the listed columns from the dimension side.

    A row whose key is unknown, unparsable or NULL keeps one row with NULL in the
    taken columns, even when the row itself holds a value: the key comes from the
    dimension, not from the row. ``take`` maps dimension columns to output names.
    """
    names = dict(take) if isinstance(take, dict) else {c: c for c in take}
    needed = list(dict.fromkeys([dimension_key, *names]))
    dim = dimension.select(*[F.col(c).alias(f"__dim_{c}") for c in needed])
    joined = key_join(rows, dim, row_key, f"__dim_{dimension_key}", "left", cast=cast, hot=hot, salt_by=salt_by, policy=policy)
    return joined.select(*rows.columns, *[F.col(f"__dim_{c}").alias(out) for c, out in names.items()])
