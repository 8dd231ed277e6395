"""As-of joins: each row with the latest entry of its key up to the row's own time.

Rows and entries are put in one table and sorted once by key and time; the last entry
seen is carried forward to the rows behind it. A row stays one row however many entries
its key has, where an ordinary join would first pair it with all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starline.operators.joins import DETECT
from starline.operators.skew import DEFAULT_POLICY, SkewPolicy, hot_keys, replicate_rows, salt_rows

_KEY, _SALT, _TIME, _ROW, _ENTRY = "__key", "__salt", "__time", "__row", "__entry"


def asof_join(
    rows: DataFrame,
    entries: DataFrame,
    row_key: str,
    entry_key: str,
    at: str,
    since: str,
    *,
    hot_table: DataFrame | None | str = DETECT,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """All rows, each with the entry of its key that has the latest ``since`` <= ``at``.

    Of entries with equal times the one with the greatest other columns counts, compared
    from left to right. A row without such an entry, or with a NULL key or time, has NULL in the
    entry's columns; entries with a NULL key or time are never found. Rows of a hot key are
    spread over several tasks, each with a copy of that key's entries; ``hot_table`` supplies
    the hot keys as in ``key_join``. Returns the row columns followed by the entry columns;
    names must not clash.
    """
    clash = {c.lower() for c in rows.columns} & {c.lower() for c in entries.columns}
    if clash:
        raise ValueError(f"both sides have columns {sorted(clash)}; rename them before joining")
    # Keys and times have columns of their own, so the structs don't hold them again.
    others = [c for c in entries.columns if c not in (entry_key, since)]
    entry = F.struct(since, *others)
    row = F.struct(*[c for c in rows.columns if c not in (row_key, at)])
    known = entries.where(F.col(since).isNotNull() & F.col(entry_key).isNotNull()).select(
        F.col(entry_key).alias(_KEY), F.col(since).alias(_TIME), entry.alias(_ENTRY)
    )
    timed = F.col(row_key).isNotNull() & F.col(at).isNotNull()
    waiting = rows.where(timed).select(F.col(row_key).alias(_KEY), F.col(at).alias(_TIME), row.alias(_ROW))
    hot = hot_keys(waiting, _KEY, policy) if isinstance(hot_table, str) else hot_table
    waiting = salt_rows(waiting, _KEY, _SALT, hot, [F.col(_TIME), F.col(_ROW)], spread_nulls=False, policy=policy)
    both = waiting.unionByName(replicate_rows(known, _KEY, _SALT, hot), allowMissingColumns=True)
    # Entries come before rows of the same time; they have no row, and NULL sorts first.
    order = Window.partitionBy(_KEY, _SALT).orderBy(_TIME, F.col(_ROW).isNotNull(), _ENTRY)
    carried = F.last(_ENTRY, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    own = {row_key: F.col(_KEY), at: F.col(_TIME)}
    same_key = {entry_key: F.when(F.col(_ENTRY).isNotNull(), F.col(_KEY))}
    found = both.withColumn(_ENTRY, carried).where(F.col(_ROW).isNotNull()).select(
        *[own.get(c, F.col(f"{_ROW}.{c}")).cast(rows.schema[c].dataType).alias(c) for c in rows.columns],
        *[same_key.get(c, F.col(f"{_ENTRY}.{c}")).cast(entries.schema[c].dataType).alias(c) for c in entries.columns],
    )
    never = rows.where(~timed).select("*", *[F.lit(None).cast(entries.schema[c].dataType).alias(c) for c in entries.columns])
    return found.unionByName(never)
