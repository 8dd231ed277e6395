"""Text labels built from several columns.

Labels are NULL-propagating: when any part is NULL the whole label is NULL, so a
salesperson without a last name has no full name and a part without a revision has
no item number. Parts are joined exactly as stored, without trimming or case change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label(*parts: Column | str) -> Column:
    """Concatenation of the parts; NULL if any part is NULL."""
    return F.concat(*[_col(p) for p in parts])


def joined_label(first: Column | str, separator: str, second: Column | str) -> Column:
    """``first || separator || second``, NULL if either side is NULL."""
    return label(first, F.lit(separator), second)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """A person's name as 'first last'."""
    return joined_label(first_name, " ", last_name)


def item_number(part_no: Column | str, revision: Column | str) -> Column:
    """A part's item number as 'part_no-revision'; an empty revision leaves a trailing '-'."""
    return joined_label(part_no, "-", revision)


def quarter_label(quarter_group: Column | str) -> Column:
    """'Q' followed by the quarter number written as a decimal integer, e.g. 'Q3'."""
    return label(F.lit("Q"), _col(quarter_group).cast("string"))
