"""Reading dirty text keys and quantities as numbers.

Order-management exports deliver many keys and quantities as text: zero-padded,
space-padded, with a `.0` suffix, a letter prefix, or junk such as `n/a`. The jobs
read them with three rules, all of which give NULL instead of an error, whatever the
session's ANSI setting:

* ``safe_int``: optional sign and ASCII digits, surrounding spaces allowed, within
  the 32-bit range. ``'0020000005'`` is 20000005; ``'5.0'``, ``'x5'``, ``''`` and
  ``'2147483648'`` are NULL.
* ``lax_int``: the same, but a dot and further digits may follow and are dropped
  toward zero (``'5.7'`` is 5). This is how an uncast text key compares with an
  integer key under Spark's legacy implicit cast, made explicit.
* ``lenient_double``: a decimal number (optional sign, digits, optional fraction,
  optional exponent), surrounding spaces allowed. ``'1,200'``, ``'5 pcs'``, ``'-'``,
  ``'NaN'`` and ``'1.5d'`` are NULL.

Each function takes a column and, optionally, the column's Spark type. Numeric
columns skip the text rules and are only range-checked or widened. All of them are
built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

# Text shapes, anchored, with surrounding spaces allowed.
INT_TEXT = r"^ *[+-]?[0-9]+ *\z"
LAX_INT_TEXT = r"^ *([+-]?[0-9]+)(\.[0-9]+)? *\z"
DECIMAL_TEXT = r"^ *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_text(dtype: DataType | None) -> bool:
    return dtype is None or isinstance(dtype, StringType)


def safe_int(c: Column | str, dtype: DataType | None = None) -> Column:
    """32-bit integer of a key, or NULL when the key is not plain integer text in range."""
    c = _col(c)
    if _is_text(dtype):
        return F.when(c.rlike(INT_TEXT), c.try_cast("int"))
    if isinstance(dtype, IntegralType):
        return c.try_cast("int")
    if isinstance(dtype, FractionalType):
        return F.when(c == F.floor(c), c.try_cast("int"))
    return c.cast("string").try_cast("int")


def whole_number(c: Column | str, type_name: str = "bigint") -> Column:
    """A number of this type from integer text by the rule of ``safe_int``, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast(type_name))


def lax_int(c: Column | str, dtype: DataType | None = None) -> Column:
    """32-bit integer of a key whose fraction, if any, is dropped; NULL when not numeric text."""
    c = _col(c)
    if _is_text(dtype):
        return F.when(c.rlike(LAX_INT_TEXT), F.regexp_extract(c, LAX_INT_TEXT, 1).try_cast("int"))
    return c.try_cast("int")


def lenient_double(c: Column | str, dtype: DataType | None = None) -> Column:
    """Double of a quantity, or NULL when the text is not a decimal number."""
    c = _col(c)
    if _is_text(dtype):
        return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
    return c.try_cast("double")


def int_key_failed(c: Column | str, dtype: DataType | None = None) -> Column:
    """True for a non-NULL key that ``safe_int`` cannot read, so it can never match."""
    c = _col(c)
    return c.isNotNull() & safe_int(c, dtype).isNull()
