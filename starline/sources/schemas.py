"""The twelve order-management sources: their declared schemas and the columns the jobs read.

Keys that the jobs read as integers arrive as text; other ids are 64-bit integers;
timestamps carry no time zone. The builders also accept numeric text keys and text
numeric keys, so a source whose keys drift still builds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starline.functions.casts import lenient_double, whole_number

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp_ntz": TimestampNTZType(),
}

# Declared schema of each source, as DDL.
SOURCE_DDL = {
    "src_customer_address": "customer_address_no bigint, customer_address_code string",
    "src_po": (
        "po_key string, order_no string, po_date timestamp_ntz, po_no string, note string, "
        "po_status_key string, inside_sales bigint, po_type_key bigint, customer_address_no bigint"
    ),
    "src_po_status": "po_status_key bigint, po_status string",
    "src_po_type": "po_type_key bigint, po_type string",
    "src_user": "user_no bigint, first_name string, last_name string",
    "src_part": "part_key bigint, part_no string, name string, revision string",
    "src_po_line": "po_line_key bigint, po_key string, part_key string",
    "src_release": (
        "release_key string, po_line_key string, ship_date timestamp_ntz, due_date timestamp_ntz, "
        "quantity string, quantity_shipped string"
    ),
    "src_price": "po_line_key bigint, price double",
    "src_shipper": "shipper_key string, freight_amount double",
    "src_shipper_line": "shipper_key string, release_key bigint",
    "src_period": "begin_date timestamp_ntz, end_date timestamp_ntz, period_display string, quarter_group int",
}

SOURCES = tuple(SOURCE_DDL)

# Read by single reports and updates, not by the star schema.
REPORT_DDL = {
    "src_dated_price": "po_line_key bigint, effective_from timestamp_ntz, price double",
    "src_shipped_quantity": "shipper_line_key bigint, shipper_key string, release_key bigint, quantity double",
    "src_part_export": "exported_at timestamp_ntz, part_key bigint, part_no string, name string, revision string",
    "src_release_change": (
        "change_no bigint, changed_at timestamp_ntz, change_kind string, release_key string, po_line_key string, "
        "ship_date timestamp_ntz, due_date timestamp_ntz, quantity string, quantity_shipped string"
    ),
}

# Sources whose absence is reported as critical when binding.
CRITICAL_SOURCES = ("src_po", "src_po_line", "src_part")


def source_schema(name: str) -> StructType:
    """The declared schema of a source; every column is nullable."""
    fields = []
    for item in {**SOURCE_DDL, **REPORT_DDL}[name].split(","):
        column, type_name = item.split()
        fields.append(StructField(column, _TYPES[type_name], True))
    return StructType(fields)


def required_columns() -> list[tuple[str, str]]:
    """(source, column) for every column some job reads, in declaration order."""
    return [(t, f.name) for t in SOURCES for f in source_schema(t).fields]


def _read_text(column: Column, dtype: DataType) -> Column:
    if isinstance(dtype, DoubleType):
        return lenient_double(column)
    if isinstance(dtype, (IntegerType, LongType)):
        return whole_number(column, dtype.simpleString())
    return column.try_cast(dtype)


def typed_source(df: DataFrame, name: str) -> DataFrame:
    """A source whose numbers and times may have arrived as text, with its declared types.

    Text that can't be read ('n/a', an empty cell) becomes NULL, whatever the session's
    ANSI setting, so it matches no key and lies in no period. Columns that are stored as
    anything but text, and those declared as text, pass through.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    late = {
        stored[f.name].name: f.dataType
        for f in source_schema(name).fields
        if f.name in stored and not isinstance(f.dataType, StringType) and isinstance(stored[f.name].dataType, StringType)
    }
    return df.withColumns({column: _read_text(F.col(column), dtype) for column, dtype in late.items()}) if late else df
