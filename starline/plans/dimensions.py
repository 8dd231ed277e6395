"""The five dimensions of the sales star schema, built from the raw sources.

Each builder takes source DataFrames and returns a lazy DataFrame; nothing is read
until it is written or collected. Keys keep their stored type and spelling: text keys
are read as integers only inside join conditions. No builder removes rows except the
customer dimension, which is a whole-row DISTINCT, so repeated source rows stay
repeated and every join match is kept.

Small fixed lookups (PO status, PO type, users) are broadcast once their row count is
checked to be below ``LOOKUP_BROADCAST_ROWS``; above that they are shuffle-joined like
any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.functions.casts import lenient_double
from starline.functions.labels import full_name, item_number
from starline.operators.joins import fits_broadcast_many, key_join
from starline.operators.rows import distinct_rows
from starline.operators.skew import DEFAULT_POLICY, SkewPolicy
from starline.sources.schemas import typed_source

LOOKUP_BROADCAST_ROWS = 100_000


def customer_dimension(customer_address: DataFrame) -> DataFrame:
    """One row per distinct (address number, address code): ``customer_key, ship_to``.

    Codes compare exactly, so a number with two spellings of its code keeps two rows
    and ``customer_key`` alone is not unique.
    """
    pairs = customer_address.select(
        F.col("customer_address_no").alias("customer_key"),
        F.col("customer_address_code").alias("ship_to"),
    )
    return distinct_rows(pairs)


def shipper_dimension(
    shipper: DataFrame, shipper_line: DataFrame, *, policy: SkewPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Each shipment joined to its lines: ``shipper_key, freight_amount, release_key``.

    Both shipment keys are read as integers, so a zero-padded line key finds its
    header. A shipment without lines keeps one row with a NULL release; lines whose
    shipment is unknown are dropped. A shipment with very many lines is split over
    several tasks.
    """
    headers = shipper.select("shipper_key", "freight_amount")
    lines = shipper_line.select(F.col("shipper_key").alias("__line_shipper_key"), "release_key")
    joined = key_join(
        headers,
        lines,
        "shipper_key",
        "__line_shipper_key",
        "left",
        cast="both",
        hot="right",
        salt_by=["release_key"],
        policy=policy,
    )
    return joined.select("shipper_key", "freight_amount", "release_key")


def po_dimension(
    po: DataFrame,
    po_status: DataFrame,
    user: DataFrame,
    po_type: DataFrame,
    *,
    lookup_broadcast_rows: int = LOOKUP_BROADCAST_ROWS,
) -> DataFrame:
    """Each PO with its status, inside salesperson's full name and order type.

    Columns ``po_key, order_no, order_date, customer_po, note, po_status,
    inside_sales, po_type``. The text status key is read as an integer (' 2' and '02'
    find status 2); the user and type keys are compared as stored.
    """
    headers = po.select(
        "po_key",
        "order_no",
        F.col("po_date").alias("order_date"),
        F.col("po_no").alias("customer_po"),
        "note",
        F.col("po_status_key").alias("__status_key"),
        F.col("inside_sales").alias("__user_no"),
        F.col("po_type_key").alias("__type_key"),
    )
    statuses = po_status.select(F.col("po_status_key").alias("__status_lookup"), "po_status")
    users = user.select(
        F.col("user_no").alias("__user_lookup"),
        full_name("first_name", "last_name").alias("inside_sales"),
    )
    types = po_type.select(F.col("po_type_key").alias("__type_lookup"), "po_type")

    small = fits_broadcast_many({"status": statuses, "user": users, "type": types}, lookup_broadcast_rows)
    joined = key_join(
        headers, statuses, "__status_key", "__status_lookup", "left", cast="left", broadcast=small["status"]
    )
    joined = key_join(joined, users, "__user_no", "__user_lookup", "left", broadcast=small["user"])
    joined = key_join(joined, types, "__type_key", "__type_lookup", "left", broadcast=small["type"])
    return joined.select(
        "po_key", "order_no", "order_date", "customer_po", "note", "po_status", "inside_sales", "po_type"
    )


def part_dimension(part: DataFrame) -> DataFrame:
    """Each part with ``item_no = part_no || '-' || revision`` (NULL if either is NULL)."""
    return part.select(
        "part_key", "part_no", "name", "revision", item_number("part_no", "revision").alias("item_no")
    )


def release_dimension(release: DataFrame) -> DataFrame:
    """Each release with both quantities read as numbers; keys and dates pass through.

    Columns ``release_key, ship_date, due_date, po_line_key, quantity_ordered,
    quantity_shipped``. Quantity text that is not a decimal number gives NULL.
    """
    q_type = release.schema["quantity"].dataType
    s_type = release.schema["quantity_shipped"].dataType
    return release.select(
        "release_key",
        "ship_date",
        "due_date",
        "po_line_key",
        lenient_double("quantity", q_type).alias("quantity_ordered"),
        lenient_double("quantity_shipped", s_type).alias("quantity_shipped"),
    )


DIMENSION_BUILDERS = {
    "dim_customer": (customer_dimension, ("src_customer_address",)),
    "dim_shipper": (shipper_dimension, ("src_shipper", "src_shipper_line")),
    "dim_po": (po_dimension, ("src_po", "src_po_status", "src_user", "src_po_type")),
    "dim_part": (part_dimension, ("src_part",)),
    "dim_release": (release_dimension, ("src_release",)),
}

DIMENSIONS = tuple(DIMENSION_BUILDERS)


def build_dimension(name: str, sources: dict[str, DataFrame], *, policy: SkewPolicy = DEFAULT_POLICY) -> DataFrame:
    """Build one dimension by name from a mapping of source name to DataFrame.

    Numbers and times of the sources may be text.
    """
    builder, inputs = DIMENSION_BUILDERS[name]
    args = [typed_source(sources[s], s) for s in inputs]
    if name == "dim_shipper":
        return builder(*args, policy=policy)
    return builder(*args)
