"""Table builders, the refresh flows, data-quality reports and ready-to-run jobs."""

from starline.plans.dimensions import (
    DIMENSIONS,
    build_dimension,
    customer_dimension,
    part_dimension,
    po_dimension,
    release_dimension,
    shipper_dimension,
)
from starline.plans.fact import FACT_COLUMNS, fact_from_sources, sales_release_fact
from starline.plans.refresh import (
    FACT,
    MissingTableError,
    inputs_fingerprint,
    load_sources,
    refresh,
    refresh_dimensions,
    refresh_fact,
    resume_refresh,
    stored_dimensions,
)

__all__ = [
    "DIMENSIONS",
    "FACT",
    "FACT_COLUMNS",
    "MissingTableError",
    "build_dimension",
    "customer_dimension",
    "fact_from_sources",
    "inputs_fingerprint",
    "load_sources",
    "part_dimension",
    "po_dimension",
    "refresh",
    "refresh_dimensions",
    "refresh_fact",
    "release_dimension",
    "resume_refresh",
    "sales_release_fact",
    "shipper_dimension",
    "stored_dimensions",
]
