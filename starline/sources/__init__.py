"""Sources and sinks: catalog discovery and binding, Parquet folders, stored tables."""

from starline.sources.catalog import (
    Binding,
    MissingSourceError,
    bind_sources,
    check_source_schemas,
    default_allow_list,
    discover_sources,
    list_namespace,
    missing_sources,
    read_source,
    register_sources,
    require_sources,
)
from starline.sources.files import SourceSchemaError, read_folder, register_folder, scan_source
from starline.sources.schemas import CRITICAL_SOURCES, SOURCES, required_columns, source_schema
from starline.sources.tables import (
    read_stored,
    read_stored_files,
    replace_table,
    stored_location,
    stored_properties,
)

__all__ = [
    "CRITICAL_SOURCES",
    "SOURCES",
    "Binding",
    "MissingSourceError",
    "SourceSchemaError",
    "bind_sources",
    "check_source_schemas",
    "default_allow_list",
    "discover_sources",
    "list_namespace",
    "missing_sources",
    "read_folder",
    "read_source",
    "read_stored",
    "read_stored_files",
    "register_folder",
    "register_sources",
    "replace_table",
    "require_sources",
    "required_columns",
    "scan_source",
    "source_schema",
    "stored_location",
    "stored_properties",
]
