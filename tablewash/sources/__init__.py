"""Reading the raw feeds and writing working copies."""

from tablewash.sources.schemas import (
    INDUSTRY_OVERRIDES_SCHEMA,
    LAYOFFS_SCHEMA,
    LOCATION_FIXES_SCHEMA,
    RETAIL_SCHEMA,
)
from tablewash.sources.tables import (
    clone_table,
    describe_columns,
    insert_typed,
    load_table,
    materialize,
    preview,
    run_folder,
    snapshot,
    table_path,
)

__all__ = [
    "INDUSTRY_OVERRIDES_SCHEMA",
    "LAYOFFS_SCHEMA",
    "LOCATION_FIXES_SCHEMA",
    "RETAIL_SCHEMA",
    "clone_table",
    "describe_columns",
    "insert_typed",
    "load_table",
    "materialize",
    "preview",
    "run_folder",
    "snapshot",
    "table_path",
]
