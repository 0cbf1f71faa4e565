"""Sources and sinks: landed input readers and versioned stored tables."""

from playstats.sources.landing import (
    landing_table,
    read_api_pages,
    read_export_json,
    read_export_records,
    read_page_responses,
    read_scrobble_json,
    read_scrobble_records,
    write_landing_json,
)
from playstats.sources.tables import TableStore, materialize, path_exists, workspace_root

__all__ = [
    "TableStore",
    "landing_table",
    "materialize",
    "path_exists",
    "read_api_pages",
    "read_export_json",
    "read_export_records",
    "read_page_responses",
    "read_scrobble_json",
    "read_scrobble_records",
    "workspace_root",
    "write_landing_json",
]
