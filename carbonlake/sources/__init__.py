"""Reading landing tables and reading or writing warehouse tables."""

from carbonlake.sources.landing import (
    distinct_lines,
    landing_order,
    read_country_codes,
    read_landed_csv,
    read_rejected_rows,
    read_source,
    table_path,
)

__all__ = [
    "distinct_lines",
    "landing_order",
    "read_country_codes",
    "read_landed_csv",
    "read_rejected_rows",
    "table_path",
]
