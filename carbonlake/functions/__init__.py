"""Column-level building blocks: parsing landed text, text repair, keys and arithmetic."""

from carbonlake.functions.arith import is_finite, pct_change_or_null, pct_change_signed, safe_divide
from carbonlake.functions.keys import surrogate_key
from carbonlake.functions.parsing import (
    is_blank,
    is_null_or_empty,
    is_present,
    is_valid_installation_id,
    parse_number,
    report_date,
    truncate_year,
    year_in_range,
)
from carbonlake.functions.text import repair_encoding

__all__ = [
    "is_blank",
    "is_finite",
    "is_null_or_empty",
    "is_present",
    "is_valid_installation_id",
    "parse_number",
    "pct_change_or_null",
    "pct_change_signed",
    "report_date",
    "safe_divide",
    "surrogate_key",
    "truncate_year",
    "year_in_range",
]
