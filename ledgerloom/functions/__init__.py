"""Column expressions shared by all operators (built-in Spark functions only)."""

from ledgerloom.functions.text import (
    norm_key,
    strip_number,
    null_sentinel,
    is_numeric_text,
    numeric_text,
    integer_text,
    first_number,
    first_unsigned_number,
)
from ledgerloom.functions.dates import (
    period_of_folder,
    month_start,
    parse_text_date,
    parse_day_header,
    day_header_text,
    us_week_no,
    months_between_periods,
)

__all__ = [
    "norm_key",
    "strip_number",
    "null_sentinel",
    "is_numeric_text",
    "numeric_text",
    "integer_text",
    "first_number",
    "first_unsigned_number",
    "period_of_folder",
    "month_start",
    "parse_text_date",
    "parse_day_header",
    "day_header_text",
    "us_week_no",
    "months_between_periods",
]
