"""Column functions: parsing delivered text into typed values, and UTC calendar helpers."""

from refinery.functions.parsing import (
    PLAIN_DECIMAL_PATTERN,
    TIMESTAMP_TEXT_PATTERN,
    month_start,
    parse_plain_double,
    parse_utc_timestamp,
    utc_date,
    utc_hour_start,
    utc_literal,
)

__all__ = [
    "PLAIN_DECIMAL_PATTERN",
    "TIMESTAMP_TEXT_PATTERN",
    "month_start",
    "parse_plain_double",
    "parse_utc_timestamp",
    "utc_date",
    "utc_hour_start",
    "utc_literal",
]
