"""Column expressions shared by the operators."""

from macroseries.functions.parse import (
    decimal_value,
    is_missing,
    is_readable_decimal,
    iso_date,
)
from macroseries.functions.status import expected_header, request_status, is_good_request

__all__ = [
    "decimal_value",
    "expected_header",
    "is_good_request",
    "is_missing",
    "is_readable_decimal",
    "iso_date",
    "request_status",
]
