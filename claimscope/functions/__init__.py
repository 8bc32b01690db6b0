"""Scalar column functions: cleaning, parsing and labelling of raw values."""
from claimscope.functions.dates import month_label, month_ordinal, parse_claim_date
from claimscope.functions.numbers import parse_brazilian_number, parse_decimal_comma, parse_quantity
from claimscope.functions.text import (
    clean_text, first_valid, is_na, is_unknown_key, order_number, real_value, route_key, strip_ws,
)

__all__ = [
    "clean_text", "first_valid", "is_na", "is_unknown_key", "month_label",
    "month_ordinal", "order_number", "parse_brazilian_number", "parse_claim_date",
    "parse_decimal_comma", "parse_quantity", "real_value", "route_key", "strip_ws",
]

