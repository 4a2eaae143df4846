"""Column-level functions: each takes and returns a ``Column``."""
from strata.functions.text import full_name, lower_case, replace_dots, slice_text, text_to_whole_number
from strata.functions.timeparse import (
    minutes_between,
    parse_datetime_text,
    parse_month_first_text,
)
from strata.functions.numeric import round_half_away, whole_number_between

__all__ = [
    "full_name",
    "lower_case",
    "replace_dots",
    "slice_text",
    "text_to_whole_number",
    "minutes_between",
    "parse_datetime_text",
    "parse_month_first_text",
    "round_half_away",
    "whole_number_between",
]
