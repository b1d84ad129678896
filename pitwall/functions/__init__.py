"""Column expressions shared by the operators."""

from pitwall.functions.parsing import (
    parse_decimal,
    parse_whole_number,
    parse_time_seconds,
    strip_spaces,
)
