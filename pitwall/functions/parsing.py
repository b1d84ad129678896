"""Parsers for the text fields of the results feed.

The feed delivers every value as text: finishing places may read ``R`` or
``D``, numbers may be space padded, lap times come as ``M:SS.mmm`` or bare
seconds.  These expressions turn such text into numbers inside the JVM, so
they stay in whole-stage code generation; nothing here is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_NUMBER = r"([+-]?[0-9]+(?:\.[0-9]+)?)"
# The same, with surrounding white space allowed; group 1 is the number.
PADDED_DECIMAL = r"^\s*" + _NUMBER + r"\s*$"
# One or two padded decimals separated by a colon: seconds, or minutes and seconds.
TIME_PATTERN = r"^\s*" + _NUMBER + r"\s*(?::\s*" + _NUMBER + r"\s*)?$"


def strip_spaces(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _number(text: Column) -> Column:
    return F.when(text != "", text.cast("double"))


def parse_decimal(col: Column) -> Column:
    """Text to double when it is a plain decimal after stripping, else NULL.

    ``'R'``, ``''``, ``'n/a'``, ``'1d'`` and NULL all give NULL, unlike a bare
    cast, which accepts ``'1d'`` and ``'nan'``.  One anchored regular
    expression both checks and extracts the number.
    """
    return _number(F.regexp_extract(col, PADDED_DECIMAL, 1))


def parse_whole_number(col: Column) -> Column:
    """Text to int when it is a plain decimal with a whole value, else NULL."""
    value = parse_decimal(col)
    return F.when(value == F.floor(value), value.cast("int"))


def parse_time_seconds(col: Column) -> Column:
    """Lap or session time text to seconds.

    ``M:S`` gives ``60 * M + S``; a single number is seconds; more than two
    parts, an empty part or any part that is not a plain decimal gives NULL.
    So ``'1:23.456'`` is 83.456, ``'59.9'`` is 59.9, and ``'1:'``, ``'DNF'``
    and ``'1:02:03.4'`` are NULL.
    """
    first = F.regexp_extract(col, TIME_PATTERN, 1)
    second = F.regexp_extract(col, TIME_PATTERN, 2)
    return (
        F.when(first == "", F.lit(None).cast("double"))
        .when(second == "", first.cast("double"))
        .otherwise(F.lit(60.0) * first.cast("double") + second.cast("double"))
    )
