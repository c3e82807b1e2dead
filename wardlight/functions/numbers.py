"""Numeric parsing for manually entered values. All functions take and return SQL expression strings."""

from __future__ import annotations

from wardlight.functions.sql import map_lookup
from wardlight.schema import LEVELS

# Spark's cast also accepts '10d', '0x1p3', 'nan' and 'inf', so validate the format before casting.
_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++[.,]?+\d*+|[.,]\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"


def is_finite(value: str) -> str:
    """Return true for finite numbers, false for NaN and infinity, and null for null.

    This form lets Spark evaluate an expensive expression once; comparing against constants would duplicate
    the comparison inside that expression.
    """
    return f"({value} - {value} = 0)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def parse_decimal(raw_value: str) -> str:
    """Parse a double, allowing padding and a decimal point or comma. Null if malformed; may overflow to infinity."""
    return f"IF({raw_value} RLIKE r'{_DECIMAL_PATTERN}', try_cast(replace({raw_value}, ',', '.') AS DOUBLE), NULL)"


def parse_number(raw_value: str) -> str:
    """Parse a finite number, returning null instead of raising on invalid input."""
    return finite_or_null(parse_decimal(raw_value))


def is_integer(raw_value: str) -> str:
    """Check whether a string is formatted as an integer."""
    return f"({raw_value} RLIKE r'{_INTEGER_PATTERN}')"


def level(raw_value: str) -> str:
    """Parse an urgency level, returning null if the value is not a valid level."""
    return map_lookup(
        parse_decimal(raw_value),
        {float(valid_level): valid_level for valid_level in LEVELS},
        "INT",
    )
