"""Helpers for rendering Python values as Spark SQL expression strings.

Wide projections are written as SQL because Spark parses a string in one call, whereas building the same
expression tree from ``Column`` operators costs a JVM round trip per node.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

Value = str | int | float | None

_PLAIN_TEXT_PATTERN = re.compile(r"[\w .,:;#/<>()+-]*", re.ASCII)


def literal(value: Value) -> str:
    """Render a value as a SQL literal that is safe for any characters and independent of parser settings."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT_PATTERN.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, float):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"CAST('{value}' AS DOUBLE)"
        )
    return str(value)


def literals(values: Iterable[Value]) -> str:
    return ", ".join(literal(value) for value in values)


def map_lookup(
    key: str, mapping: Mapping[Value, Value], result_type: str, default: Value = None
) -> str:
    """Return SQL that looks up ``key`` in a small mapping, evaluating the key only once."""
    lookup_expr = "NULL"
    if mapping:
        map_args = literals(item for pair in mapping.items() for item in pair)
        lookup_expr = f"try_element_at(map({map_args}), {key})"
    return f"CAST(coalesce({lookup_expr}, {literal(default)}) AS {result_type})"


def project_once(**columns: str) -> str:
    """Return SQL that evaluates named expressions in a separate plan node, using a single-row generator.

    Downstream filters and projections then reuse the results instead of inlining the expressions. The node also
    starts a new method in Spark's generated code, which keeps methods small enough for the JVM to compile.
    """
    return f"stack(1, {', '.join(columns.values())}) AS ({', '.join(columns)})"
