"""Column helpers that prevent name collisions between input columns and an operator's intermediate columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, stack, transform, xxhash64

DOC_KEY_COLUMNS = ["doc", "edition"]
NULL_ID_SENTINEL = 2**63 - 1


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def text_or_empty(text: Column | str) -> Column:
    return coalesce(as_column(text).cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def project_once(**columns: Column) -> Column:
    """Add columns through a single-row generator, so Spark cannot inline and recompute them downstream."""
    return stack(lit(1), *columns.values()).alias(*columns)


def doc_key_columns(id_column: str, text_column: str) -> dict[str, Column]:
    """Build the ``DOC_KEY_COLUMNS``, which identify and order documents even with duplicate or null ids.

    Rows with the same id and text share a key. Null ids sort last, and ties are broken by a hash of the text.
    """
    return {
        "doc": coalesce(col(id_column).cast("long"), lit(NULL_ID_SENTINEL)),
        "edition": xxhash64(text_or_empty(text_column)),
    }


def to_working_df(rows: DataFrame, **inputs: Column) -> DataFrame:
    """Append ``inputs`` to ``rows``, aliasing the original columns by position to avoid name collisions."""
    return rows.select("*", *inputs.values()).toDF(*_positional_aliases(rows), *inputs)


def with_result_columns(
    rows: DataFrame, working_df: DataFrame, results: Mapping[str, Column | str]
) -> DataFrame:
    """Restore the columns of ``rows`` from ``working_df`` and add ``results``, replacing columns of the same name."""
    result_columns = {
        name.lower(): as_column(value).alias(name) for name, value in results.items()
    }
    columns = []
    for alias, name in _positional_aliases(rows).items():
        if name.lower() not in map(str.lower, results):
            columns.append(col(alias).alias(name))
        elif name.lower() in result_columns:
            columns.append(result_columns.pop(name.lower()))
    return working_df.select(*columns, *result_columns.values())


def _positional_aliases(rows: DataFrame) -> dict[str, str]:
    return {f"_given_{position}": name for position, name in enumerate(rows.columns)}
