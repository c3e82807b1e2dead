"""Vocabularies, modes and one-hot encoding for categorical string features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from wardlight.functions.sql import literal
from wardlight.operators.joins import lookup_join
from wardlight.operators.ordering import top_n_per_group, with_row_number
from wardlight.operators.quantiles import unpivot_columns
from wardlight.sources.tables import collect_bounded

MAX_ONE_HOT_SLOTS = 10_000


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per ``column_name`` and non-null ``category``, for all columns in one scan."""
    values_df = unpivot_columns(df, columns).filter("value IS NOT NULL")
    return values_df.groupBy("column_name", col("value").alias("category")).agg(
        expr("count(*) AS n")
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return each column's most frequent value, choosing the smallest on ties. All-null columns are omitted."""
    modes_df = top_n_per_group(
        category_counts(df, columns), ["column_name"], [desc("n"), "category"], 1
    )
    return {row.column_name: row.category for row in modes_df.collect()}


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's categories from 0 in code point order. Nothing is collected, so any cardinality works."""
    ranked_df = with_row_number(
        category_counts(df, columns), ["column_name"], ["category"], "position"
    )
    return ranked_df.selectExpr(
        "column_name", "category", "position - 1 AS category_no", "n"
    )


def apply_vocabulary(
    df: DataFrame, vocabulary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_no``, the one-hot index of each column's value, or null for an unseen value."""
    for column in columns:
        lookup_df = vocabulary_df.filter(col("column_name") == column)
        df = lookup_join(
            df,
            lookup_df.selectExpr(
                f"category AS {column}", f"category_no AS {column}_no"
            ),
            [column],
        )
    return df


@dataclass(frozen=True)
class OneHotBlock:
    """The sorted categories of a low-cardinality column, and the category used to fill nulls."""

    column: str
    categories: tuple[str, ...]
    fill: str | None

    def indicators(self) -> list[str]:
        """Return one 0/1 SQL expression per category. All evaluate to 0 for an unseen value."""
        filled_expr = f"coalesce({self.column}, {literal(self.fill)})"
        return [
            f"IF({filled_expr} = {literal(category)}, 1, 0)"
            for category in self.categories
        ]


def fit_one_hot(df: DataFrame, columns: Sequence[str]) -> list[OneHotBlock]:
    """Fit dense one-hot blocks. Use ``fit_vocabulary`` for high-cardinality columns."""
    count_rows = collect_bounded(
        category_counts(df, columns), MAX_ONE_HOT_SLOTS, "the one-hot vocabulary"
    )

    def build_block(column: str) -> OneHotBlock:
        frequencies = {
            row.category: row.n for row in count_rows if row.column_name == column
        }
        categories = tuple(sorted(frequencies))
        return OneHotBlock(
            column, categories, max(categories, key=frequencies.get, default=None)
        )

    return [build_block(column) for column in columns]


def apply_one_hot(df: DataFrame, blocks: Sequence[OneHotBlock]) -> DataFrame:
    """Add the concatenated one-hot blocks as ``encoded``, and the number of all-zero blocks as ``unseen``."""
    indicators = ", ".join(
        indicator for block in blocks for indicator in block.indicators()
    )
    encoded_df = df.selectExpr(
        "*", f"CAST(array({indicators}) AS ARRAY<INT>) AS encoded"
    )
    return encoded_df.selectExpr(
        "*", f"{len(blocks)} - size(array_remove(encoded, 0)) AS unseen"
    )
