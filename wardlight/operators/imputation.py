"""Impute missing values from column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.numbers import finite_or_null
from wardlight.functions.sql import literal
from wardlight.operators.categories import compute_modes
from wardlight.session import run_in_parallel


def impute_mean_and_mode(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Replace null or non-finite numeric values with the column mean, and null categorical values with the mode."""
    finite_exprs = {
        column: finite_or_null(f"CAST({column} AS DOUBLE)") for column in numeric_cols
    }
    means_df = df.selectExpr(
        *(f"avg({expr}) AS {column}" for column, expr in finite_exprs.items())
    )
    means, modes = run_in_parallel(
        df.sparkSession, [means_df.first, lambda: compute_modes(df, categorical_cols)]
    )
    imputed_exprs = {
        column: f"coalesce({expr}, {literal(means[column])})"
        for column, expr in finite_exprs.items()
    }
    imputed_exprs |= {
        column: f"coalesce({column}, {literal(modes.get(column))})"
        for column in categorical_cols
    }
    return df.withColumns(
        {column: F.expr(expr) for column, expr in imputed_exprs.items()}
    )
