"""Parse, recode and flag raw visit records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardlight.functions import numbers, text
from wardlight.functions.flags import TRAINING_RULES
from wardlight.functions.sql import project_once, literal, map_lookup
from wardlight.operators.quantiles import compute_medians
from wardlight.schema import (
    CLEAN_TEXTS,
    CODED_COLUMNS,
    KEY_VITALS,
    LABEL_COLUMN,
    MEASUREMENTS,
    REQUIRED_COLUMNS,
)
from wardlight.sources.code_book import CodeBook
from wardlight.sources.tables import require_columns

# Fallback label for codes that are missing or not in the code book.
UNKNOWN_LABEL = "Unknown"
DEFAULT_LABELS = {"mental": "Alert"}

LEVEL_EXPR = project_once(level=numbers.level(LABEL_COLUMN))


def build_parse_exprs(columns: Sequence[str] = MEASUREMENTS) -> list[str]:
    """Return SQL expressions that parse raw columns as numbers."""
    return [f"{numbers.parse_number(column)} AS {column}" for column in columns]


def build_recode_exprs(
    code_book: CodeBook, columns: Sequence[str] = CODED_COLUMNS
) -> list[str]:
    """Return SQL expressions that map codes to labels. A malformed value affects only its own row."""

    def build_label_expr(column: str) -> str:
        by_number = {
            float(code): name for code, name in code_book.labels(column).items()
        }
        fallback = map_lookup(
            numbers.parse_decimal(column),
            by_number,
            "STRING",
            DEFAULT_LABELS.get(column, UNKNOWN_LABEL),
        )
        # Skip parsing when the value matches a code book entry exactly.
        by_string = {str(code): name for code, name in code_book.labels(column).items()}
        return f"coalesce({map_lookup(f'STRING({column})', by_string, 'STRING')}, {fallback})"

    return [f"{build_label_expr(column)} AS {column}" for column in columns]


def build_clean_text_exprs() -> list[str]:
    """Return SQL expressions that normalize the complaint and diagnosis text."""
    return [
        f"{text.normalize_text(raw_col)} AS {clean_col}"
        for clean_col, raw_col in CLEAN_TEXTS.items()
    ]


def filter_labelled(visits_df: DataFrame) -> DataFrame:
    """Keep records with a valid expert-assigned level, and add it as ``level``."""
    return visits_df.selectExpr("*", LEVEL_EXPR).filter("level IS NOT NULL")


def clean_visits(
    visits_df: DataFrame, code_book: CodeBook, keep_cols: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return labelled records: ``keep_cols``, ``level``, recoded categories, unimputed numbers and cleaned text.

    The label and both text columns are required. Other missing coded or measurement columns are treated as null.
    """
    return clean_visits_keep_unlabelled(visits_df, code_book, keep_cols).filter(
        "level IS NOT NULL"
    )


def clean_visits_keep_unlabelled(
    visits_df: DataFrame, code_book: CodeBook, keep_cols: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Like ``clean_visits``, but keep records without a valid label, with a null ``level``."""
    input_cols = set(
        require_columns(visits_df, REQUIRED_COLUMNS, "the visit table").columns
    )
    null_exprs = [
        f"CAST(NULL AS STRING) AS {col}"
        for col in CODED_COLUMNS + MEASUREMENTS
        if col not in input_cols
    ]
    complete_df = visits_df.selectExpr("*", *null_exprs, LEVEL_EXPR)
    return complete_df.selectExpr(
        *keep_cols,
        "level",
        *build_recode_exprs(code_book),
        *build_parse_exprs(),
        *build_clean_text_exprs(),
    )


def with_training_flags(
    visits_df: DataFrame, medians: Mapping[str, float] | None = None
) -> DataFrame:
    """Add the six training flags to cleaned visits, leaving the numeric columns unimputed.

    Only for evaluating the flags, null key vitals are filled with ``medians`` (by default computed from ``visits_df``).
    """
    medians = compute_medians(visits_df, KEY_VITALS) if medians is None else medians
    fill_exprs = {vital: literal(medians.get(vital)) for vital in KEY_VITALS}
    return visits_df.selectExpr("*", *TRAINING_RULES.columns(fill_exprs))
