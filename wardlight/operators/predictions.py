"""Normalise logged model outputs (probability vectors or raw labels) to triage levels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlight.functions import levels
from wardlight.schema import LEVELS
from wardlight.sources.code_book import CodeBook


def with_predicted_level(outputs_df: DataFrame) -> DataFrame:
    """Add the ``basis`` of the prediction, the ``predicted_level`` and its ``confidence``.

    Valid ``probs`` take precedence. Invalid ones are set to null and ``raw_label``, if present, is used instead.
    """
    return outputs_df.selectExpr(
        "*", f"{levels.is_valid_probs('probs')} AS has_probs"
    ).selectExpr(
        "* EXCEPT (probs, has_probs)",
        "IF(has_probs, probs, NULL) AS probs",
        "CASE WHEN has_probs THEN 'probs' WHEN raw_label IS NOT NULL THEN 'label' ELSE 'none' END AS basis",
        f"IF(has_probs, {levels.argmax_level('probs')}, {levels.clamp_level('raw_label')}) AS predicted_level",
        "IF(has_probs, array_max(probs), NULL) AS confidence",
    )


def filter_evaluable(outputs_df: DataFrame) -> DataFrame:
    """Return the outputs that have a valid ``true_level`` and a non-null ``predicted_level``."""
    labelled_df = outputs_df.filter(f"true_level BETWEEN {LEVELS[0]} AND {LEVELS[-1]}")
    return with_predicted_level(labelled_df).filter("predicted_level IS NOT NULL")


def with_interpretation(df: DataFrame, code_book: CodeBook) -> DataFrame:
    """Add the clinical ``title``, ``explanation`` and ``action`` of the ``predicted_level``."""
    labels = code_book.labels("level")
    return df.selectExpr(
        "*",
        f"{levels.level_title('predicted_level', labels)} AS title",
        f"{levels.level_explanation('predicted_level', labels)} AS explanation",
        f"{levels.level_action('predicted_level')} AS action",
    )
