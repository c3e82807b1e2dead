"""SQL expressions that map model output to an urgency level and its clinical interpretation."""

from __future__ import annotations

from collections.abc import Mapping

from wardlight.functions.sql import map_lookup
from wardlight.schema import LEVELS

# How soon a patient of each level must be seen.
ACTIONS = {1: "immediate", 2: "immediate", 3: "priority", 4: "routine", 5: "routine"}

SEVERE_LEVELS = (1, 2)
LOW_URGENCY_LEVELS = (4, 5)

IS_SEVERE = f"true_level IN {SEVERE_LEVELS}"
IS_UNDER_TRIAGED = f"({IS_SEVERE} AND predicted_level IN {LOW_URGENCY_LEVELS})"


def is_valid_probs(probs: str) -> str:
    """Check that the array contains one value in [0, 1] per level. Never evaluates to null."""
    in_range = " AND ".join(
        f"get({probs}, {k - 1}) >= 0 AND get({probs}, {k - 1}) <= 1" for k in LEVELS
    )
    return f"coalesce(size({probs}) = {len(LEVELS)} AND {in_range}, false)"


def argmax_level(scores: str) -> str:
    """Return the level with the highest score, breaking ties in favor of the most severe."""
    return f"CAST(array_position({scores}, array_max({scores})) AS INT)"


def clamp_level(label: str) -> str:
    """Clamp a raw label to the valid level range, preserving nulls."""
    min_level, max_level = LEVELS[0], LEVELS[-1]
    return f"CASE WHEN {label} < {min_level} THEN {min_level} WHEN {label} > {max_level} THEN {max_level} ELSE {label} END"


def verdict(level_diff: str) -> str:
    """Return 'under_triage' if ``level_diff`` (predicted minus true level) is positive, otherwise 'ok'."""
    return f"IF({level_diff} > 0, 'under_triage', 'ok')"


def level_action(level: str) -> str:
    return map_lookup(level, ACTIONS, "STRING")


def level_title(level: str, level_labels: Mapping[int, str]) -> str:
    """Return the part of the level's "title - explanation" label before the first " - "."""
    return map_lookup(
        level,
        {code: label.partition(" - ")[0] for code, label in level_labels.items()},
        "STRING",
    )


def level_explanation(level: str, level_labels: Mapping[int, str]) -> str:
    """Return the part of the level's label after the first " - ", or null if there is no separator."""
    explanations = {
        code: label.partition(" - ")[2]
        for code, label in level_labels.items()
        if " - " in label
    }
    return map_lookup(level, explanations, "STRING")
