"""SQL expressions for the six clinical flags, computed from typed, recoded visit columns.

Training and the triage form use different flag definitions. Saved models depend on both, so both are kept;
``plans.cleaning.flag_rule_disagreement`` measures how much they disagree.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from wardlight.functions.sql import map_lookup
from wardlight.schema import FLAGS, MEASUREMENTS


@dataclass(frozen=True)
class FlagRules:
    """Five SQL predicates with ``{name}`` placeholders for measurements, plus mental state severity grades."""

    tests: Mapping[str, str]
    mental_grades: Mapping[str, int]

    def expressions(
        self, fill_exprs: Mapping[str, str] | None = None
    ) -> dict[str, str]:
        """Return SQL per flag, imputing nulls from ``fill_exprs``. Comparisons on remaining nulls count as false."""
        fill_exprs = fill_exprs or {}
        # Spark orders NaN above every number, so convert it to null before comparing.
        measurement_exprs = {
            name: f"coalesce(nanvl(CAST({name} AS DOUBLE), NULL), {fill_exprs.get(name, 'NULL')})"
            for name in MEASUREMENTS
        }
        flag_exprs = {
            flag: f"IF({predicate.format(**measurement_exprs)}, 1, 0)"
            for flag, predicate in self.tests.items()
        }
        flag_exprs["mental_severity"] = map_lookup(
            "mental", self.mental_grades, "INT", default=0
        )
        return {flag: flag_exprs[flag] for flag in FLAGS}

    def columns(self, fill_exprs: Mapping[str, str] | None = None) -> list[str]:
        """Return the flags as aliased expressions for ``selectExpr``."""
        return [
            f"{expression} AS {flag}"
            for flag, expression in self.expressions(fill_exprs).items()
        ]


# Thresholds used for model training.
TRAINING_RULES = FlagRules(
    tests={
        "critical_vitals": "{sbp} < 90 OR {saturation} < 90 OR {hr} > 130 OR {rr} > 30",
        "peds_resp_distress": "{age} < 5 AND ({rr} > 40 OR {saturation} < 92)",
        "cardiac_risk": "{age} > 50 AND contains(complaint_clean, 'chest pain')",
        "severe_pain": "{nrs_pain} >= 8",
        "moderate_pain": "{nrs_pain} >= 4 AND {nrs_pain} < 8",
    },
    mental_grades={
        "Agitated": 1,
        "Verbal Response": 1,
        "Pain Response": 2,
        "Unresponsive": 3,
    },
)

# Thresholds used by the triage form. Text predicates match against the raw input text.
FORM_RULES = FlagRules(
    tests={
        "critical_vitals": """{sbp} NOT BETWEEN 90 AND 180 OR {dbp} NOT BETWEEN 60 AND 120
            OR {hr} NOT BETWEEN 40 AND 130 OR {rr} NOT BETWEEN 8 AND 30
            OR {saturation} < 90 OR {bt} NOT BETWEEN 35 AND 39""",
        "peds_resp_distress": "{age} < 5 AND {rr} > 40",
        "cardiac_risk": "chief_complain RLIKE '(?i)chest pain' OR diagnosis RLIKE '(?i)myocardial'",
        "severe_pain": "{nrs_pain} >= 7",
        "moderate_pain": "{nrs_pain} BETWEEN 4 AND 6",
    },
    mental_grades={"Unresponsive": 1, "Verbal Response": 2, "Pain Response": 2},
)

# Optional input columns for each training flag. If a dataset lacks them, the flag is 0 for every row.
TRAINING_FLAG_INPUTS = {
    "critical_vitals": ("sbp", "saturation", "hr", "rr"),
    "mental_severity": ("mental",),
    "peds_resp_distress": ("age", "rr", "saturation"),
    "cardiac_risk": ("age",),
    "severe_pain": ("nrs_pain",),
    "moderate_pain": ("nrs_pain",),
}
