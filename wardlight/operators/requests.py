"""Validation, encoding and scoring of triage forms. These steps are row-wise, so they also support streaming."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardlight.functions import levels
from wardlight.functions.flags import FORM_RULES
from wardlight.functions.sql import literal, literals, map_lookup
from wardlight.operators.cleaning import UNKNOWN_LABEL, build_clean_text_exprs
from wardlight.operators.joins import lookup_join
from wardlight.operators.ordering import top_n_per_group
from wardlight.operators.predictions import with_interpretation
from wardlight.operators.preprocessing import Preprocessing
from wardlight.operators.saved_models import resolve_latest_models
from wardlight.schema import (
    RAW_COLUMNS,
    FORM_COLUMNS,
    FORM_CATEGORICAL_COLUMNS,
    FORM_NUMERIC_COLUMNS,
    FORM_RANGES,
    FORM_TEXT_COLUMNS,
)
from wardlight.session import run_in_parallel, materialize
from wardlight.sources.code_book import CodeBook
from wardlight.sources.tables import require_columns

OTHER_ARRIVAL = "Other"
PREVIEW_RECORDS = 5

# Form codes that differ from the code book.
OTHER_ARRIVAL_CODE = 5
FORM_INJURY_CODES = {"No": 0, "Yes": 1}

# Defaults for fields that are unknown at triage time: coded for serving records, decoded for model inputs.
RECORD_DEFAULTS = {
    "ktas_rn": 3,
    "disposition": 1,
    "ktas_expert": 3,
    "error_group": 0,
    "stay_min": 60,
    "ktas_duration_min": 30,
    "mistriage": 0,
}
OUTCOME_DEFAULTS = {
    "disposition": "Discharge",
    "stay_min": 60.0,
    "ktas_duration_min": 30.0,
}

# The order of the flags at the end of a serving record.
RECORD_FLAGS = (
    "critical_vitals",
    "moderate_pain",
    "severe_pain",
    "mental_severity",
    "cardiac_risk",
    "peds_resp_distress",
)

_PAIN_SCORE_SQL = "IF(pain = 'Yes', nrs_pain, 0)"


def deduplicate_forms(requests_df: DataFrame) -> DataFrame:
    """Check that all form columns are present, then deduplicate by ``request_id``."""
    require_columns(requests_df, ["request_id", *FORM_COLUMNS], "the request table")
    if requests_df.isStreaming:
        return requests_df.dropDuplicates(["request_id"])
    return top_n_per_group(
        requests_df, ["request_id"], ["request_id"], 1, "_copy"
    ).drop("_copy")


def _get_allowed_codes(code_book: CodeBook, field: str) -> dict[str, int]:
    extra_codes = {OTHER_ARRIVAL: OTHER_ARRIVAL_CODE} if field == "arrival_mode" else {}
    return code_book.codes(field) | extra_codes


def validate_forms(forms_df: DataFrame, code_book: CodeBook) -> DataFrame:
    """Add ``bad_fields``, the sorted names of columns that fail choice, range or null checks, and ``accepted``."""
    checks = {
        name: f"{name} BETWEEN {low} AND {high}"
        for name, (low, high) in FORM_RANGES.items()
    }
    checks |= {
        name: f"{name} IN ({literals(_get_allowed_codes(code_book, name) or [None])})"
        for name in FORM_CATEGORICAL_COLUMNS
    }
    checks |= {name: f"{name} IS NOT NULL" for name in FORM_TEXT_COLUMNS}
    violations_sql = ", ".join(
        f"IF({condition}, NULL, '{name}')" for name, condition in sorted(checks.items())
    )
    validated_df = forms_df.selectExpr(
        "*", f"array_compact(array({violations_sql})) AS bad_fields"
    )
    return validated_df.selectExpr("*", "size(bad_fields) = 0 AS accepted")


def build_serving_records(forms_df: DataFrame, code_book: CodeBook) -> DataFrame:
    """Convert each form to a fixed-schema record of 24 coded fields, 2 cleaned texts and 6 flags, all non-null."""
    codes = {
        name: _get_allowed_codes(code_book, name) for name in FORM_CATEGORICAL_COLUMNS
    } | {"injury": FORM_INJURY_CODES}
    column_exprs = {
        name: map_lookup(name, codes[name], "BIGINT", default=0)
        for name in FORM_CATEGORICAL_COLUMNS
    }
    column_exprs |= {
        name: f"BIGINT(coalesce({name}, 0))" for name in FORM_NUMERIC_COLUMNS
    }
    column_exprs |= {
        "nrs_pain": f"BIGINT(coalesce({_PAIN_SCORE_SQL}, 0))",
        "bt": "coalesce(nanvl(bt, 0D), 0D)",
    }
    column_exprs |= {name: f"coalesce({name}, '0')" for name in FORM_TEXT_COLUMNS}
    column_exprs |= {
        name: f"BIGINT({value})" for name, value in RECORD_DEFAULTS.items()
    }
    flag_exprs = FORM_RULES.expressions()
    return forms_df.selectExpr(
        "request_id",
        *(f"{column_exprs[name]} AS {name}" for name in RAW_COLUMNS),
        *build_clean_text_exprs(),
        *(f"BIGINT({flag_exprs[name]}) AS {name}" for name in RECORD_FLAGS),
    )


def build_json_preview(records_df: DataFrame) -> str:
    """Return a JSON string with sample records and the column types, for manually inspecting an export."""
    column_types_sql = literals(
        item for name_and_type in records_df.dtypes for item in name_and_type
    )
    json_sql = f"to_json(named_struct('records', collect_list(struct(*)), 'column_types', map({column_types_sql})))"
    return records_df.limit(PREVIEW_RECORDS).selectExpr(json_sql).first()[0]


def build_model_inputs(forms_df: DataFrame) -> DataFrame:
    """Convert forms to the schema of flagged, cleaned visits that ``Preprocessing`` expects."""
    default_exprs = (
        f"{literal(value)} AS {name}" for name, value in OUTCOME_DEFAULTS.items()
    )
    return forms_df.selectExpr(
        "*", *FORM_RULES.columns(), *build_clean_text_exprs(), *default_exprs
    ).withColumns(
        {
            "nrs_pain": expr(_PAIN_SCORE_SQL),
            "arrival_mode": expr(
                f"IF(arrival_mode = '{OTHER_ARRIVAL}', '{UNKNOWN_LABEL}', arrival_mode)"
            ),
        }
    )


@dataclass(frozen=True)
class RequestScorer:
    """Scores each form with the saved model in its ``model_name``. Fits nothing; invalid forms never fail the job."""

    preprocessing: Preprocessing
    models: DataFrame
    code_book: CodeBook

    @classmethod
    def load(
        cls, saved_slots: DataFrame, saved_models: DataFrame, code_labels: DataFrame
    ) -> RequestScorer:
        usable_models_df = resolve_latest_models(saved_models).filter("usable")
        loaders = [
            lambda: Preprocessing.from_slot_table(saved_slots),
            lambda: materialize(
                usable_models_df.select(
                    "model_name", "artifact_id", "width", "weights", "bias"
                )
            ),
            lambda: CodeBook.from_table(code_labels),
        ]
        return cls(*run_in_parallel(saved_slots.sparkSession, loaders))

    def score(
        self, forms_df: DataFrame, keep_cols: Sequence[str] = ("request_id",)
    ) -> DataFrame:
        """Return each form's ``status`` and, if it is 'ok', the model used, predicted level and interpretation."""
        require_columns(forms_df, ["model_name", *FORM_COLUMNS], "the request table")
        inputs_df = build_model_inputs(validate_forms(forms_df, self.code_book))
        features_df = inputs_df.select(
            *keep_cols,
            "model_name",
            "accepted",
            self.preprocessing.structured(inputs_df).alias("x"),
        )
        status_sql = f"""CASE WHEN NOT accepted THEN 'invalid'
                          WHEN width IS NULL THEN 'no_model'
                          WHEN width > {self.preprocessing.width} THEN 'too_few_features'
                          ELSE 'ok' END"""
        nonzero_slots_sql = "filter(sequence(0, width - 1), slot -> get(x, slot) != 0)"
        scores_sql = """zip_with(bias, weights, (intercept, row) ->
            intercept + aggregate(used_slots, 0D, (total, slot) -> total + row[slot] * x[slot]))"""
        predictions_df = (
            lookup_join(features_df, self.models, ["model_name"])
            .selectExpr(
                "*", f"{status_sql} AS status", f"{nonzero_slots_sql} AS used_slots"
            )
            .selectExpr(
                *keep_cols,
                "status",
                "artifact_id",
                f"IF(status = 'ok', {scores_sql}, NULL) AS scores",
            )
            .selectExpr(
                *keep_cols,
                "status",
                "IF(status = 'ok', artifact_id, NULL) AS artifact_id",
                f"{levels.argmax_level('scores')} AS predicted_level",
            )
        )
        return with_interpretation(predictions_df, self.code_book).drop("explanation")
