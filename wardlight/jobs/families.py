"""Train one model per family and score each triage form with its selected model family."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardlight.errors import MissingInputError
from wardlight.functions.sql import map_lookup
from wardlight.jobs import train
from wardlight.jobs.evaluate import UNREADABLE, checked_width
from wardlight.jobs.prepare import PreparedDataset
from wardlight.models.store import Bundle, ModelStore
from wardlight.operators import requests
from wardlight.operators.duplicate_slots import without_slots
from wardlight.operators.predictions import with_interpretation
from wardlight.operators.preprocessing import Preprocessing
from wardlight.schema import FORM_COLUMNS
from wardlight.session import run_in_parallel, materialize_as_parquet
from wardlight.sources.code_book import CodeBook
from wardlight.sources.tables import require_columns

log = logging.getLogger(__name__)

# Maps each model option on the form to its model family.
MODEL_NAME_BY_FORM_CHOICE = {
    "general": train.DEPTHWISE_NAME,
    "weighted": train.LEAFWISE_NAME,
    "compact": "forest",
    "no_text": "logistic",
    "with_text": "svm",
}


def train_families(
    features_df: DataFrame, preprocessing: Preprocessing, store: ModelStore, out: str
) -> None:
    """Fit all five model families on the training split, truncating features to the preprocessing output width."""
    dataset = PreparedDataset(
        _truncate_features(
            features_df, preprocessing.width, checked_width(features_df)
        ),
        None,
        preprocessing,
    )
    split = dataset.split()
    split = replace(split, rows=materialize_as_parquet(split.rows))
    jobs = [partial(train.train_baselines, out=out), train.train_boosted]
    run_in_parallel(store.spark, [partial(job, dataset, split, store) for job in jobs])


@dataclass(frozen=True)
class FamilyScorer:
    """Scores batch or streaming forms with saved model bundles. An unusable model only affects forms routed to it."""

    bundles: Mapping[str, Bundle]
    code_book: CodeBook

    @classmethod
    def load(cls, store: ModelStore, code_book: CodeBook) -> FamilyScorer:
        def try_load_bundle(family: str) -> Bundle | None:
            try:
                bundle = store.load(family)
                if bundle.preprocessing is None:
                    raise MissingInputError("it was saved without a preprocessing")
                return bundle
            except UNREADABLE as error:
                log.warning("forms that choose %s will be refused: %s", family, error)
                return None

        families = MODEL_NAME_BY_FORM_CHOICE.values()
        bundles = run_in_parallel(
            store.spark, [partial(try_load_bundle, family) for family in families]
        )
        return cls(
            {
                family: bundle
                for family, bundle in zip(families, bundles, strict=True)
                if bundle
            },
            code_book,
        )

    def score(self, forms_df: DataFrame) -> DataFrame:
        """Return one row per request with its ``family``, ``status`` and, if 'ok', the clinical interpretation."""
        require_columns(
            forms_df, ["request_id", "model_name", *FORM_COLUMNS], "the request table"
        )
        statuses = {
            family: (
                "ok"
                if bundle.model.width <= bundle.preprocessing.width
                else "too_few_features"
            )
            for family, bundle in self.bundles.items()
        }
        model_status_expr = map_lookup("family", statuses, "STRING", default="no_model")
        routed_df = (
            requests.build_model_inputs(
                requests.validate_forms(forms_df, self.code_book)
            )
            .withColumn(
                "family",
                expr(map_lookup("model_name", MODEL_NAME_BY_FORM_CHOICE, "STRING")),
            )
            .withColumn("status", expr(f"IF(accepted, {model_status_expr}, 'invalid')"))
        )
        routed_df = (
            routed_df if forms_df.isStreaming else materialize_as_parquet(routed_df)
        )
        metadata_cols = ("request_id", "family", "status")

        def score_family(family: str) -> DataFrame:
            model = self.bundles[family].model
            preprocessing = self.bundles[family].preprocessing
            features_df = preprocessing.transform(
                routed_df.filter((col("family") == family) & (col("status") == "ok"))
            )
            predictions_df = model.predict(
                _truncate_features(features_df, model.width, preprocessing.width)
            )
            return predictions_df.select(*metadata_cols, "probs", "predicted_level")

        rejected_df = routed_df.filter("status != 'ok'").selectExpr(
            *metadata_cols,
            "CAST(NULL AS ARRAY<DOUBLE>) AS probs",
            "INT(NULL) AS predicted_level",
        )
        results_df = reduce(
            DataFrame.union,
            (score_family(family) for family in statuses if statuses[family] == "ok"),
            rejected_df,
        )
        return with_interpretation(
            results_df.dropDuplicates(["request_id"]), self.code_book
        )


def _truncate_features(df: DataFrame, target_width: int, width: int) -> DataFrame:
    return (
        without_slots(df, range(target_width, width), width)
        if target_width < width
        else df
    )
