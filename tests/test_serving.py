"""Test form scoring with trained model bundles and the validation of those bundles."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, assert_valid_probabilities, read_csv
from wardlight.errors import MissingColumnsError, MissingInputError
from wardlight.jobs import serve
from wardlight.operators import requests
from wardlight.plans import serving, streams
from wardlight.schema import FLAGS, OUTCOME_COLUMNS
from wardlight.sources import storage
from wardlight.sources.tables import read_table, table_path
from wardlight.streaming import intake, runner


def test_missing_form_column_or_preprocessing_raises(spark, tiny_dir):
    forms, slots, models, code_labels = (
        read_table(spark, tiny_dir, name)
        for name in ("triage_requests", "saved_slots", "saved_models", "code_labels")
    )
    with pytest.raises(MissingColumnsError, match="sbp"):
        requests.deduplicate_forms(forms.drop("sbp"))
    with pytest.raises(MissingColumnsError, match="pain"):
        requests.RequestScorer.load(slots, models, code_labels).score(
            forms.drop("pain")
        )
    with pytest.raises(MissingInputError):
        requests.RequestScorer.load(slots.limit(0), models, code_labels)


def test_json_preview_has_five_records_and_all_column_types(spark, tiny_dir):
    encoded_df = serving.encode_requests(spark, tiny_dir)
    preview = json.loads(requests.build_json_preview(encoded_df))
    assert [list(record) for record in preview["records"]] == [encoded_df.columns] * 5
    assert preview["column_types"] == dict(encoded_df.dtypes)


def test_alert_patients_are_rated_less_urgent(spark, data_dir):
    scored_pdf = serving.train_and_score_requests(spark, data_dir).toPandas()
    accepted_pdf = (
        serving.validate_requests(spark, data_dir).where("accepted").toPandas()
    )
    assert sorted(scored_pdf.request_id) == sorted(accepted_pdf.request_id)
    assert_valid_probabilities(scored_pdf)
    mean_levels = scored_pdf.predicted_level.groupby(
        scored_pdf.mental == "Alert"
    ).mean()
    assert mean_levels[True] >= mean_levels[False] + 0.5


def test_single_form_batch_and_streaming_scores_match(spark, tiny_dir, code_book, out):
    bundle = serve.fit_bundle(read_table(spark, tiny_dir, "ed_visits"), code_book)
    forms = read_table(spark, tiny_dir, "triage_requests")
    batch_scores_df = serve.score_with_bundle(forms, bundle, code_book)
    first_row = batch_scores_df.first()
    single_form_df = forms.where(forms.request_id == first_row.request_id)
    assert serve.score_with_bundle(single_form_df, bundle, code_book).collect() == [
        first_row
    ]
    stream_df = runner.replay_as_stream(
        spark, table_path(tiny_dir, "triage_requests"), runner.REQUEST_SCHEMA
    )
    intake.append_scores(
        serve.score_with_bundle(stream_df, bundle, code_book), out
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{out}/scores"), batch_scores_df)


def test_trained_model_scores_each_valid_streamed_form_exactly_once(spark, awkward_dir):
    scored_df = streams.stream_score_with_trained_model(spark, awkward_dir)
    accepted_df = serving.validate_requests(spark, awkward_dir).where("accepted")
    assert_same_rows(scored_df.select("request_id"), accepted_df.select("request_id"))
    assert_valid_probabilities(scored_df.toPandas())


def test_most_critical_cases_are_rated_severe(spark, data_dir):
    results_pdf = serving.critical_case_check(spark, data_dir).toPandas()
    assert len(results_pdf) == read_table(spark, data_dir, "critical_cases").count()
    assert_valid_probabilities(results_pdf)
    assert (
        results_pdf.gap == results_pdf.predicted_level - results_pdf.expected_level
    ).all()
    assert (
        results_pdf.verdict == np.where(results_pdf.gap > 0, "under_triage", "ok")
    ).all()
    assert (
        results_pdf.predicted_level[results_pdf.expected_level <= 2] <= 2
    ).mean() >= 0.5


def test_blank_critical_case_is_scored_with_values_imputed_from_training(
    spark, awkward_dir
):
    blank_case_pdf = (
        serving.critical_case_check(spark, awkward_dir).where("case_id = -1").toPandas()
    )
    assert_valid_probabilities(blank_case_pdf)
    assert not blank_case_pdf[list(FLAGS)].to_numpy().any()


def test_outcome_columns_do_not_leak_into_triage_time_model(
    spark, tiny_dir, code_book, out
):
    visits = read_table(spark, tiny_dir, "ed_visits")
    leaked_df = visits.withColumns(
        {column: col("ktas_expert") for column in OUTCOME_COLUMNS}
    )
    before, after = (
        serve.ablate_outcome_features(df, code_book, out).drop("predicted_full")
        for df in (visits, leaked_df)
    )
    assert_same_rows(after, before)
    metrics = read_csv(
        f"{storage.resolve_latest_version(spark, out)}/comparison"
    ).set_index("features")
    assert list(metrics.columns) == ["accuracy", "f1_macro", "under_triaged"]
    assert metrics.accuracy["full"] > 0.9 > metrics.accuracy["at_triage"]
