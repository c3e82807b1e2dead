"""Test the named queries that train models, using the full number of trials and trees."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tests.support import assert_valid_probabilities
from wardlight.jobs.families import MODEL_NAME_BY_FORM_CHOICE
from wardlight.operators.splitting import allocate_test_quotas
from wardlight.operators.weights import collect_level_counts
from wardlight.plans import serving
from wardlight.sources.tables import read_table


def of(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future for each selected query. Small fits mostly wait on Spark jobs, so they run concurrently."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(lambda query: query(spark, data_dir).toPandas(), query)
            for query in selected_queries
        }


@pytest.fixture
def frame(results, query):
    return results[query].result()


@of(serving.score_requests_with_chosen_family)
def test_each_form_is_scored_by_chosen_family_or_rejected(spark, data_dir, frame):
    forms = (
        read_table(spark, data_dir, "triage_requests")
        .toPandas()
        .drop_duplicates("request_id")
    )
    forms = forms.merge(serving.validate_requests(spark, data_dir).toPandas())
    merged = frame.merge(forms, "outer", validate="1:1")
    assert merged.family.fillna("").equals(
        merged.model_name.map(MODEL_NAME_BY_FORM_CHOICE).fillna("")
    )
    assert (
        merged.status
        == np.select(
            [~merged.accepted, merged.family.isna()], ["invalid", "no_model"], "ok"
        )
    ).all()
    for column in ("probs", "predicted_level", "title", "explanation", "action"):
        assert merged[column].notna().equals(merged.status == "ok")
    for _, family_pdf in merged[merged.status == "ok"].groupby("family"):
        assert_valid_probabilities(family_pdf)
        not_alert_mean, alert_mean = family_pdf.predicted_level.groupby(
            family_pdf.mental == "Alert"
        ).mean()
        assert alert_mean >= not_alert_mean + 0.5
