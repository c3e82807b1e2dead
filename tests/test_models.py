"""Test the classifier families and the model store."""

import numpy as np
import pytest

from tests.support import (
    pairwise_distances,
    collect_vectors,
)
from wardlight.jobs.prepare import assemble_matrix
from wardlight.operators.weights import collect_level_counts
from wardlight.plans import features
from wardlight.sources.tables import read_table


def prediction_disagreement_rate(model_a, model_b, df):
    predictions_a, predictions_b = (
        collect_vectors(model.predict(df), "row_id", "probs").argmax(axis=1)
        for model in (model_a, model_b)
    )
    return np.mean(predictions_a != predictions_b)


def test_kernel_features_approximate_rbf_kernel(spark, tiny_dir):
    points = collect_vectors(read_table(spark, tiny_dir, "feature_rows"), "row_id")
    df = features.approx_kernel_features(spark, tiny_dir)
    mapped = collect_vectors(df, "row_id", "mapped")
    gamma = df.first().gamma
    assert gamma == pytest.approx(1 / (points.shape[1] * points.var()))
    assert (
        np.abs(
            mapped @ mapped.T - np.exp(-gamma * pairwise_distances(points) ** 2)
        ).mean()
        < 0.036
    )
