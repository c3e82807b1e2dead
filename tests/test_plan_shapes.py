"""Test physical plan properties that determine how queries scale to large tables."""

import re

import pytest

from tests.support import physical_plan
from wardlight.operators.cleaning import clean_visits
from wardlight.plans import evaluation, features
from wardlight.sources.tables import read_table

MAX_COMPILED_METHOD_BYTES = 8000


def get_scanned_columns(df):
    return set(
        re.findall(
            r"(\w+):", re.search(r"ReadSchema: struct<(.*)", physical_plan(df))[1]
        )
    )


@pytest.mark.parametrize(
    "query", [evaluation.confusion_matrix, evaluation.calibration_curve]
)
def test_metrics_use_partial_aggregation_before_single_shuffle(spark, tiny_dir, query):
    _, pre_shuffle_plan = physical_plan(query(spark, tiny_dir)).split("Exchange")
    assert "partial_" in pre_shuffle_plan
