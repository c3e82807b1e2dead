"""Test splits, folds, nearest neighbors and oversampling against brute-force results."""

import numpy as np
import pytest

from tests.support import create_matrix_df, pairwise_distances, physical_plan
from wardlight.operators import splitting
from wardlight.operators.weights import collect_level_counts
from wardlight.sources.tables import read_table


def brute_force_neighbors(points, levels, ids):
    distances = pairwise_distances(points)
    neighbors = []
    for i, level in enumerate(levels):
        candidates = [j for j in np.flatnonzero(levels == level) if j != i]
        nearest = sorted(candidates, key=lambda j: (distances[i, j], ids[j]))[:2]
        neighbors += [
            (ids[i], rank + 1, level, ids[j], distances[i, j])
            for rank, j in enumerate(nearest)
        ]
    return sorted(neighbors)


def test_quotas_use_largest_remainder_and_break_ties_by_lower_level():
    assert splitting.allocate_test_quotas({1: 1, 2: 1, 3: 1}) == {1: 1, 2: 0, 3: 0}
    assert splitting.allocate_test_quotas({1: 2, 3: 10, 5: 9}) == {1: 1, 3: 2, 5: 2}
    assert (
        sum(splitting.allocate_test_quotas({1: 10**15 + 1, 2: 7}).values())
        == 2 * 10**14 + 2
    )
    assert splitting.allocate_test_quotas({}) == {}


def test_large_stratified_split_is_exact_without_shuffle(spark):
    df = spark.range(900_001).selectExpr(
        "id AS row_id", "IF(id = 0, 1, IF(id % 3 = 0, 2, 3)) AS level"
    )
    split = splitting.stratified_split(df)
    assert collect_level_counts(split.test) == {2: 60_000, 3: 120_001}
    assert collect_level_counts(split.train) == split.train_counts
    assert "Exchange" not in physical_plan(split.rows)


def test_folds_are_balanced_when_levels_have_fewer_rows_than_folds(spark):
    df = create_matrix_df(spark, np.zeros((5, 1)), [1, 2, 2, 5, 5])
    folds = df.selectExpr(
        splitting.stratified_fold_sql(df, collect_level_counts(df))
    ).collect()
    assert sorted(row[0] for row in folds) == [*range(5)]
