"""Deterministic, exactly stratified train/test splits and cross-validation folds.

Each row gets a pseudo-random key by hashing its id. The rows with the lowest keys in each level are held
out, so a split reduces to one threshold per level, computed from the id column alone. The wide rows are
neither sorted nor shuffled, and any later job that applies the thresholds gets the same split.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from wardlight.functions import draws
from wardlight.functions.sql import map_lookup
from wardlight.operators.quantiles import collect_order_statistics
from wardlight.operators.weights import LevelCounts, collect_level_counts
from wardlight.schema import SEED

TEST_FRACTION = Fraction(1, 5)
NUM_FOLDS = 5


def allocate_test_quotas(
    counts: LevelCounts, test_fraction: Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Allocate ceil(N * test_fraction) rows across levels by largest remainder; ties go to the more severe level."""
    total = sum(counts.values())
    test_size = math.ceil(total * test_fraction)
    quotas = {level: test_size * n // total for level, n in counts.items()}
    levels_by_remainder = sorted(
        counts, key=lambda level: (-(test_size * counts[level] % total), level)
    )
    for level in levels_by_remainder[: test_size - sum(quotas.values())]:
        quotas[level] += 1
    return quotas


def _build_quota_predicates(
    df: DataFrame, key_sql: str, quotas: list[Mapping[int, int]]
) -> list[str]:
    """For each set of quotas, build a SQL predicate that matches exactly that many rows of each level."""
    ranks = {
        f"cut{index}": map_lookup("level", quota, "BIGINT")
        for index, quota in enumerate(quotas)
    }
    order_stats = collect_order_statistics(
        df.selectExpr("level", f"{key_sql} AS value"), "level", ranks
    )
    thresholds = (
        {level: stats[name] for level, stats in order_stats.items() if name in stats}
        for name in ranks
    )
    return [
        f"coalesce({key_sql} <= {map_lookup('level', cutoffs, 'BIGINT')}, false)"
        for cutoffs in thresholds
    ]


@dataclass(frozen=True)
class TrainTestSplit:
    """All ``rows`` with an ``is_test`` column, and the per-level row counts of the train and test sets."""

    rows: DataFrame
    train_counts: LevelCounts
    test_counts: LevelCounts

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("NOT is_test")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("is_test")


def stratified_split(
    df: DataFrame,
    id_column: str = "row_id",
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> TrainTestSplit:
    """Hold out a uniform random ``test_fraction`` of each ``level``. ``id_column`` must hold unique integers."""
    counts = collect_level_counts(df)
    quotas = allocate_test_quotas(counts, test_fraction)
    (is_test,) = _build_quota_predicates(
        df, draws.random_key("split", f"BIGINT({id_column})", seed=seed), [quotas]
    )
    train_counts = {
        level: n - quotas[level] for level, n in counts.items() if n > quotas[level]
    }
    return TrainTestSplit(
        df.selectExpr("*", f"{is_test} AS is_test"), train_counts, quotas
    )


def stratified_fold_sql(
    df: DataFrame,
    counts: LevelCounts,
    id_column: str = "row_id",
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> str:
    """Build SQL for a zero-based fold index that distributes each level randomly and as evenly as possible."""
    # Continue the round-robin where the previous level stopped, so remainder rows do not accumulate in one fold.
    fold_sizes, offset = {}, 0
    for level, n in sorted(counts.items()):
        fold_sizes[level] = [
            n // num_folds + ((fold - offset) % num_folds < n % num_folds)
            for fold in range(num_folds)
        ]
        offset += n
    quotas = [
        {level: sum(fold_sizes[level][:fold]) for level in counts}
        for fold in range(1, num_folds)
    ]
    predicates = _build_quota_predicates(
        df, draws.random_key("fold", f"BIGINT({id_column})", seed=seed), quotas
    )
    return " + ".join(f"IF({in_earlier_fold}, 0, 1)" for in_earlier_fold in predicates)
