import math
from collections import Counter

import pytest

from tests.llm.support import assert_ignores_extra_columns, create_docs_df, random_text
from wardlight.llm.mixing import Mixture, assign_round_robin_weights

SCHEMA = "doc_id bigint, text string, source string, grade double"


def create_weights_df(spark, weights):
    return create_docs_df(spark, weights.items(), "source string, weight double")


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = create_docs_df(
        spark,
        [(name,) for name in ("b", None, "é", "B", "a10", "a2", "b")],
        "source string",
    )
    assert dict(assign_round_robin_weights(docs, (5, 2, 1)).collect()) == {
        "B": 5,
        "a10": 2,
        "a2": 1,
        "b": 5,
        "é": 2,
        None: 1,
    }


def test_redistributes_excess_budget_and_fills_complete_epochs_first(spark):
    sources = (
        ["tiny"] * 5
        + ["small"] * 60
        + ["large"] * 800
        + [None] * 130
        + ["unlisted"] * 5
    )
    rows = [
        (doc_id, random_text(10, doc_id), source, 1.0)
        for doc_id, source in enumerate(sources)
    ] + [(-1, None, "hollow", 1.0)]
    mixture = Mixture(
        create_weights_df(
            spark, {"tiny": 6, "small": 1, "large": 2, None: 1, "hollow": 1}
        )
    )
    docs = create_docs_df(spark, rows, SCHEMA)
    plan = mixture.plan(docs).toPandas().fillna({"source": "null"})
    targets = {
        "tiny": 150,
        "small": 1800,
        "large": 8050 * 2 / 3,
        "null": 8050 / 3,
        "hollow": 0,
        "unlisted": 0,
    }
    assert plan.groupby("source").target.first().to_dict() == pytest.approx(targets)
    for source, group in plan.groupby("source"):
        assert abs((group["size"] * group.copies).sum() - targets[source]) <= 5
        assert (
            group.copies.max() <= min(group.copies.min() + 1, 3)
            and (group.source_size == group["size"].sum()).all()
        )
    mixed_counts = Counter(
        (row.doc_id, row.epoch)
        for row in mixture.mix(docs.repartition(5, "text")).collect()
    )
    assert mixed_counts == Counter(
        (row.doc_id, epoch + 1)
        for row in plan.itertuples()
        for epoch in range(row.copies)
    )


def test_weighted_sampling_rates_match_exponential_key_distribution(spark):
    quality_scores = (4.0, 1.0, None, math.nan, -1.0)
    docs = create_docs_df(
        spark,
        [
            (doc_id, "word", "only", quality_scores[doc_id % 5])
            for doc_id in range(10_000)
        ],
        SCHEMA,
    )
    plan = (
        Mixture(create_weights_df(spark, {"only": 1}), share=0.2, quality="grade")
        .plan(docs)
        .toPandas()
    )
    high_quality_rate, low_quality_rate, *invalid_quality_rates = plan.groupby(
        plan.doc_id % 5
    ).copies.mean()
    assert plan.copies.sum() == 2000 and invalid_quality_rates == [0, 0, 0]
    assert 1 - high_quality_rate == pytest.approx((1 - low_quality_rate) ** 4, abs=0.04)


def test_duplicate_rows_get_equal_copies_and_long_text_is_not_split(spark):
    rows = [(i // 2 or None, random_text(5, i // 2), "a", 1.0) for i in range(40)] + [
        (99, random_text(100_000, 0), "b", 1.0)
    ]
    mixture = Mixture(create_weights_df(spark, {"a": 1, "b": 1001}))
    plan = mixture.plan(
        create_docs_df(spark, [*rows, (100, "", "b", None)], SCHEMA)
    ).toPandas()
    assert len(plan) == 42 and (plan.groupby("text").copies.nunique() == 1).all()
    assert (plan["size"] * plan.copies).groupby(plan.source).sum().to_dict() == {
        "a": 100,
        "b": 100_000,
    }


def test_handles_empty_input_and_extra_columns(spark):
    empty_df = create_docs_df(spark, [], SCHEMA)
    assert (
        Mixture(assign_round_robin_weights(empty_df, (1,))).mix(empty_df).collect()
        == []
    )
    docs = create_docs_df(spark, [(1, "a b", "x", 1.0), (2, "c", "y", 1.0)], SCHEMA)
    assert_ignores_extra_columns(
        docs, Mixture(create_weights_df(spark, {"x": 1, "y": 2})).plan
    )
