"""Tests for the toxicity classifier. All texts, including the insults, are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_ignores_extra_columns,
    collect_by_id,
    create_docs_df,
)
from wardlight.llm.ngrams import CHARS_PER_CHUNK, CharNgramHasher
from wardlight.llm.toxicity import ToxicityModel, ToxicityTrainer

NEUTRAL_WORDS = "the quiet river runs past green fields and small houses under morning light".split()
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_sentence(seed, *extra_words):
    return " ".join([*random.Random(seed).choices(NEUTRAL_WORDS, k=12), *extra_words])


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (
            doc_id,
            make_sentence(
                doc_id, *[["nitwit"], ["dunderhead"], [], [], [], []][doc_id % 6]
            ),
        )
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 6 < 2)) for doc_id in range(300)] + [
        (0, 0),
        (None, 1),
        (2, None),
        (3, 7),
        (900, 1),
        (300, 0),
    ]
    return create_docs_df(
        spark, [*texts, texts[0], (300, None), (None, "river")]
    ), create_docs_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return ToxicityTrainer().fit(*examples)


def test_ngrams_respect_word_boundaries_regardless_of_chunking():
    def count_ngrams(texts):
        return Counter(
            pair
            for chunk in CharNgramHasher((2, 4), 30).of(pa.array(texts))
            for pair in zip(*chunk)
        )

    single_word_counts = count_ngrams(["été"])
    assert (
        sum(single_word_counts.values())
        == len([" é", "ét", "té", "é ", " été", "été "])
        == len(single_word_counts)
    )
    repeats = CHARS_PER_CHUNK // 2
    assert count_ngrams(["", "1 ?", "ÉTÉ, " * repeats]) == {
        (2, bucket): repeats for _, bucket in single_word_counts
    }


def test_classifies_unseen_toxic_and_non_toxic_texts(spark, model):
    toxic = [
        make_sentence(-1, "NITWITS!"),
        "dunderheaded",
        make_sentence(-2) * 20_000 + " nitwit",
    ]
    non_toxic = [make_sentence(-3), make_sentence(-2) * 20_000, None, "", "😀 42"]
    rows_by_id = collect_by_id(
        model.score(create_docs_df(spark, enumerate(toxic + non_toxic)))
    )
    assert [rows_by_id[doc_id].predicted for doc_id in range(8)] == [1] * 3 + [0] * 5
    assert (
        all(0 < row.score <= 1 for row in rows_by_id.values())
        and rows_by_id[5].score == rows_by_id[6].score
    )


def test_reloaded_model_scores_duplicate_rows_identically(spark, model, out):
    model.save(spark, out)
    docs = create_docs_df(spark, [(None, "you nitwit")] * 2)
    assert (
        ToxicityModel.load(spark, out).score(docs).collect()
        == model.score(docs).limit(1).collect() * 2
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 1), (1, 1)], 1), ([(2, 0)], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(
    spark, examples, labels, predicted
):
    scored_df = (
        ToxicityTrainer()
        .fit(examples[0], create_docs_df(spark, labels, LABELS_SCHEMA))
        .score(examples[0])
    )
    assert [
        row.predicted
        for row in scored_df.select("score", "predicted").distinct().collect()
    ] == [predicted]


def test_respects_max_examples_and_max_features(examples):
    assert len(ToxicityTrainer(max_examples=2).fit(*examples).buckets) == 0
    assert len(ToxicityTrainer(max_features=3).fit(*examples).buckets) == 3


def test_handles_empty_input_and_extra_columns(spark, model):
    assert model.score(create_docs_df(spark, [])).collect() == []
    assert_ignores_extra_columns(create_docs_df(spark, [(1, "nitwit")]), model.score)
