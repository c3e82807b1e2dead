"""Test feature vectors assembled per Arrow batch against the Spark ML output."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_vectors
from wardlight.functions.vectors import to_matrix
from wardlight.functions.word_hashes import normalized_term_frequencies
from wardlight.operators.embedding import HashingEncoder
from wardlight.operators.preprocessing import Preprocessing, FeatureSlot
from wardlight.schema import CLEAN_TEXTS

# Synthetic complaint texts.
TEXTS = [
    "",
    " \t",
    "a",
    "ab abc abcd abcde",
    "pain pain chest pain",
    "x y\n9 z#",
    "é Ab",
    "long" * 80 + "word",
]


def build_transformed_rows(spark, width):
    text_pairs = enumerate(zip(TEXTS, TEXTS[::-1], strict=True))
    records = [
        (row_id, 1 + row_id % 2, row_id - 2.0, *pair) for row_id, pair in text_pairs
    ]
    df = spark.createDataFrame(
        records, ["row_id", "level", "age", *CLEAN_TEXTS]
    ).coalesce(1)
    preprocessing = Preprocessing(
        (FeatureSlot("numeric", "age", None, 0.0, 0.0, 1.0),),
        encoder=HashingEncoder(width),
    )
    return preprocessing.transform(df), preprocessing.assembler


@pytest.mark.parametrize("width", [3, 384])
def test_batch_vectors_match_spark_ml_exactly(spark, width):
    df, assembler = build_transformed_rows(spark, width)
    (batch,) = df.select(*assembler.columns).toArrow().to_batches()
    np.testing.assert_array_equal(
        to_matrix(assembler.features(*batch.columns)), collect_vectors(df, "row_id")
    )


def test_term_frequencies_handle_sliced_arrays_and_empty_texts():
    np.testing.assert_equal(
        normalized_term_frequencies(pa.array(TEXTS)[3:6], 16),
        normalized_term_frequencies(pa.array(TEXTS[3:6]), 16),
    )
    assert [
        len(part) for part in normalized_term_frequencies(pa.array(["", None]), 16)
    ] == [0, 0, 0]
