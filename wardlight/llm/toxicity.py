"""Toxicity classification with logistic regression on naive-Bayes-scaled character n-grams (Wang and Manning, 2012)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, expr, log, zeroifnull
from pyspark.sql.types import StructType

from wardlight.functions import vectors
from wardlight.functions.draws import random_key
from wardlight.llm.batches import slice_by_bytes
from wardlight.llm.columns import with_result_columns, to_working_df
from wardlight.llm.ngrams import CharNgramHasher, to_valid_utf8
from wardlight.session import ship_package, materialize_as_parquet
from wardlight.sources import storage

CHAR_NGRAMS = CharNgramHasher(orders=(4, 5, 6), bits=22)
THRESHOLD = 0.3

_SLICE_BYTES = 1 << 18
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: ascending n-gram hash ``buckets`` and their ``weights`` (coefficient times log-count ratio)."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(
        self, docs: DataFrame, text: Column | str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add or replace ``score``, the toxicity probability, and ``predicted``, 1 when ``score >= threshold``.

        The score depends only on the text, which is not truncated. Null and empty texts are scored from the
        intercept alone. Rows are scored independently, so duplicate rows and null ids have no effect. Empty input
        produces empty output.
        """
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def margin(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            row_indices, feature_indices = _match_buckets(texts, model.buckets)
            return pa.array(
                model.intercept
                + np.bincount(row_indices, model.weights[feature_indices], len(texts))
            )

        working_df = to_working_df(
            docs, score=1 / (1 + exp(-arrow_udf(margin, "double")(to_valid_utf8(text))))
        )
        return with_result_columns(
            docs,
            working_df,
            {"score": "score", "predicted": (col("score") >= threshold).cast("int")},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_arrays(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        arrays = storage.read_arrays(spark, path)
        return cls(arrays["buckets"], arrays["weights"], float(arrays["intercept"]))


@dataclass(frozen=True)
class ToxicityTrainer:
    """Hyperparameters and training logic for a ``ToxicityModel``.

    At most ``max_examples`` labels are sampled by id hash, which bounds the broadcast side of the join with the
    texts. An n-gram is selected as a feature if its log-count ratio is at least ``least_ratio``, its G statistic is
    at least ``least_evidence`` (10.83 corresponds to p = 0.001), and it ranks in the top ``max_features`` by G
    statistic. An n-gram therefore cannot offset toxic content just by being common in non-toxic texts. ``penalty``
    is the L2 regularization strength relative to the summed loss.
    """

    max_examples: int = 1_000_000
    max_features: int = 50_000
    least_ratio: float = 1.0
    least_evidence: float = 10.83
    penalty: float = 1.0

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
    ) -> ToxicityModel:
        """Train on the documents labeled 0 or 1 in ``labels``.

        Other labels and null ids are skipped, an id with both labels is treated as toxic, and duplicate documents
        count once per occurrence. If no feature is selected, as with single-class or empty input, the model scores
        every text with the smoothed fraction of toxic examples.
        """
        ship_package(docs.sparkSession)
        labels_df = labels.select(
            col(id_column).alias("id"), col(label).cast("double").alias("label")
        )
        labels_df = (
            labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
            .groupBy("id")
            .agg(F.max("label").alias("label"))
        )
        sampled_df = materialize_as_parquet(
            labels_df.orderBy(expr(random_key("toxicity", "id")), "id").limit(
                self.max_examples
            )
        )
        texts_df = docs.select(
            col(id_column).alias("id"), to_valid_utf8(text).alias("text")
        )
        examples_df = texts_df.join(broadcast(sampled_df), "id")

        buckets, ratios = self._log_count_ratios(examples_df)
        if not len(buckets):
            num_toxic, num_harmless = examples_df.selectExpr(
                "count_if(label = 1)", "count_if(label = 0)"
            ).first()
            return ToxicityModel(
                buckets, ratios, math.log((num_toxic + 0.1) / (num_harmless + 0.9))
            )
        featurize = partial(
            _scaled_features,
            docs.sparkSession.sparkContext.broadcast((buckets, ratios)),
        )
        features_df = materialize_as_parquet(
            examples_df.mapInArrow(
                featurize,
                StructType().add("label", "double").add("features", VectorUDT()),
            )
        )
        num_examples = features_df.count()
        estimator = LogisticRegression(
            regParam=self.penalty / num_examples, standardization=False, maxIter=1000
        )
        lr_model = estimator.fit(
            features_df.coalesce(math.ceil(num_examples / _EXAMPLES_PER_TASK))
        )
        return ToxicityModel(
            buckets, lr_model.coefficients.toArray() * ratios, lr_model.intercept
        )

    def _log_count_ratios(
        self, examples_df: DataFrame
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected buckets and the log ratio of their relative frequencies in toxic and non-toxic texts."""
        partial_counts_df = examples_df.mapInArrow(
            _count_by_class, "bucket int, harmless long, toxic long"
        )
        counts_df = materialize_as_parquet(
            partial_counts_df.groupBy("bucket")
            .sum("harmless", "toxic")
            .toDF(*partial_counts_df.columns)
        )
        toxic_fraction = counts_df.selectExpr(
            "try_divide(sum(toxic), sum(toxic + harmless))"
        ).first()[0]
        if toxic_fraction in (None, 0, 1):
            return np.empty(0, np.int32), np.empty(0)
        toxic = col("toxic")
        harmless = col("harmless")
        # Two pseudo-counts, split by each class's fraction of all n-grams, shrink the ratio of rare n-grams toward 0.
        ratio = log(toxic / toxic_fraction + 2) - log(
            harmless / (1 - toxic_fraction) + 2
        )
        g_statistic = 2 * sum(
            zeroifnull(
                observed * log(observed / (expected_fraction * (toxic + harmless)))
            )
            for observed, expected_fraction in (
                (toxic, toxic_fraction),
                (harmless, 1 - toxic_fraction),
            )
        )
        significant_df = counts_df.filter(
            (ratio >= self.least_ratio) & (g_statistic >= self.least_evidence)
        )
        top_features_df = significant_df.orderBy(g_statistic.desc(), "bucket").limit(
            self.max_features
        )
        selected = (
            top_features_df.select("bucket", ratio.alias("ratio"))
            .toArrow()
            .sort_by("bucket")
        )
        return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _count_by_class(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, CHAR_NGRAMS.buckets), np.int64)
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES)
    ):
        row_indices, buckets = CHAR_NGRAMS.present(chunk["text"])
        np.add.at(
            counts.ravel(),
            chunk["label"].to_numpy().astype(np.int64)[row_indices]
            * CHAR_NGRAMS.buckets
            + buckets,
            1,
        )
    seen = np.flatnonzero(counts[0] | counts[1])
    yield pa.record_batch(
        {
            "bucket": seen.astype(np.int32),
            "harmless": counts[0, seen],
            "toxic": counts[1, seen],
        }
    )


def _match_buckets(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the index into ``buckets`` of each bucket present in a text, in ascending order."""
    bucket_mask = np.zeros(CHAR_NGRAMS.buckets, bool)
    bucket_mask[buckets] = True
    matches = [np.empty((2, 0), np.int64)]
    for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
        row_indices, matched_buckets = CHAR_NGRAMS.present(
            texts[row_slice], bucket_mask
        )
        matches.append(
            np.stack(
                [
                    row_slice.start + row_indices,
                    np.searchsorted(buckets, matched_buckets),
                ]
            )
        )
    return tuple(np.concatenate(matches, axis=1))


def _scaled_features(
    shipped: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buckets, ratios = shipped.value
    for batch in batches:
        row_indices, feature_indices = _match_buckets(batch["text"], buckets)
        features = vectors.from_entries(
            np.bincount(row_indices, minlength=len(batch)),
            feature_indices,
            ratios[feature_indices],
            len(buckets),
        )
        yield pa.record_batch({"label": batch["label"], "features": features})
