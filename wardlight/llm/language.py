"""Bayesian language identification that combines text, declared language, TLD and host signals.

    P(language | page)  ~  P(text | language) P(declaration | language) P(suffix | language) P(language | host)

The host prior is estimated from the input corpus: each of the host's other pages casts a soft vote based on its own
signals, and the votes are smoothed towards those of the host's domain, its suffix and finally the whole corpus. The
text likelihood dominates for long texts, while short texts rely on the metadata and the prior.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    element_at,
    exists,
    exp,
    greatest,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_substr,
    substring_index,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from wardlight.functions.sql import map_lookup
from wardlight.llm.batches import slice_by_bytes
from wardlight.llm.columns import (
    as_column,
    let,
    project_once,
    with_result_columns,
    to_working_df,
)
from wardlight.llm.ngrams import CharNgramHasher, to_valid_utf8
from wardlight.operators.joins import lookup_join
from wardlight.session import ship_package, materialize_as_parquet
from wardlight.sources import storage
from wardlight.sources.tables import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 200
CHAR_NGRAMS = CharNgramHasher(orders=(3,), bits=16)
# Fraction of a text's n-grams assumed to be noise, such as names and foreign words.
NOISE_SHARE = 0.05

# Country-code TLDs, keyed by the country's dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_HOST_LEVELS = ("suffix", "domain", "host")
# Matches the registrable domain, allowing for second-level suffixes such as co.uk.
_DOMAIN_PATTERN = r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"


@dataclass(frozen=True)
class TextModel:
    """Character trigram Naive Bayes model, stored as log odds per language and bucket against a uniform baseline."""

    languages: Sequence[str]
    log_odds: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        text: Column | str = "text",
        label: Column | str = "lang",
    ) -> TextModel:
        """Fit the model on the labelled rows. Raises if there are more than ``MAX_LANGUAGES`` distinct labels."""
        ship_package(train_df.sparkSession)
        df = train_df.select(
            to_valid_utf8(text).alias("text"),
            as_column(label).cast("string").alias("label"),
        )
        df = df.filter(col("label") != UNDETERMINED)
        labels = collect_bounded(
            df.select("label").distinct(), MAX_LANGUAGES, "the list of languages"
        )
        languages = sorted(row.label for row in labels)
        label_index = map_lookup(
            "label", {language: i for i, language in enumerate(languages)}, "INT"
        )
        partial_counts = df.selectExpr("text", f"{label_index} AS language").mapInArrow(
            partial(_count_ngrams, len(languages)), "cell long, count long"
        )
        cell_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros((len(languages), CHAR_NGRAMS.buckets))
        counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return cls(
            languages,
            np.log(
                (1 - NOISE_SHARE) * probs * CHAR_NGRAMS.buckets + NOISE_SHARE
            ).astype(np.float32),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_arrays(
            spark,
            path,
            {"languages": np.array(self.languages, str), "log_odds": self.log_odds},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextModel:
        arrays = storage.read_arrays(spark, path)
        return cls(arrays["languages"].tolist(), arrays["log_odds"])

    def log_likelihoods(self, spark: SparkSession, text: Column | str) -> Column:
        """Return an array column of log-likelihoods: 0 for ``UNDETERMINED``, then one value per language."""
        ship_package(spark)
        log_odds = spark.sparkContext.broadcast(self.log_odds)

        def log_likelihoods(texts: pa.Array) -> pa.Array:
            return _sum_log_odds(log_odds, texts)

        return arrow_udf(log_likelihoods, "array<double>")(to_valid_utf8(text))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Identifies languages by combining a text model with weighted metadata signals.

    ``declared_odds`` and ``suffix_odds`` are the likelihood ratios for a matching declared language and a matching
    country-code TLD. Each level of the host hierarchy is smoothed towards its parent with a pseudocount of
    ``smoothing`` pages. A row is kept if its confidence is at least ``least_confidence`` and its language is in
    ``accepted``, which defaults to all of the model's languages.
    """

    model: TextModel
    accepted: Sequence[str] | None = None
    least_confidence: float = 0.8
    declared_odds: float = 30.0
    suffix_odds: float = 10.0
    smoothing: float = 5.0
    suffixes: Mapping[str, Sequence[str]] = field(default_factory=COUNTRY_SUFFIXES.copy)

    def identify(
        self,
        df: DataFrame,
        text: Column | str = "text",
        declared: Column | str | None = None,
        host: Column | str | None = None,
    ) -> DataFrame:
        """Add or replace ``language``, ``confidence``, ``text_language`` (the text-only prediction) and ``kept``.

        Text that matches no language is ``UNDETERMINED``. Text that is null, empty or has no letters is also
        ``UNDETERMINED``, with confidence 0, and does not contribute to the prior. Long texts are not truncated.
        Null or unknown declared languages are ignored, and rows without a host are grouped as a single host. Ties
        are broken alphabetically, duplicate rows each contribute to the prior, and empty input gives empty output.
        """
        result_cols = ("language", "confidence", "text_language", "kept")
        return with_result_columns(
            df,
            self._identified(df, text, declared, host),
            {name: name for name in result_cols},
        )

    def filter(
        self,
        df: DataFrame,
        text: Column | str = "text",
        declared: Column | str | None = None,
        host: Column | str | None = None,
    ) -> DataFrame:
        """Return the rows that ``identify`` marks as ``kept``, with their columns unchanged."""
        return with_result_columns(
            df, self._identified(df, text, declared, host).filter("kept"), {}
        )

    @property
    def _hypotheses(self) -> list[str]:
        return [UNDETERMINED, *self.model.languages]

    def _identified(
        self,
        df: DataFrame,
        text: Column | str,
        declared: Column | str | None,
        host: Column | str | None,
    ) -> DataFrame:
        work_df = self._with_own_evidence(df, text, declared, host)
        host_votes_df, corpus_votes = self._votes_by_host(work_df)
        prior = _normalize_weights(array_repeat(lit(1.0), len(self._hypotheses)))
        for votes in (corpus_votes, *(col(f"{level}_votes") for level in _HOST_LEVELS)):
            # Leave-one-out: subtract the row's own vote so that its evidence is not counted twice.
            other_votes = zip_with(
                votes, "vote", lambda total, own: greatest(total - own, lit(0.0))
            )
            prior = _normalize_weights(
                zip_with(
                    other_votes,
                    prior,
                    lambda count, prob: count + self.smoothing * prob,
                )
            )
        posterior = _softmax(
            zip_with("evidence", prior, lambda evidence, prob: evidence + log(prob))
        )
        posterior_df = lookup_join(work_df, host_votes_df, ["host"]).select(
            "*", project_once(posterior=posterior)
        )
        predictions_df = posterior_df.withColumns(
            {
                "language": when(
                    col("has_text"), self._likeliest("posterior")
                ).otherwise(UNDETERMINED),
                "confidence": when(
                    col("has_text"), F.round(array_max("posterior"), 9)
                ).otherwise(0.0),
                "text_language": self._likeliest("likelihoods"),
            }
        )
        is_accepted = col("language").isin(
            *(self.model.languages if self.accepted is None else self.accepted)
        )
        return predictions_df.withColumn(
            "kept", is_accepted & (col("confidence") >= self.least_confidence)
        )

    def _with_own_evidence(
        self,
        df: DataFrame,
        text: Column | str,
        declared: Column | str | None,
        host: Column | str | None,
    ) -> DataFrame:
        """Add each row's log-likelihood per hypothesis as ``evidence``, and its softmax as ``vote``."""
        declared, host = (
            lit(None) if column is None else as_column(column)
            for column in (declared, host)
        )
        work_df = to_working_df(
            df,
            scored=self.model.log_likelihoods(df.sparkSession, text),
            declared=regexp_extract(lower(declared.cast("string")), "[a-z]+", 0),
            host=coalesce(lower(host.cast("string")), lit("")),
        ).select("*", project_once(likelihoods=col("scored")))
        suffix = substring_index("host", ".", -1)
        evidence = (
            col("likelihoods")[i]
            + when(col("declared") == language, math.log(self.declared_odds)).otherwise(
                0.0
            )
            + when(
                suffix.isin(*self.suffixes.get(language, ())),
                math.log(self.suffix_odds),
            ).otherwise(0.0)
            for i, language in enumerate(self._hypotheses)
        )
        has_text = exists("likelihoods", lambda value: value != 0)
        zero_vote = array_repeat(lit(0.0), len(self._hypotheses))
        work_df = work_df.withColumns(
            {"evidence": array(*evidence), "has_text": has_text}
        )
        return work_df.withColumn(
            "vote",
            when(col("has_text"), _softmax(col("evidence"))).otherwise(zero_vote),
        )

    def _votes_by_host(self, work_df: DataFrame) -> tuple[DataFrame, Column]:
        """Return each host's vote totals at host, domain and suffix level, and the corpus-wide totals."""

        def sum_votes(column: str) -> Column:
            return array(
                *(
                    zeroifnull(F.sum(col(column)[i]))
                    for i in range(len(self._hypotheses))
                )
            )

        parent_levels = {
            "domain": coalesce(regexp_substr("host", lit(_DOMAIN_PATTERN)), "host"),
            "suffix": substring_index("host", ".", -1),
        }
        hosts_df = votes_df = materialize_as_parquet(
            work_df.groupBy("host")
            .agg(sum_votes("vote").alias("host_votes"))
            .withColumns(parent_levels)
        )
        for level in parent_levels:
            votes_df = lookup_join(
                votes_df,
                hosts_df.groupBy(level).agg(
                    sum_votes("host_votes").alias(f"{level}_votes")
                ),
                [level],
            )
        corpus_votes = hosts_df.agg(sum_votes("host_votes")).first()[0]
        return materialize_as_parquet(votes_df.drop(*parent_levels)), lit(corpus_votes)

    def _likeliest(self, scores: str) -> Column:
        return element_at(
            lit(self._hypotheses), array_position(scores, array_max(scores)).cast("int")
        )


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    return let(weights, divide_by_sum)


def _softmax(scores: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_value: transform(values, lambda value: exp(value - max_value)),
        )

    return _normalize_weights(let(scores, shifted_exp))


def _count_ngrams(
    languages: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(languages * CHAR_NGRAMS.buckets, np.int64)
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        language_offsets = (
            chunk["language"].to_numpy().astype(np.int64) * CHAR_NGRAMS.buckets
        )
        for row_indices, buckets in CHAR_NGRAMS.of(chunk["text"]):
            np.add.at(counts, language_offsets[row_indices] + buckets, 1)
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})


def _sum_log_odds(log_odds: Broadcast, texts: pa.Array) -> pa.Array:
    sums = np.zeros((len(texts), 1 + len(log_odds.value)))
    for row_slice in slice_by_bytes(texts):
        for row_indices, buckets in CHAR_NGRAMS.of(texts[row_slice]):
            starts = np.flatnonzero(np.diff(row_indices, prepend=-1))
            for i, odds in enumerate(log_odds.value, 1):
                sums[row_slice.start + row_indices[starts], i] += np.add.reduceat(
                    odds[buckets], starts, dtype=np.float64
                )
    # Divide by 3 because each letter appears in three overlapping, highly correlated trigrams.
    return pa.FixedSizeListArray.from_arrays(sums.ravel() / 3, sums.shape[1]).cast(
        pa.list_(pa.float64())
    )
