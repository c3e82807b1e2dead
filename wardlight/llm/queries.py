"""Named queries that take ``(spark, data_dir)`` and run the operators on full tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, octet_length, sha2

from wardlight.llm import markup, warc
from wardlight.llm.columns import text_or_empty
from wardlight.llm.decontamination import Decontaminator
from wardlight.llm.language import LanguageIdentifier, TextModel
from wardlight.llm.mixing import Mixture, assign_round_robin_weights
from wardlight.llm.quality import QualityRules, prose_ratio
from wardlight.llm.simhash import near_duplicate_groups
from wardlight.llm.substrings import remove_repeats
from wardlight.llm.token_counts import Tokenizer, count_tokens
from wardlight.llm.toxicity import ToxicityTrainer
from wardlight.llm.words import split_words
from wardlight.session import new_work_folder
from wardlight.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def corpus_mixture(docs: DataFrame) -> Mixture:
    """Build the default mixture: the same size as the corpus, capped at three epochs and weighted towards prose."""
    return Mixture(
        assign_round_robin_weights(docs, SOURCE_WEIGHTS), quality=prose_ratio("text")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and document, using a text model trained on the document labels.

    Pages also use their declared language and URL host as signals. Documents use their source in place of a host.
    """
    docs, pages = (
        read_table(spark, data_dir, name, spread=True)
        for name in ("documents", "pages")
    )
    page_features_df = pages.select(
        "page_id",
        markup.visible_text("html").alias("text"),
        markup.declared_language("html").alias("declared"),
        markup.extract_host("url").alias("host"),
    )
    combined_df = docs.selectExpr("doc_id", "text", "source AS host").unionByName(
        page_features_df, allowMissingColumns=True
    )
    predictions_df = LanguageIdentifier(TextModel.fit(docs)).identify(
        combined_df, declared="declared", host="host"
    )
    return predictions_df.select(
        "doc_id",
        "page_id",
        "language",
        "confidence",
        "text_language",
        "declared",
        "kept",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of the remaining words."""
    deduplicated_df = remove_repeats(_read_texts(spark, data_dir))
    digest = sha2(concat_ws(" ", split_words("text")), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matching items."""
    overlap_df = Decontaminator(read_table(spark, data_dir, "benchmark")).inspect(
        _read_texts(spark, data_dir)
    )
    return overlap_df.selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(concat_ws(',', sort_array(CAST(item_ids AS ARRAY<STRING>))), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    plan_df = corpus_mixture(docs).plan(docs)
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and the number of words line filtering removes."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed_df = QualityRules().assess(_read_texts(spark, data_dir))
    return assessed_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "n_removed_words"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return an index of their records."""
    chunks = warc.page_chunks(read_table(spark, data_dir, "pages"))
    files = warc.write_archives(chunks, out or new_work_folder(spark, "archives"))
    return warc.record_index(warc.read_chunks(files)).drop("record_id", "url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier with a quarter of the labels held out, then score every document."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = _read_texts(spark, data_dir)
    model = ToxicityTrainer().fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return each document's length in bytes and tokens. Creates a new cache if ``cache_dir`` is not given."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    docs = _read_texts(spark, data_dir).withColumn(
        "n_bytes", octet_length(text_or_empty("text")).cast("long")
    )
    counts_df = count_tokens(
        docs,
        Tokenizer.load(spark, path, by_word=True),
        cache_dir or new_work_folder(spark, "token-counts"),
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )
