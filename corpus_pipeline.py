"""Build a training corpus from raw documents: language filtering, deduplication, decontamination and source mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is written to
shared storage as Parquet and read back by the next stage, so no stage depends on the executors of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from wardlight.llm.columns import with_result_columns, to_working_df
from wardlight.llm.decontamination import Decontaminator
from wardlight.llm.language import LanguageIdentifier, TextModel
from wardlight.llm.queries import corpus_mixture
from wardlight.llm.simhash import drop_near_duplicates
from wardlight.llm.substrings import remove_repeats
from wardlight.session import new_work_folder
from wardlight.sources.tables import read_table, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as a labelled language, including those with no letters."""
    return LanguageIdentifier(TextModel.fit(docs)).filter(docs, host="source")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-duplicate documents and duplicate rows, keeping the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and drop documents left empty as a result."""
    deduped_df = remove_repeats(
        to_working_df(docs, doc_id=col("doc_id"), text=col("text"))
    )
    remaining_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return with_result_columns(
        docs, remaining_df, {"text": "text", "n_chars": length("text").cast("long")}
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; ``epoch`` numbers the copies of a document."""
    return corpus_mixture(docs).mix(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
