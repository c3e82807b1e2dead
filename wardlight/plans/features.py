"""Queries that fit and apply the preprocessing stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlight.functions.sql import literals
from wardlight.functions.vectors import as_array
from wardlight.jobs import diagnose, prepare
from wardlight.models.kernel import KernelMap
from wardlight.operators import (
    categories,
    cleaning,
    duplicate_slots,
    requests,
    scaling,
    synonyms,
)
from wardlight.operators.embedding import HashingEncoder, TextEncoder, embed_texts
from wardlight.operators.preprocessing import profile_columns
from wardlight.plans.inputs import read_cleaned_records, read_visit_records
from wardlight.schema import CLEAN_TEXTS, CODED_COLUMNS, MEASUREMENTS
from wardlight.session import materialize, materialize_as_parquet, new_work_folder
from wardlight.sources.code_book import read_code_book
from wardlight.sources.tables import read_table, table_path, write_table

SENTENCE_MODEL_SETTING = "spark.wardlight.sentenceModel"


def _read_labelled_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = cleaning.filter_labelled(read_visit_records(spark, data_dir))
    return labelled_df.selectExpr(
        "record_id", "level", *cleaning.build_clean_text_exprs()
    ).drop("diagnosis_clean")


def _read_clean_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_visit_records(spark, data_dir).selectExpr(
        "record_id", *cleaning.build_clean_text_exprs()
    )


def profile_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the flagged visits: its type, missing values and the feature block it would be routed to."""
    return profile_columns(
        cleaning.with_training_flags(read_cleaned_records(spark, data_dir))
    )


def fit_numeric_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each numeric feature's imputation value, mean and standard deviation; reload with ``scaling_from_table``."""
    scaling_params = scaling.fit_visit_scaling(read_cleaned_records(spark, data_dir))
    return write_table(
        scaling.scaling_to_table(spark, scaling_params),
        new_work_folder(spark, "scaling"),
    )


def standardize_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the measurements of labelled records with the median and scale them to zero mean and unit variance."""
    numeric_df = materialize(
        cleaning.filter_labelled(read_visit_records(spark, data_dir)).selectExpr(
            "record_id", *cleaning.build_parse_exprs()
        )
    )
    return scaling.apply_scaling(
        numeric_df, scaling.fit_scaling(numeric_df, MEASUREMENTS)
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the sorted categories of every string feature, including text columns; see ``apply_vocabulary``."""
    vocabulary_df = categories.fit_vocabulary(
        read_cleaned_records(spark, data_dir), [*CODED_COLUMNS, *CLEAN_TEXTS]
    )
    return write_table(vocabulary_df, new_work_folder(spark, "vocabulary"))


def one_hot_request_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index of each form's two cleaned texts in the training vocabulary, or null if unseen."""
    vocabulary_df = materialize(
        categories.fit_vocabulary(
            read_cleaned_records(spark, data_dir), list(CLEAN_TEXTS)
        )
    )
    forms_df = requests.deduplicate_forms(
        read_table(spark, data_dir, "triage_requests", spread=True)
    )
    texts_df = forms_df.selectExpr("request_id", *cleaning.build_clean_text_exprs())
    return categories.apply_vocabulary(texts_df, vocabulary_df, list(CLEAN_TEXTS))


def synonym_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidate synonyms for each token in the low-urgency complaints, for reviewing the thesaurus."""
    synonyms_df = synonyms.synonym_table(read_table(spark, data_dir, "thesaurus"))
    return synonyms.token_candidates(
        _read_labelled_complaints(spark, data_dir), synonyms_df
    )


def augment_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment level 4 and 5 complaints by synonym replacement, so models train on varied wording."""
    synonyms_df = synonyms.synonym_table(read_table(spark, data_dir, "thesaurus"))
    return synonyms.augment(_read_labelled_complaints(spark, data_dir), synonyms_df)


def augment_by_word_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment like ``augment_complaints``, but replace tagged words only with synonyms of the same part of speech."""
    thesaurus_df, word_tags_df = (
        read_table(spark, data_dir, name) for name in ("thesaurus", "word_tags")
    )
    synonyms_df = synonyms.synonym_table_by_word_class(thesaurus_df, word_tags_df)
    return synonyms.augment(_read_labelled_complaints(spark, data_dir), synonyms_df)


def embed_visit_text(
    spark: SparkSession, data_dir: str, encoder: TextEncoder = HashingEncoder()
) -> DataFrame:
    """Embed each record's complaint and diagnosis as unit vectors, after saving and reloading the encoder."""
    settings_path = f"{new_work_folder(spark, 'encoder')}/settings.json"
    encoder.save(spark, settings_path)
    return embed_texts(
        _read_clean_texts(spark, data_dir), TextEncoder.load(spark, settings_path)
    )


def embed_text_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute semantic embeddings of each record's texts and report the encoder kind in the ``encoder`` column.

    The encoder is loaded from the directory set in ``spark.wardlight.sentenceModel``: either a sentence model or word
    vectors saved by the ``pretrain-words`` command. If the setting is absent, that job is run on these visits first.
    """
    texts_df = materialize_as_parquet(_read_clean_texts(spark, data_dir))
    model_dir = spark.conf.get(SENTENCE_MODEL_SETTING, None)
    if model_dir is None:
        model_dir = new_work_folder(spark, "word-vectors")
        prepare.pretrain_word_vectors(
            texts_df, read_table(spark, data_dir, "thesaurus"), model_dir
        )
    encoder = prepare.load_pretrained_encoder(spark, model_dir)
    return embed_texts(texts_df, encoder).withColumn("encoder", lit(encoder.kind))


def assemble_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each labelled record's feature vector and its ``structured`` prefix, which excludes the text slots."""
    visits_df = read_visit_records(spark, data_dir)
    code_book = read_code_book(spark, data_dir)
    prepared = prepare.assemble_matrix(
        visits_df, code_book, new_work_folder(spark, "matrix")
    )
    features_df = prepared.matrix.withColumn("features", as_array(prepared.matrix))
    structured_expr = (
        f"slice(features, 1, {len(prepared.preprocessing.slots)}) AS structured"
    )
    return features_df.selectExpr(
        "row_id AS record_id", "level", structured_expr, "features"
    )


def assemble_matrix_with_text_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a sparse vector for each labelled record, with one slot per distinct complaint and diagnosis."""
    visits_df = read_visit_records(spark, data_dir)
    code_book = read_code_book(spark, data_dir)
    return prepare.assemble_wide_matrix(
        visits_df, code_book, new_work_folder(spark, "wide-matrix")
    )


def drop_duplicate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop feature slots that duplicate an earlier slot and list their indices in ``dropped_slots``."""
    matrix_df = read_table(spark, data_dir, "feature_rows")
    original_slots = duplicate_slots.slot_originals(matrix_df)
    dropped_slots = duplicate_slots.duplicates_among(original_slots)
    return duplicate_slots.without_slots(
        matrix_df, dropped_slots, len(original_slots)
    ).selectExpr(
        "row_id",
        "level",
        "features",
        f"CAST(array({literals(dropped_slots)}) AS ARRAY<INT>) AS dropped_slots",
    )


def approx_kernel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and apply a feature map whose output dot products approximate the RBF kernel."""
    matrix_df = read_table(spark, data_dir, "feature_rows", spread=True)
    kernel_map = KernelMap.fit(matrix_df)
    kernel_map.save(spark, f"{new_work_folder(spark, 'kernel')}/kernel.npz")
    return matrix_df.select(
        "row_id",
        "level",
        lit(kernel_map.gamma).alias("gamma"),
        kernel_map.column(matrix_df).alias("mapped"),
    )


def audit_feature_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column-to-slot mapping of each saved preprocessing version, flagging text routed to the numeric block."""
    return diagnose.audit_routing(spark, table_path(data_dir, "saved_slots"))
