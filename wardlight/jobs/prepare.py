"""Jobs that build training matrices from visits. Each publishes a directory that ``PreparedDataset.load`` reads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlight.errors import InvalidSettingsError
from wardlight.functions import text
from wardlight.operators import synonyms, weights
from wardlight.operators.cleaning import clean_visits
from wardlight.operators.embedding import (
    ContextEncoder,
    HashingEncoder,
    SentenceEncoder,
    TextEncoder,
)
from wardlight.operators.file_checks import line_levels
from wardlight.operators.joins import lookup_join
from wardlight.operators.ordering import with_row_number
from wardlight.operators.oversampling import NO_TARGETS, Balanced, Targets, oversample
from wardlight.operators.preprocessing import Preprocessing
from wardlight.operators.splitting import TrainTestSplit, stratified_split
from wardlight.operators.text_slots import SLOT_COLUMNS
from wardlight.session import run_in_parallel, materialize, materialize_as_parquet
from wardlight.sources import storage, visit_files
from wardlight.sources.code_book import CodeBook
from wardlight.sources.tables import read_input, require_columns, write_csv, write_table

MATRIX_COLUMNS = ("row_id", "level", "features")


@dataclass(frozen=True)
class PreparationConfig:
    """Preprocessing and oversampling settings; ``without`` lists the features to exclude."""

    encoder: TextEncoder = HashingEncoder()
    one_hot_texts: bool = False
    without: Sequence[str] = ()
    targets: Targets = Targets()
    reach: float = 1.0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PreparationConfig:
        """Load a JSON config. All fields are optional; ``encoder`` and ``targets`` are nested objects."""
        try:
            settings = storage.read_json(spark, path)
            if "encoder" in settings:
                settings["encoder"] = TextEncoder.from_settings(settings["encoder"])
            if "targets" in settings:
                settings["targets"] = Targets.from_settings(settings["targets"])
            return cls(**settings)
        except (KeyError, TypeError, ValueError) as error:
            raise InvalidSettingsError(f"{path} is not a recipe: {error}") from error

    def fit(self, cleaned_df: DataFrame) -> Preprocessing:
        return Preprocessing.fit(cleaned_df, self.encoder, self.one_hot_texts).without(
            self.without
        )

    def balance(
        self, matrix: DataFrame, counts: weights.LevelCounts | None = None
    ) -> Balanced:
        return oversample(matrix, counts, self.targets, self.reach)


@dataclass(frozen=True)
class PreparedDataset:
    """A feature ``matrix`` with optional class counts, fitted preprocessing and test matrix."""

    matrix: DataFrame
    counts: weights.LevelCounts | None = None
    preprocessing: Preprocessing | None = None
    test_matrix: DataFrame | None = None

    def __post_init__(self) -> None:
        require_columns(self.matrix, MATRIX_COLUMNS, "the matrix")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PreparedDataset:
        """Load the output directory of a preparation job, or a standalone Parquet matrix."""
        version_dir = storage.resolve_latest_version(spark, path)

        def read_if_exists(name: str, reader: Callable[[str], Any]) -> Any:
            return (
                reader(f"{version_dir}/{name}")
                if storage.exists(spark, f"{version_dir}/{name}")
                else None
            )

        return cls(
            read_input(spark, version_dir, "matrix"),
            read_if_exists(
                "class_counts",
                lambda table_path: weights.counts_from_table(
                    spark.read.parquet(table_path)
                ),
            ),
            read_if_exists("preprocessing", partial(Preprocessing.load, spark)),
            read_if_exists("test_matrix", spark.read.parquet),
        )

    def save(self, output_dir: str) -> PreparedDataset:
        """Write all artifacts to a new directory and return a copy backed by the written matrices."""
        spark = self.matrix.sparkSession
        tables = {"matrix": self.matrix}
        if self.test_matrix is not None:
            tables["test_matrix"] = self.test_matrix
        if self.counts is not None:
            tables["class_counts"] = weights.counts_to_table(spark, self.counts)
        write_tasks = [
            partial(write_table, df, f"{output_dir}/{name}")
            for name, df in tables.items()
        ]
        if self.preprocessing is not None:
            write_tasks.append(
                partial(self.preprocessing.save, spark, f"{output_dir}/preprocessing")
            )
        written_tables = dict(
            zip(tables, run_in_parallel(spark, write_tasks), strict=False)
        )
        return replace(
            self,
            matrix=written_tables["matrix"],
            test_matrix=written_tables.get("test_matrix"),
        )

    def publish(self, out: str) -> PreparedDataset:
        with storage.publish(self.matrix.sparkSession, out) as version_dir:
            return self.save(version_dir)

    def split(self) -> TrainTestSplit:
        """Return the saved train/test split if there is a test matrix, otherwise the default stratified split."""
        matrix = self.matrix.select(*MATRIX_COLUMNS)
        if self.test_matrix is None:
            return stratified_split(matrix)
        combined_df = matrix.selectExpr("*", "false AS is_test").union(
            self.test_matrix.selectExpr(*MATRIX_COLUMNS, "true")
        )
        return TrainTestSplit(
            combined_df,
            weights.collect_level_counts(matrix),
            weights.collect_level_counts(self.test_matrix),
        )


def pretrain_word_vectors(texts: DataFrame, thesaurus: DataFrame, out: str) -> None:
    """Train ``word_vectors`` on cleaned visit texts and publish them for reuse on later visits."""
    with storage.publish(texts.sparkSession, out) as version_dir:
        ContextEncoder.pretrain(
            texts, f"{version_dir}/word_vectors", synonyms.synonym_table(thesaurus)
        )


def load_pretrained_encoder(spark: SparkSession, path: str) -> TextEncoder:
    """Load an encoder from the output of ``pretrain_word_vectors``, or else treat ``path`` as a sentence model."""
    vectors_path = f"{storage.resolve_latest_version(spark, path)}/word_vectors"
    return (
        ContextEncoder(vectors_path)
        if storage.exists(spark, vectors_path)
        else SentenceEncoder(path)
    )


def assemble_matrix(
    visits: DataFrame,
    code_book: CodeBook,
    out: str,
    config: PreparationConfig = PreparationConfig(),
) -> PreparedDataset:
    """Fit the preprocessing on all labelled visits and publish it with their unbalanced feature matrix."""
    cleaned_df = materialize_as_parquet(clean_visits(visits, code_book))
    preprocessing = config.fit(cleaned_df)
    matrix = preprocessing.transform(preprocessing.flag(cleaned_df)).selectExpr(
        "record_id AS row_id", "level", "features"
    )
    return PreparedDataset(matrix, preprocessing=preprocessing).publish(out)


def assemble_wide_matrix(
    visits: DataFrame,
    code_book: CodeBook,
    out: str,
    config: PreparationConfig = PreparationConfig(),
) -> DataFrame:
    """Like ``assemble_matrix``, but one-hot encode each distinct text and return the sparse ``matrix`` entries."""
    spark = visits.sparkSession
    cleaned_df = materialize_as_parquet(clean_visits(visits, code_book))
    with storage.publish(spark, out) as version_dir:
        replace(config, one_hot_texts=True).fit(cleaned_df).save(
            spark, f"{version_dir}/preprocessing"
        )
        preprocessing = Preprocessing.load(spark, f"{version_dir}/preprocessing")
        columns = (
            "structured",
            f"{preprocessing.width}L AS width",
            *SLOT_COLUMNS.values(),
            "slots",
            "slot_values",
        )
        matrix = preprocessing.entries(preprocessing.flag(cleaned_df)).selectExpr(
            "record_id", "level", *columns
        )
        return write_table(matrix, f"{version_dir}/matrix")


def balance_matrix(
    matrix: DataFrame, out: str, config: PreparationConfig = PreparationConfig()
) -> PreparedDataset:
    """Oversample the minority levels and publish the balanced matrix with its class counts."""
    balanced = config.balance(matrix.select(*MATRIX_COLUMNS))
    return PreparedDataset(balanced.matrix, balanced.counts).publish(out)


def read_visits_with_ids(files: DataFrame) -> DataFrame:
    """Parse raw visits from the input files, deriving ``record_id`` from the file's rank and the line number."""
    key_columns = visit_files.identity_of(files)
    ranked_files = lookup_join(
        files,
        materialize(
            with_row_number(files.select(*key_columns), [], key_columns, "file_no")
        ),
        key_columns,
    )
    accepted_runs = visit_files.accepted(
        visit_files.line_runs(ranked_files, ["file_id", "file_no"])
    )
    return visit_files.cells_of(
        accepted_runs, ["file_id", "shiftleft(file_no, 31) + line_no AS record_id"]
    )


def prepare_files(
    files: DataFrame,
    code_book: CodeBook,
    thesaurus: DataFrame,
    out: str,
    config: PreparationConfig = PreparationConfig(),
) -> PreparedDataset:
    """Clean, flag, augment, encode and balance the visits from all input files as a single dataset.

    Publishes ``matrix``, ``class_counts``, ``preprocessing`` and ``rejected_files``.
    """
    spark = files.sparkSession
    with storage.publish(spark, out) as version_dir:
        cleaned_df, replacements, _ = run_in_parallel(
            spark,
            [
                lambda: materialize_as_parquet(
                    clean_visits(
                        read_visits_with_ids(files), code_book, ["record_id", "file_id"]
                    )
                ),
                lambda: synonyms.synonym_table(thesaurus),
                lambda: visit_files.rejected_files(files).write.parquet(
                    f"{version_dir}/rejected_files"
                ),
            ],
        )
        preprocessing = config.fit(cleaned_df)
        # Compute flags before augmenting, so a synonym for "chest" cannot mask a cardiac risk. Synonyms may
        # contain uppercase letters and punctuation, so the augmented complaint is normalised again.
        augmented_df = synonyms.augment(preprocessing.flag(cleaned_df), replacements)
        encoded_df = preprocessing.transform(
            augmented_df.withColumn(
                "complaint_clean", expr(text.normalize_text("augmented"))
            )
        )
        matrix = materialize(
            encoded_df.selectExpr("record_id AS row_id", "level", "file_id", "features")
        )
        balanced = config.balance(matrix)
        return PreparedDataset(balanced.matrix, balanced.counts, preprocessing).save(
            version_dir
        )


def prepare_without_leakage(
    visits: DataFrame,
    code_book: CodeBook,
    out: str,
    config: PreparationConfig = PreparationConfig(),
) -> PreparedDataset:
    """Split first, then fit and oversample on the training set only, to avoid leakage into held-out scores.

    Publishes the training ``matrix`` with its ``class_counts`` and ``preprocessing``, and ``test_matrix``.
    """
    split = stratified_split(
        materialize_as_parquet(clean_visits(visits, code_book)), "record_id"
    )
    preprocessing = config.fit(split.train)

    def encode_features(df: DataFrame) -> DataFrame:
        features_df = preprocessing.transform(preprocessing.flag(df))
        return features_df.selectExpr(
            "record_id AS row_id", "record_id", "level", "features"
        )

    balanced = config.balance(
        materialize(encode_features(split.train)), split.train_counts
    )
    held_out = oversample(encode_features(split.test), split.test_counts, NO_TARGETS)
    return PreparedDataset(
        balanced.matrix, balanced.counts, preprocessing, held_out.matrix
    ).publish(out)


def report_level_distribution(
    files: DataFrame, prepared_path: str, out: str
) -> DataFrame:
    """Publish chart data with visit counts per level in the raw files, after cleaning and in the prepared dataset."""
    spark = files.sparkSession
    balanced_counts = weights.build_count_table(
        read_input(spark, prepared_path, "matrix")
    ).selectExpr("level", "n AS n_balanced")
    source_counts = (
        line_levels(files)
        .groupBy("level")
        .agg(expr("count(*) AS n_raw"), expr("count_if(is_accepted) AS n_cleaned"))
    )
    stage_counts = (
        balanced_counts.join(source_counts, "level", "left")
        .fillna(0)
        .select("level", "n_raw", "n_cleaned", "n_balanced")
    )
    distribution_df = materialize(
        stage_counts.repartition(1).sortWithinPartitions("level")
    )
    with storage.publish(spark, out) as version_dir:
        write_csv(distribution_df, f"{version_dir}/level_distribution")
    return distribution_df
