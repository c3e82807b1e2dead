"""Test preprocessing and the jobs that use it to prepare training sets."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit, when

from tests.support import assert_same_rows, connect_duckdb, collect_vectors
from wardlight.errors import MissingInputError, NoUsableRowsError
from wardlight.functions.vectors import as_arrow_compatible, to_matrix
from wardlight.jobs import diagnose, prepare
from wardlight.operators import categories, joins, scaling
from wardlight.operators.cleaning import clean_visits
from wardlight.operators.embedding import HashingEncoder
from wardlight.operators.preprocessing import Preprocessing
from wardlight.operators.weights import collect_level_counts
from wardlight.plans import cleaning_sql, features
from wardlight.schema import CLEAN_TEXTS, CODED_COLUMNS, FLAGS, MEASUREMENTS
from wardlight.sources.tables import create_local_dataframe, read_input, read_table

NUMERIC_SLOTS = len(MEASUREMENTS) + len(FLAGS)


def test_feature_matrix_matches_pandas_reference(spark, any_dir):
    visits = (
        connect_duckdb(any_dir)
        .sql(f"FROM {cleaning_sql.FLAGGED_SUBQUERY} ORDER BY record_id")
        .df()
    )
    numeric = visits[[*MEASUREMENTS, *FLAGS]].astype(float).dropna(axis=1, how="all")
    numeric = numeric.fillna(numeric.median())
    scaled = np.where(
        numeric.nunique() > 1, (numeric - numeric.mean()) / numeric.std(ddof=0), 0
    )
    one_hot = [
        visits[column] == label
        for column in CODED_COLUMNS
        for label in sorted(set(visits[column]))
    ]
    structured = np.column_stack([scaled, *one_hot])

    matrix_df = features.assemble_feature_matrix(spark, any_dir)
    embedded_df = features.embed_visit_text(spark, any_dir).join(
        matrix_df.select("record_id"), "record_id"
    )
    embeddings = [
        collect_vectors(embedded_df, "record_id", name)
        for name in ("complaint_vector", "diagnosis_vector")
    ]
    np.testing.assert_allclose(
        collect_vectors(matrix_df, "record_id", "structured"), structured, atol=1e-9
    )
    np.testing.assert_allclose(
        collect_vectors(matrix_df, "record_id"),
        np.hstack([structured, *embeddings]),
        atol=1e-6,
    )


def test_reloaded_preprocessing_produces_same_vectors(spark, tiny_dir, code_book, out):
    visits = read_table(spark, tiny_dir, "ed_visits")
    prepared = prepare.assemble_matrix(
        visits, code_book, out, prepare.PreparationConfig(HashingEncoder(width=8))
    )
    loaded = prepare.PreparedDataset.load(spark, out).preprocessing
    flagged_df = loaded.flag(clean_visits(visits, code_book))
    assert loaded == prepared.preprocessing
    assert np.array_equal(
        collect_vectors(loaded.transform(flagged_df), "record_id"),
        collect_vectors(prepared.matrix, "row_id"),
    )

    sex_indices = [
        index for index, slot in enumerate(loaded.slots) if slot.source_column == "sex"
    ]
    for label, expected_active_slots in (("never seen", 0), (None, 1)):
        vector = (
            loaded.transform(flagged_df.withColumn("sex", lit(label).cast("string")))
            .first()
            .structured
        )
        assert sum(vector[index] for index in sex_indices) == expected_active_slots
    audit_rows = diagnose.audit_routing(spark, out).collect()
    assert {row.verdict for row in audit_rows} == {"ok"} and sum(
        row.slots for row in audit_rows
    ) == loaded.width


def test_extra_columns_are_encoded_by_type_and_texts_one_hot_when_enabled(
    spark, tiny_dir, code_book
):
    visits = clean_visits(
        read_table(spark, tiny_dir, "ed_visits"),
        code_book,
        ["record_id", "ktas_rn", "arrived_at"],
    )
    extended_df = visits.selectExpr(
        "*", "IF(level = 3, FLOAT('NaN'), level) AS lactate", "STRING(level > 2) AS bay"
    )
    fitted = Preprocessing.fit(extended_df, one_hot_texts=True)
    slot_counts = Counter(
        (slot.block, slot.source_column) for slot in fitted.slot_table(spark).collect()
    )
    assert (slot_counts["numeric", "lactate"], slot_counts["categorical", "bay"]) == (
        1,
        2,
    )
    assert (
        slot_counts["categorical", "complaint_clean"]
        == visits.select("complaint_clean").distinct().count()
    )
    assert not {column for _, column in slot_counts} & {
        "record_id",
        "level",
        "ktas_rn",
        "arrived_at",
    }
    vectors = collect_vectors(fitted.transform(fitted.flag(extended_df)), "record_id")[
        :, : -len(fitted.text_slots)
    ]
    assert (vectors[:, NUMERIC_SLOTS + 1 :].sum(axis=1) == len(CODED_COLUMNS) + 3).all()
    assert vectors[:, len(MEASUREMENTS)].var() == pytest.approx(1)


def test_each_distinct_text_gets_slot_between_structured_and_embedding_blocks(
    spark, awkward_dir
):
    visits = (
        connect_duckdb(awkward_dir)
        .sql(f"FROM {cleaning_sql.FLAGGED_SUBQUERY} ORDER BY record_id")
        .df()
    )
    base_matrix = collect_vectors(
        features.assemble_feature_matrix(spark, awkward_dir), "record_id"
    )
    wide_rows = (
        features.assemble_matrix_with_text_slots(spark, awkward_dir)
        .orderBy("record_id")
        .collect()
    )
    text_blocks = [
        visits[column].to_numpy()[:, None] == np.unique(visits[column])
        for column in CLEAN_TEXTS
    ]
    text_offset = len(wide_rows[0].structured)
    for row, vector in zip(
        wide_rows,
        np.hstack(
            [base_matrix[:, :text_offset], *text_blocks, base_matrix[:, text_offset:]]
        ),
        strict=True,
    ):
        assert (row.width, row.structured) == (
            len(vector),
            vector[:text_offset].tolist(),
        )
        assert (row.slots, row.slot_values) == (
            np.flatnonzero(vector).tolist(),
            vector[vector != 0].tolist(),
        )
        assert [row.complaint_slot, row.diagnosis_slot] == [
            slot for slot in row.slots if slot >= text_offset
        ][:2]


def test_large_text_vocabulary_round_trips_and_encodes_unseen_texts_as_zero(
    spark, out, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1000)
    column_exprs = (
        *(f"DOUBLE(id % 7) AS {name}" for name in MEASUREMENTS),
        "'Alert' AS mental",
        "'flu' AS diagnosis_clean",
    )
    visits = spark.range(15_001).selectExpr(
        "id AS record_id", "3 AS level", "STRING(id) AS complaint_clean", *column_exprs
    )
    fitted = Preprocessing.fit(
        visits.where("record_id > 0"), HashingEncoder(4), one_hot_texts=True
    )
    fitted.save(spark, out)
    sample_df = fitted.flag(visits.where("record_id < 3"))
    before, after = (
        collect_vectors(preprocessing.transform(sample_df), "record_id")
        for preprocessing in (fitted, Preprocessing.load(spark, out))
    )
    assert (
        np.array_equal(before, after)
        and before.shape[1] == len(fitted.slots) + 15_000 + 1 + 8
    )
    assert before[:, len(fitted.slots) : -9].sum(axis=1).tolist() == [0, 1, 1]


def test_column_profile_reports_missing_counts_and_feature_blocks(spark, awkward_dir):
    visits = (
        connect_duckdb(awkward_dir).sql(f"FROM {cleaning_sql.FLAGGED_SUBQUERY}").df()
    )
    profile = features.profile_feature_columns(spark, awkward_dir).collect()
    for row in profile:
        column = visits[row.column_name]
        assert (row.records, row.empty) == (
            len(visits),
            (column.isna() | column.isin([""])).sum(),
        )
    assert Counter(row.block for row in profile) == {
        "numeric": 17,
        "categorical": 7,
        "embedding": 2,
        None: 2,
    }


def test_audit_raises_when_preprocessing_cannot_be_loaded(spark, tmp_path):
    # Write a deliberately corrupt Parquet file.
    (tmp_path / "slots.parquet").write_bytes(b"not a table")
    with pytest.raises(MissingInputError, match="cannot be loaded"):
        diagnose.audit_routing(spark, str(tmp_path))


def test_scaling_handles_extreme_values_and_round_trips_through_table(spark):
    df = create_local_dataframe(
        spark, [(1e300, 0.1), (-1e300, 0.1), (None, 0.1)], "wild double, flat double"
    )
    fitted = scaling.fit_scaling(df, ["wild", "flat"])
    assert scaling.scaling_from_table(scaling.scaling_to_table(spark, fitted)) == fitted
    expected = [[1.5**0.5, 0], [-(1.5**0.5), 0], [0, 0]]
    np.testing.assert_allclose(scaling.apply_scaling(df, fitted).collect(), expected)


def test_saved_vocabulary_indexes_new_rows(spark, tiny_dir):
    values = [("Female", ""), ("Male", "never seen"), (None, None)]
    df = create_local_dataframe(spark, values, "sex string, complaint_clean string")
    indexed_df = categories.apply_vocabulary(
        df, features.category_vocabulary(spark, tiny_dir), df.columns
    )
    assert indexed_df.select("sex_no", "complaint_clean_no").collect() == [
        (0, 0),
        (1, None),
        (None, None),
    ]


def test_to_matrix_handles_mixed_sparse_and_dense_vectors(spark):
    vectors = [
        Vectors.dense(1, 0, 2),
        Vectors.sparse(3, {1: 5}),
        Vectors.sparse(3, {}),
        Vectors.dense(0, 0, 7),
    ]
    df = spark.createDataFrame(list(zip(vectors)), ["features"])
    column = df.select(as_arrow_compatible(df)).toArrow()["features"].combine_chunks()
    for start in range(4):
        assert np.array_equal(
            to_matrix(column[start:]), [vector.toArray() for vector in vectors[start:]]
        )


def test_prepare_files_saves_counts_and_preprocessing_that_reproduces_matrix(
    spark, tiny_dir, code_book, out
):
    files = read_table(spark, tiny_dir, "visit_files")
    thesaurus = read_table(spark, tiny_dir, "thesaurus")
    prepare.prepare_files(files, code_book, thesaurus, out)
    with pytest.raises(NoUsableRowsError):
        prepare.prepare_files(
            files.withColumn("content", lit(b"")), code_book, thesaurus, out
        )
    saved = prepare.PreparedDataset.load(spark, out)
    assert saved.counts == collect_level_counts(saved.matrix)
    assert "missing_columns" in read_input(spark, out, "rejected_files").columns
    unaugmented_df = clean_visits(prepare.read_visits_with_ids(files), code_book).where(
        "level <= 3"
    )
    recomputed_df = saved.preprocessing.transform(
        saved.preprocessing.flag(unaugmented_df)
    )
    stored_df = saved.matrix.where("level <= 3 AND NOT is_synthetic")
    assert np.array_equal(
        collect_vectors(recomputed_df, "record_id"),
        collect_vectors(stored_df, "sample_no"),
    )


def test_synonyms_are_normalized_before_encoding(spark, code_book, out):
    content = b"KTAS_expert;Chief_complain;Diagnosis in ED\n" + b"4;scan;xray\n" * 30
    files = create_local_dataframe(
        spark,
        [(1, "made-up.csv", content)],
        "file_id bigint, file_name string, content binary",
    )
    lemmas = [(1, "n", "scan"), (1, "n", "X-Ray")]
    thesaurus = create_local_dataframe(
        spark, lemmas, "sense_id bigint, word_class string, lemma string"
    )
    matrix = collect_vectors(
        prepare.prepare_files(files, code_book, thesaurus, out).matrix, "row_id"
    )
    complaint_matches_diagnosis = (matrix[:, -768:-384] == matrix[:, -384:]).all(axis=1)
    assert 0 < complaint_matches_diagnosis.sum() < 30


def test_level_report_requires_saved_dataset(spark, tiny_dir, out):
    with pytest.raises(MissingInputError):
        prepare.report_level_distribution(
            read_table(spark, tiny_dir, "visit_files"), f"{out}/absent", out
        )


def test_held_out_records_do_not_leak_into_training_set(
    spark, tiny_dir, code_book, out
):
    visits = read_table(spark, tiny_dir, "ed_visits")
    before = prepare.prepare_without_leakage(visits, code_book, out)
    is_held_out = col("record_id").isin(
        [row.record_id for row in before.test_matrix.collect()]
    )
    overrides = {
        column: when(is_held_out, "7").otherwise(col(column))
        for column in (*MEASUREMENTS, "chief_complain", "sex")
    }
    after = prepare.prepare_without_leakage(
        visits.withColumns(overrides), code_book, out
    )
    assert np.array_equal(
        collect_vectors(after.matrix, "row_id"),
        collect_vectors(before.matrix, "row_id"),
    )
    assert not np.array_equal(
        collect_vectors(after.test_matrix, "row_id"),
        collect_vectors(before.test_matrix, "row_id"),
    )
    saved_split = prepare.PreparedDataset.load(spark, out).split()
    assert_same_rows(
        saved_split.test.select("row_id"), after.test_matrix.select("row_id")
    )
