"""Test cleaning rules against hand-computed values. All patients and malformed values are synthetic."""

import numpy as np
import pytest
import regex

from tests.support import assert_same_rows, connect_duckdb
from wardlight.errors import MissingColumnsError, NoUsableRowsError
from wardlight.functions import numbers, text
from wardlight.functions.flags import FORM_RULES
from wardlight.jobs import ingest
from wardlight.operators import cleaning
from wardlight.plans import cleaning as plans
from wardlight.plans import cleaning_sql
from wardlight.schema import FLAGS, MEASUREMENTS
from wardlight.sources.tables import create_local_dataframe, read_input, read_table

MINIMAL_SCHEMA = (
    "record_id bigint, ktas_expert string, chief_complain string, diagnosis string"
)
PATIENTS_SCHEMA = """age double, mental string, nrs_pain double, sbp double, dbp double, hr double, rr double, bt double,
              saturation double, chief_complain string, diagnosis string"""


def evaluate(spark, expression, values):
    return [
        row[0]
        for row in create_local_dataframe(spark, zip(values), "cell string")
        .selectExpr(expression)
        .collect()
    ]


def test_number_parsing_accepts_format_variants_and_nulls_invalid_values(spark):
    valid = {
        "12,5": 12.5,
        " 12 ": 12,
        ",5": 0.5,
        "5.": 5,
        "1e2": 100,
        "+7": 7,
        "-1,5E-1\r\n": -0.15,
    }
    invalid = [
        "1.234,5",
        "10d",
        "0x1F",
        "nan",
        "inf",
        "1e400",
        "１２",
        "",
        ".",
        "1e",
        "1 2",
        "3 ",
        None,
    ]
    assert evaluate(spark, numbers.parse_number("cell"), [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)
    assert evaluate(spark, numbers.level("cell"), ["3,0", "05", "2.5", "0", "x"]) == [
        3,
        5,
        None,
        None,
        None,
    ]


def test_text_normalization_matches_unicode_rules_for_all_bmp_characters(spark):
    characters = [chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000]
    texts = [f"{c}A{c} b{c}" for c in characters] + [
        "- Chest Pain!",
        "x" + " " * 50_000 + "y ",
    ]

    def normalize_with_regex(raw):
        stripped = regex.sub(
            r"\A\p{White_Space}+|(?<!\p{White_Space})\p{White_Space}+\Z",
            "",
            raw.lower(),
        )
        return regex.sub(r"[^a-z0-9\p{White_Space}]", "", stripped)

    assert evaluate(spark, text.normalize_text("cell"), [*texts, None]) == [
        *map(normalize_with_regex, texts),
        "",
    ]


def test_training_and_form_flags_differ_as_designed(spark):
    nan = float("nan")
    patients = [
        (45.0, "Alert", 6.0, 120.0, 80.0, 85.0, 18.0, 36.5, 98.0, "Chest pain", None),
        (
            65.0,
            "Unresponsive",
            7.0,
            190.0,
            80.0,
            130.0,
            28.0,
            37.0,
            92.0,
            "chest, pain",
            "flu",
        ),
        (
            4.0,
            "Pain Response",
            6.5,
            90.0,
            60.0,
            100.0,
            30.0,
            38.0,
            91.0,
            "",
            "Myocardial",
        ),
        (nan, None, nan, None, None, nan, None, nan, None, None, None),
    ]
    df = create_local_dataframe(spark, patients, PATIENTS_SCHEMA).selectExpr(
        "*", *cleaning.build_clean_text_exprs()
    )
    training_flags = (
        cleaning.with_training_flags(df, {"sbp": 80.0}).select(*FLAGS).collect()
    )
    assert training_flags == [
        (0, 0, 0, 0, 0, 1),
        (0, 3, 0, 1, 0, 1),
        (0, 2, 1, 0, 0, 1),
        (1, 0, 0, 0, 0, 0),
    ]
    form_flags = df.selectExpr(*FORM_RULES.columns()).collect()
    assert form_flags == [
        (0, 0, 0, 1, 0, 1),
        (1, 1, 0, 0, 1, 0),
        (0, 2, 0, 1, 0, 0),
        (0, 0, 0, 0, 0, 0),
    ]


def test_only_label_and_text_columns_are_required(spark, code_book):
    visits = create_local_dataframe(spark, [(1, "2", "Cough!", None)], MINIMAL_SCHEMA)
    row = cleaning.clean_visits(visits, code_book).first()
    assert (row.level, row.mental, row.sex, row.age, row.complaint_clean) == (
        2,
        "Alert",
        "Unknown",
        None,
        "cough",
    )
    with pytest.raises(MissingColumnsError, match="diagnosis"):
        cleaning.clean_visits(visits.drop("diagnosis"), code_book)


def test_publish_without_labeled_records_keeps_previous_version(spark, code_book, out):
    for record_id in (1, 2):
        ingest.publish_clean_visits(
            create_local_dataframe(spark, [(record_id, "2", "a", "b")], MINIMAL_SCHEMA),
            code_book,
            out,
        )
    with pytest.raises(NoUsableRowsError):
        ingest.publish_clean_visits(
            create_local_dataframe(spark, [(3, "9", "a", "b")], MINIMAL_SCHEMA),
            code_book,
            out,
        )
    assert [row.record_id for row in read_input(spark, out, "visits").collect()] == [2]


def test_upsert_corrections_is_order_independent_and_idempotent(
    spark, awkward_dir, out
):
    records = read_table(spark, awkward_dir, "ed_visits")
    early_df = records.filter("record_id < 500")
    late_df = records.filter("record_id >= 500")
    for batch in (late_df, early_df, late_df):
        ingest.upsert_corrections(batch, out)
    expected = (
        connect_duckdb(awkward_dir).sql(cleaning_sql.CURRENT_VISITS).to_arrow_table()
    )
    assert_same_rows(ingest.current_visits_table(spark, out).read(), expected)
    assert (
        ingest.unidentified_records_table(spark, out).read().count()
        == records.filter("visit_id IS NULL").count()
        > 0
    )


def test_approx_medians_are_within_rank_error_tolerance(spark, any_dir):
    visits_pdf = connect_duckdb(any_dir).sql(cleaning_sql.CLEAN_VISITS).df()
    rows = plans.approx_measurement_medians(spark, any_dir).collect()
    assert [row.measurement for row in rows] == list(MEASUREMENTS)
    for name, n, estimate in rows:
        values = visits_pdf[name].dropna().to_numpy()
        assert n == len(values) and (estimate is None) == (n == 0)
        assert (
            not n
            or max(np.sum(values < estimate), np.sum(values > estimate)) <= 0.501 * n
        )


def test_approx_distinct_text_counts_are_within_tolerance(spark, any_dir):
    exact_counts = connect_duckdb(any_dir).sql(
        f"""SELECT IF(grouping(site_id) = 1, 'all', 'site'), site_id, name, count(*), count(DISTINCT text)
            FROM {cleaning_sql.clean_visits_sql("ed_visits", "site_id")}
            UNPIVOT (text FOR name IN (complaint_clean, diagnosis_clean))
            GROUP BY GROUPING SETS ((site_id, name), (name))"""
    )
    expected = {row[:3]: row[3:] for row in exact_counts.fetchall()}
    actual = {
        row[:3]: row[3:]
        for row in plans.approx_category_counts(spark, any_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (record_count, distinct_count) in expected.items():
        assert actual[key][0] == record_count and abs(
            actual[key][1] - distinct_count
        ) <= max(3, 0.05 * distinct_count)
