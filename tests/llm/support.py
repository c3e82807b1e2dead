"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from wardlight.sources.tables import create_local_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that could collide with the operators' internal or output columns.
CLASHING_NAMES = (
    *(
        "doc",
        "edition",
        "id",
        "words",
        "start",
        "anchor",
        "name",
        "hash",
        "key",
        "size",
        "host",
        "col",
        "label",
    ),
    *(
        "_given_0",
        "_salt",
        "odd.name",
        "N_WORDS",
        "kept",
        "fingerprint",
        "score",
        "n_tokens",
        "digest",
        "lines",
    ),
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_TO_LOWER)


def random_text(num_words, seed, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def create_docs_df(spark, rows, schema=DOCS_SCHEMA):
    return create_local_dataframe(spark, rows, schema).repartition(3)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def assert_ignores_extra_columns(docs, operator):
    """Assert that extra columns do not affect results and pass through unless an output column has the same name."""
    baseline_df = operator(docs)
    extended_df = operator(
        docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_NAMES))
    )
    passthrough_columns = {
        name for name in CLASHING_NAMES if name.lower() not in baseline_df.columns
    }
    assert sorted(extended_df.columns) == sorted(
        [*baseline_df.columns, *passthrough_columns]
    )
    rows = extended_df.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in passthrough_columns
    )
    assert sorted(
        str([row[name] for name in baseline_df.columns]) for row in rows
    ) == sorted(str(list(row)) for row in baseline_df.collect())
