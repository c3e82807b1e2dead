import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.support import create_docs_df, split
from wardlight.sources.tables import write_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
EXTRA_COLUMNS = (
    "1 AS n_words",
    "2 AS kept",
    "3 AS size",
    "4 AS fingerprint",
    "5 AS contaminated",
)


def run_stages(spark, docs, data_dir, out):
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{out}/{name}")
        yield docs.toPandas()


@pytest.fixture(scope="module")
def planted(tiny_dir):
    """Return the base documents plus synthetic ones (IDs from 1000) that target individual stages."""
    documents = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    vocabulary = pd.Series(split(" ".join(documents.query("lang == 'en'").text)))

    def sample_text(num_words, seed):
        return " ".join(vocabulary.sample(num_words, replace=True, random_state=seed))

    benchmark_text = " ".join(
        split(max(pd.read_parquet(f"{tiny_dir}/benchmark.parquet").text, key=len))[:14]
    )
    texts = [
        None,
        "",
        "это совсем другой язык",
        sample_text(50_000, 1),
        sample_text(50_000, 1) + " more",
    ]
    texts += [
        f"{sample_text(100, 2)} {sample_text(60, 1)}",
        sample_text(70, 1),
        f"{sample_text(100, 3)} {benchmark_text}",
        sample_text(100, 4),
    ]
    rows = [(1000 + i, text, None, None, None) for i, text in enumerate(texts)]
    return [*documents.itertuples(index=False), *rows, rows[-1]]


def test_each_stage_removes_expected_documents(spark, planted, tiny_dir, out):
    docs = create_docs_df(spark, planted, SCHEMA).selectExpr("*", *EXTRA_COLUMNS)
    *filter_outputs, mixed = run_stages(spark, docs, tiny_dir, out)
    remaining_ids = [
        sorted(result.query("doc_id >= 1000").doc_id - 1000)
        for result in filter_outputs
    ]
    assert remaining_ids == [
        [3, 4, 5, 6, 7, 8, 8],
        [3, 5, 6, 7, 8],
        [3, 5, 7, 8],
        [3, 5, 8],
    ]
    assert all(
        list(result) == docs.columns and (result.n_words == 1).all()
        for result in filter_outputs
    )
    cleaned = filter_outputs[-1].set_index("doc_id")
    assert (
        len(split(cleaned.text[1005])) == 100
        and (cleaned.n_chars == cleaned.text.str.len()).all()
    )
    assert len(cleaned) > 0.75 * len(planted)
    assert set(mixed.doc_id) < set(cleaned.index) and set(mixed.epoch) == {1, 2, 3}


def test_empty_corpus_passes_through_all_stages(spark, tiny_dir, out):
    assert all(
        result.empty
        for result in run_stages(
            spark, create_docs_df(spark, [], SCHEMA), tiny_dir, out
        )
    )


def test_full_pipeline_has_no_duplicate_text_within_an_epoch(spark, tiny_dir):
    mixed = corpus_pipeline.run(spark, tiny_dir).toPandas()
    assert len(mixed) > 100 and not mixed.duplicated(["text", "epoch"]).any()
