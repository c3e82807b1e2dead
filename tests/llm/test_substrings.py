import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_ignores_extra_columns,
    collect_by_id,
    create_docs_df,
    random_text,
    split,
)
from tests.support import physical_plan
from wardlight.errors import InvalidSettingsError
from wardlight.llm import recompression
from wardlight.llm.substrings import WORDS_PER_CHUNK, remove_repeats
from wardlight.sources.tables import read_table


def brute_force_dedup(texts, window):
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(texts):
        words, removed_positions = split(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        remaining_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return remaining_words


def assert_matches_brute_force(spark, texts, window=20):
    actual = collect_by_id(remove_repeats(create_docs_df(spark, texts), window))
    expected = brute_force_dedup(texts, window)
    assert {doc_id: split(row.text) for doc_id, row in actual.items()} == expected
    for doc_id, text in texts:
        row = actual[doc_id]
        assert (row.n_words, row.n_removed) == (
            len(split(text)),
            len(split(text)) - len(expected[doc_id]),
        )
        assert row.n_removed or row.text == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 24),
    st.sampled_from([1, 2, 3, 50]),
    st.integers(1, 40),
    st.integers(0, 10**6),
)
def test_window_anchor_is_independent_of_context(window, vocab_size, period, seed):
    text = " ".join(
        [
            random_text(9, seed, vocab_size),
            *[random_text(period, seed + 1, vocab_size)] * (40 // period),
            "end",
        ]
    )
    word_hashes, _ = recompression.hash_words(pa.array([text]))
    symbols, anchors = recompression.select_anchors(word_hashes, window)
    for start in range(0, len(anchors), 3):
        window_symbols, (anchor,) = recompression.select_anchors(
            word_hashes[start : start + window], window
        )
        symbol_hash, *positions = symbols.take(anchors[start])
        assert (
            symbol_hash,
            *(pos - start for pos in positions),
        ) == window_symbols.take(anchor)
        assert 0 <= window_symbols.low[anchor] and window_symbols.high[anchor] <= window


def test_anchors_are_high_level_symbols_and_far_fewer_than_windows():
    word_hashes, _ = recompression.hash_words(pa.array([random_text(20_000, 1)]))
    symbols, anchors = recompression.select_anchors(word_hashes, 20)
    assert (
        np.mean((symbols.end - symbols.start)[anchors]) > 4.5
        and len(set(anchors)) < len(anchors) / 6
    )


def test_word_hash_depends_on_all_bytes():
    words = [
        "a",
        "a\0",
        "abcdefgh",
        "abcdefghi",
        "abcdefghj",
        "x" * 8 + "a" * 8 + "b" * 8,
        "x" * 8 + "b" * 8 + "a" * 8,
    ]
    hashes, offsets = recompression.hash_words(
        pa.array([" ".join(words), "", "\t\r\n".join(words)])
    )
    assert (
        len(set(hashes)) == 7
        and (hashes[:7] == hashes[7:]).all()
        and offsets.tolist() == [0, 7, 7, 14]
    )


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(20, 5000), (20, 2), (3, 12), (50, 30)]
)
def test_documents_with_shared_passages_match_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    shared_words = random_text(1500, 0, vocabulary).split()

    def make_passage():
        start = rng.randrange(len(shared_words))
        suffix = random_text(rng.randrange(30), rng.random(), vocabulary)
        return " ".join(
            [*shared_words[start : start + rng.randrange(3 * window)], suffix]
        )

    ids = rng.sample(range(-500, 500), 150)
    assert_matches_brute_force(
        spark,
        [(doc_id, "\n".join(make_passage() for _ in range(4))) for doc_id in ids],
        window,
    )


def test_edge_case_texts_match_brute_force(spark):
    passage = random_text(20, 1)
    long_text = random_text(2 * WORDS_PER_CHUNK + 50, 2)
    cross_chunk_passage = " ".join(
        long_text.split()[WORDS_PER_CHUNK - 900 : WORDS_PER_CHUNK + 30]
    )
    texts = [
        None,
        "",
        " \n",
        passage,
        passage.replace(" ", "\t \n"),
        passage.upper(),
        passage.rsplit(" ", 1)[0],
    ]
    texts += [
        "é " * 100,
        "a b " * 60,
        "a b " * 30,
        long_text,
        f"new {cross_chunk_passage} end",
        f"{passage} x " * 3,
    ]
    texts += [
        f"{random_text(12, seed)} {random_text(15, 3)} {random_text(12, -seed)}"
        for seed in range(10, 300)
    ] + [passage] * 300
    assert_matches_brute_force(spark, list(enumerate(texts)))


def test_preserves_whitespace_in_remaining_text(spark):
    row = collect_by_id(
        remove_repeats(
            create_docs_df(spark, [(1, "b c d"), (2, " Title\n\nb c\nd e\tf\n")]), 3
        )
    )[2]
    assert (row.text, row.removed_spans) == (" Title\n\ne\tf\n", [(1, 4)])


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, "a b c x"),
        (5, "a b c"),
        (5, "a b c"),
        (7, "a b c y"),
        (7, "a b c y"),
        (8, "p q r"),
        (8, "p q r "),
    ]
    result_df = (
        remove_repeats(create_docs_df(spark, rows), 3)
        .select("doc_id", "n_removed")
        .orderBy("doc_id", "n_removed")
    )
    assert result_df.collect() == [
        (None, 3),
        (5, 0),
        (5, 0),
        (7, 3),
        (7, 3),
        (8, 0),
        (8, 3),
    ]


def test_text_shuffle_is_reused_after_column_pruning(spark, tiny_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduped_df = remove_repeats(read_table(session, tiny_dir, "documents"))
    result_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words").select(
        "source", "text"
    )
    assert result_df.collect() and "ReusedExchange" in physical_plan(result_df)


def test_handles_empty_input_and_extra_columns_and_rejects_invalid_window(spark):
    assert remove_repeats(create_docs_df(spark, [])).collect() == []
    assert_ignores_extra_columns(
        create_docs_df(spark, [(1, random_text(30, 1)), (2, random_text(40, 1))]),
        remove_repeats,
    )
    with pytest.raises(InvalidSettingsError):
        remove_repeats(create_docs_df(spark, []), 0)
