"""Column expressions for words and word spans. A span is a zero-based, end-exclusive ``(start, end)`` pair."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    collect_set,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    zip_with,
)

from wardlight.llm.columns import let, text_or_empty

# Word separators, written as the contents of a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"
ASCII_NON_ALPHANUMERIC = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

SPANS_TYPE = "array<struct<start: int, end: int>>"


def split_words(text: Column | str, separators: str = WHITE_SPACE) -> Column:
    return regexp_extract_all(text_or_empty(text), lit(f"[^{separators}]+"), 0)


def word_count(text: Column | str, separators: str = WHITE_SPACE) -> Column:
    return size(split_words(text, separators)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    text = text_or_empty(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def merge_spans(start: Column, end: Column) -> Column:
    """Aggregate a document's spans into a sorted array, merging overlapping and adjacent spans."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        # With both arrays sorted independently, there is a gap wherever a start exceeds the previous end.
        merged_starts = F.filter(
            starts, lambda x, i: coalesce(x > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda x, i: coalesce(get(starts, i + 1) > x, lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    def sort_and_merge(spans: Column) -> Column:
        sorted_starts = sort_array(spans["start"])
        sorted_ends = sort_array(spans["end"])
        return let(
            sorted_starts,
            lambda starts: let(sorted_ends, lambda ends: merge_sorted(starts, ends)),
        )

    return let(
        collect_set(struct(start.alias("start"), end.alias("end"))), sort_and_merge
    )


def spans_or_empty(spans: Column | str) -> Column:
    return coalesce(spans, array().cast(SPANS_TYPE))


def count_span_words(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def without_spans(text: Column, spans: Column, separators: str = WHITE_SPACE) -> Column:
    """Remove the words in the merged ``spans`` and their trailing separators, leaving the rest of the text intact."""

    def drop_span_tokens(tokens: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(tokens))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
            )
        )

    leading_separators = regexp_extract(text, f"^[{separators}]*", 0)
    remaining_tokens = let(
        regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0),
        drop_span_tokens,
    )
    return when(
        size(spans) > 0, concat_ws("", leading_separators, remaining_tokens)
    ).otherwise(text)
