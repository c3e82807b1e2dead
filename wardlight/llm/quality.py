"""Line-first quality rules, as one projection of built-in functions.

Each line is judged on its own and removed if it fails. A document is then rejected for what it lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat_ws,
    exists,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wardlight.llm.columns import (
    let,
    project_once,
    text_or_empty,
    with_result_columns,
    to_working_df,
)
from wardlight.llm.words import WHITE_SPACE, word_count, split_words

LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation", "repeated")

# Phrases of page furniture and legal notices, in lower case.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SYMBOL_RUN_PATTERN = r"[#*$%&|<>!?=~^]{2,}"
_MENU_SEPARATOR_PATTERN = rf"\||(?<![^{WHITE_SPACE}])[>»›•·](?![^{WHITE_SPACE}])"
_SENTENCE_END_PATTERN = (
    rf"""[.!?…]["'”’»)\]]*+(?![^{WHITE_SPACE}])|[。！？।؟]|:[{WHITE_SPACE}]*+\z"""
)


def prose_ratio(text: Column | str) -> Column:
    """From 0 to 1, how free a text is of menu bars and runs of marks; a cheap weight for sampling."""
    marks = regexp_count(text_or_empty(text), lit(rf"{_SYMBOL_RUN_PATTERN}|\|"))
    return 1 / (1 + 100 * marks / (octet_length(text_or_empty(text)) + 1))


@dataclass(frozen=True)
class QualityRules:
    """The thresholds of the rules.

    A line with words fails by the first of ``LINE_FAULTS`` that applies:

    * *navigation*: two or more menu separators cut it into entries of ``menu_entry_words`` words or fewer;
    * *boilerplate*: it has one of the ``phrases`` and at most ``notice_words`` words;
    * *punctuation*: over ``mark_share`` of its words bring a run of marks, or it is a fragment of at most
      ``fragment_words`` words in which no sentence ends;
    * *repeated*: it equals an earlier line of the document.

    A document fails the base rules with fewer than ``least_words`` words, or with over ``repeat_percent`` of them
    in three-word windows that occur twice. It is kept if it passes them and loses at most ``loss_percent`` of
    its words with the failed lines.
    """

    least_words: int = 50
    repeat_percent: float = 50
    loss_percent: float = 40
    menu_entry_words: int = 3
    notice_words: int = 30
    fragment_words: int = 12
    mark_share: float = 0.25
    phrases: Sequence[str] = BOILERPLATE_PHRASES

    def assess(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the measures of the whole text, ``clean_text``, the lines removed by fault, and the verdicts.

        Results replace input columns of the same name. Rows are judged one by one, so repeated rows and null ids
        do not matter and an empty table stays empty. A null or empty text has no words and is rejected. The
        cost of a long text is that of sorting its words.
        """
        text = col("text")
        all_words = col("words")
        lines = col("lines")
        work = to_working_df(docs, text=text_or_empty(text_column))
        work = work.select(
            "*", project_once(words=split_words(text), lines=self._judged_lines(text))
        )
        failed = F.filter(lines, lambda line: line["fault"].isNotNull())
        measures = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(F.filter(lines, lambda line: line["repeated"])),
            "n_repeat_words": _count_repeated_trigram_words(all_words),
            "n_removed_words": aggregate(
                failed, lit(0).cast("long"), lambda total, line: total + line["n_words"]
            ),
        }
        work = work.select(
            "*",
            project_once(
                **{name: value.cast("long") for name, value in measures.items()}
            ),
        )

        def lines_with(fault: str) -> Column:
            return size(F.filter(lines, lambda line: line["fault"] == fault)).alias(
                fault
            )

        n_words = col("n_words")
        base_failed = (n_words < self.least_words) | (
            100 * col("n_repeat_words") > self.repeat_percent * n_words
        )
        results = {name: name for name in measures} | {
            "base_failed": base_failed,
            "kept": ~base_failed
            & (100 * col("n_removed_words") <= self.loss_percent * n_words),
            "removed_lines": struct(*map(lines_with, LINE_REJECT_REASONS)),
            "clean_text": array_join(
                F.filter(lines, lambda line: line["fault"].isNull())["text"], "\n"
            ),
        }
        return with_result_columns(docs, work, results)

    def clean(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """The documents that ``assess`` keeps, without their failed lines."""
        kept = self.assess(to_working_df(docs, text=col(text_column))).filter("kept")
        return with_result_columns(docs, kept, {text_column: "clean_text"})

    def _judged_lines(self, text: Column) -> Column:
        def judged(line: Column, n_words: Column) -> Column:
            repeated = line["seen"] & (n_words > 0)
            fault = when(
                n_words > 0,
                self._fault(line["text"], n_words).when(repeated, "repeated"),
            )
            fields = {
                "text": line["text"],
                "n_words": n_words,
                "repeated": repeated,
                "fault": fault,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return transform(
            _split_lines(text),
            lambda line: let(word_count(line["text"]), lambda n: judged(line, n)),
        )

    def _fault(self, line: Column, n_words: Column) -> Column:
        separators = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN))
        is_menu = (separators >= 2) & (
            n_words - separators <= self.menu_entry_words * (separators + 1)
        )
        phrases = array(*map(lit, self.phrases)).cast("array<string>")
        has_phrase = let(
            lower(line),
            lambda lowered: exists(phrases, lambda phrase: lowered.contains(phrase)),
        )
        is_noisy = (
            regexp_count(line, lit(_SYMBOL_RUN_PATTERN)) > self.mark_share * n_words
        )
        is_fragment = (n_words <= self.fragment_words) & ~line.rlike(
            _SENTENCE_END_PATTERN
        )
        return (
            when(is_menu, "navigation")
            .when((n_words <= self.notice_words) & has_phrase, "boilerplate")
            .when(is_noisy | is_fragment, "punctuation")
        )


def _split_lines(text: Column) -> Column:
    """The lines in order, each with whether it was ``seen`` before. Sorting puts equal lines side by side."""
    numbered = transform(
        split(text, "\n"), lambda line, at: struct(line.alias("text"), at.alias("at"))
    )

    def marked(lines: Column) -> Column:
        return transform(
            lines,
            lambda line, at: struct(
                line["at"].alias("at"),
                line["text"].alias("text"),
                line["text"].eqNullSafe(get(lines, at - 1)["text"]).alias("seen"),
            ),
        )

    return sort_array(let(sort_array(numbered), marked))


def _count_repeated_trigram_words(all_words: Column) -> Column:
    def triple(word: Column, at: Column) -> Column:
        joined = concat_ws(" ", word, get(all_words, at + 1), get(all_words, at + 2))
        return struct(joined.alias("text"), at.alias("at"))

    def repeated_starts(triples: Column) -> Column:
        def has_twin(one: Column, at: Column) -> Column:
            return (one["text"] == get(triples, at - 1)["text"]) | (
                one["text"] == get(triples, at + 1)["text"]
            )

        return sort_array(F.filter(triples, has_twin)["at"])

    def covered(starts: Column) -> Column:
        gains = transform(
            starts, lambda start, at: least(start - get(starts, at - 1), lit(3))
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    openers = F.slice(all_words, 1, greatest(size(all_words) - 2, lit(0)))
    return let(let(sort_array(transform(openers, triple)), repeated_starts), covered)
