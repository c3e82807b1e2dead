"""Finding and removing benchmark passages in training documents, with built-in functions only.

The hashes of the benchmark's normalised n-grams are broadcast as a set. Every window of every document is tested
against it where the document is read, so only hits are shuffled, and each hit is verified word for word. The
broadcast has a fixed bound whatever the benchmark's size, which changes the plan but never the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from wardlight.llm.columns import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    project_once,
    with_result_columns,
    to_working_df,
)
from wardlight.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    ascii_lower,
    merge_spans,
    spans_or_empty,
    without_spans,
    word_count,
    split_words,
    count_span_words,
)
from wardlight.operators.joins import fits_broadcast, salted_lookup_join
from wardlight.session import materialize_as_parquet

# A larger set of 8-byte hashes is folded into a fixed number of 64-bit blocks.
MAX_BROADCAST_HASHES = 8_000_000
BLOOM_FILTER_BLOCKS = 1 << 23
_BITS_PER_HASH = 4
_PREFIX_WORDS = 3
_PREFIX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents against a ``benchmark`` of ``item_id`` and ``text``.

    Texts are lower-cased from A to Z and split at ASCII characters other than letters and digits. An item's
    n-grams are its runs of ``ngram_words`` words, or all its words if it has fewer. A document's word is *hit*
    inside any occurrence of an n-gram, and the document is *contaminated* once ``percent`` of its words are.

    Null and empty texts have no words, on either side, and long ones are scanned in full. Repeated items count
    once; an item without id still hits but is not listed. Every document row gets its own result, whether or
    not its id is null or repeats. An empty benchmark hits nothing, and no documents give no rows.
    """

    benchmark: DataFrame
    ngram_words: int = 13
    percent: float = 5
    id_column: str = "doc_id"
    text_column: str = "text"

    def inspect(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``."""
        results = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")
        return with_result_columns(
            docs, self._inspected(docs), {name: name for name in results}
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """The documents that are not contaminated, unchanged."""
        return with_result_columns(
            docs, self._inspected(docs).filter("NOT contaminated"), {}
        )

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """All documents, with their hit words cut from the text."""
        cut = without_spans(col("text"), col("hit_spans"), ASCII_NON_ALPHANUMERIC)
        return with_result_columns(docs, self._inspected(docs), {self.text_column: cut})

    def _inspected(self, docs: DataFrame) -> DataFrame:
        text = col(self.text_column).cast("string")
        keys = doc_key_columns(self.id_column, self.text_column)
        work = to_working_df(
            docs, **keys, text=text, n_words=word_count(text, ASCII_NON_ALPHANUMERIC)
        )
        found = (
            self._hits(work)
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(
                merge_spans(col("start"), col("start") + size("gram")).alias(
                    "hit_spans"
                ),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )
        n_hit = col("n_hit")
        return (
            work.join(found, DOC_KEY_COLUMNS, "left")
            .withColumns(
                {
                    "hit_spans": spans_or_empty("hit_spans"),
                    "item_ids": coalesce("item_ids", array()),
                }
            )
            .withColumn("n_hit", count_span_words(col("hit_spans")))
            .withColumn(
                "contaminated",
                (n_hit > 0) & (100 * n_hit >= self.percent * col("n_words")),
            )
        )

    def _ngrams(self) -> DataFrame:
        items = self.benchmark.select("item_id", _normalize_words("text"))
        starts = sequence(
            lit(1), greatest(size("words") - (self.ngram_words - 1), lit(1))
        )
        gram = F.slice("words", "start", self.ngram_words)
        grams = items.withColumn("start", explode(starts)).withColumn("gram", gram)
        return (
            grams.filter("size(gram) > 0")
            .select("item_id", "gram", xxhash64("gram").alias("hash"))
            .distinct()
        )

    def _hits(self, work: DataFrame) -> DataFrame:
        """One row for each occurrence of an n-gram and each item that has it."""
        ngrams = materialize_as_parquet(self._ngrams())
        count, shortest = ngrams.selectExpr(
            "count(*)", f"least(min(size(gram)), {_PREFIX_WORDS})"
        ).first()

        def opening(of: str, start: Column) -> Column:
            first_words = (get(of, start + offset) for offset in range(shortest))
            return pmod(xxhash64(*first_words), lit(_PREFIX_BUCKETS)).alias("opening")

        # Short items bring further window lengths. A position's first words tell which lengths can match there.
        lengths = ngrams.groupBy(opening("gram", lit(0))).agg(
            collect_set(size("gram")).alias("lengths")
        )
        windows = (
            work.select(*DOC_KEY_COLUMNS, _normalize_words("text"))
            .select("*", posexplode("words").alias("start", "word"))
            .select("*", opening("words", col("start")))
            .join(broadcast(lengths), "opening")
            .select("*", explode("lengths").alias("length"))
            .selectExpr(
                *DOC_KEY_COLUMNS, "start", "slice(words, start + 1, length) AS gram"
            )
            .withColumn("hash", xxhash64("gram"))
        )
        suspects = (
            _filter_by_hash_set(windows, ngrams)
            if count <= MAX_BROADCAST_HASHES
            else _filter_by_bloom_filter(windows, ngrams)
        )
        if fits_broadcast(ngrams):
            return suspects.join(broadcast(ngrams), ["hash", "gram"])
        # One leaked passage can be in a large share of the documents.
        return salted_lookup_join(
            materialize_as_parquet(suspects), ngrams, ["hash", "gram"], "inner"
        )


def _filter_by_hash_set(windows: DataFrame, ngrams: DataFrame) -> DataFrame:
    return windows.join(
        broadcast(ngrams.select("hash").distinct()), "hash", "left_semi"
    )


def _filter_by_bloom_filter(windows: DataFrame, ngrams: DataFrame) -> DataFrame:
    """A blocked Bloom filter of fixed size. It passes every hit, and a few other windows that fail verification."""
    block = pmod("hash", lit(BLOOM_FILTER_BLOCKS)).alias("block")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, INT(shiftright(hash, {58 - 6 * k}) & 63))"
            for k in range(_BITS_PER_HASH)
        )
    )
    masks = ngrams.groupBy(block).agg(bit_or(bits).alias("mask"))
    tested = windows.select("*", block).join(broadcast(masks), "block")
    return tested.filter(col("mask").bitwiseAND(bits) == bits).drop("block", "mask")


def _normalize_words(text: str) -> Column:
    return project_once(words=split_words(ascii_lower(text), ASCII_NON_ALPHANUMERIC))
