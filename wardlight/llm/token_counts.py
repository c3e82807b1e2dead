"""Token counting with a persistent cache, so each text is encoded once per tokenizer version."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from importlib import metadata
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
)

from wardlight.errors import InvalidSettingsError, TableTooLargeError
from wardlight.llm.batches import slice_by_bytes
from wardlight.llm.columns import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    text_or_empty,
    with_result_columns,
    to_working_df,
)
from wardlight.llm.words import WHITE_SPACE
from wardlight.operators.joins import salted_lookup_join
from wardlight.session import ship_package, materialize_as_parquet
from wardlight.sources import storage

MAX_TOKENIZER_BYTES = 64 << 20
MAX_CACHED_WORDS = 1 << 19

_TEXT_SLICE_BYTES = 1 << 18
_WORD_SLICE_BYTES = 1 << 22
_WORDS_PER_CALL = 4096
_CACHE_SCHEMA = "digest binary, n_tokens long"
_PROBE_TEXT = "It's  12.5\tÉTÉ,\n\nof \u0301 <|endoftext|> </s> 'll 東京 "

TokenCounter = Callable[[list[str]], list[int]]


@dataclass(frozen=True)
class Tokenizer:
    """A ``tokenizers`` or ``sentencepiece`` model, used without special tokens, truncation or padding.

    ``by_word`` declares that the tokenizer discards whitespace and encodes each word independently. Whitespace is
    then normalized before texts are compared, and each task caches word counts instead of encoding every occurrence.
    """

    library: str
    content: bytes
    by_word: bool = False

    @classmethod
    def load(cls, spark: SparkSession, path: str, by_word: bool = False) -> Tokenizer:
        """Load a ``.json`` or ``.model`` file. If ``by_word`` is set, validate it against a probe text."""
        library = {".json": "tokenizers", ".model": "sentencepiece"}.get(
            os.path.splitext(path)[1]
        )
        if library is None:
            raise InvalidSettingsError(
                f"{path} is neither a .json nor a .model tokenizer"
            )
        if (
            storage.size_in_bytes(spark, storage.require_path(spark, path))
            > MAX_TOKENIZER_BYTES
        ):
            raise TableTooLargeError(
                f"{path} has more than {MAX_TOKENIZER_BYTES} bytes"
            )
        tokenizer = cls(library, storage.read_bytes(spark, path), by_word)
        if by_word:
            text_tokens, *word_tokens = tokenizer.counter()(
                [_PROBE_TEXT, *_PROBE_TEXT.split()]
            )
            if text_tokens != sum(word_tokens):
                raise InvalidSettingsError(
                    f"{path} does not encode each word on its own"
                )
        return tokenizer

    @property
    def version(self) -> str:
        """A digest of everything other than the text that affects a token count."""
        settings = f"{self.library} {metadata.version(self.library)} {self.by_word}\n"
        return hashlib.sha256(settings.encode() + self.content).hexdigest()

    def normalized(self, text: Column | str) -> Column:
        """Normalize the text, removing differences that cannot affect its token count."""
        text = make_valid_utf8(text_or_empty(text))
        return (
            trim(regexp_replace(text, rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " "))
            if self.by_word
            else text
        )

    def counter(self) -> TokenCounter:
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [len(processor.encode(text)) for text in texts]
        encoder = tokenizers.Tokenizer.from_buffer(self.content)
        encoder.no_truncation()
        encoder.no_padding()
        return lambda texts: list(
            map(len, encoder.encode_batch_fast(texts, add_special_tokens=False))
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``n_tokens``, encoding only the distinct texts missing from the ``cache`` directory.

    The cache stores Parquet tables of SHA-256 digest and token count for each tokenizer version. A run appends its
    cache misses as one table that becomes visible only when complete, so an interrupted run leaves the cache
    unchanged.

    Null and empty texts have 0 tokens, and long texts are not truncated. All rows are preserved, including those
    with null or duplicate ids. Empty input produces empty output and appends nothing.
    """
    spark = docs.sparkSession
    cache_dir = f"{cache}/{tokenizer.version}"
    working_df = to_working_df(
        docs, **doc_key_columns(id_column, text_column), text=col(text_column)
    )
    normalized_text = tokenizer.normalized("text")
    digests_df = materialize_as_parquet(
        working_df.select(
            *DOC_KEY_COLUMNS, unhex(sha2(normalized_text, 256)).alias("digest")
        ).distinct()
    )
    representatives_df = (
        digests_df.groupBy("digest")
        .agg(F.min(struct(*DOC_KEY_COLUMNS)).alias("holder"))
        .select("digest", "holder.*")
    )
    misses_df = materialize_as_parquet(
        representatives_df.join(_read_cache(spark, cache_dir), "digest", "left_anti")
    )
    if not misses_df.isEmpty():
        ship_package(spark)
        # Fetch each text from one representative document to avoid join skew when many documents share it.
        texts_df = working_df.join(misses_df, DOC_KEY_COLUMNS).select(
            "digest", normalized_text.alias("text")
        )
        new_counts_df = texts_df.mapInArrow(
            partial(_count_batch_tokens, spark.sparkContext.broadcast(tokenizer)),
            _CACHE_SCHEMA,
        )
        with storage.publish(spark, cache_dir) as output_path:
            new_counts_df.distinct().write.parquet(output_path)
    counts_df = salted_lookup_join(
        digests_df, _read_cache(spark, cache_dir).distinct(), ["digest"]
    )
    return with_result_columns(
        docs, working_df.join(counts_df, DOC_KEY_COLUMNS), {"n_tokens": "n_tokens"}
    )


def _read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    return spark.read.schema(_CACHE_SCHEMA).parquet(
        *storage.list_complete_versions(spark, cache_dir)
    )


def _count_batch_tokens(
    shipped: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threads, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    by_word = shipped.value.by_word
    counter = shipped.value.counter()
    word_cache = {}
    for batch in batches:
        for row_slice in slice_by_bytes(
            batch["text"], _WORD_SLICE_BYTES if by_word else _TEXT_SLICE_BYTES
        ):
            texts = batch["text"][row_slice]
            counts = (
                _count_tokens_by_word(texts, counter, word_cache)
                if by_word
                else counter(texts.to_pylist())
            )
            yield pa.record_batch(
                {
                    "digest": batch["digest"][row_slice],
                    "n_tokens": pa.array(counts, pa.int64()),
                }
            )


def _count_tokens_by_word(
    texts: pa.Array, counter: TokenCounter, word_cache: dict[str, int]
) -> np.ndarray:
    """Sum the per-word token counts of each text, encoding only the words missing from ``word_cache``."""
    word_lists = pc.split_pattern(texts, " ")
    dict_array = word_lists.flatten().dictionary_encode()
    distinct_words = dict_array.dictionary.to_pylist()
    token_counts = np.array(
        [word_cache.get(word, -1) for word in distinct_words], np.int64
    )
    for miss_indices in map(
        list, batched(np.flatnonzero(token_counts < 0).tolist(), _WORDS_PER_CALL)
    ):
        new_words = [distinct_words[i] for i in miss_indices]
        token_counts[miss_indices] = new_counts = counter(new_words)
        if len(word_cache) < MAX_CACHED_WORDS:
            word_cache.update(
                (word, n)
                for word, n in zip(new_words, new_counts, strict=True)
                if len(word) <= 64
            )
    return np.add.reduceat(
        token_counts[dict_array.indices.to_numpy()], word_lists.offsets.to_numpy()[:-1]
    )
