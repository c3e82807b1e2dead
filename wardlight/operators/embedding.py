"""Interchangeable text encoders that embed cleaned text as unit vectors."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import cache
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    desc,
    lit,
    sha1,
    unhex,
    unwrap_udt,
)

from wardlight.errors import TableTooLargeError, WidthMismatchError
from wardlight.functions.sql import project_once, literals
from wardlight.functions.text import normalize_text, tokenize
from wardlight.functions.vectors import from_entries, from_matrix, to_entries, to_matrix
from wardlight.functions.word_hashes import normalized_term_frequencies
from wardlight.operators.joins import lookup_join
from wardlight.schema import CLEAN_TEXTS
from wardlight.session import ship_package, materialize_as_parquet
from wardlight.sources import storage
from wardlight.sources.tables import require_non_empty

TEXT_WIDTH = 384
MAX_ENCODER_BYTES = 512 << 20
COMMON_WORD_BYTES = 32 << 20
_TEXT_BATCH_SIZE = 256

SHRINKAGE_PRIOR_COUNT = 5
OWN_WORD_WEIGHT = 0.02

_ENCODER_REGISTRY: dict[str, type[TextEncoder]] = {}


class TextEncoder(ABC):
    """Base class for encoders. Each is a dataclass of settings, and equal settings always produce equal vectors."""

    kind: ClassVar[str]
    width: int

    def __init_subclass__(cls) -> None:
        if "kind" in vars(cls):
            _ENCODER_REGISTRY[cls.kind] = cls

    @abstractmethod
    def encode(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``, an ML vector of dimension ``width``, for the cleaned, non-null ``text_col``."""

    def encode_as_floats(
        self, df: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        """Like ``encode``, but ``output_col`` is an array of floats."""
        return self.encode(df, text_col, output_col).withColumn(
            output_col, vector_to_array(output_col, "float32")
        )

    def encode_all_as_floats(
        self, df: DataFrame, output_cols: Mapping[str, str]
    ) -> DataFrame:
        """Apply ``encode_as_floats`` to several columns. ``output_cols`` maps text columns to output columns."""
        for text_col, output_col in output_cols.items():
            df = self.encode_as_floats(df, text_col, output_col)
        return df

    def settings(self) -> dict:
        return {"kind": self.kind, **asdict(self)}

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(spark, path, self.settings())

    @staticmethod
    def from_settings(settings: dict) -> TextEncoder:
        return _ENCODER_REGISTRY[settings["kind"]](
            **{name: value for name, value in settings.items() if name != "kind"}
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> TextEncoder:
        return TextEncoder.from_settings(storage.read_json(spark, path))


@dataclass(frozen=True)
class HashingEncoder(TextEncoder):
    """Hashes term frequencies into a sparse vector. Needs no model file, and ``encode`` runs entirely in the JVM.

    Each word is hashed twice, so two words rarely collide completely, even in a low-dimensional vector.
    """

    kind: ClassVar[str] = "hashing"
    width: int = TEXT_WIDTH

    def encode(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        terms = F.expr(
            f"flatten(transform({tokenize(text_col)}, word -> array(word, concat(word, '#'))))"
        )
        hashing_tf = HashingTF(
            numFeatures=self.width, inputCol="_terms", outputCol="_counts"
        )
        counts_df = hashing_tf.transform(df.withColumn("_terms", terms))
        return (
            Normalizer(inputCol="_counts", outputCol=output_col)
            .transform(counts_df)
            .drop("_terms", "_counts")
        )

    def appended_to(
        self, numeric_features: pa.Array, *texts: pa.Array
    ) -> pa.StructArray:
        """Concatenate an Arrow batch's ``numeric_features`` and each text's ``encode`` output into sparse vectors."""
        *entries, width = to_entries(numeric_features)
        parts = [entries]
        for row_idx, feature_idx, values in (
            normalized_term_frequencies(column, self.width) for column in texts
        ):
            parts.append((row_idx, width + feature_idx, values))
            width += self.width
        row_idx, feature_idx, values = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(row_idx, kind="stable")
        return from_entries(
            np.bincount(row_idx, minlength=len(numeric_features)),
            feature_idx[order],
            values[order],
            width,
        )


@dataclass(frozen=True)
class SentenceEncoder(TextEncoder):
    """Encodes text with a pretrained ONNX transformer, using mean pooling and L2 normalization.

    ``folder`` must be on shared storage and contain ``model.onnx`` and ``tokenizer.json``. Text longer than
    ``window`` tokens is encoded in multiple windows rather than truncated.
    """

    kind: ClassVar[str] = "sentence"
    folder: str
    width: int = TEXT_WIDTH
    window: int = 256

    def encode(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        ship_package(df.sparkSession)
        model_files = _broadcast_model_files(df.sparkSession, self.folder)

        @arrow_udf("array<float>")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = _OnnxTransformer(*model_files.value, self.width, self.window)
            for texts in batches:
                dict_encoded = texts.dictionary_encode()
                vectors = model.encode(dict_encoded.dictionary.to_pylist())
                yield from_matrix(vectors[dict_encoded.indices.to_numpy()])

        return df.withColumn(output_col, array_to_vector(encode_batches(text_col)))


@cache
def _broadcast_model_files(spark: SparkSession, folder: str) -> Broadcast[list[bytes]]:
    paths = [
        storage.require_path(spark, f"{folder}/{name}")
        for name in ("model.onnx", "tokenizer.json")
    ]
    if sum(storage.size_in_bytes(spark, path) for path in paths) > MAX_ENCODER_BYTES:
        raise TableTooLargeError(
            f"the encoder in {folder} exceeds {MAX_ENCODER_BYTES} bytes"
        )
    return spark.sparkContext.broadcast(
        [storage.read_bytes(spark, path) for path in paths]
    )


class _OnnxTransformer:
    """A per-task tokenizer and ONNX inference session."""

    WINDOWS_PER_CALL = 64

    def __init__(
        self, model_bytes: bytes, tokenizer_bytes: bytes, width: int, window: int
    ):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(
            model_bytes, options, providers=["CPUExecutionProvider"]
        )
        self.tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.width = width
        self.room = window - self.tokenizer.num_special_tokens_to_add(False)

    def encode(self, texts: list[str]) -> np.ndarray:
        """Embed texts, batching windows by length to avoid padding that could affect the vectors."""
        windows_by_length: dict[int, list[tuple[int, list[int]]]] = {}
        for text_idx, text in enumerate(texts):
            for token_ids in self._windows(text):
                windows_by_length.setdefault(len(token_ids), []).append(
                    (text_idx, token_ids)
                )
        sums = np.zeros((len(texts), self.width))
        for _, windows in sorted(windows_by_length.items()):
            for start in range(0, len(windows), self.WINDOWS_PER_CALL):
                text_indices, token_ids = zip(
                    *windows[start : start + self.WINDOWS_PER_CALL], strict=True
                )
                np.add.at(
                    sums,
                    list(text_indices),
                    self._token_states(np.array(token_ids, np.int64)).sum(axis=1),
                )
        return _l2_normalize(sums)

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self.room)
        processed = self.tokenizer.post_process(encoding)
        return [
            window.ids for window in (processed, *processed.overflowing) if window.ids
        ]

    def _token_states(self, ids: np.ndarray) -> np.ndarray:
        inputs = {
            "input_ids": ids,
            "attention_mask": np.ones_like(ids),
            "token_type_ids": np.zeros_like(ids),
        }
        states = self.session.run(
            None, {arg.name: inputs[arg.name] for arg in self.session.get_inputs()}
        )[0]
        if states.shape[-1] != self.width:
            raise WidthMismatchError(
                f"the encoder gives {states.shape[-1]} numbers per text, not {self.width}"
            )
        return states


@dataclass(frozen=True)
class ContextEncoder(TextEncoder):
    """Sums the word vectors that ``pretrain`` wrote to ``path``. Intended for sites without a sentence model.

    A word's vector measures how the paired text (diagnosis or complaint) of its visits differs from the average
    text. Complaints that lead to the same diagnoses therefore get similar embeddings even with no words in common.

    Vectors for the most frequent words, up to ``COMMON_WORD_BYTES``, are broadcast and summed map-side. Only texts
    with rarer words need a join, so vocabulary size is unlimited, but streaming DataFrames are not supported.
    """

    kind: ClassVar[str] = "context"
    path: str
    width: int = TEXT_WIDTH

    @classmethod
    def pretrain(
        cls,
        visits_df: DataFrame,
        path: str,
        synonyms_df: DataFrame | None = None,
        width: int = TEXT_WIDTH,
    ) -> ContextEncoder:
        """Learn word vectors from both cleaned text columns. Synonyms, if given, inherit a word's context totals."""
        totals_df = require_non_empty(
            materialize_as_parquet(_aggregate_word_contexts(visits_df, width)),
            "there is no word to learn from",
        )
        global_totals = dict(totals_df.groupBy("slot").sum("total").collect())
        if synonyms_df is not None:
            word_synonyms_df = synonyms_df.selectExpr(
                "token AS word", "concat_ws(' ', synonyms) AS others"
            )
            synonym_expr = (
                f"explode(array_distinct({tokenize(normalize_text('others'))}))"
            )
            expanded_df = totals_df.union(
                totals_df.join(word_synonyms_df, "word").selectExpr(
                    synonym_expr, "slot", "total"
                )
            )
            totals_df = expanded_df.groupBy("word", "slot").agg(
                F.sum("total").alias("total")
            )
        mean_literals = literals(
            global_totals.get(slot, 0.0) / global_totals[width] for slot in range(width)
        )
        deviation_expr = f"(zeroifnull(totals[slot]) - sightings * mean) / (sightings + {SHRINKAGE_PRIOR_COUNT})"
        vector_expr = f"transform(array({mean_literals}), (mean, slot) -> FLOAT({_quantize_sql(deviation_expr)})) AS vector"
        (
            totals_df.groupBy("word")
            .agg(
                F.expr("map_from_entries(collect_list(struct(slot, total))) AS totals")
            )
            .selectExpr("*", project_once(sightings=f"totals[{width}]"))
            .selectExpr("word", vector_expr, "sightings")
            .write.parquet(path)
        )
        return cls(path, width)

    def encode(self, df: DataFrame, text_col: str, output_col: str) -> DataFrame:
        return self.encode_all_as_floats(df, {text_col: output_col}).withColumn(
            output_col, array_to_vector(output_col)
        )

    def encode_all_as_floats(
        self, df: DataFrame, output_cols: Mapping[str, str]
    ) -> DataFrame:
        spark = df.sparkSession
        ship_package(spark)
        vectors_df = spark.read.schema(
            "word string, vector array<float>, sightings double"
        ).parquet(self.path)
        max_common_words = COMMON_WORD_BYTES // (4 * self.width)
        ranked_df = vectors_df.select("word", "sightings").orderBy(
            desc("sightings"), "word"
        )
        common_words_df = broadcast(ranked_df.limit(max_common_words).select("word"))
        common_table = vectors_df.join(common_words_df, "word", "semi").toArrow()
        common_vectors = (
            pc.list_flatten(common_table["vector"]).to_numpy().reshape(-1, self.width)
        )
        broadcast_vectors = spark.sparkContext.broadcast(
            (common_table["word"].combine_chunks(), common_vectors)
        )

        @arrow_udf("array<float>")
        def pool_vectors(
            words: pa.Array, hashed: pa.Array, rare_sums: pa.Array
        ) -> pa.Array:
            vocabulary, word_vectors = broadcast_vectors.value
            end_offsets = np.cumsum(words.value_lengths().to_numpy())
            word_ids = pa.ListArray.from_arrays(
                np.append(0, end_offsets), pc.index_in(words.flatten(), vocabulary)
            )
            slices = (
                slice(start, start + _TEXT_BATCH_SIZE)
                for start in range(0, len(words), _TEXT_BATCH_SIZE)
            )
            return pa.concat_arrays(
                [
                    _pool_word_vectors(
                        word_ids[s], word_vectors, rare_sums[s], hashed[s]
                    )
                    for s in slices
                ]
            )

        # Run all joins first to avoid shuffling the output vectors.
        rare_df = (
            vectors_df.join(common_words_df, "word", "anti")
            if vectors_df.count() > max_common_words
            else None
        )
        result_df = df.withColumns(
            {
                f"_{output_col}": lit(None).cast("array<double>")
                for output_col in output_cols.values()
            }
        )
        for text_col, output_col in output_cols.items() if rare_df is not None else ():
            sums_df = materialize_as_parquet(
                _sum_rare_word_vectors(df, text_col, rare_df).toDF(
                    "_digest", f"_{output_col}"
                )
            )
            keyed_df = result_df.drop(f"_{output_col}").withColumn(
                "_digest", unhex(sha1(text_col))
            )
            result_df = lookup_join(keyed_df, sums_df, ["_digest"]).drop("_digest")
        for text_col, output_col in output_cols.items():
            hashed_df = HashingEncoder(self.width).encode(result_df, text_col, "_own")
            vector = pool_vectors(
                F.expr(tokenize(text_col)), unwrap_udt("_own"), f"_{output_col}"
            )
            result_df = hashed_df.withColumn(output_col, vector).drop(
                "_own", f"_{output_col}"
            )
        return result_df


def _pool_word_vectors(
    word_ids: pa.ListArray,
    vectors: np.ndarray,
    rare_sums: pa.ListArray,
    hashed: pa.Array,
) -> pa.ListArray:
    """Sum and normalize each text's word vectors. ``word_ids`` holds the indices of its common words in ``vectors``."""
    flat_ids = word_ids.flatten().fill_null(-1).to_numpy()
    lengths = word_ids.value_lengths().to_numpy()
    end_offsets = np.cumsum(lengths)
    sums = np.zeros((len(word_ids), vectors.shape[1]))
    has_rare_words = rare_sums.is_valid().to_numpy(zero_copy_only=False)
    sums[has_rare_words] = rare_sums.flatten().to_numpy().reshape(-1, vectors.shape[1])
    row_idx = np.flatnonzero(lengths)
    offsets = (end_offsets - lengths)[lengths > 0]
    while len(row_idx):
        is_common = flat_ids[offsets] >= 0
        has_next = offsets + 1 < end_offsets[row_idx]
        sums[row_idx[is_common]] += vectors[flat_ids[offsets[is_common]]]
        row_idx = row_idx[has_next]
        offsets = offsets[has_next] + 1
    # Add the hashed term frequencies with a small weight so that rare and out-of-vocabulary words still contribute.
    sums += OWN_WORD_WEIGHT * to_matrix(hashed)
    return from_matrix(_l2_normalize(sums))


def _sum_rare_word_vectors(
    df: DataFrame, text_col: str, rare_df: DataFrame
) -> DataFrame:
    """For each distinct text with words in ``rare_df``, return its digest and the sum of those words' vectors."""
    texts_df = df.select(text_col).distinct()
    words_df = materialize_as_parquet(
        texts_df.selectExpr(
            f"unhex(sha1({text_col})) AS _digest",
            f"explode({tokenize(text_col)}) AS word",
        )
    )
    matched_df = lookup_join(
        words_df, rare_df.select("word", "vector"), ["word"], "inner"
    )
    return matched_df.groupBy("_digest").agg(
        vector_to_array(Summarizer.sum(array_to_vector("vector")))
    )


def _aggregate_word_contexts(visits_df: DataFrame, width: int) -> DataFrame:
    """Sum the hashed paired texts of each word's visits into a ``total`` per ``word`` and ``slot``.

    An extra slot at index ``width`` holds the word's visit count. Duplicate text pairs are pre-aggregated.
    """
    stack_expr = "stack(2, complaint_clean, diagnosis_clean, diagnosis_clean, complaint_clean) AS (text, other)"
    pairs_df = visits_df.groupBy(*CLEAN_TEXTS).count().selectExpr("count", stack_expr)
    entries_expr = f"arrays_zip(array_append(context.indices, {width}), array_append(context.values, 1D))"
    return (
        HashingEncoder(width)
        .encode(pairs_df, "other", "context")
        .withColumns(
            {
                "context": unwrap_udt("context"),
                "words": F.expr(f"array_distinct({tokenize('text')})"),
            }
        )
        .selectExpr("count", "words", f"inline({entries_expr}) AS (slot, value)")
        .selectExpr(
            "explode(words) AS word",
            "slot",
            f"count * {_quantize_sql('value')} AS amount",
        )
        .groupBy("word", "slot")
        .agg(F.expr("sum(amount) AS total"))
    )


def _quantize_sql(expr: str) -> str:
    """Return SQL that rounds to a multiple of 2^-20, making floating-point sums exact and order-independent."""
    return f"(rint(({expr}) * 1048576) / 1048576)"


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def embed_texts(visits_df: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Embed the two cleaned text columns as the float arrays ``complaint_vector`` and ``diagnosis_vector``."""
    return encoder.encode_all_as_floats(
        visits_df, {col: col.replace("_clean", "_vector") for col in CLEAN_TEXTS}
    )
