"""Near-duplicate detection with SimHash (Charikar, 2002) and an anchor-point similarity join (Afrati et al., 2014).

The anchors are the codewords of the length-63 Hamming code, a perfect covering code of radius 1: the low 63 bits
of every fingerprint are within one bit of exactly one anchor, its *home* anchor. Two fingerprints that differ in
``d`` bits are therefore both within ``1 + d`` bits of either home anchor. Each distinct fingerprint probes the
anchors in that radius and is compared, on all 64 bits, with the fingerprints assigned to them. An anchor has at
most 128 assigned fingerprints, so the cost is linear in the number of fingerprints regardless of skew.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, pairwise
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
    xxhash64,
)

from wardlight.errors import InvalidSettingsError
from wardlight.llm.columns import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    let,
    project_once,
    with_result_columns,
    to_working_df,
)
from wardlight.llm.components import connected_components
from wardlight.llm.words import ascii_lower, split_words
from wardlight.operators.joins import salted_lookup_join
from wardlight.session import ship_package, materialize_as_parquet
from wardlight.sources.tables import create_local_dataframe

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Each extra bit multiplies the probe count by about 15. At this distance the probe mask table has 637,393 rows.
MAX_SUPPORTED_DISTANCE = 3
PROBES_PER_TASK = 4_000_000

_PARITY_BITS = 6
_POSITIONS = range(1, 1 << _PARITY_BITS)
_CODE_MASK = (1 << len(_POSITIONS)) - 1
_HASHES_PER_CHUNK = 1 << 15


def shingle_hashes(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the XXH64 hash of each word shingle, ASCII-lowercased and joined by spaces.

    A text with fewer than ``shingle_words`` words produces a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        num_shingles = greatest(size(words) - (shingle_words - 1), lit(1))
        return transform(
            F.slice(words, 1, num_shingles),
            lambda _, i: xxhash64(
                concat_ws(" ", *(get(words, i + k) for k in range(shingle_words)))
            ),
        )

    return let(split_words(ascii_lower(text)), hash_shingles)


def _majority_bits(lists: pa.Array) -> pa.Array:
    """Compute the SimHash fingerprint of each list of hashes: the bits set in more than half of them."""
    hashes = lists.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    bit_counts = np.zeros((len(lists), 64), np.int64)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        for chunk_start in range(start, end, _HASHES_PER_CHUNK):
            chunk = hashes[chunk_start : min(chunk_start + _HASHES_PER_CHUNK, end)]
            bit_counts[row] += (
                np.unpackbits(chunk.ravel())
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )


def _build_probe_masks(spark: SparkSession, radius: int) -> DataFrame:
    """Build every XOR mask of up to ``radius`` bits, keyed by the syndrome of the values it maps to anchors."""
    flips = (
        positions
        for count in range(radius + 1)
        for positions in combinations(_POSITIONS, count)
    )
    rows = (
        (reduce(xor, positions, 0), sum(1 << position - 1 for position in positions))
        for positions in flips
    )
    return create_local_dataframe(spark, rows, "syndrome int, flips long")


def _syndrome(value: Column) -> Column:
    """Return the 1-based position of the bit where ``value`` differs from its home anchor, or 0 for an anchor."""
    masks = (
        sum(1 << position - 1 for position in _POSITIONS if position >> bit & 1)
        for bit in range(_PARITY_BITS)
    )
    return reduce(
        add,
        (
            bit_count(value.bitwiseAND(mask)) % 2 * (1 << bit)
            for bit, mask in enumerate(masks)
        ),
    )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each fingerprint pair ``(a, b)`` within Hamming distance ``max_distance`` exactly once.

    The input must be a materialized table of distinct ``fingerprint`` values.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise InvalidSettingsError(
            f"fingerprints can be linked at 0 to {MAX_SUPPORTED_DISTANCE} differing bits"
        )
    spark = fingerprints.sparkSession
    radius = 1 + max_distance
    probes_per_row = (
        sum(math.comb(len(_POSITIONS), count) for count in range(radius + 1))
        >> _PARITY_BITS
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        fingerprints.count() * probes_per_row // PROBES_PER_TASK,
    )

    def with_home_anchor(df: DataFrame) -> DataFrame:
        coded_df = df.select(
            "fingerprint", _syndrome(col("fingerprint")).alias("syndrome")
        )
        coded_df = coded_df.withColumn(
            "word", col("fingerprint").bitwiseAND(_CODE_MASK)
        )
        return coded_df.selectExpr(
            "*", "word ^ shiftrightunsigned(shiftleft(1L, syndrome), 1) AS home"
        )

    build_df = with_home_anchor(fingerprints).selectExpr(
        "home AS anchor", "fingerprint AS b"
    )
    # A pair would match at both home anchors, so skip probes to anchors below the fingerprint's own.
    probe_df = (
        with_home_anchor(fingerprints.repartition(num_tasks, "fingerprint"))
        .join(broadcast(_build_probe_masks(spark, radius)), "syndrome")
        .filter("(word ^ flips) >= home")
        .selectExpr("word ^ flips AS anchor", "fingerprint AS a")
    )
    homes_differ = f"bit_count((a & {_CODE_MASK}) ^ anchor) > 1"
    candidates_df = probe_df.join(build_df.hint("shuffle_hash"), "anchor")
    return candidates_df.filter(
        f"bit_count(a ^ b) <= {max_distance} AND (a < b OR {homes_differ})"
    ).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``fingerprint``, ``component_id`` and ``is_representative`` columns.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits. The representative of
    each connected component is the document with the smallest id (nulls last, ties broken by text hash), and
    its id is the ``component_id``.

    Null and empty texts have fingerprint 0 and are linked like any other. Long texts are not truncated. Duplicate
    rows are preserved and get the same result. Empty input produces empty output.
    """
    working_df = to_working_df(
        docs,
        **doc_key_columns(id_column, text_column),
        id=col(id_column),
        text=col(text_column),
    )
    members_df = _assign_components(working_df, shingle_words, max_distance).distinct()
    result_columns = ("fingerprint", "component_id", "is_representative")
    return with_result_columns(
        docs,
        working_df.join(members_df.hint("merge"), DOC_KEY_COLUMNS),
        {name: name for name in result_columns},
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row for each representative of ``near_duplicate_groups``, with the input columns unchanged."""
    working_df = to_working_df(
        docs,
        **doc_key_columns(id_column, text_column),
        id=col(id_column),
        text=col(text_column),
    )
    representatives_df = _assign_components(
        working_df, shingle_words, max_distance
    ).filter("is_representative")
    retained_df = working_df.drop("text").join(
        representatives_df.select(*DOC_KEY_COLUMNS).distinct().hint("merge"),
        DOC_KEY_COLUMNS,
    )
    return with_result_columns(docs, retained_df.dropDuplicates(DOC_KEY_COLUMNS), {})


def _assign_components(
    working_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Deduplicate fingerprints, find their connected components and join the result back to the documents."""
    ship_package(working_df.sparkSession)
    hashed_df = working_df.select(
        *DOC_KEY_COLUMNS,
        "id",
        project_once(hashes=shingle_hashes("text", shingle_words)),
    )
    fingerprints_df = materialize_as_parquet(
        hashed_df.select(
            *DOC_KEY_COLUMNS,
            "id",
            arrow_udf(_majority_bits, "long")("hashes").alias("fingerprint"),
        )
    )
    distinct_df = materialize_as_parquet(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY_COLUMNS, "id")).alias("first")
        )
    )
    roots_df = connected_components(
        find_close_pairs(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components_df = distinct_df.join(roots_df.hint("merge"), "fingerprint", "left")
    components_df = materialize_as_parquet(
        components_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives_df = components_df.groupBy("root").agg(
        F.min("first").alias("leader")
    )
    lookup_df = materialize_as_parquet(
        salted_lookup_join(components_df, representatives_df, ["root"]).select(
            "fingerprint", "leader"
        )
    )
    return salted_lookup_join(fingerprints_df, lookup_df, ["fingerprint"]).selectExpr(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        "leader.id AS component_id",
        "doc = leader.doc AND edition = leader.edition AS is_representative",
    )
