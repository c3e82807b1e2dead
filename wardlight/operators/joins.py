"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from wardlight.session import materialize

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 << 20

# A key with more rows than this is hot, and is salted into ceil(count / ROWS_PER_SALT) buckets.
ROWS_PER_SALT = 1_000_000
MOST_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is within the broadcast limits. If Spark estimates it as large, check row count first."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if estimated_bytes > BROADCAST_BYTES and df.count() > BROADCAST_ROWS:
        return False
    row_count, size_bytes = df.selectExpr(
        "count(*)", "sum(octet_length(to_json(struct(*))))"
    ).first()
    return row_count <= BROADCAST_ROWS and (size_bytes or 0) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``rows``, whose join keys may be heavily skewed.

    The join is null-safe. A small lookup table is broadcast to avoid shuffling ``rows``. A larger one uses a
    shuffle join, with hot keys salted unless ``rows`` is a streaming DataFrame, whose micro-batches are
    already bounded. Both sides may be scanned twice.
    """
    if fits_broadcast(lookup_df):
        return _null_safe_join(rows, broadcast(lookup_df), keys, how)
    return (
        _null_safe_join(rows, lookup_df, keys, how)
        if rows.isStreaming
        else salted_lookup_join(rows, lookup_df, keys, how)
    )


def salted_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, for a lookup table known to grow with the input. The keys of ``rows`` are scanned twice."""
    return _null_safe_join(
        *_salt_hot_keys(rows, lookup_df, keys), [*keys, "_salt"], how
    ).drop("_salt")


def _null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def _salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides. Only the hottest keys get multiple salts, so few lookup rows are replicated."""
    key_hash = xxhash64(*(col(key).cast("string") for key in keys))
    hot_keys_df = (
        rows.groupBy(key_hash.alias("_tag"))
        .count()
        .filter(f"count > {ROWS_PER_SALT}")
        .orderBy(desc("count"))
    )
    salts_df = materialize(
        hot_keys_df.limit(MOST_HOT_KEYS).selectExpr(
            "_tag", f"ceil(count / {ROWS_PER_SALT}) AS _salts"
        )
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = (
            df.withColumn("_tag", key_hash)
            .join(broadcast(salts_df), "_tag", "left")
            .fillna({"_salts": 1})
        )
        return joined_df.selectExpr("* EXCEPT (_tag, _salts)", f"{salt_expr} AS _salt")

    return with_salt(rows, "spark_partition_id() % _salts"), with_salt(
        lookup_df, "explode(sequence(0, _salts - 1))"
    )
