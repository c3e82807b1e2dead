"""Table readers, writers and validation checks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import url_encode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.errors import MissingColumnsError, NoUsableRowsError, TableTooLargeError
from wardlight.sources import storage

_MIN_BYTES_PER_TASK = 128 << 10
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 16 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Set ``spread`` for expensive per-row work: a table too small for the scan to split is repartitioned
    across the cores by its first column. Large tables are never shuffled for this.
    """
    path = storage.require_path(spark, table_path(data_dir, name))
    df = spark.read.parquet(path)
    if spread:
        num_cores = spark.sparkContext.defaultParallelism
        size_bytes = storage.size_in_bytes(spark, path)
        num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
        if (
            size_bytes < num_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
            and num_partitions > len(df.inputFiles())
        ):
            return df.repartition(num_partitions, df.columns[0])
    return df


def read_input(spark: SparkSession, path: str, *table_names: str) -> DataFrame:
    """Read a Parquet table. If ``path`` is a job's output folder, read the first of ``table_names`` found in it."""
    folder = storage.resolve_latest_version(spark, path)
    existing_paths = (
        f"{folder}/{name}"
        for name in table_names
        if storage.exists(spark, f"{folder}/{name}")
    )
    return spark.read.parquet(next(existing_paths, folder))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write CSV files with headers, partitioned by the ``by`` columns."""
    writer = rows.write.partitionBy(*by) if by else rows.write
    writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_csv_per_model(rows: DataFrame, path: str) -> None:
    """Write CSV files partitioned by ``model_name``; a large partition is written by multiple tasks."""
    write_csv(
        rows.withColumn("model", url_encode("model_name")).drop("model_name"),
        path,
        by=["model"],
    )


def read_csv_per_model(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_csv_per_model``, with ``model_name`` as the first column."""
    df = spark.read.csv(
        path, schema=f"{schema}, model string", header=True, escape='"', mode="FAILFAST"
    )
    return df.selectExpr("coalesce(url_decode(model), '') AS model_name", "*").drop(
        "model"
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values without launching any Spark tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table to the driver, raising rather than truncating if it has more than ``limit`` rows."""
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise TableTooLargeError(f"{description} has more than {limit} rows")
    return collected_rows


def require_columns(
    rows: DataFrame, required_columns: Iterable[str], description: str
) -> DataFrame:
    actual_columns = set(rows.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{description} lacks the column(s) {', '.join(missing_columns)}"
        )
    return rows


def require_non_empty(rows: DataFrame, error_message: str) -> DataFrame:
    if rows.isEmpty():
        raise NoUsableRowsError(error_message)
    return rows
