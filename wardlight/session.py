"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardlight.errors import MissingInputError
from wardlight.sources import storage
from wardlight.sources.tables import write_table

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods; above this size Spark falls back from whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state covers every request and visit, so it would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PACKAGE_ARCHIVE_NAME = "wardlight.zip"
_setup_lock = threading.RLock()


def build_session(
    name: str = "wardlight", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder, which must be shared by all executors and survive executor loss.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if folder is None:
            if sc.master.partition("[")[0] != "local":
                raise MissingInputError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = Path(tempfile.mkdtemp(prefix="wardlight-")).as_uri()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path on shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it can be reused without recomputation and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet for compression and downstream column pruning."""
    return write_table(df, new_work_folder(df.sparkSession, "table"))


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all cores for expensive work; AQE would size partitions by bytes alone."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def round_up_to_core_multiple(spark: SparkSession, num_tasks: int) -> int:
    """Round a task count above the core count up to a multiple of it, so no core idles in the last wave of tasks."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_tasks if num_tasks <= num_cores else num_tasks + -num_tasks % num_cores


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, for clusters where it is not installed."""
    package_dir = Path(__file__).parent
    with _setup_lock:
        if not package_dir.is_dir() or any(
            file.endswith(_PACKAGE_ARCHIVE_NAME)
            for file in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_work_folder(spark, 'package')}/{_PACKAGE_ARCHIVE_NAME}"
        storage.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(storage.qualify_path(spark, path))


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
