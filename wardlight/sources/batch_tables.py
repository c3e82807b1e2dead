"""Incremental Parquet tables with atomic, idempotent batch writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlight.errors import MissingInputError
from wardlight.operators.ordering import get_latest_records
from wardlight.sources import storage

BATCHES_PER_SHELF = 100

_FOLDER_NAME_PATTERN = re.compile(r"(\d{10})-(batch|merged|snapshot)-\w+")
_BATCH_COLUMN = "stored_in_batch"


class _Commit(NamedTuple):
    batch_id: int
    path: str


@dataclass(frozen=True)
class AppendTable:
    """Append-only table with one folder per batch, visible once committed. Assumes one writer and increasing batch ids.

    Batch folders are grouped into partitions of ``BATCHES_PER_SHELF``. An append lists only the latest partition, and
    the append that fills a partition compacts its small files, so each row is rewritten once regardless of table size.
    """

    spark: SparkSession
    path: str

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if an earlier attempt already committed it."""
        if batch_id < self.next_batch_id():
            return
        if (batch_id + 1) % BATCHES_PER_SHELF:
            self._commit(rows, batch_id, "batch")
            return
        partition_commits = takewhile(
            lambda commit: commit.batch_id > batch_id - BATCHES_PER_SHELF,
            self._commits(),
        )
        existing_df = self.spark.read.schema(rows.schema).parquet(
            *(commit.path for commit in partition_commits)
        )
        self._commit(existing_df.union(rows).hint("rebalance"), batch_id, "merged")

    def next_batch_id(self) -> int:
        return next((commit.batch_id + 1 for commit in self._commits()), 0)

    def has_batches(self, before: int | None = None) -> bool:
        return any(self._commits(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was before batch id ``before``."""
        paths = [commit.path for commit in self._commits(before)]
        if not paths:
            raise MissingInputError(f"no batch has been stored in {self.path}")
        return self.spark.read.parquet(*paths)

    def _commit(self, rows: DataFrame, batch_id: int, kind: str) -> None:
        folder = f"{self.path}/{batch_id // BATCHES_PER_SHELF:08d}/{batch_id:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(folder)
        storage.mark_complete(self.spark, folder)

    def _commits(self, before: int | None = None) -> Iterator[_Commit]:
        """Yield the completed commits that make up the table, newest first, back to the latest snapshot."""
        for partition_path in (
            f"{self.path}/{name}"
            for name in reversed(storage.list_children(self.spark, self.path))
        ):
            for name in reversed(storage.list_children(self.spark, partition_path)):
                match = _FOLDER_NAME_PATTERN.fullmatch(name)
                is_candidate = match and (before is None or int(match[1]) < before)
                if is_candidate and storage.is_complete(
                    self.spark, f"{partition_path}/{name}"
                ):
                    yield _Commit(int(match[1]), f"{partition_path}/{name}")
                    if match[2] == "snapshot":
                        return
                    if match[2] == "merged":
                        break


@dataclass(frozen=True)
class KeyedTable(AppendTable):
    """Merge-on-read table with one current row per key.

    An upsert writes only the changed rows, so its cost scales with the batch rather than the table. The current
    row has the highest ``precedence`` values, with ties going to the latest batch. Every ``compact_every``
    batches the table is compacted into a full snapshot, which bounds the cost of a read.
    """

    keys: Sequence[str]
    precedence: Sequence[str] = ()
    compact_every: int = 20

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update ``rows``, which must be unique by key. An already committed ``batch_id`` is skipped."""
        commits = list(self._commits())
        next_id = commits[0].batch_id + 1 if commits else 0
        batch_id = next_id if batch_id is None else batch_id
        if batch_id < next_id:
            return
        updates_df = rows.withColumn(_BATCH_COLUMN, lit(batch_id).cast("long"))
        if len(commits) < self.compact_every:
            self._commit(updates_df, batch_id, "batch")
        else:
            self._commit(
                self._current(updates_df.unionByName(super().read())),
                batch_id,
                "snapshot",
            )

    def read(
        self, before: int | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the current row per key. If given, ``keys_df`` filters the keys before the deduplication sort."""
        history_df = super().read(before)
        if keys_df is not None:
            history_df = history_df.join(
                keys_df.select(*self.keys), list(self.keys), "left_semi"
            )
        return self._current(history_df).drop(_BATCH_COLUMN)

    def _current(self, history_df: DataFrame) -> DataFrame:
        return get_latest_records(
            history_df, self.keys, [*self.precedence, _BATCH_COLUMN]
        )
