"""Parquet tables with incremental batch writes that can resume after an interruption.

Each batch attempt writes to its own directory, and readers use the latest committed attempt. As a result,
replays are idempotent, partial writes are never visible, and files are never deleted during a read. Write cost
scales with batch size rather than table size.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, struct
from pyspark.sql.types import BooleanType, StructType

from stagewise.operators.skew import estimate_size_bytes, lookup_join
from stagewise.schemas import LONG, build_schema
from stagewise.sources import files
from stagewise.sources.tables import create_literal_df

DELETED = "is_deleted"
WRITTEN_IN_BATCH = "written_in_batch"
COMPACTION_BATCH_THRESHOLD = 50
COMPACTION_RATIO_THRESHOLD = 0.1

_DIR_NAME_PATTERN = re.compile(r"(seed|batch|snapshot)_?(-?[0-9]+)?")
_COMPACTED_BATCHES_FILE = "_batches.txt"


class BatchTable:
    """An append-only table consisting of optional seed data and all committed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self._stored_schema = schema

    def is_seeded(self) -> bool:
        """Return whether the seed data is committed, either on its own or as part of a snapshot."""
        committed = self._finished()
        return bool(committed["seed"] or committed["snapshot"])

    def seed(self, rows: DataFrame) -> None:
        """Write the table's initial rows."""
        files.write_marked(self._as_stored(rows, None), self._new_folder("seed"))

    def write(self, batch: int, rows: DataFrame) -> DataFrame:
        """Write a batch and read it back. Any previously committed attempt stays visible until this one commits."""
        batch_dir = self._new_folder(f"batch_{batch}")
        files.write_marked(self._as_stored(rows, batch), batch_dir)
        return self._load([batch_dir])

    def batches(self) -> list[int]:
        """Return committed batch IDs in ascending order, including compacted ones whose directories have expired."""
        committed = self._finished()
        snapshots = committed["snapshot"]
        manifest = (
            files.read_text(
                self.spark, f"{snapshots[max(snapshots)]}/{_COMPACTED_BATCHES_FILE}"
            )
            if snapshots
            else ""
        )
        return sorted({*committed["batch"], *map(int, manifest.split())})

    def pending(self, batch_ids: Sequence[int], ascending: bool = False) -> list[int]:
        """Return the uncommitted IDs in ``batch_ids``, in ascending order.

        Raises ``ValueError`` if a pending batch precedes a snapshot, since it would never be read. Set ``ascending``
        when each batch depends on earlier ones, to raise if a pending batch precedes any committed batch.
        """
        committed_ids = self.batches()
        pending_ids = sorted(set(batch_ids) - set(committed_ids))
        if pending_ids and any(
            pending_ids[0] < batch_id
            for batch_id in (
                committed_ids if ascending else self._finished()["snapshot"]
            )
        ):
            raise ValueError(
                f"Batch {pending_ids[0]} arrived after a later one was applied; rebuild {self.path}."
            )
        return pending_ids

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self._load(self._folders(before))

    def compact(self, before: int | None = None) -> None:
        """Compact the table, or only the data prior to batch ``before``, into one snapshot directory.

        New reads skip the superseded directories. They are left in place for in-flight readers
        and can be expired by the storage retention policy.
        """
        dirs = self._folders(before)
        if len(dirs) > 1:
            batch_ids = [
                batch_id
                for batch_id in self.batches()
                if before is None or batch_id < before
            ]
            snapshot_dir = self._new_folder(f"snapshot_{batch_ids[-1]}")
            files.create_text(
                self.spark,
                f"{snapshot_dir}/{_COMPACTED_BATCHES_FILE}",
                " ".join(map(str, batch_ids)),
            )
            files.write_marked(self._merged(dirs), snapshot_dir)

    def compact_if_due(self) -> None:
        """Compact when the number of batches, or their size relative to the base data, justifies a rewrite."""
        dirs = self._folders(None)
        base_bytes, changes_bytes = (
            estimate_size_bytes(self._load(paths)) for paths in (dirs[:1], dirs[1:])
        )
        if (
            len(dirs) > COMPACTION_BATCH_THRESHOLD
            or changes_bytes > COMPACTION_RATIO_THRESHOLD * base_bytes
        ):
            self.compact()

    def _new_folder(self, name: str) -> str:
        return files.create_attempt_dir(self.spark, f"{self.path}/{name}")

    def _as_stored(self, rows: DataFrame, batch: int | None) -> DataFrame:
        return rows.select(*self._stored_schema.names)

    def _merged(self, dirs: Sequence[str]) -> DataFrame:
        return self._load(dirs)

    def _finished(self) -> dict[str, dict[int, str]]:
        """Return the latest committed attempt directories, keyed by directory type and batch ID."""
        committed = {"seed": {}, "batch": {}, "snapshot": {}}
        for name, attempt_dir in files.get_latest_committed_attempts(
            self.spark, self.path
        ).items():
            if match := _DIR_NAME_PATTERN.fullmatch(name):
                committed[match[1]][int(match[2] or 0)] = attempt_dir
        return committed

    def _folders(self, before: int | None) -> list[str]:
        committed = self._finished()
        batch_ids, snapshot_ids = (
            sorted(
                batch_id
                for batch_id in committed[dir_type]
                if before is None or batch_id < before
            )
            for dir_type in ("batch", "snapshot")
        )
        if snapshot_ids:
            return [
                committed["snapshot"][snapshot_ids[-1]],
                *(committed["batch"][n] for n in batch_ids if n > snapshot_ids[-1]),
            ]
        return [
            *committed["seed"].values(),
            *(committed["batch"][n] for n in batch_ids),
        ]

    def _load(self, dirs: Sequence[str]) -> DataFrame:
        if not dirs:
            return create_literal_df(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(*dirs)


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key that supports batch upserts and deletes.

    A batch contains at most one row per key; rows with ``DELETED`` set to true are tombstones. Versions
    are deduplicated by keeping the first in ``precedence`` order, with ties going to the latest
    batch. Tombstones are retained so that a late-arriving older version cannot restore a deleted row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        precedence: Sequence[Column] = (),
    ):
        super().__init__(
            spark,
            path,
            build_schema(schema, **{DELETED: BooleanType(), WRITTEN_IN_BATCH: LONG}),
        )
        self.keys = list(keys)
        self._columns = schema.names
        self._precedence = [*precedence, desc(WRITTEN_IN_BATCH)]

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``only`` on the key columns it contains."""
        return (
            self._merged(self._folders(before), only)
            .filter(f"NOT {DELETED}")
            .select(*self._columns)
        )

    def versions(self) -> DataFrame:
        """Read all row versions from the seed and every batch, including ``DELETED`` and ``WRITTEN_IN_BATCH``.

        Raises ``FileNotFoundError`` if any of their directories has expired.
        """
        names = ["seed", *(f"batch_{batch_id}" for batch_id in self.batches())]
        dirs_by_name = files.get_latest_committed_attempts(self.spark, self.path)
        if missing := [name for name in names if name not in dirs_by_name]:
            raise FileNotFoundError(f"Missing from {self.path}: {', '.join(missing)}")
        return self._load([dirs_by_name[name] for name in names])

    def _as_stored(self, rows: DataFrame, batch: int | None) -> DataFrame:
        is_deleted = col(DELETED) if DELETED in rows.columns else lit(False)
        return rows.select(
            *self._columns,
            is_deleted.alias(DELETED),
            lit(batch).cast("long").alias(WRITTEN_IN_BATCH),
        )

    def _merged(self, dirs: Sequence[str], only: DataFrame | None = None) -> DataFrame:
        """Deduplicate versions by key. Only keys changed by later batches are ranked; other base rows pass through."""
        base_df, changes_df = (
            self._matching(self._load(paths), only) for paths in (dirs[:1], dirs[1:])
        )
        if len(dirs) < 2:
            return base_df
        changed_keys_df = self._load(dirs[1:]).select(
            struct(*self.keys).alias("_changed")
        )
        is_changed = struct(*self.keys) == col("_changed")
        if len(self._precedence) > 1:
            changes_df = changes_df.union(
                base_df.join(changed_keys_df, is_changed, "left_semi")
            )
        rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self._precedence)
        )
        deduplicated_df = (
            changes_df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
        )
        return base_df.join(changed_keys_df, is_changed, "left_anti").union(
            deduplicated_df
        )

    def _matching(self, versions_df: DataFrame, only: DataFrame | None) -> DataFrame:
        if only is None:
            return versions_df
        join_keys = [key for key in self.keys if key in only.columns]
        # A full key has at most one version per batch, but a join on a partial key can be skewed.
        join_fn = DataFrame.join if join_keys == self.keys else lookup_join
        return join_fn(versions_df, only.select(*join_keys), join_keys, "left_semi")
