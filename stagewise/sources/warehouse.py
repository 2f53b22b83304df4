"""Versioned storage for tables, exports and models under one root directory, with atomic replacement.

Outputs are never overwritten in place. A new version is written to ``<name>/<version>`` and becomes visible once
the empty commit marker ``_published/<version>`` exists. Creating the marker is atomic on any file system and
publishes all outputs of that version together. Readers of earlier versions are unaffected, so a table can be
rebuilt from its own rows.

Versions that this application wrote and then superseded or aborted are deleted on exit. Those from earlier
runs are listed by :meth:`Warehouse.superseded` and left to the storage retention policy.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from stagewise.functions.columns import alias_columns
from stagewise.sources import files
from stagewise.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

FACT_TABLE = "fact_order_performance"
EXTENDED_FACT_TABLE = "fact_order_performance_extended"

TABLE_CODEC = "zstd"


@dataclass(frozen=True)
class WriteResult:
    """The result of a table write: the rows read back from storage, the row count and any observed ``measures``."""

    rows: DataFrame
    row_count: int
    measures: dict[str, int]


@dataclass(frozen=True)
class Warehouse:
    """The root directory for a job's output tables and exports."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at ``root``, or a new one in shared scratch space if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return an output's base directory. The name must be a simple identifier, to prevent path traversal."""
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(f"Not a table name: {name!r}")
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an output has been published."""
        return any(self._published(name))

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of published outputs that start with ``prefix``."""
        candidates = (
            path.rpartition("/")[2]
            for path in files.glob_paths(self.spark, f"{self.path(prefix)}*")
        )
        return sorted(filter(self.has, candidates))

    def location(self, name: str) -> str:
        """Return the path of an output's current version. Raises ``FileNotFoundError`` if none is published."""
        for version_dir in self._published(name):
            return version_dir
        raise FileNotFoundError(f"Missing input: {self.path(name)}")

    def superseded(self, name: str) -> list[str]:
        """Return the paths of versions older than the current one, which new readers will not use."""
        current_dir = self.location(name)
        return [
            version_dir
            for version_dir in self._versions(name)
            if version_dir < current_dir
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table's current version. Raises ``FileNotFoundError`` if none is published."""
        return self.spark.read.parquet(self.location(name))

    def replace(self, name: str, df: DataFrame, /, **measures: Column) -> WriteResult:
        """Replace a table's data and schema, observing the aggregate ``measures`` during the write."""
        observation = Observation()
        with self.publishing() as draft:
            version_dir = draft.folder(name)
            observed_df = df.observe(
                observation, *alias_columns({"_rows": count("*"), **measures})
            )
            observed_df.write.parquet(version_dir, compression=TABLE_CODEC)
        metrics = dict(observation.get)
        result = WriteResult(
            self.spark.read.schema(df.schema).parquet(version_dir),
            metrics.pop("_rows"),
            metrics,
        )
        log.info("Wrote %d rows to the table %s", result.row_count, name)
        return result

    @contextmanager
    def publishing(self) -> Iterator["Draft"]:
        """Yield a draft whose writes are published atomically when the block exits without an error."""
        latest_version = files.get_last_glob_match(self.spark, self._mark("v*")) or "v0"
        next_number = int(latest_version.partition("-")[0].removeprefix("v")) + 1
        draft = Draft(self.spark, self.root, f"v{next_number:010d}-{uuid.uuid4().hex}")
        try:
            yield draft
        except BaseException:
            files.discard(self.spark, *draft.folders.values())
            raise
        files.create_text(self.spark, self._mark(draft.version), "")
        for name in draft.folders:
            files.discard(self.spark, *self.superseded(name))

    def _mark(self, version: str) -> str:
        return f"{self.root}/_published/{version}"

    def _versions(self, name: str) -> list[str]:
        versions = (
            path.rpartition("/")[2]
            for path in files.glob_paths(self.spark, f"{self.path(name)}/v*-*")
        )
        return [
            f"{self.path(name)}/{version}" for version in sorted(versions, reverse=True)
        ]

    def _published(self, name: str) -> Iterator[str]:
        """Yield the paths of published versions, newest first."""
        for version_dir in self._versions(name):
            if files.count_glob_matches(
                self.spark, self._mark(version_dir.rpartition("/")[2])
            ):
                yield version_dir


@dataclass(frozen=True)
class Draft(Warehouse):
    """A warehouse transaction that stages writes for a single commit. Reads see only published data."""

    version: str
    folders: dict[str, str] = field(default_factory=dict)

    def folder(self, name: str) -> str:
        """Reserve and return the path for an output's new version. The path does not exist yet."""
        self.folders[name] = files.reserve_path(
            self.spark, f"{self.path(name)}/{self.version}"
        )
        return self.folders[name]

    @contextmanager
    def publishing(self) -> Iterator["Draft"]:
        yield self
