"""Base class and helpers for streaming jobs: checkpointing, output tables and query startup.

No job sets a watermark, because log rows can arrive months late and must still be counted. Spark retries a
micro-batch after a failure; jobs read their tables as of before that micro-batch and overwrite its output,
so a restart neither loses nor duplicates rows.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stagewise.functions.columns import alias_columns
from stagewise.sources.batches import BatchTable, KeyedTable
from stagewise.sources.warehouse import Warehouse

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = threading.Lock()


class StreamingJob(ABC):
    """A streaming query that incrementally updates warehouse tables.

    Attributes:
        name: the name of the job's checkpoint and main table.
        rereads_batch: whether :meth:`publish` scans the micro-batch more than once, making it worth caching.
        compact_every: the number of micro-batches between table compactions.
    """

    name: ClassVar[str]
    rereads_batch: ClassVar[bool] = True
    compact_every = 50

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._compacted: list[BatchTable] = []

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. New and updated rows are passed to :meth:`publish`."""
        return stream_df

    @abstractmethod
    def publish(self, rows: DataFrame, batch: int) -> None:
        """Apply one micro-batch to the output tables. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start from the checkpoint, running at a ``trigger_interval`` like ``1 minute`` or else until caught up.

        ``state_partitions`` is fixed on the first start and defaults to the session's shuffle partition count.
        """
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", self.warehouse.path(f"{self.name}_checkpoint")
            )
            .foreachBatch(self._on_batch)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with _override_shuffle_partitions(stream_df.sparkSession, state_partitions):
            return writer.start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, state_partitions=state_partitions).awaitTermination()
        return self.read()

    def _keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str], *precedence: Column
    ) -> KeyedTable:
        table = KeyedTable(
            self.warehouse.spark, self.warehouse.path(name), schema, keys, precedence
        )
        self._compacted.append(table)
        return table

    def _batch_table(
        self, name: str, schema: StructType, compacted: bool = False
    ) -> BatchTable:
        table = BatchTable(self.warehouse.spark, self.warehouse.path(name), schema)
        if compacted:
            self._compacted.append(table)
        return table

    def _on_batch(self, rows: DataFrame, batch: int) -> None:
        try:
            self.publish(rows.persist() if self.rereads_batch else rows, batch)
        finally:
            rows.unpersist()
        if batch and batch % self.compact_every == 0:
            for table in self._compacted:
                table.compact(before=batch)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the block, so Spark knows their size and broadcasts them only if small."""
    try:
        rows.persist().count()
        yield rows.select("*")
    finally:
        rows.unpersist()


@contextmanager
def folded_into(
    table: KeyedTable, batch: int, changes: DataFrame, **combine: Column
) -> Iterator[DataFrame]:
    """Merge ``changes`` with the stored aggregates and yield the new totals, for the affected keys only."""
    with held(changes.groupBy(*table.keys).agg(*alias_columns(combine))) as deltas_df:
        combined_df = deltas_df.unionByName(
            table.read(before=batch, only=deltas_df).select(*deltas_df.columns)
        )
        yield combined_df.groupBy(*table.keys).agg(*alias_columns(combine))


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily set the shuffle partition count. A query copies the session config on start, so restoring is safe."""
    with _QUERY_START_LOCK:
        original_count = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, count or original_count)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_count)
