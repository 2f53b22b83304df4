"""Partition a corpus into bounded-size blocks, for operators that shuffle per-block summaries instead of per-word rows.

Each block emits partial aggregates or lookup keys, Spark combines them across blocks, and the results are cogrouped
with the block's texts. Within one query Spark shuffles the texts once, however many passes read the blocks.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from stagewise.functions.columns import ColumnOrName
from stagewise.llm.tasks import Columns, map_cogroups, map_groups
from stagewise.sources.scratch import stash

_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class Blocks:
    """A partitioned corpus: ``rows`` has a ``block`` column from 0 to ``count - 1``, and ``tasks`` is the task count."""

    rows: DataFrame
    count: int
    tasks: int

    @classmethod
    def of(cls, texts: DataFrame, block_bytes: int) -> "Blocks":
        """Hash-partition rows into blocks of about ``block_bytes``, by id and text so duplicate texts spread out too.

        Rows with the same id and text hash to the same block. If one row's duplicates would exceed a block, rows are
        partitioned by position instead, and materialized so that the assignment is stable across passes and retries.
        There is at least one block per core.
        """
        total_bytes, max_duplicate_bytes = _estimate_sizes(texts)
        cores = texts.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(-(-total_bytes // block_bytes), cores)

        def assign_blocks(*keys: ColumnOrName) -> DataFrame:
            return texts.withColumn(
                "block", pmod(xxhash64(*keys), lit(num_blocks)).cast("int")
            )

        blocks_df = (
            stash(assign_blocks(monotonically_increasing_id()))
            if max_duplicate_bytes > block_bytes
            else assign_blocks("doc_id", "text")
        )
        return cls(
            blocks_df,
            num_blocks,
            min(
                num_blocks, max(texts.sparkSession._jconf.numShufflePartitions(), cores)
            ),
        )

    def map(self, func: Callable[[pa.Table], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to every non-empty block."""
        return map_groups(self.spread(self.rows), ["task", "block"], func, schema)

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Cogroup every non-empty block with the rows of ``other_df`` that have the same ``block``, and apply ``func``."""
        return map_cogroups(
            self.spread(self.rows),
            self.spread(other_df),
            ["task", "block"],
            func,
            schema,
        )

    def spread(self, df: DataFrame, group_column: str = "block") -> DataFrame:
        """Repartition numbered groups round-robin by ``task``. Hashing so few large groups would cause skew."""
        return df.withColumn("task", col(group_column) % self.tasks).repartitionById(
            self.tasks, "task"
        )


def _estimate_sizes(texts: DataFrame) -> tuple[int, int]:
    """Estimate the total bytes of all rows, and the maximum bytes added by the duplicates of any single row."""
    row_bytes = octet_length("text") + _BYTES_PER_ROW
    group_sizes = texts.groupBy(xxhash64("doc_id", "text")).agg(
        F.sum(row_bytes).alias("total"), F.max(row_bytes).alias("one")
    )
    return tuple(
        group_sizes.selectExpr(
            "zeroifnull(sum(total))", "zeroifnull(max(total - one))"
        ).first()
    )
