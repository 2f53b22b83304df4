"""A partitioned table in which any set of partitions, such as months, can be overwritten atomically."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stagewise.operators.skew import estimate_size_bytes
from stagewise.schemas import TEXT, build_schema
from stagewise.sources import files
from stagewise.sources.parallel import side_by_side
from stagewise.sources.tables import create_literal_df
from stagewise.sources.warehouse import TABLE_CODEC, Warehouse

_TARGET_FILE_BYTES = 32 << 20
_MAX_FILES = 1 << 20
_MAX_CONCURRENT_PARTITIONS = 8


@dataclass(frozen=True)
class PartitionedTable:
    """A table with the given ``schema``, partitioned by an additional string ``column``.

    Partition values may contain only letters, digits and hyphens. Each partition is a separate warehouse
    output with its own directory: partition ``2024-03`` of ``sales`` is stored as ``sales_2024_03``.
    """

    warehouse: Warehouse
    name: str
    schema: StructType
    column: str

    def parts(self) -> list[str]:
        """Return the sorted values of all published partitions, including empty ones."""
        return [
            name.removeprefix(f"{self.name}_").replace("_", "-")
            for name in self.warehouse.names(f"{self.name}_")
        ]

    def read(self) -> DataFrame:
        """Read the whole table. A filter on ``column`` prunes partitions."""
        spark = self.warehouse.spark

        def read_partition(partition: str) -> DataFrame:
            partition_df = spark.read.schema(self.schema).parquet(
                self.warehouse.location(self._output(partition))
            )
            return partition_df.withColumn(self.column, lit(partition))

        empty_df = create_literal_df(
            spark, [], build_schema(self.schema, **{self.column: TEXT})
        )
        return reduce(DataFrame.union, map(read_partition, self.parts()), empty_df)

    def replace(self, df: DataFrame, partitions: Sequence[str] | None = None) -> None:
        """Overwrite the given ``partitions``, or the whole table by default.

        A single job writes them, splitting large partitions across tasks. A partition with no rows in ``df``
        becomes empty.
        """
        spark = self.warehouse.spark
        df = df.select(*self.schema.names, self.column)
        if partitions is not None:
            df = df.filter(col(self.column).isin(*partitions))
        with self.warehouse.publishing() as draft:
            staged_paths = self._staged(df.hint("rebalance", self.column))
            for partition in {
                *staged_paths,
                *(self.parts() if partitions is None else partitions),
            }:
                if partition in staged_paths:
                    files.move(
                        spark,
                        staged_paths[partition],
                        draft.folder(self._output(partition)),
                    )
                else:
                    draft.replace(
                        self._output(partition),
                        create_literal_df(spark, [], self.schema),
                    )

    def compact(
        self,
        retained_dfs: Mapping[str, DataFrame],
        incoming_df: DataFrame | None = None,
    ) -> None:
        """Rewrite each partition in ``retained_dfs`` with its retained and incoming rows, at the target file size.

        This avoids a shuffle: incoming rows are staged by partition, and each partition is then coalesced.
        """
        spark = self.warehouse.spark
        staged_paths = (
            {}
            if incoming_df is None
            else self._staged(incoming_df.select(*self.schema.names, self.column))
        )

        def compact_partition(draft: Warehouse, partition: str) -> None:
            df = retained_dfs[partition].select(*self.schema.names)
            if partition in staged_paths:
                df = df.union(
                    spark.read.schema(self.schema).parquet(staged_paths[partition])
                )
            draft.replace(
                self._output(partition),
                df.coalesce(
                    min(estimate_size_bytes(df) // _TARGET_FILE_BYTES + 1, _MAX_FILES)
                ),
            )

        with self.warehouse.publishing() as draft:
            for partitions in batched(retained_dfs, _MAX_CONCURRENT_PARTITIONS):
                side_by_side(
                    spark,
                    *(
                        partial(compact_partition, draft, partition)
                        for partition in partitions
                    ),
                )

    def _staged(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a staging directory and return a mapping from partition value to path."""
        spark = self.warehouse.spark
        staging_dir = (
            f"{files.create_temp_dir(spark, self.warehouse.root, '_staged')}/rows"
        )
        df.write.parquet(staging_dir, partitionBy=self.column, compression=TABLE_CODEC)
        return {
            path.rpartition("=")[2]: path
            for path in files.glob_paths(spark, f"{staging_dir}/*=*")
        }

    def _output(self, partition: str) -> str:
        return f"{self.name}_{partition.replace('-', '_')}"
