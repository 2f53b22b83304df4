"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stagewise.functions.columns import alias_columns
from stagewise.sources.files import create_temp_dir


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stagewise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a shared storage path that does not exist yet. Data written there is deleted on application exit."""
    return f"{create_scratch_dir(spark, label)}/{label}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage that is deleted on application exit."""
    return create_temp_dir(spark, _get_application_dir(spark), label)


def stash(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage and read them back.

    This truncates the lineage like a checkpoint, but also allows column pruning and gives the
    optimizer accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stash")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Materialize ``rows`` like :func:`stash`, partitioned by ``partition_column`` to allow partition pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stash")
    rows.write.partitionBy(partition_column).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stash_measured(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with :func:`stash` and also return global ``aggregates`` observed during the write."""
    observation = Observation()
    return stash(rows.observe(observation, *alias_columns(aggregates))), observation.get


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/stagewise-{spark.sparkContext.applicationId}"
