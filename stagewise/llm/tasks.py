"""Helpers for running vectorized code on size-bounded batches in Spark tasks and accessing shared files from them."""

import io
import re
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagewise.llm.arrays import slice_batches
from stagewise.sources import files
from stagewise.sources.scratch import create_scratch_dir

Columns = Mapping[str, Any] | pa.RecordBatch

MEGABYTE = 1 << 20

_SHIP_LIBRARY_LOCK = threading.Lock()
_applications_with_library: set[str] = set()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists, NumPy arrays or Arrow arrays keyed by column name."""
    to_batch = _prepare_batch_converter(df, schema)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    size: int = MEGABYTE,
    row_size: int = 16,
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each with about ``size`` bytes in ``column``."""
    return map_partitions(
        df,
        lambda batches: map(func, slice_batches(batches, column, size, row_size)),
        schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding the group size."""
    to_batch = _prepare_batch_converter(df, schema)
    return df.groupBy(keys).applyInArrow(
        lambda group: pa.Table.from_batches([to_batch(func(group))]), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``keys`` and apply ``func`` to each pair of groups. It must yield at least once."""
    to_batch = _prepare_batch_converter(left, schema)
    cogrouped = left.groupBy(keys).cogroup(right.groupBy(keys))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: pa.Table.from_batches(
            map(to_batch, func(left_group, right_group))
        ),
        schema,
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a Hadoop-resolved URI (local, HDFS, S3 or GCS)."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in Python workers, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _SHIP_LIBRARY_LOCK:
        if sc.applicationId not in _applications_with_library and package_dir.is_dir():
            path = (
                f"{create_scratch_dir(spark, 'library')}/{package_dir.name}-modules.zip"
            )
            files.create_file(spark, path, _zip_package(package_dir))
            sc.addPyFile(files.resolve_uri(spark, path))
            _applications_with_library.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def _prepare_batch_converter(
    df: DataFrame, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Ship the library to the workers and return a function that converts their results to batches of ``schema``."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        arrow_schema,
    )


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
