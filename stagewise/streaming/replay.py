"""Replay a static table as a stream, to backfill a streaming table or simulate a feed.

Rows are written as files to a staging directory. Later calls reuse them, so a job that restarts from its
checkpoint sees the same files, followed by any rows added to the table since.
"""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64

from stagewise.operators.skew import estimate_size_bytes
from stagewise.sources import files
from stagewise.sources.tables import list_batch_numbers

BATCH_BYTES = 1 << 30

# Approximate lower bounds, so that even a small table is replayed as several multi-file micro-batches.
_MIN_BATCHES = 3
_MIN_FILES_PER_BATCH = 3


def replay_as_stream(
    df: DataFrame, staging_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Replay ``df`` as a stream in micro-batches of up to about ``batch_bytes``. Row order is not guaranteed.

    Raises ``ValueError`` if previously staged rows are no longer in the table.
    """
    spark = df.sparkSession
    num_staged = files.count_glob_matches(
        spark, f"{staging_dir}/history_*/{files.SUCCESS_MARKER}"
    )
    new_df = (
        _find_missing_rows(
            df, [f"{staging_dir}/history_{index}" for index in range(num_staged)]
        )
        if num_staged
        else df
    )
    if new_df is not None:
        rows_per_file = math.ceil(
            new_df.count() / (_MIN_BATCHES * _MIN_FILES_PER_BATCH)
        )
        files.write_atomically(
            new_df,
            f"{staging_dir}/history_{num_staged}",
            maxRecordsPerFile=rows_per_file,
        )
    return _read_file_stream(df, f"{staging_dir}/history_*", batch_bytes)


def replay_update_batches(
    updates_df: DataFrame, staging_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Replay ``updates_df`` as a stream in ascending ``batch_no``. An update batch may span micro-batches.

    The file source reads the oldest files first, so each update batch gets later modification times than the last.
    Raises ``ValueError`` if a previously staged update batch has changed.
    """
    spark = updates_df.sparkSession
    batch_paths = {
        batch_no: f"{staging_dir}/delivery_{batch_no}"
        for batch_no in list_batch_numbers(updates_df)
    }
    committed_paths = {
        batch_no: path
        for batch_no, path in batch_paths.items()
        if files.is_committed(spark, path)
    }
    if (
        committed_paths
        and _find_missing_rows(
            updates_df.filter(col("batch_no").isin(*committed_paths)),
            list(committed_paths.values()),
        )
        is not None
    ):
        raise ValueError(
            f"A delivery has grown since it was copied to {staging_dir}; send new rows as a new delivery."
        )
    latest_mtime = 0
    for batch_no, path in batch_paths.items():
        if batch_no not in committed_paths:
            files.write_atomically(updates_df.filter(f"batch_no = {batch_no}"), path)
        latest_mtime = files.advance_modification_times(
            spark, f"{path}/*.parquet", latest_mtime
        )
    return _read_file_stream(updates_df, f"{staging_dir}/delivery_*", batch_bytes)


def _find_missing_rows(df: DataFrame, paths: list[str]) -> DataFrame | None:
    """Return the rows not yet staged in ``paths``. If checksums match, skip the full comparison and return None."""
    staged_df = df.sparkSession.read.schema(df.schema).parquet(*paths)
    if _compute_checksum(df) == _compute_checksum(staged_df):
        return None
    if not staged_df.exceptAll(df).isEmpty():
        raise ValueError(
            f"Rows in {paths[0]} or a later copy have left the table; start in a new warehouse."
        )
    return df.exceptAll(staged_df)


def _compute_checksum(df: DataFrame) -> Row:
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return df.agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first()


def _read_file_stream(df: DataFrame, pattern: str, batch_bytes: int) -> DataFrame:
    spark = df.sparkSession
    total_bytes = estimate_size_bytes(
        spark.read.schema(df.schema).parquet(*files.glob_paths(spark, pattern))
    )
    # Add headroom so that batches do not end one file early and leave a tiny final batch.
    bytes_per_trigger = min(
        batch_bytes, math.ceil(1.2 * total_bytes / _MIN_BATCHES) or 1
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(pattern)
    )
