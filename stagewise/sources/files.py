"""Hadoop FileSystem utilities that work with any path Spark can read: HDFS, object stores or local."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# New paths reserved by this process. Only these are eligible for deletion.
_reserved_paths: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the last glob match in sort order, or ``None`` if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return matches[len(matches) - 1].getPath().getName() if matches else None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files that Spark would read for a file, directory or glob pattern."""
    return sorted(
        map(unquote, spark.read.text(path, recursiveFileLookup=True).inputFiles())
    )


def advance_modification_times(spark: SparkSession, pattern: str, moment: int) -> int:
    """Ensure matching files have an mtime after ``moment`` (epoch milliseconds) and return the latest mtime."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    latest_mtime = moment
    for status in fs.globStatus(hadoop_path) or []:
        if (mtime := status.getModificationTime()) <= moment:
            mtime = moment + 1000
            fs.setTimes(status.getPath(), mtime, -1)
        latest_mtime = max(latest_mtime, mtime)
    return latest_mtime


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Check that all paths exist, raising a single ``FileNotFoundError`` that lists any missing ones."""
    missing = [path for path in paths if not count_glob_matches(spark, path)]
    if missing:
        raise FileNotFoundError(f"Missing input: {', '.join(missing)}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, stripping any byte order mark."""
    require_paths(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


@contextmanager
def open_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Open an optionally compressed UTF-8 file and yield a lazy iterator over its lines."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    stream = fs.open(hadoop_path)
    try:
        if (codec := codec_factory.getCodec(hadoop_path)) is not None:
            stream = codec.createInputStream(stream)
        reader = getattr(spark._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        yield iter(getattr(spark._jvm, "java.io.BufferedReader")(reader).readLine, None)
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file and its parent directories without a Spark job. Fails if the file exists."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file from raw bytes, with the same semantics as :func:`create_text`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_dir(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents. Raises ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"Already exists: {path}")
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory within the same file system. The destination must not exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(target) or not (
        fs.mkdirs(target.getParent()) and fs.rename(source, target)
    ):
        raise OSError(f"Cannot move {path} to {new_path}")


def create_temp_dir(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named subdirectory of ``parent`` that is deleted when the application exits."""
    path = reserve_path(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
    create_dir(spark, path)
    discard(spark, path)
    return path


def reserve_path(spark: SparkSession, path: str) -> str:
    """Register a path that this process is about to create. Raises ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"Already exists: {path}")
    _reserved_paths.add(path)
    return path


def discard(spark: SparkSession, *paths: str) -> None:
    """Schedule paths for deletion on application exit, ignoring any not registered by :func:`reserve_path`."""
    for path in _reserved_paths.intersection(paths):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.deleteOnExit(hadoop_path)
        _reserved_paths.discard(path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing path, resolving the default file system and mount points."""
    require_paths(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toUri().toASCIIString()


def write_marked(rows: DataFrame, path: str, **options: str | int) -> None:
    """Write Parquet to a directory with no data yet, adding a success marker even if the cluster disables markers."""
    writer = rows.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.parquet(path, mode="append")


def write_atomically(rows: DataFrame, path: str, **options: str | int) -> None:
    """Stage a new directory with :func:`write_marked`, then move it into place so watchers never see partial output."""
    staging_dir = (
        f"{create_temp_dir(rows.sparkSession, path.rpartition('/')[0], '_staged')}/rows"
    )
    write_marked(rows, staging_dir, **options)
    move(rows.sparkSession, staging_dir, path)


def create_attempt_dir(spark: SparkSession, path: str) -> str:
    """Create the directory for the next write attempt: ``path``, then ``path.1``, ``path.2`` and so on."""
    existing_dirs = [
        match
        for suffix in ("", ".[0-9]*")
        for match in glob_paths(spark, escape_glob(path) + suffix)
    ]
    attempt_ids = [
        _parse_attempt_dir(existing_dir.rpartition("/")[2])[1]
        for existing_dir in existing_dirs
    ]
    attempt_dir = f"{path}.{max(attempt_ids) + 1}" if attempt_ids else path
    create_dir(spark, attempt_dir)
    return attempt_dir


def get_latest_committed_attempts(spark: SparkSession, parent: str) -> dict[str, str]:
    """Map each base name in ``parent`` to its latest committed attempt directory, omitting names without one."""
    committed_dirs = [
        marker.split("/")[-2]
        for marker in glob_paths(spark, f"{escape_glob(parent)}/*/{SUCCESS_MARKER}")
    ]
    return {
        _parse_attempt_dir(dir_name)[0]: f"{parent}/{dir_name}"
        for dir_name in sorted(committed_dirs, key=_parse_attempt_dir)
    }


def _parse_attempt_dir(folder: str) -> tuple[str, int]:
    base_name, _, suffix = folder.rpartition(".")
    return (base_name, int(suffix)) if base_name and suffix.isdecimal() else (folder, 0)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a success marker, meaning that :func:`write_marked` completed."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{path}/{SUCCESS_MARKER}")
    return fs.exists(hadoop_path)


def append_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Append Parquet files to a partitioned directory, splitting large partitions across tasks.

    Hadoop's committer commits everything in its attempt directory, including output from a killed
    application. Using a unique attempt ID keeps those orphaned files out of the table.
    """
    writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.option(
        "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
    ).parquet(path, mode="append")
