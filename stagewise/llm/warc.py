"""A Spark data source and sink for web archive (WARC) files.

The source assigns whole files to partitions and supports predicate pushdown on the record type and any other header
column. It parses each record's headers first and decodes the payload only if the record matches the filters.
"""

import io
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagewise.llm.arrays import slice_batches
from stagewise.llm.tasks import (
    MEGABYTE,
    Columns,
    map_partitions,
    resolve_filesystem,
    ship_library,
)
from stagewise.llm.warc_records import (
    RecordReader,
    compress_gzip_member,
    serialize_record,
    split_http,
)
from stagewise.sources import files

# Standard WARC headers that are exposed as top-level columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")

_OTHER_COLUMNS = "content_length long, headers map<string, string>, http_head string, payload binary, file string, offset long"
_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed_values: value in allowed_values,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    header_columns: Mapping[str, str] | None = None,
    payloads: bool = True,
) -> DataFrame:
    """Read the records matching ``where`` from one archive, or recursively from a directory of archives.

    Each row contains the ``HEADER_COLUMNS`` and any extra ``header_columns`` (lowercase column name to header), null
    if the header is missing; ``content_length``; all ``headers`` keyed by lowercase name; the ``http_head`` if the
    block is an HTTP message; the ``payload``, which is the rest of the block; and the ``file`` and ``offset``.

    Header predicates in ``where`` are pushed down and evaluated before a block is decoded; filters applied later
    are not. If ``payloads`` is false, no blocks are decoded and ``http_head`` and ``payload`` are null.

    A directory with no archives yields no rows. A corrupt archive fails the job with an error naming the file.
    """
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcSource)
    reader = spark.read.format(WarcSource.name()).options(
        payloads=payloads,
        partition_bytes=spark._jconf.filesMaxPartitionBytes(),
        min_partitions=spark.sparkContext.defaultParallelism,
        **{f"column.{name}": header for name, header in (header_columns or {}).items()},
    )
    # Spark caches one set of pushed filters per loaded Python source, so one query's filters would leak into all
    # other queries on the same DataFrame. The nondeterministic predicate blocks pushdown of any later filter.
    return (
        reader.load(files.resolve_uri(spark, path))
        .where(where)
        .where(spark_partition_id() >= 0)
    )


def write_warc(records_df: DataFrame, path: str, gzip_level: int | None = 3) -> int:
    """Write one archive per partition to the new directory ``path`` and return the record count.

    ``records_df`` must have a ``headers`` map (null values are skipped) and a binary ``block`` (null means empty).
    Each archive is renamed to its final path only once complete, so a retried task overwrites its own output.
    The success marker is written last. Pass ``gzip_level=None`` to disable compression.
    """
    spark = records_df.sparkSession
    files.create_dir(spark, path)
    output_df = records_df.select("headers", coalesce("block", lit(b"")).alias("block"))
    counts_df = map_partitions(
        output_df,
        partial(_write_archive, files.resolve_uri(spark, path), gzip_level),
        "records long",
    )
    record_count = counts_df.agg(F.sum("records")).first()[0] or 0
    files.create_text(spark, f"{path}/{files.SUCCESS_MARKER}", "")
    return record_count


class WarcSource(datasource.DataSource):
    """Data source for the ``warc`` format. See :func:`read_warc`, which registers it and sets its options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            [*(f"`{name}` string" for name in self._header_columns()), _OTHER_COLUMNS]
        )

    def reader(self, schema: StructType) -> "WarcScan":
        return WarcScan(self.options, self._header_columns(), to_arrow_schema(schema))

    def _header_columns(self) -> dict[str, str]:
        extra = {
            key.removeprefix("column."): self.options[key]
            for key in self.options
            if key.startswith("column.")
        }
        return {
            name: header.lower()
            for name, header in (HEADER_COLUMNS | dict(sorted(extra.items()))).items()
        }


@dataclass
class ArchiveFiles(datasource.InputPartition):
    """Input partition listing the files that one task reads."""

    paths: list[str]


class WarcScan(datasource.DataSourceReader):
    """Reader for a single scan of an archive or a directory of archives."""

    def __init__(
        self,
        options: Mapping[str, str],
        header_columns: Mapping[str, str],
        schema: pa.Schema,
    ):
        self._uri = options["path"]
        self._header_columns = header_columns
        self._schema = schema
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._partition_bytes = int(options.get("partition_bytes", 128 * MEGABYTE))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._filters: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        """Push down the predicates that can be evaluated from headers alone and return the rest to Spark."""
        self._filters = [
            predicate for predicate in filters if self._decided_by_headers(predicate)
        ]
        return [
            predicate
            for predicate in filters
            if not self._decided_by_headers(predicate)
        ]

    def partitions(self) -> list[ArchiveFiles]:
        """Bin-pack files into partitions, largest first. Files are not splittable: a payload may look like a record."""
        filesystem, root = resolve_filesystem(self._uri)
        archives = [filesystem.get_file_info(root)]
        if not archives[0].is_file:
            listing = filesystem.get_file_info(FileSelector(root, recursive=True))
            archives = [
                file
                for file in listing
                if file.is_file and file.base_name.endswith(SUFFIXES)
            ]
        target_bytes = min(
            self._partition_bytes,
            sum(file.size for file in archives) / self._min_partitions,
        )
        partitions, current_bytes = [ArchiveFiles([])], 0
        for file in sorted(archives, key=lambda file: (-file.size, file.path)):
            if current_bytes and current_bytes + file.size > target_bytes:
                partitions.append(ArchiveFiles([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(self._records, partition.paths)):
            rows.append(row)
            buffered_bytes += 1024 + len(row.get("payload", b""))
            if buffered_bytes >= 4 * MEGABYTE:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _decided_by_headers(self, predicate: datasource.Filter) -> bool:
        if isinstance(predicate, datasource.Not):
            return self._decided_by_headers(predicate.child)
        if isinstance(predicate, datasource.In) and None in predicate.value:
            return False
        is_supported = type(predicate) in (
            *_COMPARISONS,
            datasource.IsNull,
            datasource.IsNotNull,
        )
        return is_supported and predicate.attribute[0] in (
            *self._header_columns,
            "content_length",
            "file",
            "offset",
        )

    def _records(self, path: str) -> Iterator[dict[str, Any]]:
        filesystem, _ = resolve_filesystem(self._uri)
        with filesystem.open_input_file(path) as file:
            reader = RecordReader(io.BufferedReader(file, MEGABYTE // 4))
            try:
                for offset, headers in reader:
                    row = {
                        name: headers.get(header)
                        for name, header in self._header_columns.items()
                    }
                    row.update(
                        content_length=int(headers["content-length"]),
                        headers=headers,
                        file=path,
                        offset=offset,
                    )
                    if all(
                        _evaluate_predicate(predicate, row)
                        for predicate in self._filters
                    ):
                        yield (
                            (row | _parse_content(row["content_type"], reader.block()))
                            if self._payloads
                            else row
                        )
            except ValueError as error:
                raise ValueError(f"Cannot read the archive {path}: {error}") from error


def _evaluate_predicate(
    predicate: datasource.Filter, row: Mapping[str, Any]
) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(predicate, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _parse_content(content_type: str | None, block: bytes) -> dict[str, Any]:
    is_http = (content_type or "").lower().startswith("application/http")
    head, payload = split_http(block) if is_http else (None, block)
    return {"http_head": head, "payload": payload}


def _write_archive(
    uri: str, gzip_level: int | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "block", MEGABYTE)
    )
    if (first_row := next(rows, None)) is None:
        return
    filesystem, output_dir = resolve_filesystem(uri)
    temp_path = f"{output_dir}/_{uuid.uuid4().hex}.open"
    record_count = 0
    with filesystem.open_output_stream(temp_path, buffer_size=MEGABYTE) as file:
        for row in chain([first_row], rows):
            record = serialize_record(
                (field for field in row["headers"] or () if field[1] is not None),
                row["block"],
            )
            file.write(
                record
                if gzip_level is None
                else compress_gzip_member(record, gzip_level)
            )
            record_count += 1
    suffix = ".warc" if gzip_level is None else ".warc.gz"
    filesystem.move(
        temp_path, f"{output_dir}/archive-{TaskContext.get().partitionId():06d}{suffix}"
    )
    yield {"records": [record_count]}
