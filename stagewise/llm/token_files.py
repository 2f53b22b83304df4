"""A binary format for token ids: blocks transposed into bit or byte planes, each compressed with zstandard.

The high bits of token ids vary far less than the low bits, so planes compress better separately than interleaved,
and planes above a block's largest id are omitted. A dataset is a directory of shards plus a manifest::

    shard    = chunk* index index_length:u64 MAGIC
    chunk    = (frame_length:u32 zstandard_frame)*     one block of ids, lowest plane first
    index    = a single-row Arrow stream: see _INDEX_SCHEMA
    manifest = Parquet, one row per shard: file, start, n_tokens, n_docs

Integers are little-endian. Each task attempt writes to unique file names, and only shards listed in the manifest
are read, so a retried task or a failed job never exposes an incorrect or partial dataset to readers.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from stagewise.llm.arrays import pack, run_start_mask, slice_batches
from stagewise.llm.corpus import text_hash, select_texts
from stagewise.llm.tasks import MEGABYTE, Columns, map_partitions, resolve_filesystem
from stagewise.llm.tokenizing import ID_TYPE, Encoder
from stagewise.operators.ordering import RunningSum, in_order
from stagewise.sources import files
from stagewise.sources.scratch import stash

MAGIC = b"IDPLANE1"

_TRAILER = struct.Struct("<Q8s")
_FRAME_LENGTH = struct.Struct("<I")
_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_docs long"
_INDEX_SCHEMA = pa.schema(
    {
        "plane_bits": pa.int8(),
        "block_ids": pa.int64(),
        "chunk_bounds": pa.list_(pa.int64()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_bounds": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Planes:
    """Codec that stores token ids in blocks of ``block_ids`` ids, split into 1-bit or 8-bit planes."""

    plane_bits: int = 8
    block_ids: int = 1 << 16

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "Planes are 1 or 8 bits wide, and a block holds at least one id."
            )

    def compress(self, ids: np.ndarray) -> bytes:
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        parts = []
        for shift in range(0, int(ids.max()).bit_length(), self.plane_bits):
            plane = (ids >> shift).astype(np.uint8)
            frame = compressor.compress(
                np.packbits(plane & 1) if self.plane_bits == 1 else plane
            )
            parts += [_FRAME_LENGTH.pack(len(frame)), frame]
        return b"".join(parts)

    def expand(self, chunk: bytes, count: int) -> np.ndarray:
        ids = np.zeros(count, ID_TYPE)
        offset = 0
        shift = 0
        while offset < len(chunk):
            start = offset + _FRAME_LENGTH.size
            offset = start + _FRAME_LENGTH.unpack_from(chunk, offset)[0]
            plane = np.frombuffer(zstandard.decompress(chunk[start:offset]), np.uint8)
            ids |= (
                np.unpackbits(plane, count=count) if self.plane_bits == 1 else plane
            ).astype(ID_TYPE) << shift
            shift += self.plane_bits
        return ids


class ShardWriter:
    """Appends documents to one shard, buffering token ids until a block is full."""

    def __init__(self, file: pa.NativeFile, planes: Planes):
        self._file, self._planes = file, planes
        self._waiting = np.empty(0, np.uint8)
        self._chunk_bounds = [0]
        self.doc_ids: list[int | None] = []
        self.doc_bounds = [0]

    def add(
        self, doc_ids: list[int | None], ids: np.ndarray, bounds: np.ndarray
    ) -> None:
        self.doc_ids += doc_ids
        self.doc_bounds += (self.doc_bounds[-1] + bounds[1:]).tolist()
        self._waiting = np.concatenate((self._waiting, ids))
        while len(self._waiting) >= self._planes.block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        row = (
            self._planes.plane_bits,
            self._planes.block_ids,
            self._chunk_bounds,
            self.doc_ids,
            self.doc_bounds,
        )
        index = pa.BufferOutputStream()
        with pa.ipc.new_stream(index, _INDEX_SCHEMA) as writer:
            writer.write_batch(
                pa.record_batch([[value] for value in row], _INDEX_SCHEMA)
            )
        self._file.write(_TRAILER.pack(self._file.write(index.getvalue()), MAGIC))

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._planes.block_ids])
        self._chunk_bounds.append(
            self._chunk_bounds[-1] + self._file.write(self._planes.compress(block))
        )


class Shard:
    """Random-access shard reader for tasks and data loaders. Read document ``i`` with ``ids(*doc_bounds[i:i + 2])``."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER.size
        index_length, magic = (
            _TRAILER.unpack(file.read_at(_TRAILER.size, trailer_offset))
            if trailer_offset >= 0
            else (0, b"")
        )
        if magic != MAGIC:
            raise ValueError("Not a complete shard of token ids.")
        index = pa.ipc.open_stream(
            file.read_at(index_length, trailer_offset - index_length)
        ).read_next_batch()
        self._file = file
        self._planes = Planes(
            index["plane_bits"][0].as_py(), index["block_ids"][0].as_py()
        )
        self._chunk_bounds = index["chunk_bounds"].flatten().to_numpy()
        self.doc_ids = index["doc_ids"].flatten()
        self.doc_bounds = index["doc_bounds"].flatten().to_numpy()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the chunks that contain them."""
        block_size = self._planes.block_ids
        blocks = [
            self._block(block_index)
            for block_index in range(start // block_size, -(-end // block_size))
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *blocks])[start % block_size :][
            : end - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        start, end = self._chunk_bounds[block_index : block_index + 2]
        count = min(
            self._planes.block_ids,
            self.doc_bounds[-1] - block_index * self._planes.block_ids,
        )
        return self._planes.expand(self._file.read_at(end - start, start), count)


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    planes: Planes = Planes(),
    shard_tokens: int = 1 << 26,
) -> None:
    """Tokenize the documents and write their token ids to the new directory ``path``, in ascending ``doc_id`` order.

    A task rolls over to a new shard once the current one reaches ``shard_tokens``. A null or empty text is encoded as
    just the end-of-text token. Null ``doc_id`` values sort first, ties are broken by a hash of the text, and duplicate
    rows are all written. Empty input produces a dataset with no shards.
    """
    spark = docs.sparkSession
    files.create_dir(spark, path)
    sort_keys = "doc_id", "text_hash"
    sorted_df = (
        select_texts(docs, text_hash())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_shards, files.resolve_uri(spark, path), encoder, planes, shard_tokens
    )
    shards_df = stash(
        map_partitions(
            sorted_df, write_partition, "file string, n_tokens long, n_docs long"
        )
    )
    offsets_df = in_order(shards_df, [], ["file"], end=RunningSum("n_tokens"))
    files.write_marked(
        offsets_df.selectExpr("file", "end - n_tokens AS start", "n_tokens", "n_docs"),
        f"{path}/manifest",
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard: ``file`` name, ``start`` token offset in the dataset, ``n_tokens`` and ``n_docs``."""
    files.require_paths(spark, f"{path}/manifest/{files.SUCCESS_MARKER}")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` token offset in the dataset, ``n_tokens`` and ``ids``."""
    manifest_df = read_manifest(spark, path)
    partitioned_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "start"
    )
    read_partition = partial(_read_shards, files.resolve_uri(spark, path))
    return map_partitions(
        partitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shards(
    uri: str,
    encoder: Encoder,
    planes: Planes,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    fs, directory = resolve_filesystem(uri)
    batch_iter = slice_batches(batches, "text", min(MEGABYTE, shard_tokens))
    for shard_index, first_batch in enumerate(batch_iter):
        filename = f"ids-{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex}.planes"
        with fs.open_output_stream(f"{directory}/{filename}") as file:
            writer = ShardWriter(file, planes)
            for batch in chain([first_batch], batch_iter):
                writer.add(batch["doc_id"].to_pylist(), *encoder.encode(batch["text"]))
                if writer.doc_bounds[-1] >= shard_tokens:
                    break
            writer.finish()
        yield {
            "file": [filename],
            "n_tokens": [writer.doc_bounds[-1]],
            "n_docs": [len(writer.doc_ids)],
        }


def _read_shards(uri: str, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    fs, directory = resolve_filesystem(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{directory}/{entry['file']}") as file:
            shard = Shard(file)
            batch_starts = np.flatnonzero(
                run_start_mask(shard.doc_bounds[:-1] // MEGABYTE)
            )
            for start, end in zip(
                batch_starts, [*batch_starts[1:], len(shard.doc_ids)], strict=True
            ):
                bounds = shard.doc_bounds[start : end + 1]
                yield {
                    "doc_id": shard.doc_ids[start:end],
                    "start": entry["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pack(shard.ids(bounds[0], bounds[-1]), bounds - bounds[0]),
                }
