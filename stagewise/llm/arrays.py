"""Ragged arrays stored as a flat NumPy array plus ``bounds``: segment ``i`` is ``flat[bounds[i]:bounds[i + 1]]``."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each ordered (hash, integer) pair into a single hash."""
    return mix64(hashes + values.astype(np.uint64, copy=False) * GOLDEN_RATIO_64)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their bounds."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of every position in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    non_empty = bounds[1:] > bounds[:-1]
    non_empty_sums = np.add.reduceat(values, bounds[:-1][non_empty])
    totals = np.zeros(len(non_empty), non_empty_sums.dtype)
    totals[non_empty] = non_empty_sums
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position, and every position where any column changes value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the runs of true values. Runs never cross a segment boundary."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def unpack(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and bounds of a string or binary array, which must not contain nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def sliding_byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the 8-byte window starting at each position as one integer, zero-padded past the end."""
    return np.ndarray(
        len(data), dtype, np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    target_size: int,
    row_overhead: int = 16,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices in which ``column`` holds about ``target_size`` bytes or list elements.

    ``row_overhead`` is added to the size of every row. Slices are never empty, and rows are never split.
    """
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_starts = np.flatnonzero(
            run_start_mask(
                lengths_to_bounds(lengths.to_numpy() + row_overhead)[:-1] // target_size
            )
        )
        for start, length in zip(
            slice_starts, np.diff(slice_starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)


def split_words_flat(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's bounds within it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    bounds = lengths_to_bounds(word_lists.value_lengths().to_numpy())
    if non_empty.all():
        return words, bounds
    return words.filter(non_empty), lengths_to_bounds(non_empty)[bounds]


@dataclass(frozen=True)
class Words:
    """Whitespace-delimited words as byte ranges of ``data``.

    ``bounds`` holds each text's word offsets and ``edges`` its byte offsets.
    """

    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_bounds = unpack(texts)
        starts, ends = find_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), text_bounds
        )
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    def parted_before(self, delimiters: bytes) -> "Words":
        """Split the words further, before any of the ``delimiters`` that follows a lowercase ASCII letter."""
        preceding = np.flatnonzero(
            np.logical_or.reduce(
                [self.data[1:] == delimiter for delimiter in delimiters]
            )
        )
        splits = (
            preceding[
                (self.data[preceding] >= ord("a"))
                & (self.data[preceding] <= ord("z"))
                & ~np.isin(preceding + 1, self.edges)
            ]
            + 1
        )
        starts, ends = (
            np.insert(offsets, np.searchsorted(offsets, splits), splits)
            for offsets in (self.starts, self.ends)
        )
        return Words(
            self.data, self.edges, starts, ends, np.searchsorted(starts, self.edges)
        )

    def heads(self) -> np.ndarray:
        """Return each word's prefix of up to eight bytes as one integer."""
        excess_bits = (8 * np.maximum(8 - (self.ends - self.starts), 0)).view(np.uint64)
        return sliding_byte_windows(self.data, "<u8")[self.starts] << excess_bits

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the selected words as strings."""
        lengths = self.ends[indices] - self.starts[indices]
        return pack(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_bounds(lengths),
        ).cast(pa.large_string())

    def hashes(self) -> np.ndarray:
        """Compute a platform-independent 64-bit hash over all the bytes of each word."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        word_ids = segment_ids(chunk_counts)
        bounds = lengths_to_bounds(chunk_counts)
        chunk_starts = (self.starts - 8 * bounds[:-1])[word_ids] + 8 * np.arange(
            len(word_ids)
        )
        remaining = self.ends[word_ids] - chunk_starts
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        chunk_hashes = combine_hashes(
            mix64(sliding_byte_windows(self.data, "<u8")[chunk_starts] << excess_bits),
            remaining,
        )
        return np.diff(np.cumsum(chunk_hashes)[bounds[1:] - 1], prepend=np.uint64(0))


def compute_fingerprints(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial fingerprint of each sequence ``hashes[start:end]``."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(prefix_sums), _GOLDEN_RATIO_64_INVERSE))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
