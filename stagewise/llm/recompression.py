"""Recompression of word sequences (Jeż, "Recompression: a simple and powerful technique for word equations").

A run pass replaces each run of a repeated symbol with a new symbol. A pair pass partitions the symbols into left and
right sets, and replaces each adjacent left-right pair with a new symbol. A new symbol's id is a hash of what it
replaces, and one bit of a symbol's id determines its side, so all tasks derive the same ids without exchanging a
dictionary.

Identical substrings are therefore compressed identically, except near their ends, where surrounding words matter.
A window's *interior* is the set of symbols that its surroundings cannot affect, and its *core* is the longest of
them. Identical windows have the same core regardless of position, and adjacent windows usually share a core.
"""

from typing import NamedTuple

import numpy as np

from stagewise.llm.arrays import GOLDEN_RATIO_64, combine_hashes, mix64, run_start_mask

# Pair passes per run pass. Runs are rare in prose, and each run pass drops the outer symbols of a window's interior.
PAIR_PASSES = 6

_LENGTH_BITS = 6


class _CompressionLevel(NamedTuple):
    """Symbol ids (``names``) after a number of passes. The other arrays describe symbol boundaries as word offsets.

    Each boundary is at ``position``. Any window that starts at or before ``needs_from`` and ends at or after
    ``needs_to`` has that boundary too, regardless of the surrounding words.
    """

    names: np.ndarray
    position: np.ndarray
    needs_from: np.ndarray
    needs_to: np.ndarray


def compute_window_cores(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the core of the ``width``-word window starting at each word, packed as length (high bits) and symbol id.

    Values are undefined for windows that extend past the end of the input.
    """
    boundaries = np.arange(len(word_hashes) + 1, dtype=np.int32)
    level = _CompressionLevel(word_hashes, boundaries, boundaries, boundaries)
    sparse_table = np.zeros((width.bit_length(), len(word_hashes)), np.uint64)
    n_passes = 0
    while _update_window_candidates(level, width, sparse_table):
        if n_passes % PAIR_PASSES == 0:
            level = _replace_runs(level)
        level = _replace_pairs(level, side_bit=n_passes % 64)
        n_passes += 1
    for power in range(len(sparse_table) - 1, 0, -1):
        half = 1 << (power - 1)
        np.maximum(
            sparse_table[power - 1], sparse_table[power], out=sparse_table[power - 1]
        )
        np.maximum(
            sparse_table[power - 1, half:],
            sparse_table[power, :-half],
            out=sparse_table[power - 1, half:],
        )
    return sparse_table[0]


def _replace_runs(level: _CompressionLevel) -> _CompressionLevel:
    """Collapse each run into one symbol. Whether a run ends at a boundary depends on the symbols on both sides."""
    boundary_indices = np.flatnonzero(np.append(run_start_mask(level.names), True))
    symbol_ids = level.names[boundary_indices[:-1]]
    run_lengths = np.diff(boundary_indices)
    run_indices = np.flatnonzero(run_lengths > 1)
    symbol_ids[run_indices] = combine_hashes(
        symbol_ids[run_indices], run_lengths[run_indices]
    )
    context_start = level.needs_from.take(boundary_indices - 1, mode="clip")
    context_end = level.needs_to.take(boundary_indices + 1, mode="clip")
    # A run may continue beyond the first or last symbol, so no window can rely on the outer boundaries.
    context_start[0], context_end[-1] = -1, np.iinfo(np.int32).max
    return _CompressionLevel(
        symbol_ids, level.position[boundary_indices], context_start, context_end
    )


def _replace_pairs(level: _CompressionLevel, side_bit: int) -> _CompressionLevel:
    """Merge each adjacent left-right pair into one symbol.

    A right symbol at the start of an interior, or a left symbol at its end, may pair with a symbol outside it.
    """
    is_left = level.names & np.uint64(1 << side_bit) != 0
    left_before = np.append(False, is_left)
    right_after = np.append(~is_left, False)
    boundary_indices = np.flatnonzero(~(left_before & right_after))
    symbol_ids = level.names[boundary_indices[:-1]]
    pair_indices = np.flatnonzero(np.diff(boundary_indices) == 2)
    symbol_ids[pair_indices] = combine_hashes(
        mix64(symbol_ids[pair_indices] + GOLDEN_RATIO_64),
        level.names[boundary_indices[pair_indices] + 1],
    )
    context_start = level.needs_from.take(
        boundary_indices - right_after[boundary_indices], mode="clip"
    )
    context_end = level.needs_to.take(
        boundary_indices + left_before[boundary_indices], mode="clip"
    )
    return _CompressionLevel(
        symbol_ids, level.position[boundary_indices], context_start, context_end
    )


def _update_window_candidates(
    level: _CompressionLevel, width: int, sparse_table: np.ndarray
) -> bool:
    """Record each symbol as a core candidate for the windows whose interior contains it; return whether any exist.

    ``sparse_table[p, i]`` holds a candidate for the ``2**p`` windows starting at ``i``, so two entries cover any range.
    """
    first_window = np.maximum(level.needs_to[1:] - width, 0)
    last_window = level.needs_from[:-1]
    interior_indices = np.flatnonzero(first_window <= last_window)
    first_window = first_window[interior_indices]
    last_window = last_window[interior_indices]
    lengths = np.minimum(
        np.diff(level.position)[interior_indices], (1 << _LENGTH_BITS) - 1
    ).astype(np.uint64)
    candidates = (
        lengths << (64 - _LENGTH_BITS) | level.names[interior_indices] >> _LENGTH_BITS
    )
    power = np.log2(np.arange(1, width + 1)).astype(np.int64)[
        last_window - first_window
    ]
    for start in (first_window, last_window + 1 - (1 << power)):
        np.maximum.at(
            sparse_table.reshape(-1), power * sparse_table.shape[1] + start, candidates
        )
    return len(interior_indices) > 0
