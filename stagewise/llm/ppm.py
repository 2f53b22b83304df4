"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion (Moffat, 1990).

Each byte is predicted from the longest context seen in training, where a symbol with count ``c`` has probability
``c / (n + q)``, for ``n`` occurrences of ``q`` distinct symbols. The remaining ``q / (n + q)`` escapes to the next
shorter context, in which those symbols are excluded. Escaping from the empty context falls back to a uniform
distribution over the remaining symbols.

An n-gram (``gram``) packs a context and the next byte into one big-endian integer, so the context trie is a table of
n-gram counts. It is partitioned into subtrees by the last two bytes of the context. Only the top two levels, which
have at most 65,536 entries, are sent to every task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stagewise.llm.arrays import (
    lengths_to_bounds,
    sliding_byte_windows,
    concat_ranges,
    run_start_mask,
    slice_batches,
    unpack,
)
from stagewise.llm.tasks import MEGABYTE, Columns, map_groups, map_partitions

ORDER = 4
# A subtree has at most 256 ** (order - 1) n-grams. Up to this order, it fits in task memory for any corpus.
MAX_ORDER = 4

# This byte never occurs in UTF-8, so it serves as both the initial context padding and the end-of-text symbol.
BOUNDARY_BYTE = 0xFF

_MAX_BUFFERED_NGRAMS = 1 << 20


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and end-of-text symbol of the ASCII-lowercased texts, and the per-text bounds."""
    data, bounds = unpack(pc.ascii_lower(texts))
    pad_positions = np.concatenate((np.repeat(bounds[:-1], order), bounds[1:]))
    padded = np.insert(data, pad_positions, BOUNDARY_BYTE)
    ngrams = (sliding_byte_windows(padded, ">u8") >> np.uint64(8 * (7 - order))).view(
        np.int64
    )
    text_indices = np.arange(len(bounds))
    cross_boundary_indices = concat_ranges(
        (bounds + (order + 1) * text_indices)[1:] - order, np.full(len(texts), order)
    )
    return np.delete(ngrams, cross_boundary_indices), bounds + text_indices


def count_ngrams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """Return each distinct ``gram`` in ``text`` with its ``count`` in the ``train`` rows, which may be 0."""
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 2 to {MAX_ORDER}.")
    partial_counts = map_partitions(
        texts.select("text", "train"), partial(_count, order), "gram long, count long"
    )
    return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def score_ngrams(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Return the base-10 ``log_probability`` of each distinct ``gram``'s last byte, given materialized counts."""
    bigram_counts = (
        counts.groupBy(expr("gram & 65535 AS gram"))
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    top_levels = [
        _TrieLevel(
            bigram_counts["gram"].to_numpy(), bigram_counts["count"].to_numpy(), depth
        )
        for depth in (1, 0)
    ]

    def score_subtree(subtree: pa.Table) -> Columns:
        ngrams, ngram_counts = _sum_counts_by_ngram(
            subtree["gram"].to_numpy(), subtree["count"].to_numpy()
        )
        levels = [
            _TrieLevel(ngrams, ngram_counts, depth) for depth in range(order, 1, -1)
        ]
        return {
            "gram": ngrams,
            "log_probability": np.log10(
                _compute_probabilities(ngrams, levels + top_levels)
            ),
        }

    subtrees = counts.selectExpr(
        "gram", "count", "shiftright(gram, 8) & 65535 AS subtree"
    )
    return map_groups(
        subtrees, ["subtree"], score_subtree, "gram long, log_probability double"
    )


class _TrieLevel:
    """Trie nodes for contexts of ``depth`` bytes, sorted so that each context's symbols are contiguous."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, depth: int):
        self._mask = (1 << 8 * (depth + 1)) - 1
        self.grams, self.counts = _sum_counts_by_ngram(
            ngrams[counts > 0] & self._mask, counts[counts > 0]
        )
        self._running = lengths_to_bounds(self.counts)

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        """Return how often each n-gram's last symbol followed its context at this depth."""
        start, end = (
            np.searchsorted(self.grams, ngrams & self._mask, side)
            for side in ("left", "right")
        )
        return self._running[end] - self._running[start]

    def context_sum(self, ngrams: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the symbols seen in each n-gram's context."""
        context = ngrams & self._mask & ~0xFF
        prefix_sums = lengths_to_bounds(values)
        return (
            prefix_sums[np.searchsorted(self.grams, context + 0x100)]
            - prefix_sums[np.searchsorted(self.grams, context)]
        )


def _compute_probabilities(ngrams: np.ndarray, levels: list[_TrieLevel]) -> np.ndarray:
    """Compute PPM probabilities, backing off from the longest context.

    A context's symbols are a subset of the next shorter context's, so they are exactly the set to exclude.
    """
    probability = np.ones(len(ngrams))
    pending_indices = np.arange(len(ngrams))
    n_excluded = np.zeros(len(ngrams), np.int64)
    for deeper_level, level in zip([None, *levels], levels, strict=False):
        pending_ngrams = ngrams[pending_indices]
        count = level.count(pending_ngrams)
        n_symbols = level.context_sum(pending_ngrams, np.ones_like(level.counts))
        total = level.context_sum(pending_ngrams, level.counts)
        escape_count = n_symbols - n_excluded
        if deeper_level is not None:
            total -= deeper_level.context_sum(
                pending_ngrams, level.count(deeper_level.grams)
            )
        level_probability = np.where(count > 0, count, escape_count) / np.maximum(
            total + escape_count, 1
        )
        probability[pending_indices] *= np.where(escape_count > 0, level_probability, 1)
        pending_indices = pending_indices[count == 0]
        n_excluded = n_symbols[count == 0]
        if not len(pending_indices):
            break
    probability[pending_indices] /= 256 - n_excluded
    return probability


def _count(order: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Pre-aggregate a partition's n-gram counts before the shuffle, flushing when the buffer exceeds its limit."""
    ngrams = counts = np.empty(0, np.int64)
    for batch in slice_batches(batches, "text", MEGABYTE):
        is_train = batch["train"].to_numpy(zero_copy_only=False)
        for weight in (0, 1):
            batch_ngrams, batch_counts = np.unique(
                extract_ngrams(batch["text"].filter(is_train == weight), order)[0],
                return_counts=True,
            )
            ngrams = np.concatenate((ngrams, batch_ngrams))
            counts = np.concatenate((counts, weight * batch_counts))
        ngrams, counts = _sum_counts_by_ngram(ngrams, counts)
        if len(ngrams) > _MAX_BUFFERED_NGRAMS:
            yield {"gram": ngrams, "count": counts}
            ngrams, counts = ngrams[:0], counts[:0]
    yield {"gram": ngrams, "count": counts}


def _sum_counts_by_ngram(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    group_starts = np.flatnonzero(run_start_mask(ngrams))
    return ngrams[group_starts], np.add.reduceat(counts[order], group_starts)
