"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, using recompression.

Identical word windows have the same core symbol. A *span* is a run of consecutive windows with the same core, so
there are about an eighth as many spans as words:

- a span with a unique core shares no window with any other span;
- if a whole span occurs more than once, all of its windows are duplicates;
- distinct spans that share a core, and periodic spans, are *contested*: only these are compared window by window.

Documents are partitioned into blocks of bounded size. Each block resolves what it can locally and sends one *probe*
per distinct core to the shard that owns that core. The shards respond with *annotations* on the block's word ranges.
A second shuffle round does the same for contested windows whose core also occurs in another block. A passage produces
one probe per block regardless of its frequency. Probes and annotations are serialized into one row per destination.

Windows and spans are considered equal when both their core and a 64-bit fingerprint of their words match.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stagewise.llm import arrays
from stagewise.llm.arrays import (
    Words,
    lengths_to_bounds,
    compute_fingerprints,
    segment_ids,
    pack,
    concat_ranges,
    run_start_mask,
    segment_sums,
    unpack,
)
from stagewise.llm.blocks import Blocks
from stagewise.llm.corpus import select_texts
from stagewise.llm.recompression import compute_window_cores
from stagewise.llm.tasks import MEGABYTE, Columns, map_groups

WINDOW_WORDS = 35
BLOCK_BYTES = 16 * MEGABYTE

# Annotation verdicts: the windows are duplicates, contested within the block, or contested across blocks.
_REPEATED, _CONTESTED_HERE, _CONTESTED_ELSEWHERE = range(3)

# ``start`` is a word offset within the block.
_ANNOTATION_DTYPE = np.dtype(
    [("start", "<i4"), ("windows", "<i4"), ("core", "<u8"), ("verdict", "u1")]
)
_SPAN_DTYPE = np.dtype(
    [
        ("start", "<i4"),
        ("windows", "<i4"),
        ("contested", "?"),
        ("core", "<u8"),
        ("print", "<u8"),
    ]
)
_WINDOW_DTYPE = np.dtype([("start", "<i4"), ("core", "<u8"), ("print", "<u8")])

_MESSAGE_SCHEMA = "block int, shard int, probes binary, notes binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start int, end int>>, text string"

# Maps probes to annotations, and returns the index of the probe behind each annotation.
type _Judge = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs at another position, even in the same document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` passages as half-open ranges
    of word offsets, and the remaining ``text``, with the whitespace after each retained word preserved. All
    occurrences are removed, including the first, and duplicates are detected on the original input. ``block_bytes``
    limits memory per task and does not affect the result.

    Null, empty and short texts contain no window and are left unchanged. Null and duplicate ids pass through; a
    duplicate row counts as another occurrence of its text.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    blocks = Blocks.of(select_texts(docs), block_bytes)
    span_probes = blocks.map(
        partial(_build_span_probes, window, blocks.count), _MESSAGE_SCHEMA
    )
    annotations = _resolve_probes(
        blocks.spread(span_probes, "shard"), _SPAN_DTYPE, _find_duplicate_spans
    )
    window_probes = blocks.map_with(
        annotations,
        partial(_build_window_probes, window, blocks.count),
        _MESSAGE_SCHEMA,
    )
    duplicates = _resolve_probes(
        blocks.spread(window_probes, "shard"), _WINDOW_DTYPE, _find_duplicate_windows
    )
    return blocks.map_with(
        duplicates, partial(_deduplicate_block, window), _RESULT_SCHEMA
    )


def _build_span_probes(window: int, shards: int, block: pa.Table) -> Columns:
    """Emit one span per core as a probe, and annotate the block's local duplicates and each core's other spans."""
    spans = np.concatenate(
        [
            _build_spans(words, offset, window)
            for _, words, offset in _iter_block_slices(block)
        ]
    )
    spans = spans[np.lexsort((spans["print"], spans["core"]))]
    distinct = run_start_mask(spans["core"], spans["print"])
    duplicates = spans[_is_duplicated(distinct)]
    spans = spans[distinct]
    first_of_core = run_start_mask(spans["core"])
    spans["contested"] |= _is_duplicated(first_of_core)
    annotations = _merge_repeated_ranges(
        duplicates["start"], duplicates["windows"]
    ), _annotate_spans(spans[~first_of_core], _CONTESTED_HERE)
    return _build_shard_messages(
        block, spans[first_of_core], "core", shards, np.concatenate(annotations)
    )


def _find_duplicate_spans(probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark identical spans as duplicates. For contested cores, flag each distinct span once for window comparison."""
    order = np.lexsort((probes["print"], probes["core"]))
    probes = probes[order]
    is_new_core = run_start_mask(probes["core"])
    is_new_span = run_start_mask(probes["core"], probes["print"])
    core_ids = np.cumsum(is_new_core) - 1
    has_contested_core = (
        np.bincount(core_ids, probes["contested"] | (is_new_span & ~is_new_core))[
            core_ids
        ]
        > 0
    )
    is_duplicate = _is_duplicated(is_new_span)
    needs_comparison = probes["contested"] | (has_contested_core & is_new_span)
    verdicts = np.where(
        _is_duplicated(is_new_core), _CONTESTED_ELSEWHERE, _CONTESTED_HERE
    )[needs_comparison]
    resolved = _records(
        _ANNOTATION_DTYPE,
        start=probes["start"][is_duplicate],
        windows=probes["windows"][is_duplicate],
        verdict=_REPEATED,
    )
    annotations = np.concatenate(
        (resolved, _annotate_spans(probes[needs_comparison], verdicts))
    )
    return annotations, np.concatenate((order[is_duplicate], order[needs_comparison]))


def _build_window_probes(
    window: int, shards: int, block: pa.Table, answers: pa.Table
) -> Iterator[Columns]:
    """Compare contested windows locally, and emit one probe per distinct window that may occur in another block."""
    annotations = _read_sorted_annotations(answers)
    resolved = annotations[annotations["verdict"] == _REPEATED]
    contested = annotations[annotations["verdict"] != _REPEATED]
    starts = concat_ranges(contested["start"], contested["windows"])
    span_ids = segment_ids(contested["windows"])
    windows = _records(_WINDOW_DTYPE, start=starts, core=contested["core"][span_ids])
    for _, words, offset in _iter_block_slices(block):
        batch_slice = slice(
            *np.searchsorted(starts, [offset, offset + len(words.starts)])
        )
        windows["print"][batch_slice] = compute_fingerprints(
            words.hashes(),
            starts[batch_slice] - offset,
            starts[batch_slice] - offset + window,
        )

    is_cross_block = np.isin(
        contested["core"],
        annotations["core"][annotations["verdict"] == _CONTESTED_ELSEWHERE],
    )
    order = _argsort_windows(windows)
    windows = windows[order]
    distinct = run_start_mask(windows["core"], windows["print"])
    duplicate_starts = windows["start"][_is_duplicated(distinct)]
    duplicate_ranges = _merge_repeated_ranges(
        np.append(resolved["start"], duplicate_starts),
        np.append(resolved["windows"], np.ones_like(duplicate_starts)),
    )
    yield _build_shard_messages(
        block,
        windows[distinct & is_cross_block[span_ids[order]]],
        "print",
        shards,
        duplicate_ranges,
    )


def _find_duplicate_windows(probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = _argsort_windows(probes)
    duplicate_indices = order[
        _is_duplicated(run_start_mask(probes["core"][order], probes["print"][order]))
    ]
    return (
        _records(
            _ANNOTATION_DTYPE,
            start=probes["start"][duplicate_indices],
            windows=1,
            verdict=_REPEATED,
        ),
        duplicate_indices,
    )


def _deduplicate_block(
    window: int, block: pa.Table, answers: pa.Table
) -> Iterator[Columns]:
    annotations = _read_sorted_annotations(answers)
    starts = annotations["start"]
    ends = annotations["start"] + annotations["windows"] + window - 1
    removal_mask = arrays.interval_mask(ends.max(initial=0), starts, ends)
    for batch, words, offset in _iter_block_slices(block):
        batch_mask = removal_mask[offset : offset + len(words.starts)]
        yield {"doc_id": batch["doc_id"]} | _remove_words(
            words, np.pad(batch_mask, (0, len(words.starts) - len(batch_mask)))
        )


def _remove_words(words: Words, removal_mask: np.ndarray) -> dict:
    starts, ends = arrays.find_runs(removal_mask, words.bounds)
    bounds = np.searchsorted(starts, words.bounds)
    doc_indices = segment_ids(np.diff(bounds))
    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[ends], words.edges[doc_indices + 1]
        )
        - byte_starts
    )
    passages = pa.StructArray.from_arrays(
        [starts - words.bounds[doc_indices], ends - words.bounds[doc_indices]],
        ["start", "end"],
    )
    return {
        "n_words": np.diff(words.bounds),
        "n_removed": segment_sums(ends - starts, bounds),
        "removed": pa.ListArray.from_arrays(bounds, passages),
        "text": pack(
            np.delete(words.data, concat_ranges(byte_starts, byte_lengths)),
            words.edges - lengths_to_bounds(byte_lengths)[bounds],
        ),
    }


def _iter_block_slices(block: pa.Table) -> Iterator[tuple[pa.RecordBatch, Words, int]]:
    """Yield each slice of a block with its words and word offset. Sorting keeps offsets consistent across passes."""
    offset = 0
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    for batch in arrays.slice_batches(sorted_block.to_batches(), "text", MEGABYTE):
        words = Words.of(batch["text"])
        yield batch, words, offset
        offset += len(words.starts)


def _build_spans(words: Words, offset: int, window: int) -> np.ndarray:
    hashes = words.hashes()
    windows_per_doc = np.maximum(np.diff(words.bounds) - window + 1, 0)
    starts = concat_ranges(words.bounds[:-1], windows_per_doc)
    cores = compute_window_cores(hashes, window)[starts]
    fingerprints = compute_fingerprints(hashes, starts, starts + window)
    bounds = np.flatnonzero(
        np.append(run_start_mask(segment_ids(windows_per_doc), cores), True)
    )
    first_windows = bounds[:-1]
    window_counts = np.diff(bounds)
    # A span may be periodic if two of its windows share the upper 32 bits of their fingerprint.
    window_keys = np.sort(
        segment_ids(window_counts) << 32 | (fingerprints >> 32).view(np.int64)
    )
    maybe_periodic = (
        np.bincount(
            window_keys[~run_start_mask(window_keys)] >> 32,
            minlength=len(window_counts),
        )
        > 0
    )
    key_fields = {
        "core": cores[first_windows],
        "print": segment_sums(fingerprints, bounds),
    }
    return _records(
        _SPAN_DTYPE,
        start=offset + starts[first_windows],
        windows=window_counts,
        contested=maybe_periodic,
        **key_fields,
    )


def _build_shard_messages(
    block: pa.Table,
    probes: np.ndarray,
    shard_key: str,
    shards: int,
    annotations: np.ndarray,
) -> Columns:
    """Partition probes by ``shard_key`` into one row per shard, and add a row with the block's local annotations."""
    block_id = block["block"][0].as_py()
    destinations, payloads = _serialize_by_destination(
        probes, (probes[shard_key] % np.uint64(shards)).astype(np.int64)
    )
    return {
        "block": [block_id] * (len(destinations) + 1),
        "shard": [*destinations, block_id],
        "probes": [*payloads, b""],
        "notes": [b""] * len(destinations) + [annotations.tobytes()],
    }


def _resolve_probes(
    messages: DataFrame, probe_dtype: np.dtype, resolver: _Judge
) -> DataFrame:
    """Return the annotations (``notes``) per ``block``: all shard responses to its probes, plus its local ones."""

    def resolve_shard(shard: pa.Table) -> Columns:
        data, bounds = unpack(shard["probes"].combine_chunks())
        annotations, probe_indices = resolver(data.view(probe_dtype))
        source_blocks = np.repeat(
            shard["block"].to_numpy(), np.diff(bounds) // probe_dtype.itemsize
        )
        destinations, payloads = _serialize_by_destination(
            annotations, source_blocks[probe_indices]
        )
        passthrough = shard.filter(np.diff(bounds) == 0)
        return {
            "block": destinations + passthrough["block"].to_pylist(),
            "notes": payloads + passthrough["notes"].to_pylist(),
        }

    return map_groups(
        messages, ["task", "shard"], resolve_shard, "block int, notes binary"
    )


def _serialize_by_destination(
    records: np.ndarray, destinations: np.ndarray
) -> tuple[list[int], list[bytes]]:
    order = np.argsort(destinations, kind="stable")
    bounds = np.flatnonzero(np.append(run_start_mask(destinations[order]), True))
    payloads = pack(records[order].view(np.uint8), bounds * records.itemsize)
    return destinations[order[bounds[:-1]]].tolist(), payloads.to_pylist()


def _records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    records = np.zeros(len(fields["start"]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _annotate_spans(spans: np.ndarray, verdict: np.ndarray | int) -> np.ndarray:
    return _records(
        _ANNOTATION_DTYPE,
        verdict=verdict,
        **{name: spans[name] for name in ("start", "windows", "core")},
    )


def _merge_repeated_ranges(starts: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent window ranges and annotate each merged range as a duplicate."""
    mask = arrays.interval_mask(
        (starts + window_counts).max(initial=0), starts, starts + window_counts
    )
    run_starts, run_ends = arrays.find_runs(mask, np.array([0, len(mask)]))
    return _records(
        _ANNOTATION_DTYPE,
        start=run_starts,
        windows=run_ends - run_starts,
        verdict=_REPEATED,
    )


def _read_sorted_annotations(answers: pa.Table) -> np.ndarray:
    annotations = unpack(answers["notes"].combine_chunks())[0].view(_ANNOTATION_DTYPE)
    return annotations[np.argsort(annotations["start"])]


def _argsort_windows(windows: np.ndarray) -> np.ndarray:
    return np.argsort(
        arrays.combine_hashes(windows["core"], windows["print"]), kind="stable"
    )


def _is_duplicated(is_run_start: np.ndarray) -> np.ndarray:
    """Given the run-start mask of a sorted array, flag every entry whose value occurs more than once."""
    return ~(is_run_start & np.roll(is_run_start, -1))
