"""Pack documents into training sequences that each match the target mixture of sources.

Each source is a queue of tokens, with documents ordered by id. Queues are scheduled by deficit round-robin, with
one turn each per sequence. On its turn a queue is credited its quantum (its share of the sequence length), emits
that many whole tokens, and carries the fractional remainder to the next sequence as its deficit. When a queue is
exhausted, its quantum is redistributed among the others.

The deficits before any sequence can be computed from the sequence id alone. Each task can therefore resume the
global schedule at its documents' queue offsets, and the result is independent of partitioning.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from stagewise.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    pack,
    concat_ranges,
    unpack,
)
from stagewise.llm.corpus import text_hash, select_texts
from stagewise.llm.tasks import Columns, map_slices
from stagewise.llm.tokenizing import ID_TYPE, Encoder
from stagewise.operators.ordering import RunningSum, in_order
from stagewise.sources.scratch import stash_measured

SEQUENCE_LENGTH = 4096
MIN_QUANTUM = 32

_TOKENS_SCHEMA = (
    "doc_id long, text_hash long, source string, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_MAX_CELLS_PER_CHUNK = 1 << 17


class WeightedRoundRobin:
    """Schedule that serves queues of ``totals`` tokens in the given order, in proportion to ``weights``."""

    def __init__(self, totals: np.ndarray, weights: np.ndarray, length: int):
        if len(totals) > length:
            raise ValueError(
                f"Sequences of {length} tokens cannot serve {len(totals)} queues."
            )
        self.totals, self.length = totals, length
        self.quanta = np.maximum(length * weights / weights.sum(), 1)
        # The number of quanta after which each queue is exhausted, and the number of sequences filled by then.
        self._dry_at = np.concatenate(([0], np.sort(totals / self.quanta)))
        sequences_filled = [
            np.minimum(totals, num_quanta * self.quanta).sum() / length
            for num_quanta in self._dry_at
        ]
        self._filled = np.maximum.accumulate(sequences_filled)

    def served(self, sequence_ids: np.ndarray) -> np.ndarray:
        """Return the cumulative tokens emitted by each queue (column) before each of ``sequence_ids`` (row).

        The deficits sum to fewer slots than there are queues. To avoid padding, the first queues fill those
        slots by borrowing from their next turn.
        """
        credited = self._earned(sequence_ids)
        next_turn = self._earned(sequence_ids + 1) - credited
        free_slots = np.minimum(
            sequence_ids * self.length, self.totals.sum()
        ) - credited.sum(axis=1)
        return credited + np.clip(
            free_slots[:, None] - (np.cumsum(next_turn, axis=1) - next_turn),
            0,
            next_turn,
        )

    def turns(self, queue_idx: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Return three rows giving the queue start, queue end and sequence offset of each (queue, sequence) turn."""
        turns = np.empty((3, len(queue_idx)), np.int64)
        chunk_size = _MAX_CELLS_PER_CHUNK // len(self.totals) + 1
        for chunk in (
            slice(i, i + chunk_size) for i in range(0, len(queue_idx), chunk_size)
        ):
            unique_ids, row_idx = np.unique(sequence_ids[chunk], return_inverse=True)
            start, end = self.served(unique_ids), self.served(unique_ids + 1)
            offset = np.cumsum(end - start, axis=1) - (end - start)
            turns[:, chunk] = [
                table[row_idx, queue_idx[chunk]] for table in (start, end, offset)
            ]
        return turns

    def sequence_near(self, queue_idx: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the sequence where each queue's credit reaches ``positions``. It may emit one sequence earlier."""
        return np.interp(
            positions / self.quanta[queue_idx], self._dry_at, self._filled
        ).astype(np.int64)

    def _earned(self, sequence_ids: np.ndarray) -> np.ndarray:
        num_quanta = np.interp(sequence_ids, self._filled, self._dry_at)
        num_quanta[sequence_ids * self.length >= self.totals.sum()] = np.inf
        return np.minimum(self.totals, num_quanta[:, None] * self.quanta).astype(
            np.int64
        )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    length: int = SEQUENCE_LENGTH,
    mixture: Mapping[str | None, float] | None = None,
    min_quantum: int = MIN_QUANTUM,
) -> DataFrame:
    """Split documents into pieces that fill sequences of ``length`` tokens. ``docs`` also needs a ``source`` column.

    Returns one row per piece: ``doc_id``, ``source``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its token ``ids``. Every token belongs to
    exactly one piece, and every sequence except the last is full.

    ``mixture`` maps sources to positive weights. Unlisted sources, including null, share a default queue whose weight
    is keyed by ``None``; a queue with no weight gets a quantum of one token. By default, sources are weighted by their
    share of the corpus, and those whose quantum would be below ``min_quantum`` tokens go to the default queue.

    A null or empty text is encoded as just the end token. Rows with null ids sort first in their queue, and
    duplicate rows are each packed.
    """
    if mixture is not None and not all(weight > 0 for weight in mixture.values()):
        raise ValueError("The weights of a mixture must be positive.")
    texts = select_texts(docs, text_hash(), col("source").cast("string"))
    encoded = map_slices(texts, partial(_tokenize, encoder), _TOKENS_SCHEMA)
    tokens, corpus_stats = stash_measured(
        encoded.withColumn("row", monotonically_increasing_id()), n=F.sum("doc_tokens")
    )
    if mixture is None:
        mixture = _count_tokens_by_source(
            tokens, corpus_stats["n"] or 0, min_quantum / length
        )

    queue_col = when(
        col("source").isin([name for name in mixture if name is not None]),
        col("source"),
    )
    queued_docs = tokens.select(
        "row", "doc_id", "text_hash", "doc_tokens", queue_col.alias("queue")
    )
    queue_totals = dict(queued_docs.groupBy("queue").agg(F.sum("doc_tokens")).collect())
    queue_names = sorted(
        queue_totals, key=lambda name: (-mixture.get(name, 0), name is None, name)
    )
    weights = np.array(
        [mixture.get(name, np.finfo(float).tiny) for name in queue_names], float
    )
    schedule = WeightedRoundRobin(
        np.array([queue_totals[name] for name in queue_names], np.int64),
        weights,
        length,
    )

    queue_offsets = in_order(
        queued_docs,
        ["queue"],
        ["doc_id", "text_hash", "row"],
        queue_end=RunningSum("doc_tokens"),
    )
    with_offsets = tokens.join(
        queue_offsets.select("row", "queue", "queue_end").hint("shuffle_hash"), "row"
    )
    return map_slices(
        with_offsets,
        partial(_split_into_pieces, schedule, queue_names, encoder.dtype),
        _PIECES_SCHEMA,
        column="ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return each sequence's ``sequence_id``, ``ids`` padded to ``length`` and attention-mask ``piece_lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        token_ids, length * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def _count_tokens_by_source(
    tokens: DataFrame, total_tokens: int, min_share: float
) -> dict[str | None, float]:
    """Count tokens by source. At most ``1 / min_share`` sources get their own key; the rest go under ``None``."""
    source_counts = (
        tokens.filter("source IS NOT NULL")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    large_source_counts = dict(
        source_counts.filter(col("tokens") >= total_tokens * min_share).collect()
    )
    return large_source_counts | {
        None: total_tokens - sum(large_source_counts.values())
    }


def _tokenize(encoder: Encoder, rows: pa.RecordBatch) -> Columns:
    token_ids, bounds = encoder.encode(rows["text"])
    passthrough_cols = {name: rows[name] for name in ("doc_id", "text_hash", "source")}
    return passthrough_cols | {
        "doc_tokens": np.diff(bounds),
        "ids": pack(token_ids, bounds),
    }


def _split_into_pieces(
    schedule: WeightedRoundRobin,
    names: list[str | None],
    dtype: np.dtype,
    rows: pa.RecordBatch,
) -> Columns:
    """Split each document by intersecting its token range in the queue with that queue's scheduled turns."""
    queue_idx = pc.index_in(
        rows["queue"], pa.array(names, rows["queue"].type)
    ).to_numpy()
    doc_tokens = rows["doc_tokens"].to_numpy()
    doc_end = rows["queue_end"].to_numpy()
    doc_start = doc_end - doc_tokens
    first_sequence = np.maximum(schedule.sequence_near(queue_idx, doc_start) - 2, 0)
    num_candidates = schedule.sequence_near(queue_idx, doc_end) + 2 - first_sequence
    doc_idx, sequence_ids = segment_ids(num_candidates), concat_ranges(
        first_sequence, num_candidates
    )

    turn_start, turn_end, turn_offset = schedule.turns(queue_idx[doc_idx], sequence_ids)
    start = np.maximum(turn_start, doc_start[doc_idx])
    length = np.minimum(turn_end, doc_end[doc_idx]) - start
    offset = turn_offset + start - turn_start
    doc_idx, sequence_ids, start, offset, length = (
        values[length > 0] for values in (doc_idx, sequence_ids, start, offset, length)
    )
    return {
        "doc_id": rows["doc_id"].take(doc_idx),
        "source": rows["source"].take(doc_idx),
        "start": start - doc_start[doc_idx],
        "length": length,
        "doc_tokens": doc_tokens[doc_idx],
        "sequence_id": sequence_ids,
        "offset": offset,
        "ids": pack(
            unpack(rows["ids"])[0].view(dtype).astype(ID_TYPE),
            lengths_to_bounds(length),
        ),
    }
