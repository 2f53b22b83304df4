"""Test that sequence packing is lossless and that every sequence follows the source mixture weights."""

import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagewise.llm import queries
from stagewise.llm.packing import WeightedRoundRobin, assemble_sequences, pack_documents
from tests.llm.samples import corpus, generate_text, read_texts_by_id
from tests.support.compare import assert_same_rows


def validate_contiguous_lengths(pieces, group_col, offset_col):
    """Return the length of each document or sequence, asserting that its pieces have no gaps or overlaps."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == lengths[piece[group_col]] and piece.length > 0
        lengths[piece[group_col]] += piece.length
    return dict(sorted(lengths.items()))


def test_query_packs_documents_losslessly(spark, corpus_dir, word_ids):
    tokens_by_id = {
        doc_id: np.array([*word_ids(text), 2], "<u4")
        for doc_id, text in read_texts_by_id(corpus_dir).items()
    }
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert validate_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_id.items()
    }
    for piece in pieces:
        tokens = tokens_by_id[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(tokens[piece.start :][: piece.length]),
            len(tokens),
        )
    sequence_lengths = validate_contiguous_lengths(pieces, "sequence_id", "offset")
    *full_lengths, last_length = sequence_lengths.values()
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and set(full_lengths) == {4096}
        and last_length <= 4096
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 3_000), st.floats(1e-4, 50)), min_size=1, max_size=8
    ),
    st.integers(8, 200),
)
def test_schedule_fills_every_sequence_and_assigns_every_token(queues, length):
    totals, weights = map(np.array, zip(*queues, strict=True))
    schedule = WeightedRoundRobin(totals, weights, length)
    sequence_ids = np.arange(totals.sum() // length + 3)
    served = schedule.served(sequence_ids)
    assert (served.sum(axis=1) == np.minimum(sequence_ids * length, totals.sum())).all()
    assert (np.diff(served, axis=0) >= 0).all() and (served[-1] == totals).all()
    for queue, total in enumerate(totals):
        actual = np.searchsorted(served[:, queue], np.arange(total), side="right") - 1
        estimated = schedule.sequence_near(
            np.full(total + 1, queue), np.arange(total + 1)
        )
        assert (estimated[:-1] - 2 <= actual).all() and (
            actual <= estimated[1:] + 1
        ).all()


def test_deficit_carryover_prevents_mixture_drift_over_billions_of_sequences():
    weights = np.array([0.6001, 0.2999, 0.0937, 0.0063])
    sequence_ids = 7_000_000_000 + np.arange(1_000)
    served = WeightedRoundRobin(
        (weights * 4e13).astype(np.int64), weights, 4096
    ).served(sequence_ids)
    assert np.abs(served - sequence_ids[:, None] * 4096 * weights).max() < len(weights)
    assert (served.sum(axis=1) == sequence_ids * 4096).all()


def test_sequences_follow_mixture_weights_regardless_of_partitioning(spark):
    texts = [generate_text(seed, 30 + seed) for seed in range(90)]
    encoder = queries.word_encoder(spark, 2)
    mixture = {"web": 5, "books": 3, None: 2}
    single_partition_pieces, multi_partition_pieces = (
        pack_documents(
            corpus(spark, texts, partitions=num_partitions), encoder, 101, mixture
        ).collect()
        for num_partitions in (1, 7)
    )
    assert_same_rows(single_partition_pieces, multi_partition_pieces)
    last_books_sequence_id = max(
        piece.sequence_id
        for piece in single_partition_pieces
        if piece.source == "books"
    )
    for sequence_id, pieces in groupby(
        sorted(single_partition_pieces, key=lambda piece: piece.sequence_id),
        lambda piece: piece.sequence_id,
    ):
        num_web_tokens = sum(piece.length for piece in pieces if piece.source == "web")
        if sequence_id < last_books_sequence_id:
            assert num_web_tokens == pytest.approx(101 * 5 / 10, abs=3)
        elif last_books_sequence_id < sequence_id < last_books_sequence_id + 5:
            assert num_web_tokens == pytest.approx(101 * 5 / 7, abs=3)


def test_assembles_sequences_with_nulls_and_duplicate_rows(spark, word_ids):
    docs = corpus(spark, ["b c d", None, "b c d", "a"], [4, 9, 4, None], sources=[None])
    pieces_df = pack_documents(docs, queries.word_encoder(spark, 2), length=4)
    rows = (
        assemble_sequences(pieces_df, pad_id=70_000, length=4)
        .orderBy("sequence_id")
        .collect()
    )
    token_ids = np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist()
    assert token_ids == [
        *word_ids("a"),
        2,
        *word_ids("b c d"),
        2,
        *word_ids("b c d"),
        2,
        2,
        70_000,
    ]
    assert [row.piece_lengths for row in rows] == [[2, 2], [2, 2], [2, 1]]


def test_sources_share_queue_when_source_count_exceeds_sequence_length(spark):
    docs = corpus(spark, ["a b"] * 400, sources=[f"site {i}" for i in range(400)])
    pieces = pack_documents(docs, queries.word_encoder(spark, 2), length=100).collect()
    assert validate_contiguous_lengths(
        pieces, "sequence_id", "offset"
    ) == dict.fromkeys(range(12), 100)
