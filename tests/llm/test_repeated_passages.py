"""Test repeated passage removal against reference SQL and a brute-force count of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pytest

from stagewise.llm import queries, queries_sql
from stagewise.llm.arrays import mix64, run_start_mask
from stagewise.llm.recompression import compute_window_cores
from stagewise.llm.repeated_passages import remove_repeated_passages
from tests.llm.samples import corpus, read_texts_by_id, words
from tests.support.compare import assert_same_rows, get_physical_plan


def generate_repetitive_sequence(rng, alphabet_size, min_length, history):
    """Generate a mix of random symbols, runs, periodic segments and segments copied from ``history``.

    The result is also appended to ``history`` in place, so later calls can copy from it.
    """
    symbols = []
    while len(symbols) < min_length:
        start = rng.randrange(len(history) + 1)
        size = rng.randint(1, 70)
        pattern = rng.choices(
            range(alphabet_size), k=rng.choice([1, 2, 3, 7, 70, 70, 70])
        )
        symbols += (
            history[start : start + size]
            if rng.random() < 0.4
            else (pattern * size)[:size]
        )
    history += symbols
    return symbols


def reference_passage_removal(texts, width):
    tokens_by_doc = [words(text) for text in texts]
    windows_by_doc = [
        [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
        for tokens in tokens_by_doc
    ]
    window_counts = Counter(window for windows in windows_by_doc for window in windows)
    for tokens, windows in zip(tokens_by_doc, windows_by_doc, strict=True):
        removed_positions = {
            i + offset
            for i, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(width)
        }
        yield sorted(removed_positions), [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]


def test_query_matches_reference_sql(spark, corpus_dir, corpus_sql):
    assert_same_rows(
        queries.passage_removals(spark, corpus_dir),
        corpus_sql(queries_sql.PASSAGE_REMOVALS),
    )


@pytest.mark.parametrize("width", [1, 2, 9, 35, 64])
@pytest.mark.parametrize("alphabet", [2, 5, 1_000])
def test_equal_windows_have_equal_cores_regardless_of_context(width, alphabet):
    rng = random.Random(width)
    history = []
    core_by_window = {}
    for length in [0, 1, width, *[width + 30] * 100, 8_000]:
        symbols = generate_repetitive_sequence(rng, alphabet, length, history)
        cores = compute_window_cores(
            mix64(np.array(symbols, np.uint64) + np.uint64(1)), width
        )
        for i in range(len(symbols) - width + 1):
            assert (
                core_by_window.setdefault(tuple(symbols[i : i + width]), cores[i])
                == cores[i]
            )


def test_most_adjacent_windows_share_a_core():
    assert (
        run_start_mask(
            compute_window_cores(mix64(np.arange(1, 50_000, dtype=np.uint64)), 35)
        ).mean()
        < 0.15
    )


@pytest.mark.parametrize("block_bytes", [1_000, 10**9])
@pytest.mark.parametrize(
    ("width", "alphabet"), [(35, 2), (35, 500), (6, 12), (1, 50_000)]
)
def test_removes_overlapping_periodic_and_nested_repeats(
    spark, width, alphabet, block_bytes
):
    rng, history = random.Random(alphabet), []
    texts = [
        " ".join(
            map(
                str,
                generate_repetitive_sequence(
                    rng, alphabet, rng.randint(0, 300), history
                ),
            )
        )
        for _ in range(150)
    ]
    texts += texts[:3] * 20
    rows = sorted(
        remove_repeated_passages(
            corpus(spark, texts, partitions=5), width, block_bytes
        ).collect()
    )
    actual = [
        ([i for span in row.removed for i in range(*span)], words(row.text))
        for row in rows
    ]
    assert actual == list(reference_passage_removal(texts, width))


def test_handles_blocks_read_in_multiple_slices(spark):
    rng, history = random.Random(1), []
    texts = [
        " ".join(
            f"{word:0300}"
            for word in generate_repetitive_sequence(rng, 5_000, 900, history)
        )
        for _ in range(60)
    ]
    rows = sorted(
        remove_repeated_passages(corpus(spark, texts))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert [row.n_removed for row in rows] == [
        len(removed_positions)
        for removed_positions, _ in reference_passage_removal(texts, 35)
    ]


def test_preserves_remaining_whitespace_and_respects_document_boundaries(spark):
    docs = corpus(
        spark,
        [" é\n\na b c\tend\n", "x a  b\nc", "a b", "c a", "d e f", "d e f"],
        [1, 2, 3, None, 5, 5],
        1,
    )
    result_df = remove_repeated_passages(docs, 3).select("doc_id", "n_removed", "text")
    assert_same_rows(
        result_df,
        [
            (1, 3, " é\n\nend\n"),
            (2, 3, "x "),
            (3, 0, "a b"),
            (None, 0, "c a"),
            *[(5, 3, "")] * 2,
        ],
    )


def test_texts_are_shuffled_once(spark, sample_dir, no_broadcasts):
    result_df = queries.passage_removals(spark, sample_dir)
    assert len(result_df.collect()) == len(
        read_texts_by_id(sample_dir)
    ) and "ReusedExchange" in get_physical_plan(result_df)
