"""Test near-duplicate clusters against an all-pairs comparison, and signatures against weighted Jaccard similarity."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stagewise.llm import darts, queries
from stagewise.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.samples import (
    corpus,
    replace_random_words,
    lowercase_ascii,
    generate_text,
    read_texts_by_id,
    words,
)
from tests.support.compare import assert_same_rows


def weighted_shingles(text):
    tokens = words(lowercase_ascii(text))
    counts = Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def reference_duplicate_clusters(texts_by_id):
    shingles_by_id = {
        doc_id: weighted_shingles(text) for doc_id, text in texts_by_id.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_id.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts_by_id}
    for left_id, right_id in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if (
            clusters[left_id] is not clusters[right_id]
            and jaccard(shingles_by_id[left_id], shingles_by_id[right_id]) >= 0.8
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


def test_query_matches_reference_clusters(spark, corpus_dir):
    assert_same_rows(
        queries.near_duplicate_classes(spark, corpus_dir),
        reference_duplicate_clusters(read_texts_by_id(corpus_dir)),
    )


def test_clusters_are_complete_when_buckets_exceed_block_size(spark):
    original = generate_text("original", 200)
    passage = generate_text("passage", 150)
    variants = [
        replace_random_words(original, seed, 1 + seed % 6) for seed in range(150)
    ]
    shared_prefix_texts = [f"{passage} {generate_text(seed, 25)}" for seed in range(60)]
    near_duplicates = [
        replace_random_words(text, 500 + seed, 1)
        for seed, text in enumerate(shared_prefix_texts[::6] + variants[5::24])
    ]
    edit_chain = [generate_text("chain", 200)]
    for seed in range(700, 712):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 3))
    texts = variants + shared_prefix_texts + near_duplicates + edit_chain
    random.Random(4).shuffle(texts)
    result_df = find_near_duplicates(corpus(spark, texts), block_bytes=50_000).drop(
        "text_hash"
    )
    assert_same_rows(result_df, reference_duplicate_clusters(dict(enumerate(texts))))


def test_threshold_is_inclusive_and_edge_case_rows_are_deduplicated(spark):
    base_words = [f"w{i}" for i in range(104)]
    other_words = [f"v{i}" for i in range(104)]
    word_lists = [
        base_words,
        base_words[:84],
        other_words,
        other_words[:83],
        ["a", "b"],
        ["a", "b"],
        ["A", "b"],
        ["lonely"],
        [],
    ]
    docs = corpus(
        spark, [*map(" ".join, word_lists), None], [1, 2, 3, 4, 5, 5, None, None, 8, 9]
    )
    assert_same_rows(
        drop_near_duplicates(docs).select("doc_id"),
        [(1,), (3,), (4,), (5,), (None,), (8,)],
    )


def test_similarity_matrix_matches_weighted_jaccard():
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(25)]
    expected = [
        [jaccard(weighted_shingles(left), weighted_shingles(right)) for right in texts]
        for left in texts
    ]
    assert np.allclose(SimilarityConfig().matrix(pa.array(texts)), expected)


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1), (3, 0.05), (40, 30), (20_000, 1)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    element_ids = np.tile(rng.integers(0, 2**63, elements).astype(np.uint64), 2)
    weights = scale * (0.1 + rng.exponential(size=(2, elements)))
    left, right = darts.compute_signatures(
        element_ids, weights.ravel(), np.array([0, elements, 2 * elements]), 4_096
    )
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    unbatched = darts.compute_signatures(
        element_ids[:elements], weights[0], np.array([0, elements]), 4_096
    )
    assert np.array_equal(unbatched[0], left)
