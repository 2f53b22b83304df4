"""Test the unigram and PPM language models against reference implementations, and PPM on held-out documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from stagewise.llm import ppm, queries, scoring
from stagewise.llm.scoring import score_documents, train_ppm
from tests.llm.samples import (
    corpus,
    lowercase_ascii,
    edge_case_texts,
    generate_text,
    read_texts_by_id,
    words,
)
from tests.support.compare import assert_same_rows, get_physical_plan


def extract_context_byte_pairs(text, order):
    padded = b"\xff" * order + lowercase_ascii(text).encode() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_ppm_scorer(training_texts, order=4):
    counts_by_context = defaultdict(Counter)
    for text in training_texts:
        for context, symbol in extract_context_byte_pairs(text, order):
            for start in range(order + 1):
                counts_by_context[context[start:]][symbol] += 1

    def compute_probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                candidate: count
                for candidate, count in counts_by_context[context[start:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(compute_probability(*pair))
        for pair in extract_context_byte_pairs(text, order)
    )


def test_unigram_baseline_matches_reference(spark, corpus_dir):
    tokens_by_id = {
        doc_id: [*words(lowercase_ascii(text)), None]
        for doc_id, text in read_texts_by_id(corpus_dir).items()
    }
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens_by_id
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if not held_out[doc_id]
        for token in tokens
    )
    total = counts.total()

    def compute_unigram_metrics(tokens):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), total, score

    rows = queries.language_model_scores(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        [
            (doc_id, held_out[doc_id], *compute_unigram_metrics(tokens))
            for doc_id, tokens in tokens_by_id.items()
        ],
    )
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.5


def test_ppm_escapes_and_exclusion_match_reference_across_blocks(spark):
    rng = random.Random(6)
    texts = [text for text in edge_case_texts() if len(text or "") < 3_000]
    texts += ["".join(rng.choices("abcé q😀", k=60)) for _ in range(6)] + [
        "never seen: ж§"
    ]
    is_train = (col("doc_id") % 2 == 0) & (col("doc_id") < len(texts) - 1)
    scorer = reference_ppm_scorer(texts[:-1:2])
    scored_df = score_documents(
        corpus(spark, texts), is_train, block_bytes=2_000
    ).select("doc_id", "score")
    assert_same_rows(
        scored_df, [(doc_id, scorer(text)) for doc_id, text in enumerate(texts)]
    )


def test_pretrained_model_scores_unseen_prose_higher_than_noise(spark):
    training_texts = [generate_text(seed, 300) for seed in range(8)]
    unseen_text = generate_text("fresh", 100)
    texts = [
        unseen_text,
        "".join(random.Random(7).sample(unseen_text, len(unseen_text))),
    ]
    scored_df = score_documents(
        corpus(spark, texts), False, train_ppm(corpus(spark, training_texts), order=2)
    )
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert (
        scores
        == pytest.approx(
            [reference_ppm_scorer(training_texts, 2)(text) for text in texts]
        )
        and scores[0] > scores[1] / 2
    )


def test_probabilities_sum_to_one_for_each_context(spark):
    contexts = [int.from_bytes(context) << 8 for context in (b"the ", b"zzth", b"????")]
    query_ngrams = [context + symbol for context in contexts for symbol in range(256)]
    zero_counts_df = spark.createDataFrame(
        pa.table({"gram": query_ngrams, "count": [0] * len(query_ngrams)})
    )
    log_probs = dict(
        ppm.score_ngrams(
            train_ppm(corpus(spark, [generate_text(1, 500)])).counts.union(
                zero_counts_df
            )
        ).collect()
    )
    assert np.allclose(
        (10 ** np.array([log_probs[ngram] for ngram in query_ngrams]))
        .reshape(-1, 256)
        .sum(axis=1),
        1,
    )


def test_untrained_model_assigns_uniform_byte_probabilities(spark):
    scored_df = score_documents(
        corpus(spark, ["some words", None], [None, None]), lit(None).cast("boolean")
    )
    assert_same_rows(
        scored_df.select("bits_per_byte", "base_score", "n_known"), [(8.0, 0.0, 0)] * 2
    )


def test_three_passes_over_blocks_reuse_one_shuffle(
    spark, odd_corpus_dir, monkeypatch, no_broadcasts
):
    plans = []
    original_stash_measured = scoring.stash_measured

    def capture_plan_and_stash(rows, **aggregates):
        rows.collect()
        plans.append(get_physical_plan(rows).partition("Initial Plan")[0])
        return original_stash_measured(rows, **aggregates)

    monkeypatch.setattr(scoring, "stash_measured", capture_plan_and_stash)
    queries.language_model_scores(spark, odd_corpus_dir)
    assert [plan.count("ReusedExchange") for plan in plans] == [2]
