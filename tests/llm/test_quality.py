"""Test quality metrics against a Python reference, and filtering on synthetic low-quality and labelled documents."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq

from stagewise.llm import queries
from stagewise.llm.quality import QualityRule, drop_low_quality, judge_quality
from tests.llm.samples import corpus, generate_text, read_texts_by_id, words
from tests.support.compare import assert_same_rows, get_physical_plan


def reference_quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_quality_counts_match_reference(spark, corpus_dir):
    rows = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = [
        (doc_id, *reference_quality_counts(text))
        for doc_id, text in read_texts_by_id(corpus_dir).items()
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert all(
        row.kept == (not row.broken_rules) and not (row.kept and row.base_failed)
        for row in rows
    )


def test_counts_words_in_overlapping_repeated_ngrams(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=length)) for length in range(120)]
    result_df = judge_quality(corpus(spark, texts)).select("doc_id", "n_repeat_words")
    assert_same_rows(
        result_df,
        [
            (doc_id, reference_quality_counts(text)[4])
            for doc_id, text in enumerate(texts)
        ],
    )


def test_measures_very_long_text_without_truncation(spark):
    text = " ".join(map(str, [*range(500_000), *range(10)]))
    assert judge_quality(corpus(spark, [text])).select(
        "n_words", "n_repeat_words"
    ).collect() == [(500_010, 20)]


def test_each_rule_flags_only_its_own_violation(spark):
    clean_text = generate_text(1, 200)
    failing_text_by_rule = {
        "n_words": generate_text(2, 19),
        "mean_word_length": " ".join(
            word if len(word) < 4 else word * 4 for word in words(clean_text)
        ),
        "symbols_per_word": " | ".join(words(clean_text)),
        "stop_word_share": " ".join(
            word for word in words(clean_text) if len(word) > 3
        ),
        "capital_share": clean_text.upper(),
        "stutter_share": " ".join(f"{word} {word}" for word in words(clean_text)),
        "repeated_word_share": " ".join(words(clean_text) + words(clean_text)[:50]),
        "duplicate_line_share": "".join(
            f"{line}\nhome\nnext\n" for line in clean_text.split("\n")
        ),
        "bullet_line_share": "\n".join(f"- {line}" for line in clean_text.split("\n")),
        "words_per_line": "\n".join(words(clean_text)),
    }
    rows = (
        judge_quality(corpus(spark, [*failing_text_by_rule.values(), clean_text]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.broken_rules for row in rows] == [
        *([name] for name in failing_text_by_rule),
        [],
    ]


def test_custom_rule_thresholds_are_inclusive(spark):
    docs = corpus(spark, ["ja ja nee", "ja nee", "nee nee", "ja nee nee nee", None])
    rules = [QualityRule("n_words", most=3), QualityRule("stop_word_share", least=0.5)]
    assert sorted(
        row.doc_id for row in drop_low_quality(docs, rules, ["ja"]).collect()
    ) == [0, 1, 4]


def test_quality_filter_agrees_with_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    high_quality_kept = [
        row.kept for row in rows if labels.get(row.doc_id) == 1 and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in rows if labels.get(row.doc_id) == 0]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.1 * len(low_quality_kept)


def test_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = get_physical_plan(queries.quality_verdicts(spark, sample_dir))
    assert (
        not re.search("Exchange|Python|Arrow", plan)
        and "struct<doc_id:bigint,text:string>" in plan
    )
