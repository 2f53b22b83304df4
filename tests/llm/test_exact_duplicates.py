"""Test exact deduplication against reference SQL, and the tries against a Counter."""

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from stagewise.llm import queries, queries_sql
from stagewise.llm.corpus import select_matching_rows, text_hash
from stagewise.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from stagewise.llm.patricia import PatriciaTrie, SpillingTrie, DuplicateTally
from stagewise.sources.scratch import stash
from tests.llm.samples import corpus, generate_text
from tests.support.compare import assert_same_rows, get_physical_plan


def add_up(held, new):
    return held._replace(copies=held.copies + new.copies)


def get_shuffle_row_counts(plan):
    """Yield the number of rows written by each shuffle in an executed plan."""
    if plan.nodeName() == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    for child_index in range(plan.children().size()):
        yield from get_shuffle_row_counts(plan.children().apply(child_index))


def test_query_matches_reference_sql(spark, corpus_dir, corpus_sql):
    assert_same_rows(
        queries.exact_duplicate_groups(spark, corpus_dir),
        corpus_sql(queries_sql.EXACT_DUPLICATE_GROUPS),
    )


@given(st.lists(st.text("ab\x00", max_size=6).map(str.encode)))
def test_trie_distinguishes_texts_despite_hash_collisions(texts):
    trie = PatriciaTrie(add_up)
    for text in texts:
        trie.add(text, DuplicateTally(b"same digest", None, 1, []))
    assert {text: tally.copies for text, tally in trie.items()} == Counter(texts)


def test_drain_restores_spilled_subtrees_and_deletes_spill_files(tmp_path):
    rng = random.Random(2)
    texts = [b"common start %d" % rng.randrange(400) for _ in range(1_500)] + [
        b"z" * 50_000
    ] * 3
    trie = SpillingTrie(add_up, 9_000, tmp_path.as_uri())
    for text in texts:
        trie.add(text, DuplicateTally(hashlib.sha256(text).digest(), 1, 1, [0]))
    assert any(tmp_path.iterdir())
    digest_counts = sorted((tally.digest, tally.copies) for tally in trie.drain())
    assert digest_counts == sorted(
        Counter(hashlib.sha256(text).digest() for text in texts).items()
    )
    assert not any(tmp_path.iterdir())


def test_finds_duplicates_in_skewed_data_when_tries_spill(spark):
    texts = [
        generate_text(0 if doc_id % 3 == 0 else doc_id % 200, 30)
        for doc_id in range(900)
    ]
    result_df = find_exact_duplicates(corpus(spark, texts), trie_bytes=5_000).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, texts.index(text), texts.count(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_select_matching_rows_shuffles_each_join_side_once(
    spark, sample_dir, no_broadcasts
):
    docs = queries.read_documents(spark, sample_dir)
    matched_df = select_matching_rows(docs, stash(docs.select("doc_id", text_hash())))
    assert get_physical_plan(matched_df).count("hashpartitioning") == 2


def test_deduplicates_rows_within_each_task_before_shuffle(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    docs = spark.range(0, 3_000, 1, 3).selectExpr(
        "bigint(NULL) AS doc_id", "'again' || (id div 3000) AS text"
    )
    matched_df = select_matching_rows(
        docs, stash(docs.select("doc_id", text_hash()).limit(1))
    )
    assert len(matched_df.collect()) == 1
    assert (
        max(get_shuffle_row_counts(matched_df._jdf.queryExecution().executedPlan()))
        == 3
    )


@pytest.mark.parametrize(
    "sources", [("web", "books", "code"), ("code", "web", "books")]
)
def test_tie_breaking_is_independent_of_row_order(spark, sources):
    docs = corpus(spark, ["a"] * 3, [1] * 3, partitions=1, sources=sources).withColumn(
        "tags", expr("map(1, 2)")
    )
    assert_same_rows(drop_exact_duplicates(docs).select("source"), [("books",)])


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = corpus(
        spark,
        ["a", "a", "a", "b", "b", "c", "c", "A"],
        [2, 2, 3, None, 7, None, None, 2],
    )
    assert_same_rows(
        drop_exact_duplicates(docs).select("doc_id", "text"),
        [(2, "a"), (7, "b"), (None, "c"), (2, "A")],
    )
