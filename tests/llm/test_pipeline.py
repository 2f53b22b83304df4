"""Test the pipeline end to end on known cases, and every operator and stage on empty and dirty input."""

import pytest
from pyspark.sql.functions import col, concat, lit, when

import corpus_pipeline
from stagewise.llm import queries
from stagewise.llm.bpe import BytePairCodec, encode_documents
from stagewise.llm.exact_duplicates import find_exact_duplicates
from stagewise.llm.near_duplicates import find_near_duplicates
from stagewise.llm.pii import find_personal_data
from stagewise.llm.quality import judge_quality
from stagewise.llm.repeated_passages import remove_repeated_passages
from stagewise.llm.scoring import score_documents
from stagewise.llm.token_files import read_token_files, write_token_files
from stagewise.llm.tokenizing import tokenizer_path
from stagewise.sources.scratch import new_scratch_path, stash
from tests.llm.samples import corpus, replace_random_words, generate_text
from tests.support.failures import assert_recovers_from_shuffle_loss

CONFLICTING_COLUMNS = "kept row row_key text_hash copy masked digest class_id keep_id train block queue ids key a.b".split()
IDS = [None, None, 1, 1, 2, 2, 3, 4, 5]


def through_token_files(docs):
    path = new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, queries.word_encoder(docs.sparkSession, 1))
    return read_token_files(docs.sparkSession, path)


def byte_pair_ids(docs):
    return encode_documents(
        docs,
        BytePairCodec.load(docs.sparkSession, tokenizer_path(queries.BYTE_TOKENIZER)),
    )


def first_pieces(docs):
    return corpus_pipeline.packing(docs.sparkSession, docs, "").filter("start = 0")


@pytest.fixture(scope="module")
def untidy(spark):
    """Build a corpus with nulls in every document column, duplicate rows and IDs, and invalid UTF-8.

    It also has extra columns whose names collide with the operators' internal columns.
    """
    texts = [
        None,
        generate_text(1, 50),
        generate_text(2, 50),
        generate_text(2, 50),
        generate_text(3, 50),
        generate_text(4, 50),
        "",
        None,
        generate_text(5, 50),
    ]
    docs = corpus(spark, texts, IDS, sources=[None, "web", "web", "web"])
    malformed_text = when(
        col("doc_id") == 5, concat("text", lit(b" \xff\xc3").cast("string"))
    ).otherwise(col("text"))
    return stash(
        docs.withColumns(
            {"text": malformed_text} | dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
        )
    )


@pytest.mark.parametrize(
    "operator",
    [
        judge_quality,
        first_pieces,
        score_documents,
        find_near_duplicates,
        remove_repeated_passages,
        find_exact_duplicates,
        byte_pair_ids,
        through_token_files,
        find_personal_data,
    ],
)
def test_operators_return_one_row_per_input_row_and_handle_empty_input(
    untidy, operator
):
    result_df = operator(untidy)
    empty_result_df = operator(untidy.limit(0))
    assert (
        sorted(
            (row.doc_id for row in result_df.collect()), key=lambda doc_id: doc_id or 0
        )
        == IDS
    )
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )


@pytest.mark.parametrize(
    ("name", "left"),
    [
        ("quality_rules", [None, 1, 1, 2, 2, 5]),
        ("exact_dedup", [None, 1, 2, 2, 4, 5]),
        ("near_dedup", [None, 1, 2, 2, 3, 5]),
        ("pii", IDS),
    ],
)
def test_stages_preserve_input_columns(spark, untidy, name, left):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, untidy, "")
    rows = result_df.collect()
    assert result_df.dtypes == untidy.dtypes and set(rows) <= set(untidy.collect())
    assert sorted((row.doc_id for row in rows), key=lambda doc_id: doc_id or 0) == left
    assert stage(spark, untidy.limit(0), "").collect() == []


@pytest.mark.parametrize(
    "operator", [find_exact_duplicates, remove_repeated_passages, first_pieces]
)
def test_operators_recover_from_lost_shuffle_output(spark, operator, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_recovers_from_shuffle_loss(
        operator(
            corpus(
                spark,
                [generate_text(seed % 70, 60) for seed in range(100)],
                partitions=6,
            )
        )
    )


def test_pipeline_applies_every_stage(spark, tmp_path, word_ids):
    clean_text, duplicate_text, near_duplicate_text, pii_text = (
        generate_text(seed, 300) for seed in range(4)
    )
    # The email address is synthetic.
    texts = [
        clean_text,
        "too short",
        duplicate_text,
        duplicate_text,
        near_duplicate_text,
        replace_random_words(near_duplicate_text, 1, 1),
        f"{pii_text} ann@example.org",
    ]
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    tokens_by_id = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        tokens_by_id.setdefault(piece.doc_id, []).extend(
            memoryview(piece.ids).cast("I")
        )
    expected_texts = {
        0: clean_text,
        3: duplicate_text,
        4: near_duplicate_text,
        6: f"{pii_text} [EMAIL]",
    }
    assert tokens_by_id == {
        doc_id: [*word_ids(text), 2] for doc_id, text in expected_texts.items()
    }
