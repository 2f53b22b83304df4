"""Test that block sizes stay bounded and block operators stay correct on a corpus skewed by duplicate rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from stagewise.llm.blocks import Blocks
from stagewise.llm.corpus import select_texts
from stagewise.llm.repeated_passages import remove_repeated_passages
from stagewise.llm.scoring import score_documents
from tests.llm.samples import corpus, generate_text
from tests.support.compare import assert_same_rows

BLOCK_BYTES = 10_000


def make_docs_with_duplicates(spark, duplicate_ids):
    """Build 200 distinct documents, plus one copy of another text for each ID in ``duplicate_ids``."""
    texts = [generate_text(seed, 40) for seed in range(200)] + [
        generate_text("repeated", 40)
    ] * len(duplicate_ids)
    return corpus(spark, texts, [*range(200), *duplicate_ids])


@pytest.mark.parametrize(
    "ids",
    [[None] * 300, [500] * 300, range(500, 800)],
    ids=["no id", "one id", "many ids"],
)
def test_duplicates_do_not_skew_block_sizes(spark, ids):
    blocks = Blocks.of(select_texts(make_docs_with_duplicates(spark, ids)), BLOCK_BYTES)
    block_stats = (
        blocks.rows.groupBy("block")
        .agg(count("*"), F.sum(octet_length("text")))
        .collect()
    )
    assert sum(num_rows for _, num_rows, _ in block_stats) == 500
    assert max(num_bytes for _, _, num_bytes in block_stats) < 2 * BLOCK_BYTES


def test_removes_repeated_passages_across_blocks(spark):
    result_df = remove_repeated_passages(
        make_docs_with_duplicates(spark, [None] * 100), block_bytes=BLOCK_BYTES
    )
    assert_same_rows(
        result_df.select("doc_id", "n_removed"),
        [(doc_id, 0) for doc_id in range(200)] + [(None, 40)] * 100,
    )


def test_scores_are_independent_of_block_size(spark):
    docs = make_docs_with_duplicates(spark, [500] * 100)
    assert_same_rows(
        score_documents(docs, block_bytes=BLOCK_BYTES), score_documents(docs)
    )
