"""Shared corpus and tokenizer fixtures."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stagewise.llm.queries import WORD_TOKENIZER
from stagewise.llm.tokenizing import tokenizer_path
from tests.llm import samples


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Write a corpus of null, empty, very long, repetitive and duplicate texts with sparse, unordered IDs."""
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = samples.edge_case_texts()
    ids = [(i * 37 % 101 - 5) * 2**33 + i for i in range(len(texts))]
    urls = [
        None,
        "http://example.org/a\r\nWARC-Type: forged",
        *(f"http://example.org/é/{page_id}" for page_id in ids[2:]),
    ]
    pq.write_table(samples.table(texts, ids), output_dir / "documents.parquet")
    pq.write_table(
        pa.table({"page_id": ids, "url": urls, "html": texts}),
        output_dir / "pages.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request):
    """Parametrize a test over the sample and edge-case corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def corpus_sql(corpus_dir):
    """Yield a function that runs DuckDB SQL against the corpus."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        yield lambda sql: connection.execute(sql).fetchall()


@pytest.fixture(scope="session")
def word_ids():
    """Return a function that encodes a whole text to token IDs with the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        tokenizer_path(WORD_TOKENIZER).removeprefix("file://")
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
