"""Tests for lossless round trips through token files."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from stagewise.llm import queries, tokenizing
from stagewise.llm.token_files import (
    Planes,
    Shard,
    ShardWriter,
    read_manifest,
    read_token_files,
    write_token_files,
)
from stagewise.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.samples import corpus, generate_text, read_texts_by_id
from tests.support.compare import assert_same_rows


def serialize_shard(ids, planes):
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, planes)
    writer.add([7], ids, np.array([0, len(ids)]))
    writer.finish()
    return sink.getvalue().to_pybytes()


def test_stored_tokens_matches_reference(spark, corpus_dir, word_ids):
    expected, start = [], 0
    for doc_id, text in sorted(read_texts_by_id(corpus_dir).items()):
        ids = np.array([*word_ids(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, corpus_dir), expected)


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("vocabulary", [1, 300, 50_000, 2**32])
def test_shard_range_reads_return_original_ids(plane_bits, vocabulary):
    ids = np.random.default_rng(1).integers(0, vocabulary, 1_003).astype("<u4")
    shard = Shard(pa.BufferReader(serialize_shard(ids, Planes(plane_bits, 100))))
    for start, end in [(0, 1_003), (0, 0), (99, 101), (200, 300), (1_002, 1_003)]:
        assert np.array_equal(shard.ids(start, end), ids[start:end])


def test_plane_encoding_compresses_and_detects_corruption(word_ids):
    ids = np.array(word_ids(generate_text(1, 20_000)), "<u4")
    shard_bytes = serialize_shard(ids, Planes())
    assert len(shard_bytes) < 1.6 * len(ids)
    # Both files are corrupted on purpose.
    with pytest.raises(ValueError, match="complete shard"):
        Shard(pa.BufferReader(shard_bytes[:-1]))
    with pytest.raises(zstandard.ZstdError):
        Shard(pa.BufferReader(shard_bytes[:500] + bytes(20) + shard_bytes[520:])).ids(
            0, 10
        )


def test_multi_shard_round_trip_with_nulls_duplicates_and_orphan_file(
    spark, tmp_path, word_ids
):
    texts = [generate_text(seed, 40) for seed in range(30)]
    path = str(tmp_path / "token files")
    docs = corpus(spark, [*texts[::-1], texts[0], None], [*range(30, 0, -1), 1, None])
    write_token_files(
        docs,
        path,
        queries.word_encoder(spark, 100_000),
        Planes(1, 64),
        shard_tokens=400,
    )
    (
        tmp_path / "token files" / "ids-00000000-000000-of-a-lost-task.planes"
    ).write_bytes(b"partial")

    rows = read_token_files(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, 1, *range(1, 31)] and read_manifest(
        spark, path
    ).count() > 4
    expected = [[*word_ids(text), 100_000] for text in [None, texts[0], *texts]]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    with pytest.raises(FileExistsError):
        write_token_files(docs, path, queries.word_encoder(spark, 1))


def test_per_word_encoding_matches_full_text_encoding(spark, word_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    rng = random.Random(8)
    encoder = queries.word_encoder(spark, 1)
    fragments = [
        *"aBΣς İ'  \t\n\x0b\x1c\x85\u00a0\u0301\u200d..,9😀",
        "'s",
        "'ll",
        "<|endoftext|>",
        "ᄀ",
        "ᅡ",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(100)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
            [*word_ids(text), 1] for text in texts
        ]


def test_whitespace_preserving_tokenizer_rejects_per_word_encoding(spark):
    path = tokenizer_path(queries.BYTE_TOKENIZER)
    assert Encoder.load(spark, path, 0).encode(pa.array(["Hello world"]))[
        0
    ].tolist() == [15496, 995, 0]
    with pytest.raises(ValueError, match="white space"):
        Encoder.load(spark, path, 0, by_word=True)
