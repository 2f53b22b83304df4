"""Test BPE encoding and decoding against the tokenizers library."""

import random
import string

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stagewise.llm import queries
from stagewise.llm.bpe import BytePairCodec, decode_documents
from stagewise.llm.tokenizing import tokenizer_path
from tests.llm.samples import sha256, read_texts_by_id
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec.load(spark, tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        tokenizer_path(queries.BYTE_TOKENIZER).removeprefix("file://")
    )


def assert_same_ids(codec, reference_tokenizer, texts):
    for text, ids in zip(
        texts, codec.encode(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert (
            ids == reference_tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text[:200])


def test_query_matches_reference_tokenizer(spark, corpus_dir, library):
    expected = []
    for doc_id, text in read_texts_by_id(corpus_dir).items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
    assert_same_rows(queries.byte_pair_digests(spark, corpus_dir), expected)


def test_encodes_random_mix_of_whitespace_contractions_and_added_tokens(codec, library):
    rng = random.Random(9)
    fragments = [
        *"'''   \n\t\u00a0\x85\x1c\u3000stmdrevl1٣½.!é你😀S",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "aaa",
    ]
    assert_same_ids(
        codec,
        library,
        ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)],
    )


def test_encodes_characters_across_unicode_range(codec, library):
    code_points = [
        cp
        for cp in [*range(0x900), *range(0x900, 0x110000, 61)]
        if not 0xD800 <= cp < 0xE000
    ]
    assert_same_ids(codec, library, [f"a{chr(cp)}'s {chr(cp)}1" for cp in code_points])


@pytest.mark.parametrize("texts", [[], [""], ["a"], ["", " ", ""], ["<|endoftext|>"]])
def test_encodes_empty_and_small_batches(codec, library, texts):
    assert_same_ids(codec, library, texts)


def test_encodes_very_long_words(codec, library):
    letters = "".join(random.Random(10).choices(string.ascii_lowercase, k=100_000))
    assert_same_ids(
        codec,
        library,
        [letters, "a" * 100_001, "ab" * 50_000, " " * 50_000 + "x", "0" * 50_003],
    )


def test_decodes_arbitrary_token_ids(spark, codec, library):
    rng = random.Random(11)
    id_lists = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(rng.randint(0, 9))]
        for _ in range(2_000)
    ]
    encoded_df = spark.createDataFrame(
        pa.table({"doc_id": range(2_002), "ids": [*id_lists, None, [None, -1, 64]]})
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert_same_rows(
        decode_documents(encoded_df, codec).select("doc_id", "text"),
        enumerate(expected),
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(spark, tokenizer_path(queries.WORD_TOKENIZER))
