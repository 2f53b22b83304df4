"""Helpers for building small test corpora. All texts, including any PII in them, are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
FUNCTION_WORDS = "the of and to a in is it".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed, num_words):
    """Generate a mix of synthetic words and English function words, twelve words per line."""
    rng = random.Random(seed)

    def generate_word():
        syllables = rng.choices(
            "an ble er ing ou re st th é ü ko mi".split(), k=rng.randint(2, 4)
        )
        return rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else "".join(syllables)

    return "".join(
        generate_word() + ("\n" if i % 12 == 11 else " ") for i in range(num_words)
    ).rstrip()


def replace_random_words(text, seed, num_replacements):
    """Replace ``num_replacements`` randomly chosen words in the text with new ones."""
    rng, tokens = random.Random(seed), words(text)
    for i in rng.sample(range(len(tokens)), num_replacements):
        tokens[i] = f"edit{seed}x{i}"
    return " ".join(tokens)


def edge_case_texts():
    passage = generate_text("passage", 60)
    original = generate_text("original", 400)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One",
        "ÉCOLE école İstanbul ΟΔΟΣ e\u0301 \u0301x 你好，世界 👩‍👩‍👧 no\u00a0break\u2028line\x85next \x00 \x1c",
        "It's we'll  they're   I'M 'tis ''s 12's\n\n\n end <|endoftext|> x<|startoftext|>y ",
        "word " * 300,
        "tick tock " * 100,
        "x" * 30_000,
        generate_text("long", 40_000),
        "same line here\n" * 5 + generate_text("lines", 50) + "\n \n\n",
        original,
        original,
        original.upper().replace("É", "é").replace("Ü", "ü"),
        replace_random_words(original, 1, 2),
        replace_random_words(original, 2, 60),
        f"{generate_text('before', 80)} {passage} {generate_text('after', 80)}",
        f"{passage}\t{generate_text('other', 300)}",
        f"{generate_text('contact', 40)} write to ann@example.org or +1 (555) 010-0199 {generate_text('closing', 40)}",
        *(generate_text(seed, 20 + 17 * seed) for seed in range(30)),
    ]


def table(texts, ids=None, sources=("web", "web", "books", None, "code")):
    ids = range(len(texts)) if ids is None else ids
    lengths = [None if text is None else len(text) for text in texts]
    return pa.table(
        [
            list(ids),
            texts,
            [sources[i % len(sources)] for i in range(len(texts))],
            lengths,
        ],
        DOCUMENT_SCHEMA,
    )


def corpus(spark, texts, ids=None, partitions=3, **kwargs):
    return spark.createDataFrame(table(texts, ids, **kwargs)).repartition(partitions)


def read_texts_by_id(data_dir):
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist(), strict=True)
    )
