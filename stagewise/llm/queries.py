"""Predefined queries that run each corpus operator over a full table and return digests of its output.

Each takes a Spark session and the directory containing ``documents.parquet`` and ``pages.parquet``. Digests allow
comparing runs or implementations without transferring the texts. Tokenizer files are read from ``tokenizer_dir``,
which defaults to the directory named by ``TOKENIZER_DIR``. Output files are written to a new directory, ``out_dir``,
which defaults to a path in shared scratch space.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from stagewise.llm.bpe import BytePairCodec, decode_documents, encode_documents
from stagewise.llm.corpus import split_words
from stagewise.llm.exact_duplicates import find_exact_duplicates
from stagewise.llm.near_duplicates import find_near_duplicates
from stagewise.llm.packing import pack_documents
from stagewise.llm.page_archive import archive_pages, read_page_records
from stagewise.llm.pii import find_personal_data
from stagewise.llm.quality import judge_quality
from stagewise.llm.repeated_passages import remove_repeated_passages
from stagewise.llm.scoring import score_documents
from stagewise.llm.token_files import read_token_files, write_token_files
from stagewise.llm.tokenizing import Encoder, tokenizer_path
from stagewise.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
TOKEN_FILE_END_ID = 1

# PII kinds detected by pattern alone, without a preceding keyword.
PATTERN_BASED_PII_KINDS = ("email", "ip", "card", "phone")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``source`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def word_encoder(
    spark: SparkSession, end_id: int, tokenizer_dir: str | None = None
) -> Encoder:
    """Load the lowercasing word-level BPE tokenizer used for training sequences and token files."""
    return Encoder.load(
        spark, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id, by_word=True
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality counts and results. ``base_failed`` flags under 20 words or over 30% repetition."""
    return judge_quality(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed",
        "kept AND NOT base_failed AS kept",
        "array_join(broken_rules, ',') AS broken_rules",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed 4,096-token sequences that each match the corpus mixture."""
    chunks_df = pack_documents(
        read_documents(spark, data_dir),
        word_encoder(spark, PACKING_END_ID, tokenizer_dir),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PPM and unigram scores, holding out one seventh of the documents from training."""
    scores = score_documents(
        read_documents(spark, data_dir),
        train=expr("NOT crc32(string(doc_id)) % 7 <=> 2"),
    )
    return scores.selectExpr(
        "doc_id",
        "NOT train AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return find_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "kept"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as web archives, then read them back and return the record metadata."""
    path = out_dir or new_scratch_path(spark, "archives")
    archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    records = read_page_records(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and a digest of the remaining words."""
    digest = sha2(concat_ws(" ", split_words("text")), 256).alias("kept_sha256")
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The highest id in each group is kept."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), keep="largest", ignore_case=True
    ).drop("text_hash")


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    codec = BytePairCodec.load(spark, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return decode_documents(
        encode_documents(read_documents(spark, data_dir), codec), codec
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset, length and checksum."""
    path = out_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        path,
        word_encoder(spark, TOKEN_FILE_END_ID, tokenizer_dir),
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern-based PII, plus all spans serialized as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_BASED_PII_KINDS
        ),
        sha2(serialize_spans(filter_spans(*PATTERN_BASED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )
