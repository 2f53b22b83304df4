"""Language-model scoring of documents, using a byte-level PPM model and a word-level unigram baseline.

Both models grow with the corpus, so neither is broadcast, and shuffling one row per byte or word would be too
expensive. Instead, documents are partitioned into *blocks* of bounded size. Each block looks up the model entries
for only its distinct n-grams and words, then scores its texts locally. A word produces one row per block
regardless of its frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    log10,
    when,
    zeroifnull,
)

from stagewise.llm import ppm
from stagewise.llm.arrays import (
    run_start_mask,
    slice_batches,
    segment_sums,
    split_words_flat,
)
from stagewise.llm.blocks import Blocks
from stagewise.llm.corpus import select_texts
from stagewise.llm.tasks import MEGABYTE, Columns
from stagewise.sources.scratch import stash, stash_measured

BLOCK_BYTES = 24 * MEGABYTE

_DOC_SUMS_SCHEMA = (
    "doc_id long, train boolean, n_bytes long, score double, n_words long, known_words long, log_counts double,"
    " owned_words long"
)


@dataclass(frozen=True)
class PpmModel:
    """A trained context trie. ``counts`` has the columns ``gram`` and ``count`` and can be stored like any table."""

    counts: DataFrame
    order: int = ppm.ORDER


def train_ppm(docs: DataFrame, order: int = ppm.ORDER) -> PpmModel:
    """Train a PPM model for scoring other corpora by counting contexts of up to ``order`` bytes in all documents."""
    return PpmModel(
        ppm.count_ngrams(select_texts(docs, lit(True).alias("train")), order), order
    )


def score_documents(
    docs: DataFrame,
    train: Column | bool = True,
    pretrained: PpmModel | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``train`` is true, on top of any ``pretrained`` model, and score every row.

    Returns one row per input row with ``doc_id``, ``train`` and the PPM metrics: ``score``, the log10 probability of
    the text and its end-of-text marker, and ``bits_per_byte``, the equivalent code length divided by ``n_bytes + 1``.

    The baseline is trained on the ``train`` rows only. Its tokens are the words plus one end-of-text marker.
    ``base_score`` sums ``log10((c + 1) / (N + V + 1))`` over the ``n_tokens`` tokens, where ``c`` is the token's
    training count, ``N`` (``train_tokens``) is the number of training tokens and ``V`` is the vocabulary size.
    ``n_known`` counts the tokens with ``c > 0``. Both models lowercase ASCII letters first.

    A null or empty text consists of the end-of-text marker only. Null ids pass through, and duplicate rows are each
    counted and scored. A null ``train`` is treated as false. With no training data, every byte has probability 1/256
    and ``base_score`` is 0. ``block_bytes`` limits the text held in memory per task and does not affect the result.
    """
    order = pretrained.order if pretrained else ppm.ORDER
    texts = select_texts(docs, coalesce(lit(train), lit(False)).alias("train"))
    counts = ppm.count_ngrams(texts, order)
    log_probs = ppm.score_ngrams(
        stash(counts.unionByName(pretrained.counts) if pretrained else counts), order
    )

    blocks = Blocks.of(texts, block_bytes)
    ngrams = blocks.map(partial(_extract_block_ngrams, order), "block int, gram long")
    entries = ngrams.join(log_probs, "gram").unionByName(
        _build_word_count_lookup(blocks), allowMissingColumns=True
    )
    scored_df, corpus_stats = stash_measured(
        blocks.map_with(entries, partial(_score_block, order), _DOC_SUMS_SCHEMA),
        ends=count_if("train"),
        words=zeroifnull(F.sum(when(col("train"), col("n_words")))),
        distinct=zeroifnull(F.sum("owned_words")),
    )
    return _with_baseline_metrics(scored_df, **corpus_stats)


def _build_word_count_lookup(blocks: Blocks) -> DataFrame:
    """Return each training word's total count for every block containing it. ``owns`` flags one block per word."""
    word_counts = blocks.map(_count_block_words, "block int, word string, count long")
    word_window = Window.partitionBy("word")
    totals = {
        "count": F.sum("count").over(word_window),
        "owns": col("block") == F.min("block").over(word_window),
    }
    return word_counts.withColumns(totals).filter("count > 0")


def _with_baseline_metrics(
    scored_df: DataFrame, ends: int, words: int, distinct: int
) -> DataFrame:
    train_tokens = words + ends
    vocab_size = distinct + (ends > 0)
    n_tokens = col("n_words") + 1
    base_score = (
        col("log_counts")
        + log10(lit(ends + 1))
        - n_tokens * log10(lit(train_tokens + vocab_size + 1))
    )
    return scored_df.select(
        "doc_id",
        "train",
        "score",
        "n_bytes",
        expr("-score * log2(10) / (n_bytes + 1) AS bits_per_byte"),
        n_tokens.alias("n_tokens"),
        (col("known_words") + int(ends > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
    )


def _extract_block_ngrams(order: int, block: pa.Table) -> Columns:
    ngrams = np.empty(0, np.int64)
    for batch in slice_batches(block.to_batches(), "text", MEGABYTE):
        ngrams = np.sort(
            np.concatenate((ngrams, ppm.extract_ngrams(batch["text"], order)[0]))
        )
        ngrams = ngrams[run_start_mask(ngrams)]
    return {"block": pa.repeat(block["block"][0], len(ngrams)), "gram": ngrams}


def _count_block_words(block: pa.Table) -> Columns:
    dictionaries, counts = [], []
    for batch in slice_batches(block.to_batches(), "text", 2 * MEGABYTE):
        words, bounds = _dictionary_encode_words(batch)
        train_mask = np.repeat(
            batch["train"].to_numpy(zero_copy_only=False), np.diff(bounds)
        )
        dictionaries.append(words.dictionary)
        counts.append(
            np.bincount(
                words.indices.to_numpy()[train_mask], minlength=len(words.dictionary)
            )
        )
    words = pa.concat_arrays(dictionaries).dictionary_encode()
    totals = np.bincount(words.indices.to_numpy(), np.concatenate(counts)).astype(
        np.int64
    )
    return {
        "block": pa.repeat(block["block"][0], len(totals)),
        "word": words.dictionary,
        "count": totals,
    }


def _score_block(order: int, block: pa.Table, entries: pa.Table) -> Iterator[Columns]:
    """Yield per-document sums. The block's first row also carries the number of vocabulary words the block owns."""
    log_probs = entries.select(["gram", "log_probability"]).drop_null()
    word_counts = entries.select(["word", "count", "owns"]).drop_null()
    n_owned = pc.sum(word_counts["owns"], min_count=0).as_py()
    for batch in slice_batches(block.to_batches(), "text", 6 * MEGABYTE):
        yield {
            "doc_id": batch["doc_id"],
            "train": batch["train"],
            "n_bytes": pc.binary_length(batch["text"]),
            "score": np.concatenate(
                [
                    _sum_ngram_log_probs(sub_batch, log_probs, order)
                    for sub_batch in slice_batches([batch], "text", MEGABYTE)
                ]
            ),
            "owned_words": [n_owned] + [0] * (len(batch) - 1),
        } | _sum_word_stats(batch, word_counts)
        n_owned = 0


def _sum_ngram_log_probs(
    rows: pa.RecordBatch, log_probs: pa.Table, order: int
) -> np.ndarray:
    ngrams, bounds = ppm.extract_ngrams(rows["text"], order)
    return segment_sums(
        log_probs["log_probability"]
        .take(pc.index_in(ngrams, log_probs["gram"]))
        .to_numpy(),
        bounds,
    )


def _sum_word_stats(
    rows: pa.RecordBatch, word_counts: pa.Table
) -> dict[str, np.ndarray]:
    words, bounds = _dictionary_encode_words(rows)
    counts = (
        word_counts["count"]
        .take(pc.index_in(words.dictionary, word_counts["word"]))
        .fill_null(0)
        .to_numpy()
    )
    codes = words.indices.to_numpy()
    return {
        "n_words": np.diff(bounds),
        "known_words": segment_sums(np.sign(counts)[codes], bounds),
        "log_counts": segment_sums(np.log10(counts + 1)[codes], bounds),
    }


def _dictionary_encode_words(
    rows: pa.RecordBatch,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    words, bounds = split_words_flat(pc.ascii_lower(rows["text"]))
    return words.dictionary_encode(), bounds
