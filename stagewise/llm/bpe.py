r"""Byte-level BPE encoding and decoding by batched merge passes in NumPy.

A slice of texts is pre-tokenized into words, and the bytes of its distinct words are flattened into one symbol array.
Each pass merges the lowest-ranked pair in every word, looking up ranks by binary search over the sorted pair keys,
and removes finished words from the array. There is no shuffle; only the vocabulary is shipped to the tasks.

Pre-tokenization follows the standard byte-level pattern, implemented as rules on adjacent characters::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import json
import re
import sys
from collections.abc import Mapping
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Regex
from tokenizers.normalizers import Replace

from stagewise.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    pack,
    concat_ranges,
    run_start_mask,
    unpack,
)
from stagewise.llm.corpus import document_id, select_texts
from stagewise.llm.tasks import MEGABYTE, Columns, map_slices
from stagewise.sources import files

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_NO_MERGE = np.iinfo(np.int32).max


class BytePairCodec:
    """The vocabulary and merges of a byte-level BPE ``tokenizer.json``, as arrays."""

    def __init__(self, config: Mapping[str, Any]):
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self._classes = _character_classes()
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)

        to_byte = {ord(char): value for value, char in enumerate(alphabet)}
        token_bytes = {
            token_id: token.translate(to_byte).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        token_bytes |= {token_id: content for content, token_id in self._added.items()}
        self._size = max(token_bytes) + 1
        self._spellings = pa.array(
            [token_bytes.get(token_id, b"") for token_id in range(self._size + 1)],
            pa.large_binary(),
        )
        self._joinable = _find_token_byte_pairs(self._spellings)

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        _validate_merge_order(left, right, self._merged, self._size)
        keys, ranks = np.unique(left * self._size + right, return_index=True)
        self._pair_keys = np.append(keys, self._size**2)
        self._pair_ranks = np.append(ranks, _NO_MERGE).astype(np.int32)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BytePairCodec":
        """Load a ``tokenizer.json``. Raises ``ValueError`` if it is not a supported byte-level BPE tokenizer."""
        return cls(json.loads(files.read_text(spark, path)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Added tokens are matched wherever they appear literally."""
        data, text_bounds = unpack(texts)
        word_bounds = np.flatnonzero(self._word_boundaries(data, text_bounds))
        words = pack(data, word_bounds).dictionary_encode()
        ids, bounds = unpack(self._encode_words(words.dictionary).take(words.indices))
        return pa.ListArray.from_arrays(
            bounds[np.searchsorted(word_bounds, text_bounds)] // 4, ids.view(np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, bounds = unpack(
            self._spellings.take(
                np.where((ids >= 0) & (ids < self._size), ids, self._size)
            )
        )
        texts = pack(
            data,
            bounds[lengths_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())],
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _word_boundaries(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return a mask of word starts plus the end offset. Words never cross a text or added token boundary."""
        added_starts, added_ends = self._find_added(data, text_bounds)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[np.concatenate((text_bounds, added_starts, added_ends))] = True
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )

        classes = self._classes[code_points]
        char_boundaries = hard_boundaries[is_char_start]
        is_last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~char_boundaries[1:-1]
        )
        char_boundaries[1:-1] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        char_boundaries[:-2] |= is_last_space
        boundaries = np.zeros_like(hard_boundaries)
        boundaries[is_char_start] = char_boundaries
        _split_contractions(data, hard_boundaries, boundaries)
        boundaries[concat_ranges(added_starts + 1, added_ends - added_starts - 1)] = (
            False
        )
        return boundaries

    def _find_added(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of added tokens, using leftmost-longest matching."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        )
        text_spans = (
            zip(text_bounds[:-1].tolist(), text_bounds[1:].tolist(), strict=True)
            if self._added
            else ()
        )
        spans = [
            match.span()
            for start, end in text_spans
            for match in pattern.finditer(data.data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed token ids. To keep long words cheap, split at byte pairs that no token contains."""
        data, word_bounds = unpack(words)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_split[word_bounds] = True
        splits = np.flatnonzero(is_split)
        token_ids = self._merge(self._byte_ids[data], np.diff(splits))
        for content, token_id in self._added.items():
            if (word_id := words.index(content).as_py()) >= 0:
                token_ids[word_bounds[word_id] : word_bounds[word_id + 1]] = [
                    token_id
                ] + [-1] * (len(content) - 1)
        token_starts = np.flatnonzero(token_ids >= 0)
        return pack(token_ids[token_starts], np.searchsorted(token_starts, word_bounds))

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply all merges to words of the given ``lengths``. Returns each token id at its first byte, -1 elsewhere."""
        token_ids = np.full(len(symbols), -1, np.int32)
        positions, word_ids = np.arange(len(symbols), dtype=np.int32), segment_ids(
            lengths
        )
        ranks = self._rank_after(symbols, word_ids, positions)
        while len(symbols):
            starts = np.flatnonzero(run_start_mask(word_ids))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_ids)),
            )
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            token_ids[positions[finished]] = symbols[finished]

            matches = _drop_overlapping_matches(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[matches] = self._merged[ranks[matches]]
            is_active[matches + 1] = False
            ranks[matches] = ranks[matches - 1] = -1
            remaining = np.flatnonzero(is_active)
            symbols, positions, word_ids, ranks = (
                values[remaining] for values in (symbols, positions, word_ids, ranks)
            )
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._rank_after(symbols, word_ids, stale)
        return token_ids

    def _rank_after(
        self, symbols: np.ndarray, word_ids: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Look up the rank for merging each symbol at ``indices`` with the next symbol in the same word."""
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        keys = symbols[indices].astype(np.int64) * self._size + symbols[next_indices]
        key_indices = np.searchsorted(self._pair_keys, keys)
        can_merge = (
            (self._pair_keys[key_indices] == keys)
            & (word_ids[indices] == word_ids[next_indices])
            & (indices != next_indices)
        )
        return np.where(can_merge, self._pair_ranks[key_indices], np.int32(_NO_MERGE))


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, matching the tokenizers library.

    Rows are encoded independently, so null ids and duplicate rows pass through. A null or empty text has no tokens.
    """

    def encode(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}

    return map_slices(
        select_texts(docs), encode, "doc_id long, ids array<int>", size=2 * MEGABYTE
    )


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text``. A null ``ids`` array is treated as empty."""

    def decode(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "ids": batch["ids"],
            "text": codec.decode(batch["ids"]),
        }

    ids_df = encoded.select(
        document_id(), coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    )
    return map_slices(
        ids_df,
        decode,
        "doc_id long, ids array<int>, text string",
        column="ids",
        size=MEGABYTE // 4,
    )


def _split_contractions(
    data: np.ndarray, hard_boundaries: np.ndarray, boundaries: np.ndarray
) -> None:
    """Update ``boundaries`` in place so that a contraction starting at a word boundary becomes its own word."""
    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes[apostrophes + len(contraction) <= len(data)]
        for offset in range(1, len(contraction)):
            starts = starts[
                (data[starts + offset] == contraction[offset])
                & ~hard_boundaries[starts + offset]
            ]
        boundaries[starts + 1] = False
        boundaries[starts + len(contraction)] = True


def _drop_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Keep every other match, from the left, where a run of one repeated symbol produces overlapping pairs."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(matches, prepend=-2) > 1, matches, 0)
    )
    return matches[(matches - run_start) & 1 == 0]


def _find_token_byte_pairs(tokens: pa.Array) -> np.ndarray:
    """Return a 256 x 256 mask of the byte pairs that are adjacent inside any token."""
    data, token_bounds = unpack(tokens)
    inner_positions = np.flatnonzero(
        ~run_start_mask(segment_ids(np.diff(token_bounds)))
    )
    pair_mask = np.zeros((256, 256), bool)
    pair_mask[data[inner_positions - 1], data[inner_positions]] = True
    return pair_mask


def _byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible in Latin-1, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(value) if chr(value).isprintable() and value != 0x20 else next(substitutes)
        for value in range(256)
    ]


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point with the tokenizers library's regex engine, as engines differ in Unicode version."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        members = Replace(Regex(pattern), "").normalize_str(all_chars)
        classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return classes


def _require_plain_byte_level(config: Mapping[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without normalizer, prefix space, affixes or dropout is supported."
        )


def _validate_merge_order(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, vocab_size: int
) -> None:
    """Check that no merge enables a lower-ranked one; merging all occurrences of a pair at once depends on this."""
    ranks = np.arange(len(merged))
    creation_ranks = np.full(vocab_size, -1)
    np.maximum.at(creation_ranks, merged, ranks)
    if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
        raise ValueError("Every merge must come after the merges that make its parts.")
