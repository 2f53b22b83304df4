"""Tokenization with the ``tokenizers`` library, for the jobs that prepare training data.

Those jobs store token ids as binary values of little-endian unsigned 32-bit integers, which a data loader can view
without copying: ``numpy.frombuffer(ids, "<u4")``.
"""

import os
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stagewise.llm.arrays import Words, lengths_to_bounds, concat_ranges
from stagewise.sources import files

ID_TYPE = np.dtype("<u4")
REMEMBERED_WORDS = 1 << 21

_IDS_PER_SLOT = 5
_TEXT_BATCH_SIZE = 256
_PROBE_TEXT = "It's  a probe,\tof 12 words\n(or so) , i.e. short..."

# Flattened token ids and the boundary offsets of each text.
type _Encoded = tuple[np.ndarray, np.ndarray]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the local path in ``TOKENIZER_DIR``."""
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that is serialized with each task, plus the end-of-text token id appended to every document."""

    definition: str
    end_id: int
    by_word: bool
    dtype: np.dtype

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int, by_word: bool = False
    ) -> "Encoder":
        """Load a ``tokenizer.json``, ignoring its truncation, padding and special-token template.

        Set ``by_word`` for a tokenizer that splits on and discards whitespace, and splits between letters and
        punctuation. Only uncached words are then tokenized, which produces the same ids much faster.
        """
        definition = files.read_text(spark, path)
        tokenizer = _get_cached_tokenizer(definition)
        if by_word and not np.array_equal(
            tokenizer.encode([_PROBE_TEXT])[0],
            tokenizer.encode_by_word(pa.array([_PROBE_TEXT]))[0],
        ):
            raise ValueError(
                f"{path} does not split at white space and punctuation as by_word requires."
            )
        max_id = max(end_id, tokenizer.largest_id)
        return cls(
            definition, end_id, by_word, np.dtype("<u2") if max_id < 2**16 else ID_TYPE
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts, appending ``end_id`` to each. Return ids in the narrowest dtype that fits, and bounds."""
        tokenizer = _get_cached_tokenizer(self.definition)
        ids, bounds = (
            tokenizer.encode_by_word(texts)
            if self.by_word
            else tokenizer.encode(texts.to_pylist())
        )
        return np.insert(
            ids.astype(self.dtype), bounds[1:], self.end_id
        ), bounds + np.arange(len(bounds))


class _CachedTokenizer:
    """A per-process tokenizer with a fixed-size, direct-mapped cache from words to token ids.

    Each word hashes to one slot. A slot stores the hash and byte prefix of the last word to use it, plus the offset
    and length of that word's ids in a shared pool. The whole cache is cleared when the pool is full.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.largest_id = max(vocabulary.values())
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def encode(self, texts: Sequence[str]) -> _Encoded:
        return _concat_encoded(map(self._encode_each, batched(texts, _TEXT_BATCH_SIZE)))

    def encode_by_word(self, texts: pa.Array) -> _Encoded:
        if self._pooled > _IDS_PER_SLOT * REMEMBERED_WORDS:
            self._forget()
        words = Words.of(texts).parted_before(b".,")
        hashes = words.hashes().view(np.int64)
        prefixes = words.heads().view(np.int64)
        slots = hashes % len(self._slots)
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero((entries[:, 0] != hashes) | (entries[:, 1] != prefixes))
        uncached_words = words.take(misses).dictionary_encode()
        packed_ranges = self._learn(uncached_words.dictionary)[
            uncached_words.indices.to_numpy()
        ]
        entries[misses] = self._slots[slots[misses]] = np.column_stack(
            (hashes[misses], prefixes[misses], packed_ranges)
        )
        lengths = entries[:, 2] & 0xFFFFFFFF
        return (
            self._pool[concat_ranges(entries[:, 2] >> 32, lengths)],
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _forget(self) -> None:
        self._slots = np.zeros((REMEMBERED_WORDS, 3), np.int64)
        self._pool, self._pooled = np.empty(0, ID_TYPE), 0

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode distinct words into the pool and return each word's offset and length packed into one int64."""
        is_joinable = (
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        encoded_batches = map(
            self._encode_together,
            batched(words.filter(is_joinable).to_pylist(), _TEXT_BATCH_SIZE),
        )
        ids, bounds = _concat_encoded(
            [*encoded_batches, self.encode(words.filter(~is_joinable).to_pylist())]
        )
        offset, self._pooled = self._pooled, self._pooled + len(ids)
        if self._pooled > len(self._pool):
            self._pool = np.resize(self._pool, self._pooled + self._pooled // 4)
        self._pool[offset : self._pooled] = ids
        packed_ranges = np.empty(len(words), np.int64)
        packed_ranges[np.argsort(~is_joinable, kind="stable")] = (
            offset + bounds[:-1]
        ) << 32 | np.diff(bounds)
        return packed_ranges

    def _encode_together(self, words: Sequence[str]) -> _Encoded:
        """Encode alphabetic words as one string, which is twice as fast, and split after the end-of-word tokens.

        Falls back to encoding each word separately unless there is one end-of-word token per word.
        """
        ids, _ = self._encode_each([" ".join(words)])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._encode_each(words)
        )

    def _encode_each(self, texts: Sequence[str]) -> _Encoded:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_bounds(
            np.fromiter(map(len, ids), np.int64)
        )


def _concat_encoded(parts: Iterable[_Encoded]) -> _Encoded:
    ids, bounds = zip(
        (np.empty(0, ID_TYPE), np.zeros(1, np.int64)), *parts, strict=True
    )
    return np.concatenate(ids), lengths_to_bounds(
        np.concatenate([np.diff(part_bounds) for part_bounds in bounds])
    )


_get_cached_tokenizer = lru_cache(maxsize=1)(_CachedTokenizer)
