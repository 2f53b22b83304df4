"""Exact deduplication using Patricia tries, whose terminal nodes store the id to keep for each text.

1. Each input task pre-aggregates its duplicates in a trie to handle skew: even a text that makes up a third of the
   corpus is shuffled about once per task. The task also emits a *row reference*, without text, for every input row.
2. Texts are partitioned by length and content hash. Each partition inserts the full byte strings into one trie,
   spilling subtrees to shared storage if needed, and emits a *result* per text and input partition.
3. Row references are matched to results by digest and input partition, so no group exceeds an input partition.

All three steps are independent of row order, so any task can be retried safely.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched
from typing import Literal, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnull, lower, octet_length, when

from stagewise.llm.arrays import slice_batches
from stagewise.llm.corpus import select_matching_rows, text_hash, select_texts
from stagewise.llm.patricia import MergeFn, PatriciaTrie, SpillingTrie, DuplicateTally
from stagewise.llm.tasks import MEGABYTE, Columns, map_partitions
from stagewise.sources.files import resolve_uri
from stagewise.sources.scratch import create_scratch_dir

KeepPolicy = Literal["smallest", "largest"]

TRIE_BUDGET_BYTES = 64 * MEGABYTE

_MESSAGE_SCHEMA = "digest binary, partition int, doc_id long, text_hash long, text binary, owner long, copies long"


class _Message(NamedTuple):
    """A row reference (null ``copies``), a partial tally (with ``text``) or a final result (without ``text``)."""

    digest: bytes
    partition: int
    doc_id: int | None = None
    text_hash: int | None = None
    text: bytes | None = None
    owner: int | None = None
    copies: int | None = None


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    ignore_case: bool = False,
    trie_bytes: int = TRIE_BUDGET_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` for each row.

    Among rows with identical text, ``keep`` selects the smallest or largest id. ``ignore_case`` lowercases ASCII
    letters before comparing texts and computing ``text_sha256``. ``trie_bytes`` limits the size of each task's trie
    and does not affect the result.

    Null and empty texts form one group. Repeated rows are all counted and get the same result. A row with a null id
    is kept only if all rows with that text have null ids.
    """
    spark = docs.sparkSession
    merge = partial(_merged, {"smallest": min, "largest": max}[keep])
    spill_folder = resolve_uri(spark, create_scratch_dir(spark, "subtrees"))
    messages = map_partitions(
        select_texts(docs, text_hash()),
        partial(_deduplicate_partition, merge, trie_bytes, ignore_case),
        _MESSAGE_SCHEMA,
    )
    is_row_ref = isnull("copies")
    shuffled = messages.repartition(
        octet_length("text"), "digest", when(is_row_ref, col("partition"))
    )
    resolved = map_partitions(
        shuffled,
        partial(_resolve_duplicates, merge, trie_bytes, spill_folder),
        _MESSAGE_SCHEMA,
    )
    window = Window.partitionBy("digest", "partition")
    result_cols = {
        "keep_id": F.max("owner").over(window),
        "group_size": F.max("copies").over(window),
    }
    return (
        resolved.withColumns(result_cols)
        .filter(is_row_ref)
        .withColumns(
            {
                "kept": equal_null("doc_id", "keep_id"),
                "text_sha256": lower(F.hex("digest")),
            }
        )
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_hash")
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", ignore_case: bool = False
) -> DataFrame:
    """Return the original rows kept by :func:`find_exact_duplicates`, deduplicated by id and text."""
    return select_matching_rows(
        docs, find_exact_duplicates(docs, keep, ignore_case).filter("kept")
    )


def _merged(
    choose: Callable[..., int | None], held: DuplicateTally, new: DuplicateTally
) -> DuplicateTally:
    keep_id = choose(
        (doc_id for doc_id in (held.owner, new.owner) if doc_id is not None),
        default=None,
    )
    held.partitions.extend(
        partition_id
        for partition_id in new.partitions
        if partition_id != held.partitions[-1]
    )
    return held._replace(owner=keep_id, copies=held.copies + new.copies)


def _deduplicate_partition(
    merge: MergeFn, budget: int, ignore_case: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    trie = PatriciaTrie(merge)
    for batch in slice_batches(batches, "text", MEGABYTE):
        texts = (
            (pc.ascii_lower(batch["text"]) if ignore_case else batch["text"])
            .cast(pa.binary())
            .to_pylist()
        )
        row_refs = []
        for doc_id, row_hash, text in zip(
            batch["doc_id"].tolist(), batch["text_hash"].tolist(), texts, strict=True
        ):
            digest = hashlib.sha256(text).digest()
            trie.add(text, DuplicateTally(digest, doc_id, 1, [partition_id]))
            row_refs.append(_Message(digest, partition_id, doc_id, row_hash))
        yield from _to_column_batches(row_refs)
        if trie.bytes_held > budget:
            yield from _emit_tally_messages(trie.items())
            trie = PatriciaTrie(merge)
    yield from _emit_tally_messages(trie.items())


def _resolve_duplicates(
    merge: MergeFn, budget: int, spill_folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    trie = SpillingTrie(merge, budget, spill_folder)
    for batch in batches:
        is_row_ref = batch["copies"].is_null()
        yield batch.filter(is_row_ref)
        columns = (
            batch.select(["digest", "owner", "copies", "partition"])
            .to_pydict()
            .values()
        )
        for text, digest, keep_id, copies, partition_id in zip(
            batch["text"], *columns, strict=True
        ):
            if copies is not None:
                trie.add(
                    text.as_py(),
                    DuplicateTally(digest, keep_id, copies, [partition_id]),
                )
    yield from _emit_tally_messages((None, tally) for tally in trie.drain())


def _emit_tally_messages(
    items: Iterable[tuple[bytes | None, DuplicateTally]],
) -> Iterator[Columns]:
    return _to_column_batches(
        _Message(
            tally.digest,
            partition_id,
            text=text,
            owner=tally.owner,
            copies=tally.copies,
        )
        for text, tally in items
        for partition_id in set(tally.partitions)
    )


def _to_column_batches(messages: Iterable[_Message]) -> Iterator[Columns]:
    for rows in batched(messages, 512):
        yield dict(zip(_Message._fields, zip(*rows, strict=True), strict=True))
