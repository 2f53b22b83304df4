"""Compressed radix tries over byte strings, used to deduplicate texts within a single task."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

import pyarrow as pa

from stagewise.llm.tasks import resolve_filesystem

NUM_SUBTREES = 16
_BYTES_PER_TERMINAL = 600


class DuplicateTally(NamedTuple):
    """Per-text aggregate stored at a terminal node: digest, id to keep, row count and input partitions."""

    digest: bytes
    owner: int | None
    copies: int
    partitions: list[int]


MergeFn = Callable[[DuplicateTally, DuplicateTally], DuplicateTally]

_SPILL_SCHEMA = pa.schema(
    {
        "text": pa.large_binary(),
        "digest": pa.binary(),
        "owner": pa.int64(),
        "copies": pa.int64(),
        "partitions": pa.list_(pa.int32()),
    }
)


@dataclass(slots=True)
class _Node:
    label: bytes
    tally: DuplicateTally | None = None
    children: dict[int, "_Node"] = field(default_factory=dict)


class PatriciaTrie:
    """Map each distinct byte string to a tally. Common prefixes are stored once and keys are compared byte for byte."""

    def __init__(self, merge: MergeFn):
        self._merge = merge
        self._root = _Node(b"")
        self.texts = 0
        self.bytes_held = 0

    def add(self, text: bytes, tally: DuplicateTally) -> None:
        node, offset = self._root, 0
        while offset < len(text):
            child = node.children.get(text[offset])
            if child is None:
                child = node.children[text[offset]] = _Node(text[offset:])
                self.bytes_held += len(child.label)
            elif not text.startswith(child.label, offset):
                _split_node(
                    child,
                    _common_prefix_length(
                        child.label, text[offset : offset + len(child.label)]
                    ),
                )
            node, offset = child, offset + len(child.label)
        if node.tally is None:
            node.tally = tally
            self.texts += 1
            self.bytes_held += _BYTES_PER_TERMINAL
        else:
            node.tally = self._merge(node.tally, tally)

    def items(self) -> Iterator[tuple[bytes, DuplicateTally]]:
        stack = [(b"", self._root)]
        while stack:
            prefix, node = stack.pop()
            text = prefix + node.label
            if node.tally is not None:
                yield text, node.tally
            stack += [(text, child) for child in node.children.values()]


class SpillingTrie:
    """A trie that stays within ``budget_bytes`` by spilling its largest subtree to a file in ``spill_folder``.

    The root branches on a byte of the digest, which keeps the subtrees balanced even when texts are very similar.
    Each spilled subtree is later loaded into its own trie, whose root branches on the next byte.
    """

    def __init__(
        self, merge: MergeFn, budget_bytes: int, spill_folder: str, depth: int = 0
    ):
        self._merge = merge
        self._budget = budget_bytes
        self._folder = spill_folder
        self._depth = depth
        self._subtrees: dict[int, PatriciaTrie] = defaultdict(
            lambda: PatriciaTrie(merge)
        )
        self._spills: dict[int, list[str]] = defaultdict(list)

    def add(self, text: bytes, tally: DuplicateTally) -> None:
        self._subtrees[tally.digest[self._depth] % NUM_SUBTREES].add(text, tally)
        subtrees = self._subtrees.values()
        if (
            sum(tree.bytes_held for tree in subtrees) > self._budget
            and sum(tree.texts for tree in subtrees) > 1
        ):
            self._spill(
                max(
                    self._subtrees, key=lambda branch: self._subtrees[branch].bytes_held
                )
            )

    def drain(self) -> Iterator[DuplicateTally]:
        """Yield the final tally for each text, emptying the trie and deleting its spill files."""
        for branch in list(self._subtrees):
            if branch in self._spills:
                self._spill(branch)
            else:
                yield from (tally for _, tally in self._subtrees.pop(branch).items())
        while self._spills:
            subtree = SpillingTrie(
                self._merge, self._budget, self._folder, self._depth + 1
            )
            for filename in self._spills.popitem()[1]:
                self._read_back(filename, subtree)
            yield from subtree.drain()

    def _spill(self, branch: int) -> None:
        fs, folder = resolve_filesystem(self._folder)
        filename = f"subtree-{uuid.uuid4().hex}.arrow"
        with fs.open_output_stream(f"{folder}/{filename}") as file, pa.ipc.new_stream(
            file, _SPILL_SCHEMA
        ) as writer:
            for rows in batched(
                ((text, *tally) for text, tally in self._subtrees.pop(branch).items()),
                256,
            ):
                writer.write_batch(
                    pa.record_batch(list(zip(*rows, strict=True)), _SPILL_SCHEMA)
                )
        self._spills[branch].append(filename)

    def _read_back(self, filename: str, subtree: "SpillingTrie") -> None:
        fs, folder = resolve_filesystem(self._folder)
        with fs.open_input_stream(f"{folder}/{filename}") as file:
            for batch in pa.ipc.open_stream(file):
                for text, *tally_fields in zip(
                    *batch.to_pydict().values(), strict=True
                ):
                    subtree.add(text, DuplicateTally(*tally_fields))
        fs.delete_file(f"{folder}/{filename}")


def _split_node(node: _Node, prefix_length: int) -> None:
    """Split a node's label after ``prefix_length`` bytes, moving the suffix, tally and children to a new child."""
    child = _Node(node.label[prefix_length:], node.tally, node.children)
    node.label, node.tally, node.children = (
        node.label[:prefix_length],
        None,
        {child.label[0]: child},
    )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    differing_bits = (
        int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    ).bit_length()
    return length - (differing_bits + 7) // 8
