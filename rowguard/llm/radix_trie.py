"""A Patricia trie of byte strings that can spill whole subtrees to stay within a memory budget."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

# Python object overhead per node, excluding its label.
_NODE_BYTES = 400


class Entry(NamedTuple):
    """A key with its smallest inserted id (`owner`) and its row count (`copies`)."""

    key: bytes
    owner: float
    copies: int


class _Node:
    __slots__ = ("label", "children", "owner", "copies", "weight", "is_spilled")

    def __init__(self, label: bytes, weight: int = 0) -> None:
        self.label, self.weight = label, weight
        self.children: dict[int, _Node] = {}
        self.owner = float("inf")
        self.copies = 0
        self.is_spilled = False


def _common_prefix_length(label: bytes, key: bytes, position: int) -> int:
    segment = key[position : position + len(label)]
    diff_bits = int.from_bytes(label[: len(segment)], "big") ^ int.from_bytes(
        segment, "big"
    )
    return len(segment) - (diff_bits.bit_length() + 7) // 8


def _iter_entries(node: _Node, prefix: bytes) -> Iterator[Entry]:
    stack = [(node, prefix)]
    while stack:
        node, prefix = stack.pop()
        key = prefix + node.label
        if node.copies:
            yield Entry(key, node.owner, node.copies)
        stack.extend((child, key) for child in node.children.values())


class RadixTrie:
    """A path-compressed trie in which each inserted key adds at most two nodes."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    @property
    def weight(self) -> int:
        """Approximate memory usage in bytes."""
        return self._root.weight

    def entries(self) -> Iterator[Entry]:
        return _iter_entries(self._root, b"")

    def insert(self, entry: Entry) -> bool:
        """Upsert an entry at its key's terminal node. Return False if its subtree was spilled."""
        key, path, position = entry.key, [self._root], 0
        while position < len(key):
            node = path[-1].children.get(key[position])
            if node is None:
                node = _Node(key[position:])
            elif node.is_spilled:
                return False
            elif not key.startswith(node.label, position):
                prefix_length = _common_prefix_length(node.label, key, position)
                child = node
                node = _Node(node.label[:prefix_length], node.weight)
                child.label = child.label[prefix_length:]
                node.children[child.label[0]] = child
            path[-1].children[key[position]] = node
            path.append(node)
            position += len(node.label)
        terminal = path[-1]
        if not terminal.copies:
            for node in path:
                node.weight += len(terminal.label) + _NODE_BYTES
        terminal.owner = min(terminal.owner, entry.owner)
        terminal.copies += entry.copies
        return True

    def spill(self) -> Iterator[Entry] | None:
        """Evict a large subtree and return its entries. Later inserts into it are rejected.

        Returns None instead of evicting the last key, so that every trie makes progress.
        """
        path = [self._root]
        while 2 * path[-1].weight > self.weight:
            largest = max(
                path[-1].children.values(), key=lambda node: node.weight, default=None
            )
            if largest is None or not largest.weight:
                break
            path.append(largest)
        subtree = path.pop()
        if subtree.weight == self.weight:
            return None
        stub = path[-1].children[subtree.label[0]] = _Node(subtree.label[:1])
        stub.is_spilled = True
        for node in path:
            node.weight -= subtree.weight
        return _iter_entries(subtree, b"".join(node.label for node in path))
