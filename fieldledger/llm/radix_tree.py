"""An adaptive radix tree over byte strings: branches grow their layout with their size, and lone paths are compressed."""

from __future__ import annotations

from collections.abc import Iterator


class Branches:
    """The children of a node by their first byte, in the smallest layout that holds them.

    Up to 16 are a sorted run of bytes beside the children, up to 48 an index of 256 places into the children, and beyond
    that 256 places of their own.
    """

    __slots__ = ("bytes", "children")

    def __init__(self) -> None:
        self.bytes: bytearray | None = bytearray()
        self.children: list = []

    def place(self, byte: int) -> int:
        """Where the child of ``byte`` is in ``children``, or -1."""
        if self.bytes is None:
            return byte if self.children[byte] is not None else -1
        return self.bytes.find(byte) if len(self.bytes) <= 16 else self.bytes[byte] - 1

    def add(self, byte: int, child: Node) -> None:
        if self.bytes is None:
            self.children[byte] = child
        elif len(self.bytes) < 16:
            at = next((i for i, b in enumerate(self.bytes) if b > byte), len(self.bytes))
            self.bytes.insert(at, byte)
            self.children.insert(at, child)
        elif len(self.bytes) == 16:
            index = bytearray(256)
            for i, b in enumerate(self.bytes):
                index[b] = i + 1
            self.bytes = index
            self.add(byte, child)
        elif len(self.children) < 48:
            self.children.append(child)
            self.bytes[byte] = len(self.children)
        else:
            self.children = [self.children[i - 1] if i else None for i in self.bytes]
            self.bytes = None
            self.children[byte] = child

    def __iter__(self) -> Iterator[Node]:
        """Children in the order of their bytes."""
        if self.bytes is not None and len(self.bytes) > 16:
            return iter([self.children[i - 1] for i in self.bytes if i])
        return (c for c in self.children if c is not None)


class Node:
    """The part of ``key`` from ``start`` to ``end`` leads here from the parent; ``values`` are those of keys ending here."""

    __slots__ = ("key", "start", "end", "branches", "values")

    def __init__(self, key: bytes, start: int, end: int) -> None:
        self.key, self.start, self.end = key, start, end
        self.branches = Branches()
        self.values: list = []

    def shared(self, key: bytes) -> int:
        """Where ``key`` first differs from this node's, at ``end`` if nowhere before."""
        if self.key[self.start:self.end] == key[self.start:self.end]:
            return self.end
        return next(i for i in range(self.start, self.end) if i == len(key) or key[i] != self.key[i])


def insert(root: Node, key: bytes, value: object) -> None:
    """Add ``value`` under ``key``; a key may have many."""
    node = root
    while node.end < len(key):
        byte = key[node.end]
        place = node.branches.place(byte)
        if place < 0:
            child = Node(key, node.end, len(key))
            node.branches.add(byte, child)
        else:
            child = node.branches.children[place]
            differs = child.shared(key)
            if differs < child.end:
                upper = Node(child.key, child.start, differs)
                child.start = differs
                upper.branches.add(child.key[differs], child)
                node.branches.children[place] = child = upper
        node = child
    node.values.append(value)
