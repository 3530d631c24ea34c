"""An adaptive radix tree over byte strings of fixed-width parts.

Nodes change their layout as they grow, and a chain of bytes without a branch
is one node (Leis et al., 2013).
"""

from __future__ import annotations

from collections.abc import Iterator


class Node:
    """A node, the bytes ``path`` that lead to it from its parent, and its children by their first byte.

    Up to 16 children are found in a list of their bytes; up to 48 by an index
    with a place for every byte; beyond that each byte has a place of its own.
    ``value`` belongs to the key that ends here, if any.
    """

    __slots__ = ("path", "bytes", "children", "value")

    def __init__(self, path: bytes, value=None):
        self.path, self.value = path, value
        self.bytes: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.bytes is None:
            return self.children[byte]
        at = self.bytes[byte] - 1 if len(self.bytes) == 256 else self.bytes.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, node: Node) -> None:
        """Adds ``node`` or replaces the child with the same first byte."""
        byte = node.path[0]
        if self.bytes is None:
            self.children[byte] = node
            return
        indexed = len(self.bytes) == 256
        at = self.bytes[byte] - 1 if indexed else self.bytes.find(byte)
        if at >= 0:
            self.children[at] = node
            return
        self.children.append(node)
        if indexed and len(self.children) > 48:
            places = self.bytes
            self.children, self.bytes = [self.children[p - 1] if p else None for p in places], None
            self.children[byte] = node
        elif indexed:
            self.bytes[byte] = len(self.children)
        elif len(self.children) > 16:
            old, self.bytes = self.bytes, bytearray(256)
            for place, b in enumerate([*old, byte]):
                self.bytes[b] = place + 1
        else:
            self.bytes.append(byte)

    def branches(self) -> Iterator[Node]:
        return (c for c in self.children if c is not None)


def _shared(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def insert(root: Node, key: bytes, value) -> None:
    """Puts ``value`` at ``key``; ``root`` has an empty path."""
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            node.put(Node(key[at:], value))
            return
        if key.startswith(below.path, at):
            node, at = below, at + len(below.path)
            continue
        split = _shared(below.path, key[at:at + len(below.path)])
        fork = Node(below.path[:split])
        below.path = below.path[split:]
        fork.put(below)
        node.put(fork)
        node, at = fork, at + split
    node.value = value


def way(root: Node, key: bytes) -> Iterator[Node]:
    """The nodes from ``root`` to that of ``key``, which the tree holds."""
    node, at = root, 0
    yield node
    while at < len(key):
        node = node.child(key[at])
        at += len(node.path)
        yield node


def deepest_first(root: Node) -> list[tuple[Node, int]]:
    """All nodes with the length of their keys, children before their parents."""
    found, waiting = [], [(root, 0)]
    while waiting:
        node, length = waiting.pop()
        found.append((node, length))
        waiting += [(c, length + len(c.path)) for c in node.branches()]
    return found[::-1]
