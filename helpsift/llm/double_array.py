"""A double-array trie over byte strings, with vectorized prefix search from every position in a text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

_BYTE_VALUES = 256


class DoubleArrayTrie:
    """Maps byte strings to integers. Node s transitions on byte b to ``t = base[s] + b`` if ``check[t] == s``."""

    def __init__(self, entries: Mapping[bytes, int]):
        children = defaultdict(set)
        for key in entries:
            for depth, byte in enumerate(key):
                children[key[:depth]].add(byte)

        slots, bases = {b"": 0}, {}
        occupied = bytearray(b"\x01") + bytearray(3 * _BYTE_VALUES)
        # Place nodes in descending order of fan-out. Each later group fills the remaining gaps in a single pass.
        nodes_by_fanout = sorted(children.items(), key=lambda node: -len(node[1]))
        for _, nodes in groupby(nodes_by_fanout, key=lambda node: len(node[1])):
            slot = _BYTE_VALUES
            for prefix, labels in nodes:
                slot, min_label = occupied.index(0, slot), min(labels)
                while any(occupied[slot - min_label + label] for label in labels):
                    slot = occupied.index(0, slot + 1)
                bases[prefix] = base = slot - min_label
                for label in labels:
                    slots[prefix + bytes([label])], occupied[base + label] = (
                        base + label,
                        1,
                    )
                occupied.extend(bytes(max(base + 3 * _BYTE_VALUES - len(occupied), 0)))

        self._base = np.zeros(len(occupied), np.int32)
        self._check, self._value = np.full((2, len(occupied)), -1, np.int32)
        self._base[[slots[prefix] for prefix in bases]] = list(bases.values())
        self._check[list(slots.values())[1:]] = [
            slots[prefix[:-1]] for prefix in slots if prefix
        ]
        self._value[[slots[key] for key in entries]] = list(entries.values())

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and values of all keys found in ``data``, grouped by increasing key length.

        A match starting at offset i cannot extend past ``limits[i]``.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            next_nodes = self._base[nodes] + data[starts + length]
            has_transition = self._check[next_nodes] == nodes
            starts = starts[has_transition]
            nodes = next_nodes[has_transition]
            length = length + 1
            values = self._value[nodes]
            yield starts[values >= 0], values[values >= 0]
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
