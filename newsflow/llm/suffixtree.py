"""Longest common extensions in a sequence of symbols, by its suffix tree.

The tree is built from left to right with suffix links (Ukkonen). A tour of the
tree visits the leaves in lexicographic order, and between two leaves it rises
to the node where their paths part; the least depth on the way from one leaf to
another is the length of their common prefix, which a table of minima over
power-of-two stretches of the tour answers in constant time.
"""

from __future__ import annotations

from array import array

import numpy as np


class SuffixTree:
    """Suffixes of ``codes`` (small non-negative integers) in order, with their common prefixes.

    ``rank[i]`` is the place of the suffix at i; the empty suffix, at
    ``len(codes)``, has rank 0.
    """

    def __init__(self, codes: np.ndarray):
        leaves, parts = _tour(*_build([*(codes + 1).tolist(), 0]), len(codes) + 1)
        self.rank = np.empty(len(leaves), dtype=np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.least = [parts]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            half = 1 << (len(self.least) - 1)
            last = self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``i`` and ``j``, which differ."""
        low, high = np.minimum(self.rank[i], self.rank[j]), np.maximum(self.rank[i], self.rank[j])
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            # parts[r] lies between the leaves r - 1 and r.
            found[at] = np.minimum(self.least[k][low[at] + 1], self.least[k][high[at] + 1 - (1 << k)])
        return found


def _build(codes: list[int]) -> tuple[dict[int, int], array, array, int]:
    """Edges (node * symbols + first symbol -> node), and where each node's edge label begins and ends.

    The last symbol occurs nowhere else. A leaf's label ends at ``len(codes)``.
    """
    n, symbols = len(codes), max(codes) + 1
    edges: dict[int, int] = {}
    begin, end, link = array("q", [0]), array("q", [0]), array("q", [0])
    node, at, length, open_suffixes = 0, 0, 0, 0
    for i, code in enumerate(codes):
        split = 0  # an inner node that still needs its suffix link
        open_suffixes += 1
        while open_suffixes:
            if not length:
                at = i
            key = node * symbols + codes[at]
            child = edges.get(key)
            if child is None:
                if split:
                    link[split] = node
                    split = 0
                edges[key] = len(begin)
            else:
                first = begin[child]
                size = end[child] - first
                if length >= size:
                    node = child
                    at += size
                    length -= size
                    continue
                if codes[first + length] == code:
                    length += 1
                    if split:
                        link[split] = node
                    break
                inner = len(begin)
                begin.append(first)
                end.append(first + length)
                link.append(0)
                edges[key] = inner
                begin[child] = first + length
                edges[inner * symbols + codes[first + length]] = child
                edges[inner * symbols + code] = inner + 1
                if split:
                    link[split] = inner
                split = inner
            begin.append(i)
            end.append(n)
            link.append(0)
            open_suffixes -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                at = i - open_suffixes + 1
    return edges, begin, end, symbols


def _tour(edges: dict[int, int], begin: array, end: array, symbols: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and before each the least depth since the one before it."""
    keys = np.fromiter(edges.keys(), np.int64, len(edges))
    nodes = np.fromiter(edges.values(), np.int64, len(edges))
    order = np.argsort(keys)
    parents, children = keys[order] // symbols, nodes[order]
    first = np.searchsorted(parents, np.arange(len(begin) + 1)).tolist()
    # Each node's children are pushed last to first, a parting between any two.
    children = children.tolist()
    sizes = (np.frombuffer(end, np.int64) - np.frombuffer(begin, np.int64)).tolist()
    leaves, parts = array("q"), array("q")
    stack, depth, parted = [(0, 0)], 0, 0
    while stack:
        node, depth = stack.pop()
        if node < 0:
            parted = depth
            continue
        depth += sizes[node]
        a, b = first[node], first[node + 1]
        if a == b:
            leaves.append(n - depth)
            parts.append(parted)
            continue
        for k in range(b - 1, a, -1):
            stack.append((children[k], depth))
            stack.append((-1, depth))
        stack.append((children[a], depth))
    return np.frombuffer(leaves, np.int64), np.frombuffer(parts, np.int64)
