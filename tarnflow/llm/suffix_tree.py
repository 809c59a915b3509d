"""Suffix trees of word sequences, built online in linear time (Ukkonen), with
constant-time longest-common-extension queries for whole arrays of positions."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffixes of ``codes`` (integers from 1), followed by an end mark that
    is smaller than every code."""

    def __init__(self, codes: list[int]):
        self.text = [*codes, 0]
        self._build()
        order, shared = self._leaves(descending=False)
        self.rank = _inverse(order)
        # Between two neighbouring leaves an Euler tour climbs to their lowest common
        # ancestor. The lowest climb on the way from one leaf to another is theirs.
        self._lows = [np.array(shared, np.int32)]
        while len(self._lows[-1]) > (width := 1 << (len(self._lows) - 1)):
            low = self._lows[-1]
            self._lows.append(np.minimum(low[:-width], low[width:]))

    def _build(self) -> None:
        text = self.text
        end = len(text)
        first, last, link, children = [0], [0], [0], [{}]
        node = edge = along = waiting = 0
        for at, code in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not along:
                    edge = at
                below = children[node].get(text[edge])
                if below is None:
                    children[node][text[edge]] = len(first)
                    first.append(at), last.append(end), link.append(0), children.append(None)
                    split = node
                else:
                    begin = first[below]
                    size = last[below] - begin
                    if along >= size:
                        edge += size
                        along -= size
                        node = below
                        continue
                    if text[begin + along] == code:
                        along += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    split = len(first)
                    children[node][text[edge]] = split
                    first.append(begin), last.append(begin + along), link.append(0)
                    children.append({code: split + 1, text[begin + along]: below})
                    first.append(at), last.append(end), link.append(0), children.append(None)
                    first[below] = begin + along
                if unlinked:
                    link[unlinked] = split
                unlinked = split
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = at - waiting + 1
        self._first, self._last, self._children = first, last, children

    def _leaves(self, descending: bool) -> tuple[list[int], list[int]]:
        """Suffixes in alphabetical order, and the words that each shares with the
        next. ``descending`` turns the alphabet around, but not the end mark."""
        first, last, children, end = self._first, self._last, self._children, len(self.text)
        order, shared = [], []
        stack, low = [(0, 0)], end
        while stack:
            node, depth = stack.pop()
            low = min(low, depth)
            below = children[node]
            if below is None:
                if order:
                    shared.append(low)
                order.append(first[node] - depth)
                low = end
                continue
            depth += last[node] - first[node]
            codes = sorted(below, reverse=not descending)
            if descending and codes[0] == 0:
                codes.append(codes.pop(0))
            stack.extend((below[c], depth) for c in codes)
        return order, shared

    def turned_rank(self) -> np.ndarray:
        """Each suffix's place when larger codes come first."""
        return _inverse(self._leaves(descending=True)[0])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``a`` and ``b`` (never equal) share at their start."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        out = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self._lows[k][low[at]], self._lows[k][high[at] - (1 << int(k))])
        return out


def _inverse(order: list[int]) -> np.ndarray:
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank
