"""Suffix arrays by two-stage sorting, and the common prefixes of neighbours."""

from __future__ import annotations

import numpy as np

ROWS_AT_ONCE = 4096


def smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """For every suffix of `text` (bytes), whether it is smaller than the one
    that begins a place later. The last one is not: the end counts as smallest."""
    changes = np.flatnonzero(text[1:] != text[:-1])
    # In a run of one character, what follows the run decides for all of it.
    rises = np.append(text[changes + 1] > text[changes], False)
    return np.repeat(rises, np.diff(np.concatenate([[0], changes + 1, [len(text)]])))


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """The starts of all suffixes of `data`, in the order of their first `depth`
    bytes at least.

    Only the suffixes that are smaller than their successors are compared. One
    scan over the buckets of first characters then puts every other suffix in
    place, because its successor comes before it: the scan meets the successors
    in order, so their predecessors fill each bucket in order."""
    text = np.frombuffer(data, np.uint8)
    direct = smaller_than_successor(text)
    letters = data.decode("latin-1")
    compared = np.array(sorted(np.flatnonzero(direct).tolist(), key=lambda i: letters[i:i + depth]), np.int64)
    ends = np.searchsorted(text[compared], np.arange(257))
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []

    def induce(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[~direct[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for piece in np.split(before, cuts) if len(before) else ():
            larger[text[piece[0]]].append(piece)

    if len(text):
        larger[text[-1]].append(np.array([len(text) - 1]))
    for letter in range(256):
        # Suffixes that begin with a run of the letter put their predecessors into the same bucket.
        while larger[letter]:
            wave = np.concatenate(larger[letter])
            larger[letter] = []
            out.append(wave)
            induce(wave)
        own = compared[ends[letter]:ends[letter + 1]]
        out.append(own)
        induce(own)
    return np.concatenate(out)


def common_prefixes(data: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """For every start in `order` but the first, how many bytes it shares with the
    start before it, `depth` at most. Each must have `depth` bytes after it."""
    if len(order) < 2:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), depth)
    out = []
    for at in range(1, len(order), ROWS_AT_ONCE):
        here = order[at:at + ROWS_AT_ONCE]
        differ = windows[here] != windows[order[at - 1:at - 1 + len(here)]]
        out.append(np.where(differ.any(axis=1), differ.argmax(axis=1), depth))
    return np.concatenate(out)
