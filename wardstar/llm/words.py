"""Words of many texts as numpy arrays: one hash per word and rolling hashes per window."""

from __future__ import annotations

import numpy as np

#: Odd 64-bit multipliers, so that two windows of one length are equal in hash only if equal in words, but for chance.
_BYTE = np.uint64(0x9E3779B97F4A7C15)
_LEFT = np.uint64(0xBF58476D1CE4E5B9)
_RIGHT = np.uint64(0x94D049BB133111EB)
_END = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _LEFT
    return x ^ (x >> np.uint64(29))


def word_spans(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs of bytes that `in_word` (256 booleans) marks."""
    inside = in_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, read eight at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    longest = int((ends - starts).max(initial=0))
    hashes = (ends - starts).astype(np.uint64) * _END
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    left = np.arange(len(starts))
    for at in range(0, longest, 8):
        if at:
            left = left[ends[left] - starts[left] > at]
        first = starts[left] + at
        block = np.ascontiguousarray(eight[first]).view(np.uint64).ravel()
        unused = np.maximum(8 - (ends[left] - first), 0).astype(np.uint64) * np.uint64(8)
        block = (block << unused) >> unused
        hashes[left] = _mixed(hashes[left] * _BYTE ^ block)
    return hashes


def again(hashes: np.ndarray) -> np.ndarray:
    """Other hashes of the same words: windows made of them collide independently of windows made of `hashes`."""
    return _mixed(hashes + _END)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of each window made of two windows, which may overlap."""
    return _mixed(left * _LEFT + right * _RIGHT + _END)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of `length` words, by doubling: windows of n words join to windows of up to 2n."""
    have, windows = 1, hashes
    while have < length:
        step = min(have, length - have)
        windows = joined(windows[: len(windows) - step], windows[step:])
        have += step
    return windows
