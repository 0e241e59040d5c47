"""Suffix arrays by prefix doubling, several prefixes at a time.

Prefixes of one width are numbered in their order.  As many neighbouring numbers as fit in
64 bits then stand for a prefix several times as wide, so a few numpy sorts order even long
prefixes, however much the text repeats itself.
"""

from __future__ import annotations

import numpy as np


def suffix_array(s: np.ndarray, named: bool = False, starts: np.ndarray | None = None,
                 most: int | None = None) -> np.ndarray:
    """Starts of the suffixes of ``s`` (whole numbers from 0) in order; the end sorts first.

    Only ``starts`` are sorted, if given, and only by their first ``most`` symbols: suffixes
    that agree so far stand together in any order.  ``named`` tells that the symbols are names
    of pieces of another string, which may be large and far apart.
    """
    n = len(s)
    if not n:
        return np.arange(0)
    most = min(most or n, n)
    # The end reads as zeros.
    names = (np.unique(s, return_inverse=True)[1] if named else s).astype(np.uint32) + np.uint32(1)
    width = 1
    while True:
        bits = int(names.max()).bit_length()
        reach = min(width * (64 // bits), most)
        padded = np.r_[names, np.zeros(reach, np.uint32)]
        keys = np.zeros(n, np.uint64)
        for at in range(0, reach, width):
            at = min(at, reach - width)
            keys <<= np.uint64(bits)
            keys |= padded[at:at + n]
        if reach == most and starts is not None:
            return starts[keys[starts].argsort()]
        order = keys.argsort()
        keys = keys[order]
        new = np.r_[True, keys[1:] != keys[:-1]]
        if reach == most or (starts is None and new.all()):
            return order
        names[order] = new.cumsum(dtype=np.uint32)
        width = reach


def like_previous(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Which entries of ``order`` but the first start with the same ``length`` bytes as the entry before."""
    same = np.arange(1, len(order))
    step = 8 if length >= 8 else 1
    # Overlapping words, one from every byte.
    words = np.ndarray(max(0, len(data) - step + 1), f"u{step}", data, strides=(1,))
    # Neighbours in the order differ late, if at all.
    for at in range(length - step, -step, -step):
        at = max(at, 0)
        same = same[words[order[same] + at] == words[order[same - 1] + at]]
    return same
