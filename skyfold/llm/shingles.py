"""Words of a text as numbers, and the hashes of runs of consecutive words."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly, so that their order is random."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A hash for each word, the same in every process."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words; none if there are fewer words."""
    n = len(hashes) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * _ODD + hashes[i:i + n]
    return mixed(out)
