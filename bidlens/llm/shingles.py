"""Word shingles as 64-bit hashes, for the operators that compare texts by them."""

from __future__ import annotations

import numpy as np
import xxhash

WIDTH = 5
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with every input bit spread over all output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(33))


def word_hashes(text: str) -> np.ndarray:
    """Hash of each word; only A-Z are lower-cased and only ASCII white space parts words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.encode().lower().split()), np.uint64)


def in_order(words: np.ndarray) -> np.ndarray:
    """Hash of each run of five words; of the whole sequence if it is shorter."""
    n = len(words) - WIDTH + 1
    if n < 1:
        return mixed((words * _PLACES[: len(words)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(words))) if len(words) else words
    h = words[:n] * _PLACES[0]
    for k in range(1, WIDTH):
        h += words[k : k + n] * _PLACES[k]
    return mixed(h)


def shingle_set(text: str | None) -> np.ndarray:
    """The text's different shingles, sorted; none for a null text or one without words."""
    return np.unique(in_order(word_hashes(text or "")))
