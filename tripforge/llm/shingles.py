"""Hashes of words and of runs of words, computed on whole texts with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

from tripforge.llm.memory import memory

#: Words whose hashes are remembered during a task, about 40 MB; beyond it the memory starts anew.
REMEMBERED_WORDS = 200_000
_BASE = 0x9E3779B97F4A7C15
_known: dict[bytes, int] = memory()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of every word."""
    if len(_known) > REMEMBERED_WORDS:
        _known.clear()
    for word in set(words).difference(_known):
        _known[word] = xxhash.xxh3_64_intdigest(word)
    return np.fromiter(map(_known.__getitem__, words), np.uint64, len(words))


@lru_cache(maxsize=None)
def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` consecutive words; empty if there are fewer words.

    Runs of doubled length are joined from two halves, so the work grows with
    the logarithm of the length.
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)

    def join(left: np.ndarray, right: np.ndarray, left_length: int, right_length: int) -> np.ndarray:
        n = len(hashes) - left_length - right_length + 1
        return left[:n] * _power(right_length) + right[left_length:left_length + n]

    total, total_length, part, part_length = None, 0, hashes, 1
    while True:
        if length & part_length:
            total = part if total is None else join(total, part, total_length, part_length)
            total_length += part_length
        if total_length == length:
            return mixed(total)
        part = join(part, part, part_length, part_length)
        part_length *= 2


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values, as the finalizer of a good hash does."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
