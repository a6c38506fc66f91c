"""Word memories last for one task."""

import pytest

from tripforge.llm.memory import forgetful
from tripforge.llm.shingles import _known, word_hashes


def test_memory_is_empty_after_a_task():
    sizes = []

    @forgetful
    def task(batches):
        for words in batches:
            yield word_hashes(words)
            sizes.append(len(_known))

    hashes = list(task([[b"one", b"two"], [b"two", b"three"]]))
    assert sizes == [2, 3] and hashes[0][1] == hashes[1][0]
    assert not _known


def test_memory_is_empty_after_a_failed_task():
    @forgetful
    def task(batches):
        yield word_hashes(next(batches))
        raise ValueError("damaged batch")

    with pytest.raises(ValueError):
        list(task(iter([[b"one"]])))
    assert not _known
