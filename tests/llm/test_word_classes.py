"""Frequency classes of the pseudo-likelihood network."""

import numpy as np

from tripforge.llm.pseudo_likelihood import CLASSES, SHARED_IDS, VOCABULARY, WordIds


def test_a_word_is_compared_with_few_others():
    counts = np.ceil(1e7 / np.arange(1, VOCABULARY + SHARED_IDS + 1))
    ids = WordIds([str(i).encode() for i in range(VOCABULARY)], counts)
    sizes = np.diff(ids.starts)
    assert sizes.sum() == ids.size and (np.diff(ids.classes) >= 0).all() and len(sizes) == CLASSES
    assert (counts * sizes[ids.classes]).sum() / counts.sum() < 0.6 * ids.size / CLASSES
    assert np.allclose(np.bincount(ids.classes, np.exp(ids.log_shares)), 1)
