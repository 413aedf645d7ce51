import numpy as np

from leadflow.llm.hashing import hashed_words


def test_words_that_differ_in_zero_bytes():
    """Words with zero bytes, made up: each is a word of its own."""
    hashes = np.concatenate([words.hash for words in hashed_words(["a a\0 b \0 \0\0 a", "a\0"])])
    assert len(hashes) == 7
    assert len(set(hashes.tolist())) == 5
    assert hashes[0] == hashes[5]
    assert hashes[1] == hashes[6]
