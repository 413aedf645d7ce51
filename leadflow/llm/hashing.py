"""Words as 64-bit hashes, whole batches of text at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from leadflow.llm.pieces import BEFORE_WORD, byte_batches

#: Lowers A-Z and turns white space into spaces.
LOWER_WORDS = bytes(32 if b in range(9, 14) else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: The same, with all of ASCII but letters and digits as spaces.
LOWER_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class Words(NamedTuple):
    row: np.ndarray
    """The text that each word is from."""
    hash: np.ndarray
    ending: np.ndarray
    """A number below 65,536 for the word's last two bytes."""


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(1 << bits, _BASE, "uint64")
    down = np.full(1 << bits, pow(_BASE, -1, 1 << 64), "uint64")
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hashed_words(texts: list[str | None], letters: bytes = LOWER_WORDS, size: int = 1 << 19) -> Iterator[Words]:
    """The words of all texts in order, in batches of about ``size`` characters; a long text may span several.

    A word's hash is a polynomial of its bytes, taken from running sums over the
    batch, so that no word becomes a Python object.
    """
    for batch in byte_batches(texts, BEFORE_WORD, size):
        parts = [part.encode().translate(letters) for _, _, part in batch]
        data = np.frombuffer(b" " + b" ".join(parts) + b" ", "u1")
        rows = np.array([row for row, _, _ in batch])
        part_ends = np.cumsum([len(part) + 1 for part in parts])
        space = data == 32
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        up, down = _powers(max(21, len(data).bit_length()))
        sums = np.cumsum((data + np.uint8(1)) * up[: len(data)], dtype="uint64")  # zero bytes count too; UTF-8 has no byte 255
        hashes = (sums[ends - 1] - sums[starts - 1]) * down[starts]
        hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
        hashes ^= hashes >> np.uint64(29)
        ending = data[ends - 1].astype("int32") * 256 + data[np.maximum(ends - 2, starts - 1)]
        yield Words(rows[np.searchsorted(part_ends, starts, "right")], hashes.view("int64"), ending)


class HashIndex:
    """Finds the place of many hashes at once in a list of distinct ones."""

    def __init__(self, hashes: np.ndarray):
        self.bits = max(10, len(hashes).bit_length() + 1)
        self.places = np.full(1 << self.bits, -1, "int32")
        self.hashes = np.append(hashes, 0).astype("int64")
        left = np.arange(len(hashes))
        step = 0
        while len(left):
            slots = self._slots(hashes[left], step)
            free = self.places[slots] < 0
            self.places[slots[free]] = left[free]
            left = left[self.places[slots] != left]
            step += 1
        self.steps = step

    def _slots(self, hashes: np.ndarray, step: int) -> np.ndarray:
        return (hashes + step) & ((1 << self.bits) - 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        found = np.full(len(hashes), -1, "int32")
        left = np.arange(len(hashes))
        for step in range(self.steps):
            places = self.places[self._slots(hashes[left], step)]
            same = (places >= 0) & (self.hashes[places] == hashes[left])
            found[left[same]] = places[same]
            left = left[(places >= 0) & ~same]
        return found
