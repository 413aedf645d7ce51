"""Tokenizing long or repetitive text by independent pieces.

Byte-pair tokenizers never merge across certain spaces, so a text can be cut
there and its pieces encoded apart. That bounds the memory of very long texts,
and lets each process encode a repeated piece once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa

#: A space before a visible character of any script opens a new word for byte-level tokenizers.
BEFORE_WORD = re.compile(r" (?=[^\s\0])")
#: Tokenizers that fold runs of spaces into tokens, written with U+2581, need a lone space.
LONE_SPACE = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


def byte_batches(texts: Iterable[str | None], cut: re.Pattern, size: int = 1 << 20) -> Iterator[list[tuple[int, bool, str]]]:
    """Group texts into batches of about ``size`` characters, cutting longer texts at ``cut``.

    Each entry has the text's position, whether it opens the text, and the part itself.
    """
    batch, held = [], 0
    for row, text in enumerate(texts):
        start, text = 0, text or ""
        while start < len(text):
            found = cut.search(text, start + size) if len(text) - start > size else None
            end, following = found.span() if found else (len(text), len(text))
            batch.append((row, start == 0, text[start:end]))
            held += end - start
            start = following
            if held >= size:
                yield batch
                batch, held = [], 0
    if batch:
        yield batch


#: The first two bytes of characters beyond ASCII that are, or may be, white space.
_WIDE_SPACE = np.array([0xC285, 0xC2A0, 0xE19A, 0xE280, 0xE281, 0xE380])
_LETTER = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "uint8"))
_OTHER_ASCII = ~_LETTER & (np.arange(256) < 0x80)


def word_pieces(texts: list[str], whole: tuple[str, ...] = ()) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The texts cut into words for a byte-level tokenizer, as one array; and where each text begins in it, then its end.

    Cuts lie before the spaces that open a word, and between an ASCII letter and
    another ASCII sign, so that "word", "word," and "word." share a piece. Texts with a
    string of ``whole``, which must stay in one piece, are only cut before spaces; no such
    string may hold a space. No text may be empty. The pieces share the memory of the joined texts.
    """
    _, offsets, data = pa.array(texts, pa.large_string()).buffers()
    ends = np.frombuffer(offsets, "int64")[: len(texts) + 1]
    signs = np.frombuffer(data, "uint8")[: ends[-1]]
    spaces = np.flatnonzero(signs[:-2] == 0x20)
    following = signs[spaces + 1].astype("uint16")
    opens = (following > 0x20) & ~np.isin(following << 8 | signs[spaces + 2], _WIDE_SPACE)
    cut = np.zeros(len(signs) + 1, bool)
    cut[1:-1] = _LETTER[signs[:-1]] & _OTHER_ASCII[signs[1:]]
    for i, text in enumerate(texts) if whole else ():
        if any(string in text for string in whole):
            cut[ends[i] : ends[i + 1]] = False
    before_word = spaces[opens]
    cut[before_word[~np.isin(before_word + 1, ends)]] = True  # what follows the last sign of a text belongs to another
    cut[ends] = True
    cuts = np.flatnonzero(cut)
    return pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data), np.searchsorted(cuts, ends)


def may_follow(piece: str, before: str) -> bool:
    """Whether the pieces are parted as by ``word_pieces`` when they are joined."""
    opens_word = piece[0] == " " and BEFORE_WORD.match(piece) is not None
    return opens_word or (before[-1].isascii() and before[-1].isalpha() and piece[0].isascii() and not piece[0].isalpha())


class PieceTable(dict):
    """What ``encode`` gives for each piece seen so far, in at most about ``most`` bytes and one batch of texts."""

    ENTRY = 200
    """Bytes of an entry beside its piece's characters, which take up to 4 bytes each."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Any]], most: int = 192 << 20):
        super().__init__()
        self.encode, self.most, self.held, self.unseen = encode, most, 0, []

    def __missing__(self, piece: str) -> None:
        self[piece] = None
        self.unseen.append(piece)

    def look_up(self, texts: list[list[str]]) -> Iterator[list[Any]]:
        """The values of each text's pieces; new pieces are encoded in one batch."""
        if self.held > self.most:
            self.shrink()
        found = [list(map(self.__getitem__, pieces)) for pieces in texts]
        unseen, self.unseen = self.unseen, []
        self.update(zip(unseen, self.encode(unseen), strict=True))
        self.held += self.size(unseen)
        for pieces, values in zip(texts, found, strict=True):
            yield [self[piece] if value is None else value for piece, value in zip(pieces, values, strict=True)]

    def size(self, pieces: Iterable[str]) -> int:
        return sum(self.ENTRY + 4 * len(piece) for piece in pieces)

    def shrink(self) -> None:
        """Keep the short pieces among the first quarter: what is frequent is seen early."""
        kept = {piece: value for piece, value in islice(self.items(), len(self) // 4) if len(piece) <= 64}
        self.clear()
        self.update(kept)
        self.held = self.size(kept)
