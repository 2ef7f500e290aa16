"""Normalised words of many texts at once, as codes of a known vocabulary.

A word is a run of ASCII letters and digits and of all characters beyond
ASCII; A-Z count as a-z. All works on UTF-8 bytes, whose length and word
borders do not change by the normalisation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np

UNKNOWN, BORDER = -1, -2
_LETTERS = bytes(range(0x41, 0x5B))
_KEPT = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
NORMAL = bytes(b + 32 if b in _LETTERS else b if b in _KEPT else 32 for b in range(256))
_BORDER_WORD = b"\x01"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


def portions(texts: list[bytes | None], most_bytes: int = 4_000_000) -> Iterator[list[bytes]]:
    """``texts`` in order, in lists of about ``most_bytes``; null texts are empty."""
    held, size = [], 0
    for text in texts:
        held.append(text or b"")
        size += len(held[-1])
        if size >= most_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held


def coded(texts: list[bytes], vocabulary: dict[bytes, int]) -> np.ndarray:
    """Codes of all words in a row; each text ends with BORDER, other words are UNKNOWN."""
    run = (b" " + _BORDER_WORD + b" ").join([t.translate(NORMAL) for t in texts] + [b""]).split()
    known = vocabulary | {_BORDER_WORD: BORDER}
    return np.fromiter(map(known.get, run, repeat(UNKNOWN)), np.int64, len(run))
