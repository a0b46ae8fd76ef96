"""Hashes of the words and word n-grams of many texts at once, computed on their Arrow buffers."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def _codes(keeps: bytes) -> np.ndarray:
    """A code for each byte: 0 separates words. A zero byte in a word has the code of a space, which is in none."""
    return np.array([0 if c not in keeps else c + 32 if 65 <= c <= 90 else c or 32 for c in range(256)], np.uint8)


_BYTES = bytes(range(256))
#: A-Z in lower case, digits and all characters beyond ASCII make words.
ALNUM = _codes(bytes(c for c in _BYTES if c >= 128 or chr(c).isalnum()))
#: Everything but ASCII white space makes words.
VISIBLE = _codes(bytes(c for c in _BYTES if c not in b" \t\n\v\f\r"))


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """All words of some texts: ``first`` and ``last`` byte of each in ``data``, and where each text's words begin.

    ``starts`` has one more entry than there are texts; ``offsets`` are the texts' places in ``data``. A null text
    has no words.
    """

    def __init__(self, texts: pa.Array, codes: np.ndarray = ALNUM):
        texts = pc.fill_null(texts.cast(pa.binary()), b"") if texts.null_count else texts.cast(pa.binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int32) if len(texts) else np.zeros(1, np.int32)
        offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        empty = offsets[-1] == offsets[0]
        self.data = np.frombuffer(b"" if empty else texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        code = codes[self.data]
        inside = np.append(code > 0, False)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[self.offsets] = inside[self.offsets]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | begins[1:]
        self.first, self.last = np.flatnonzero(begins), np.flatnonzero(ends)
        self.starts = np.searchsorted(self.first, self.offsets)
        self._room = 1 << max(21, len(code).bit_length())
        self._total = np.zeros(len(code) + 1, np.uint64)
        np.cumsum(code * _powers(_BASE, self._room)[:len(code)], out=self._total[1:])

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """64-bit hashes of all words in order, or of their first ``longest`` bytes; the same in every process."""
        end = self.last if longest is None else np.minimum(self.last, self.first + longest - 1)
        return mixed((self._total[end + 1] - self._total[self.first]) * _powers(_INVERSE, self._room)[self.first])


def word_hashes(texts: pa.Array, codes: np.ndarray = ALNUM) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin."""
    words = Words(texts, codes)
    return words.hashes(), words.starts


def shingle_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and where each text's runs begin.

    A text of fewer words, but not none, is one run.
    """
    counts = np.diff(starts)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begins[-1]) + np.repeat(starts[:-1] - begins[:-1], runs)
    left = np.repeat(starts[1:], runs) - at
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    short = bool((left < size).any())
    for step in range(size):
        word = padded[at + step]
        if short:
            word = np.where(step < left, word, np.uint64(0))
        out = (out ^ word) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return out, begins
