"""Hashed character n-grams of many texts at once."""

from __future__ import annotations

import re

import numpy as np

from crewbooks.llm.texts import BYTE_CODES, LOWER, join_texts

_CODES = (BYTE_CODES >> np.uint64(32)).astype(np.uint32)[LOWER]
_MAKE = np.uint32(0x85EBCA6B)
_WORDS = re.compile(r"[^\W\d_]+")


def ngram_buckets(texts: list[bytes | None], sizes: tuple[int, ...], bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n-gram size, the bucket (0 to 2**bits - 1) of the n bytes at
    every place of the joined texts, and where each text starts in them.
    Windows that run over a text's end take in its line end and the next text;
    :func:`within` leaves them out."""
    data, starts = join_texts(texts)
    codes = _CODES[data]
    out, h, base = [], codes, np.uint32(0x9E3779B1)
    for n in range(1, max(sizes) + 1):
        if n > 1:
            h = h[:-1] * base + codes[n - 1 :]
        if n in sizes:
            mixed = (h ^ (h >> np.uint32(15))) * _MAKE + np.uint32(n * 0x3C6EF372 % 2**32)
            out.append((mixed ^ (mixed >> np.uint32(13))) * _MAKE >> np.uint32(32 - bits))
    return out, starts


def within(starts: np.ndarray, i: int, n: int) -> slice:
    """The windows of ``n`` bytes that lie inside text ``i``."""
    return slice(int(starts[i]), max(int(starts[i]), int(starts[i + 1]) - n))


def has_letter(text: bytes | None) -> bool:
    """Whether a text has a letter; signs such as "½" and "②" are none."""
    return bool(text) and any(c.isalpha() for m in _WORDS.finditer(text.decode("utf-8")) for c in m[0])
