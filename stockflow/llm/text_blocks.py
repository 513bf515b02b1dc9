"""Vectorised word hashes over blocks of texts, for tasks that see Arrow batches.

A block is a few megabytes of text whatever the batch size, so the arrays built
from it stay small.  A word is a run of letters and digits, lower-cased; its
hash is a polynomial over its UTF-8 bytes, read off one running sum of the
whole block.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_BYTES = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)

_ASCII_WORDS = bytes(c if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
_GAPS = re.compile(r"[\W_]+")
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def blocks(texts: Iterable[str | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[str]]]:
    """(index of the first text, texts) for runs of texts up to about ``limit`` characters; null reads as empty."""
    first, held, size = 0, [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= limit:
            yield first, held
            first, held, size = first + len(held), [], 0
    if held:
        yield first, held


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2**64, for exponents below ``n`` at least."""
    global _powers
    if len(_powers[0]) < n:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        n = max(n, 2 * len(_powers[0]))
        _powers = tuple(np.concatenate([[np.uint64(1)], np.full(n - 1, b)]).cumprod(dtype=np.uint64) for b in (BASE, inverse))
    return _powers


def word_bytes(text: str) -> bytes:
    """Lower-cased text with every run of other characters than letters and digits as spaces."""
    text = text.lower()
    return text.encode().translate(_ASCII_WORDS) if text.isascii() else _GAPS.sub(" ", text).encode("utf-8", "replace")


class Words:
    """The words of a block: ``doc`` (index of the text), ``start``, ``end`` (in ``data``) and ``hash`` of each."""

    def __init__(self, texts: list[str]):
        parts = [word_bytes(t) for t in texts]
        self.data = b"\n".join(parts) + b"\n"
        raw = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], raw > 32, [False]])))
        self.start, self.end = edges[::2], edges[1::2]
        offsets = np.cumsum([0] + [len(p) + 1 for p in parts])
        self.doc = np.searchsorted(offsets, self.start, side="right") - 1
        up, down = powers(len(raw) + 1)
        running = np.concatenate([[np.uint64(0)], np.cumsum(raw * up[: len(raw)], dtype=np.uint64)])
        self.hash = mix((running[self.end] - running[self.start]) * down[self.start])

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, last word, hash) of each run of ``n`` words of a text; a text with fewer words is one run."""
        count = len(self.hash)
        if not count:
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(0, np.uint64)
        position = np.arange(count)
        opens = np.flatnonzero(np.concatenate([[True], self.doc[1:] != self.doc[:-1]]))
        sizes = np.diff(np.append(opens, count))
        last_of_doc = np.repeat(opens + sizes - 1, sizes)
        first = position[(position + n - 1 <= last_of_doc) | ((np.repeat(sizes, sizes) < n) & (position == np.repeat(opens, sizes)))]
        last = np.minimum(first + n - 1, last_of_doc[first])
        value = self.hash[first]
        for k in range(1, n):
            at = first + k
            inside = at <= last
            value = np.where(inside, value * STEP + self.hash[np.minimum(at, count - 1)], value)
        return first, last, mix(value + (last - first).astype(np.uint64))

    def text(self, first: int, last: int) -> str:
        """The words from ``first`` to ``last``, joined by single spaces."""
        return b" ".join(self.data[self.start[first] : self.end[last]].split()).decode("utf-8", "replace")
