"""Words of many texts at once, found and hashed in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np

#: Characters of texts that are handled together; a longer text is taken alone.
TOGETHER = 1 << 20
BASE = 0x9E3779B97F4A7C15


@cache
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point: its lower case, its class (1 letter, 2 digit, else 0), and whether it is a capital."""
    every = range(0x110000)
    lower = np.fromiter((ord(low) if len(low := chr(i).lower()) == 1 else i for i in every), np.uint32, len(every))
    classes = np.fromiter((chr(i).isalpha() for i in every), np.uint8, len(every))
    classes[ord("0") : ord("9") + 1] = 2
    return lower, classes, lower != np.arange(len(every))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    both = np.full((2, size), 1, np.uint64)
    both[0, 1:], both[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(both, axis=1, dtype=np.uint64))


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class Words:
    """Words and numbers of several texts: their places, owning texts, classes, and hashes that ignore case.

    A number may hold points and commas between its digits. ``firsts`` has the
    first word of each text, and one more entry for the end.
    """

    def __init__(self, texts: list[str]):
        self.joined = "\n".join([*texts, ""])
        self.codes = codes = np.frombuffer(self.joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        lower, classes, self.capitals = _characters()
        kinds = classes[codes]
        marks = np.flatnonzero((codes == ord(",")) | (codes == ord(".")))
        marks = marks[(marks > 0) & (marks < len(codes) - 1)]
        kinds[marks[(kinds[marks - 1] == 2) & (kinds[marks + 1] == 2)]] = 2
        edges = np.flatnonzero(np.diff(kinds, prepend=0, append=0))
        starts, ends = edges[:-1], edges[1:]
        used = kinds[starts] > 0
        self.starts, self.ends = starts, ends = starts[used], ends[used]
        self.numeric = kinds[starts] == 2
        # The hash of a word is a difference of running sums, scaled back to the word's start.
        power, inverse = _powers(max(TOGETHER * 2, 1 << len(codes).bit_length()))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(lower[codes] * power[: len(codes)], out=sums[1:])
        self.hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
        self.firsts = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.firsts))


def together(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Texts in groups of about ``TOGETHER`` characters, each with the number of its first text."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        if size and size + len(text) > TOGETHER:
            yield first, texts[first:k]
            first, size = k, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, texts[first:]
