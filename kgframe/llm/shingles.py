"""Hashed word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a byte array (runs without ASCII white space) and where each starts."""
    solid = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(np.r_[False, solid, False].astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(data), _BASE)])
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])]
    unshift = np.cumprod(np.r_[np.uint64(1), np.full(len(data), _INVERSE)])
    return mix((sums[ends] - sums[starts]) * unshift[starts]), starts


def shingle_sets(texts: Iterable[str | None], size: int, stretch: int = 250_000) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of every text's ``size``-word shingles.

    Letters A-Z count as lower case. A text with fewer words has one shingle of them all; one without
    words has none. Texts are hashed together, about ``stretch`` bytes at a time.
    """

    def hashed(raw: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b"\n".join(raw), np.uint8)
        words, starts = word_hashes(data)
        begins = np.cumsum([0, *[len(text) + 1 for text in raw]])
        bounds = np.searchsorted(starts, begins)
        rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size):
            rolled = rolled * _BASE + words[i : i + len(rolled)]
        rolled = mix(rolled)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= size:
                yield np.unique(rolled[first : last - size + 1])
            elif last > first:
                whole = np.uint64(last - first)
                for word in words[first:last]:
                    whole = np.multiply(whole, _BASE, dtype=np.uint64) + word
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.empty(0, np.uint64)

    with np.errstate(over="ignore"):
        some, length = [], 0
        for text in texts:
            raw = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER)
            if some and length + len(raw) > stretch:
                yield from hashed(some)
                some, length = [], 0
            some.append(raw)
            length += len(raw)
        if some:
            yield from hashed(some)
