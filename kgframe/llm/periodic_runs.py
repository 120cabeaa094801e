"""Find stretches in which a text repeats itself, and collapse each to its first period.

A run is a stretch of consecutive words that repeats with a smallest period ``q`` (words ``q`` apart are
identical) and that no neighbouring word extends. Generated or scraped texts hold long runs: a line
printed over and over, a phrase stuck in a loop.

Two places ``q`` words apart lie in a run exactly when many of the words that follow them are the
same. So the suffixes of each text are sorted, and neighbours in that order are united from the longest
common prefix down. Each class keeps its positions in order. When a union makes two positions
neighbours whose distance is at most the prefix they share, the text repeats between them with that
distance as smallest period: had it a smaller one, a position in between would have joined earlier.

Each text is worked on alone, so the work is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that are sorted together; a longer text is sorted alone.
STRETCH = 1_000_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _word_codes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Equal numbers for equal words, with a number of its own before, between and after the texts;
    and where each text begins."""
    words = pa.array([word for text in texts for word in text], pa.binary()).dictionary_encode()
    lengths = np.array([len(text) for text in texts], np.int64)
    begins = np.cumsum(lengths + 1) - lengths
    codes = np.empty(lengths.sum() + len(texts) + 1, np.int64)
    edges = np.r_[0, begins + lengths]
    inner = np.ones(len(codes), bool)
    inner[edges] = False
    codes[inner] = words.indices.to_numpy(zero_copy_only=False)
    codes[edges] = len(words.dictionary) + np.arange(len(edges))
    return codes, begins


def _repeated_suffixes(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of the words that follow them, and how many words each has in common with
    the next. Positions whose next words (about ``least``) stand nowhere else are left out.

    Ranks by the next 1, 2, 4, ... words are refined until no two positions share one.
    """
    counts = np.bincount(codes)
    rank = (np.cumsum(counts) - counts)[codes].astype(np.int32)
    active = np.flatnonzero(counts[codes] > 1)
    levels, width, found = [rank], 1, active
    while len(active):
        before = rank[active].astype(np.int64)
        key = before * len(codes) + rank[active + width]
        order = np.argsort(key)
        active, before, key = active[order], before[order], key[order]
        places = np.arange(len(key))
        new = np.r_[True, key[1:] != key[:-1]]
        start = np.maximum.accumulate(np.where(new, places, 0))
        old_start = np.maximum.accumulate(np.where(np.r_[True, before[1:] != before[:-1]], places, 0))
        rank = rank.copy()
        rank[active] = before + start - old_start
        levels.append(rank)
        width *= 2
        active = active[~(new & np.r_[new[1:], True])]
        if width <= least:
            found = active
    found = found[np.argsort(rank[found])]
    one, other = found[:-1].copy(), found[1:].copy()
    common = np.zeros(len(one), np.int64)
    for level in reversed(range(len(levels))):
        same = levels[level][one] == levels[level][other]
        step = same.astype(np.int64) << level
        one, other, common = one + step, other + step, common + step
    return found, common


def _seeds(order: np.ndarray, common: np.ndarray, least: int) -> np.ndarray:
    """(position, distance to the next, words in common) of positions that become neighbours in a class
    at a distance of at most the words in common."""
    edges = np.flatnonzero(common >= least)
    edges = edges[np.argsort(-common[edges], kind="stable")]
    # A class is a stretch of the suffix order; its set is kept at both ends, with the other end.
    sets: list[list[int]] = [[position] for position in order.tolist()]
    first, last = list(range(len(order))), list(range(len(order)))
    seeds: list[tuple[int, int, int]] = []
    for edge, shared in zip(edges.tolist(), common[edges].tolist()):
        small, large = sets[edge], sets[edge + 1]
        if len(small) > len(large):
            small, large = large, small
        for i, position in enumerate(small):
            at = bisect_left(large, position)
            if at and (i == 0 or small[i - 1] < large[at - 1]) and position - large[at - 1] <= shared:
                seeds.append((large[at - 1], position - large[at - 1], shared))
            if at < len(large) and (i + 1 == len(small) or large[at] < small[i + 1]) and large[at] - position <= shared:
                seeds.append((position, large[at] - position, shared))
        if len(small) == 1:
            large.insert(at, position)
        else:
            large += small
            large.sort()
        low, high = first[edge], last[edge + 1]
        sets[low] = sets[high] = large
        first[high], last[low] = low, high
    return np.array(seeds, np.int64).reshape(-1, 3)


def text_runs(texts: list[list[bytes]], min_length: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of several texts: which text each is in, and its (start, length, period), in order."""
    # Two places of a run share all its words but the first period.
    least = min(max(min_length, min_repeats * q) - q for q in range(1, min_length + 1))
    codes, begins = _word_codes(texts)
    start, period, shared = _seeds(*_repeated_suffixes(codes, least), least).T
    length = shared + period
    keep = (length >= np.maximum(min_length, min_repeats * period)) & (codes[start - 1] != codes[start - 1 + period])
    start, period, length = start[keep], period[keep], length[keep]
    order = np.lexsort((period, start))
    start, period, length = start[order], period[order], length[order]
    text = np.searchsorted(begins, start, side="right") - 1
    return text, np.stack([start - begins[text], length, period], axis=1)


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside runs and in the first period of each, joined by single spaces."""
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, (np.cumsum(depth) == 0).tolist())
    return b" ".join(words)


def collapse_runs(text: Column, min_length: int = 6, min_repeats: int = 4) -> Column:
    """The runs of a text and what is left without their repetitions.

    Words are separated by ASCII white space. A run has at least ``min_length`` words and
    ``min_repeats`` (two or more) times its period. The result is a struct of

    - ``n_words``;
    - ``runs``: every run's ``start`` (word number from 0), ``length`` and ``period``, by start and
      period; runs may overlap;
    - ``text``: the words joined by single spaces, without those that a run holds after its first period.

    A null, empty or blank text has no words, no runs and an empty text.
    """
    if min_length < 1 or min_repeats < 2:
        raise ValueError("min_length must be at least 1 and min_repeats at least 2")

    @F.arrow_udf("struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, text: string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def stretch(raw: pa.Array) -> pa.Array:
            texts = [text.split() if text else [] for text in raw.to_pylist()]
            of, runs = text_runs(texts, min_length, min_repeats)
            ends = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
            left = [_collapse(words, runs[a:b]) for words, a, b in zip(texts, ends[:-1].tolist(), ends[1:].tolist())]
            found = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], fields=list(RUN))
            return pa.StructArray.from_arrays(
                [pa.array([len(words) for words in texts], pa.int64()), pa.ListArray.from_arrays(ends, found), pa.array(left, pa.binary()).cast(pa.string())],
                ["n_words", "runs", "text"],
            )

        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            edges = np.unique(np.r_[0, np.flatnonzero(np.diff(sizes // STRETCH, prepend=0)), len(batch)])
            raw = batch.cast(pa.binary())
            parts = [stretch(raw[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            yield pa.concat_arrays(parts) if parts else stretch(raw)

    return find(text)
