"""Byte-level BPE: encode whole texts with a given rank file and decode token ids back to bytes.

Texts are split into words by the tokenizer's pattern, and each distinct word of a stretch of texts
is encoded once: it starts as an array of single bytes, and a fold joins the neighbouring pieces of
lowest rank until no pair has a rank. Decoding concatenates the binary pieces of the ids. Both run
where the texts lie, without a shuffle.
"""

from __future__ import annotations

import base64
import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Splits a text into the words that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as the pattern's \\s takes it. No word goes on from other characters into white space, so
# a text can be cut wherever white space begins, and equal cuts have equal words.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUTS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Bytes of text whose words are encoded together.
STRETCH = 1_000_000

#: Words of more bytes are encoded one by one.
LONG = 40

NO_RANK = 2**31 - 1


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The rank of every piece in a ``.tiktoken`` file (one base64 piece and its rank per line)."""
    lines = [row.value.split() for row in spark.read.text(path).collect()]
    return {base64.b64decode(line[0]): int(line[1]) for line in lines if len(line) == 2}


@dataclass
class Lists:
    """Lists of integers, one after the other in ``values``."""

    values: np.ndarray
    counts: np.ndarray

    def pick(self, which: np.ndarray) -> Lists:
        """The lists with the given numbers, in that order."""
        counts = self.counts[which]
        shift = (np.cumsum(self.counts) - self.counts)[which] - (np.cumsum(counts) - counts)
        return Lists(self.values[np.repeat(shift, counts) + np.arange(counts.sum())], counts)

    def join(self, counts: np.ndarray) -> Lists:
        """Neighbouring lists joined: the first ``counts[0]`` of them, the next ``counts[1]``, and so on."""
        ends = np.r_[0, np.cumsum(self.counts)][np.r_[0, np.cumsum(counts)]]
        return Lists(self.values, np.diff(ends))


def _distinct(strings: list[str]) -> tuple[np.ndarray, list[str]]:
    codes, values = pd.factorize(np.array(strings, dtype=object))
    return codes, values.tolist()


class Merges:
    """The joins that a rank table allows, for folding many words at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        found = (
            ((ranks[piece[:i]] << 32) | ranks[piece[i:]], rank)
            for piece, rank in ranks.items()
            for i in range(1, len(piece))
            if piece[:i] in ranks and piece[i:] in ranks
        )
        joins = np.fromiter(found, np.dtype([("pair", np.int64), ("joined", np.int32)]))
        order = joins["pair"].argsort()
        self.pairs = joins["pair"][order]
        self.joined = np.append(joins["joined"][order], np.int32(NO_RANK))
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the joins of neighbouring pieces, given by their own ranks; -1 stands for no piece."""
        pair = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.pairs, pair)
        at[(at == len(self.pairs)) | (self.pairs[np.minimum(at, len(self.pairs) - 1)] != pair)] = -1
        return self.joined[at]

    def fold(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words of at most LONG bytes, one after the other, and how many each has.

        Every step joins each word's leftmost pair of lowest rank, until no pair has a rank.
        """
        lengths = np.array([len(word) for word in words])
        pieces = np.full((len(words), lengths.max() + 1), -1, np.int32)
        pieces[np.arange(pieces.shape[1]) < lengths[:, None]] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self.rank(pieces[:, :-1], pieces[:, 1:])
        ranks[pieces[:, 1:] < 0] = NO_RANK
        done, rows = pieces.copy(), np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            ended = lowest == NO_RANK
            if ended.any():
                done[rows[ended]] = pieces[ended]
                pieces, ranks, rows, at, lowest = (x[~ended] for x in (pieces, ranks, rows, at, lowest))
            each, places = np.arange(len(rows)), np.arange(ranks.shape[1])
            pieces[each, at] = lowest
            # The right piece of each pair goes, and what follows it moves up.
            pieces[:, :-1] = np.where(places > at[:, None], pieces[:, 1:], pieces[:, :-1])
            pieces[:, -1] = -1
            ranks[:, :-1] = np.where(places[:-1] >= at[:, None], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NO_RANK
            right = pieces[each, at + 1]
            ranks[each, at] = np.where(right < 0, NO_RANK, self.rank(lowest, right))
            inner = at > 0
            ranks[each[inner], at[inner] - 1] = self.rank(pieces[each[inner], at[inner] - 1], lowest[inner])
        return done[done >= 0], (done >= 0).sum(axis=1)

    def encode_words(self, words: list[bytes]) -> Lists:
        """Token ids of distinct words: a word with a rank of its own is one token."""
        whole = [self.ranks.get(word, -1) for word in words]
        order = [i for i, rank in enumerate(whole) if rank >= 0]
        parts, counts = [np.array([whole[i] for i in order], np.int32)], [np.ones(len(order), np.int64)]
        rest = [i for i, rank in enumerate(whole) if rank < 0]
        rest.sort(key=lambda i: len(words[i]))  # rows of like length waste little room
        n_short = sum(len(words[i]) <= LONG for i in rest)
        for at in range(0, n_short, 4096):
            ids, n = self.fold([words[i] for i in rest[at : min(at + 4096, n_short)]])
            parts.append(ids), counts.append(n)
        for i in rest[n_short:]:
            ids = _merge_long_word(words[i], self.ranks)
            parts.append(np.array(ids, np.int32)), counts.append(np.array([len(ids)]))
        return Lists(np.concatenate(parts), np.concatenate(counts)).pick(np.argsort(np.array(order + rest, np.int64)))


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word, with a queue of pairs: time stays near linear in the word's length."""
    n = len(word)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the piece that starts at each byte
    alive = bytearray(b"\1" * n)
    queue = [(ranks[word[i : i + 2]], i, i + 2) for i in range(n - 1) if word[i : i + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, start, end = heapq.heappop(queue)
        middle = ends[start]
        if not alive[start] or middle >= n or middle == end or ends[middle] != end:
            continue  # one of the two pieces has been joined with another since
        alive[middle], ends[start] = 0, end
        if end < n:
            before[end] = start
            if (rank := ranks.get(word[start : ends[end]])) is not None:
                heapq.heappush(queue, (rank, start, ends[end]))
        if before[start] >= 0 and (rank := ranks.get(word[before[start] : end])) is not None:
            heapq.heappush(queue, (rank, before[start], end))
    return [ranks[word[i : ends[i]]] for i in range(n) if alive[i]]


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """The text's token ids as an array of integers; an empty or null text has none.

    ``ranks`` holds all 256 single bytes, so any text can be encoded. Strings that look like special
    tokens are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split, merges = regex.compile(PATTERN), Merges(ranks)

        def encode_stretch(texts: list[str]) -> pa.Array:
            cuts = [_CUTS.findall(text) for text in texts]
            codes, cut = _distinct([c for some in cuts for c in some])
            words = [split.findall(c) for c in cut]
            word_codes, word = _distinct([w for some in words for w in some])
            ids = merges.encode_words([w.encode("utf-8", "surrogatepass") for w in word])
            of_cut = ids.pick(word_codes).join(np.array([len(some) for some in words], np.int64))
            of_text = of_cut.pick(codes).join(np.array([len(some) for some in cuts], np.int64))
            return pa.ListArray.from_arrays(np.r_[0, np.cumsum(of_text.counts)].astype(np.int32), of_text.values)

        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(sizes // STRETCH, prepend=0))
            edges = np.unique(np.r_[0, cuts, len(batch)])
            for a, b in zip(edges[:-1], edges[1:]):  # ids leave after each stretch; a whole batch of them takes much memory
                yield encode_stretch([text or "" for text in batch[a:b].to_pylist()])

    return encode_texts(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for; null for a null array.

    The pieces are a literal array of byte strings, one character per byte, so that decoding is a
    lookup per id and one join, without leaving the JVM.
    """
    pieces: list[str | None] = [None] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.decode("latin-1")
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""), "ISO-8859-1")
