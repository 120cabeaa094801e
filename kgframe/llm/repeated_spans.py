"""Remove every byte that a string of given length repeats from an earlier document.

All suffixes of all texts would have to be sorted to find repeated strings. A difference cover makes
that affordable: only sampled positions are sorted, and every other suffix is placed by its few bytes
before the next sample. Here the sample is chosen by content, the position of least hash among the
first grams of every string, so that equal strings hold a sample at the same place wherever they
stand. That makes about one position in sixteen.

Of equal texts only the first takes part; later ones go as a whole.

1. The bytes around a sample, up to one string length on either side, hold all strings that belong
   to it. Hashes of the sampled gram and of these surroundings are brought together.
2. Where an earlier document has the same surroundings, all their strings go. Inside a repeated passage
   that settles every sample, and no text has to move.
3. Surroundings that differ around the same gram, as at the ends of a passage, are sent once, by
   the first document that has them. All their strings are sorted together, and each document loses
   those that an earlier one has.

Among the documents that one task reads together, repeated surroundings are settled before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.llm.shingles import _BASE, _INVERSE, mix

GRAM = 16
STRETCH = 2_000_000
#: Sampled grams that are brought together in one group.
GROUP_GRAMS = 1_000_000

#: What a document is told: these surroundings stand earlier, they differ from others, this range goes.
EARLIER, DIFFERENT, RANGE = 0, 1, 2


def hasher(data: np.ndarray) -> Callable:
    """A function that hashes strings of ``data``, given by where they start and end."""
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(data), _BASE)])
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])]
    unshift = np.cumprod(np.r_[np.uint64(1), np.full(len(data), _INVERSE)])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * unshift[starts])


def gram_hashes(hashes: Callable, size: int, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes among ``size`` bytes, by where they start."""
    count = max(0, size - length + 1)
    return hashes(slice(0, count), slice(length, length + count))


def samples(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The sampled positions of texts laid end to end, each with the strings that it serves.

    Returns for every sample its text, its gram's hash, a key of its surroundings, and where these start and
    end in the text: they are the strings of ``length`` bytes whose least gram it is. Ties go to the left.
    Half of the key is the gram's hash, the other half that of the surroundings.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(text) for text in texts])
    hashes = hasher(data)
    least = gram_hashes(hashes, len(data), GRAM)
    grams, places = least, np.arange(len(least), dtype=np.int32)
    width, reach = length - GRAM + 1, 1
    while reach < width and len(least):
        step = min(reach, width - reach)  # minima over `reach` grams become minima over `reach + step`
        lower = least[step:] < least[:-step]
        places = np.where(lower, places[step:], places[:-step])
        least = np.where(lower, least[step:], least[:-step])
        reach += step
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])[: len(places)]
    starts = np.flatnonzero(np.arange(len(places)) + length <= ends[owner]) if len(places) else np.empty(0, np.int64)
    places, owner = places[starts], owner[starts]
    first = np.flatnonzero(_changes(places, owner))
    last = np.r_[first, len(starts)][1:] - 1
    names, owner, begin, end = grams[places[first]], owner[first], starts[first], starts[last] + length
    half = np.uint64(32)
    keys = (names >> half << half) | (hashes(begin, end) >> half)
    offset = (ends - [len(text) for text in texts])[owner] if len(owner) else owner
    return owner, names, keys, begin - offset, end - offset


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before; the first does."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return new


def _ranges(owner: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ranges in the order of their texts, with those joined that touch."""
    new = _changes(owner)
    new[1:] |= starts[1:] > ends[:-1]
    first = np.flatnonzero(new)
    return owner[first], starts[first], ends[np.r_[first, len(owner)][1:] - 1]


def _stretches(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= STRETCH):
            size, end = size + len(texts[end]), end + 1
        yield at, end
        at = end


def _raw(texts: pd.Series) -> list[bytes]:
    return [(text or "").encode("utf-8", "surrogatepass") for text in texts]


def _pack(numbers: np.ndarray) -> bytes:
    """Integers as bytes, all lowest bytes first, so that the equal high bytes compress well."""
    return numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.int64)[:, 0]


def shared_samples(texts: DataFrame, length: int, n_groups: int) -> DataFrame:
    """What each of ``texts`` (id, text) has to know of its samples: (id, earlier, different, ranges).

    ``earlier`` has the keys of surroundings that an earlier document has as well, ``different`` those of
    which it is the first holder while others differ around the same gram. ``ranges`` (start and end
    in one number) are repeated from documents that the same task read.
    """

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts, ids = _raw(pdf["text"]), pdf["id"].to_numpy(np.int64)
            for at, end in _stretches(texts):
                with np.errstate(over="ignore"):
                    owner, names, keys, starts, ends = samples(texts[at:end], length)
                holder, group = ids[at:end][owner], (names % np.uint64(n_groups)).astype(np.int64)
                order = np.lexsort((holder, keys))
                new = _changes(keys[order])
                later = np.empty(len(keys), bool)
                later[order] = holder[order] > holder[order][new][np.cumsum(new) - 1]
                of, *ranges = _ranges(owner[later], starts[later], ends[later])
                known = np.stack([ids[at:end][of], ranges[0] << 32 | ranges[1]]).tobytes()
                # One sample of each key goes on, held by the least id.
                first = order[new]
                first = first[np.lexsort((owner[first], group[first]))]
                docs = np.flatnonzero(_changes(group[first], owner[first]))
                cuts = np.flatnonzero(_changes(group[first][docs]))
                edges, counts = np.r_[docs, len(first)], np.diff(np.r_[docs, len(first)])
                rows = list(zip(cuts.tolist(), np.r_[cuts, len(docs)][1:].tolist()))
                yield pd.DataFrame(
                    {
                        "group": [*(int(group[first[docs[a]]]) for a, _ in rows), int(ids[at]) % n_groups],
                        "keys": [*(keys[first[edges[a] : edges[b]]].tobytes() for a, b in rows), b""],
                        "ids": [*(_pack(holder[first[docs[a:b]]]) for a, b in rows), b""],
                        "counts": [*(_pack(counts[a:b]) for a, b in rows), b""],
                        "known": [*(b"" for _ in rows), known],
                    }
                )

    def meet(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(pdf["keys"]), np.uint64)
        ids = np.concatenate([np.repeat(_unpack(i), _unpack(n)) for i, n in zip(pdf["ids"], pdf["counts"])])
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        new = _changes(keys)
        which = np.cumsum(new) - 1
        grams = keys[new] >> np.uint64(32)
        same = grams[1:] == grams[:-1]
        later = ids > ids[new][which]
        different = ~later & (np.r_[same, False] | np.r_[False, same])[which]
        known = np.concatenate([np.frombuffer(k, np.int64).reshape(2, -1) for k in pdf["known"]], axis=1)
        return pd.DataFrame(
            {
                "id": np.r_[ids[later], ids[different], known[0]],
                "kind": np.repeat([EARLIER, DIFFERENT, RANGE], [later.sum(), different.sum(), known.shape[1]]),
                "value": np.r_[keys[later].view(np.int64), keys[different].view(np.int64), known[1]],
            }
        )

    met = texts.mapInPandas(keys, "group long, keys binary, ids binary, counts binary, known binary").groupBy("group").applyInPandas(meet, "id long, kind byte, value long")
    told = {"earlier": EARLIER, "different": DIFFERENT, "ranges": RANGE}
    return met.groupBy("id").agg(*(F.collect_list(F.when(F.col("kind") == kind, F.col("value"))).alias(name) for name, kind in told.items()))


def repeated_strings(texts: DataFrame, length: int, n_groups: int) -> DataFrame:
    """Byte ranges of each document that an earlier document holds: (id, spans).

    ``texts`` is (id, text); ``n_groups`` is the number of groups in which strings are brought together.
    """

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Ranges that are known to go, in rows without ``around``, and surroundings to be compared."""
        for pdf in batches:
            texts, ids = _raw(pdf["text"]), pdf["id"].to_numpy(np.int64)
            for at, end in _stretches(texts):
                with np.errstate(over="ignore"):
                    owner, names, keys, starts, ends = samples(texts[at:end], length)
                    own = keys + owner.astype(np.uint64) * _BASE  # a key counts only in the documents that were told it

                    def told(column: str) -> np.ndarray:
                        lists = pdf[column].iloc[at:end]
                        of = np.repeat(np.arange(end - at, dtype=np.uint64), [len(values) for values in lists])
                        return np.isin(own, np.concatenate(lists.to_list()).astype(np.int64).view(np.uint64) + of * _BASE)

                    earlier, different = told("earlier"), np.flatnonzero(told("different"))
                of, *ranges = _ranges(owner[earlier], starts[earlier], ends[earlier])
                ranges = np.stack(ranges, axis=1).astype(np.int32)
                cuts = np.flatnonzero(_changes(of))
                known = [(i, np.stack([r >> 32, r & 0xFFFFFFFF], axis=1).astype(np.int32)) for i, r in enumerate(pdf["ranges"].iloc[at:end]) if len(r)]
                known += [(of[a], ranges[a:b]) for a, b in zip(cuts, np.r_[cuts, len(of)][1:])]
                # Equal surroundings in one document are one row.
                different = different[np.argsort(own[different], kind="stable")]
                cuts = np.flatnonzero(_changes(own[different]))
                first = different[cuts]
                places = starts[different].astype(np.int32)
                rows = zip(owner[first].tolist(), starts[first].tolist(), ends[first].tolist())
                yield pd.DataFrame(
                    {
                        "id": ids[at:end][np.r_[owner[first], np.array([i for i, _ in known], np.int64)]],
                        "name": np.r_[names[first].view(np.int64), ids[at:end][np.array([i for i, _ in known], np.int64)]],
                        "starts": [*(places[a:b].tobytes() for a, b in zip(cuts, np.r_[cuts, len(different)][1:])), *(r.tobytes() for _, r in known)],
                        "around": [*(texts[at + o][a:b] for o, a, b in rows), *(b"" for _ in known)],
                    }
                )

    def repeated(pdf: pd.DataFrame) -> pd.DataFrame:
        """The known ranges, and those of all strings in the surroundings that a smaller id has as well."""
        sizes = pdf["around"].map(len).to_numpy()
        known, pdf, sizes = pdf[sizes == 0], pdf[sizes > 0], sizes[sizes > 0]
        ranges = np.frombuffer(b"".join(known["starts"]), np.int32).reshape(-1, 2)
        owners = np.repeat(known["id"].to_numpy(np.int64), known["starts"].map(len).to_numpy(np.int64) // 8)
        counts = sizes - length + 1
        data = np.frombuffer(b"".join(pdf["around"]), np.uint8)
        ids = pdf["id"].to_numpy(np.int64)
        row = np.repeat(np.arange(len(pdf)), counts)
        at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        with np.errstate(over="ignore"):
            strings = gram_hashes(hasher(data), len(data), length)
            strings = mix(strings[at + (np.cumsum(sizes) - sizes)[row]] + pdf["name"].to_numpy(np.int64).view(np.uint64)[row])
        order = np.argsort(strings)
        new = _changes(strings[order])
        earliest = np.empty(len(row), np.int64)
        if len(row):
            earliest[order] = np.minimum.reduceat(ids[row[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
        # Strings in sequence that stand earlier make one range, at every place of the surroundings.
        earlier = np.flatnonzero(earliest < ids[row])
        r, begins, ends = _ranges(row[earlier], at[earlier], at[earlier] + 1)
        places = np.frombuffer(b"".join(pdf["starts"]), np.int32)
        n_places = pdf["starts"].map(len).to_numpy(np.int64) // 4
        n = n_places[r]
        place = places[np.repeat((np.cumsum(n_places) - n_places)[r] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        return pd.DataFrame(
            {
                "id": np.r_[owners, np.repeat(ids[r], n)],
                "start": np.r_[ranges[:, 0], place + np.repeat(begins, n)],
                "end": np.r_[ranges[:, 1], place + np.repeat(ends, n) + length - 1],
            }
        )

    told = shared_samples(texts, length, n_groups).withColumnRenamed("id", "holder")
    held = texts.join(told, F.col("id") == F.col("holder")).drop("holder")
    return (
        held.mapInPandas(surroundings, "id long, name long, starts binary, around binary")
        .groupBy(F.pmod("name", F.lit(n_groups)).alias("group"))
        .applyInPandas(repeated, "id long, start long, end long")
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def later_copies(texts: DataFrame, length: int) -> DataFrame:
    """Ids of documents whose whole text an earlier document has: (copy).

    With at least ``length`` bytes, such a text goes as a whole, and its strings all stand earlier.
    """
    prints = texts.where(F.octet_length("text") >= length).select("id", F.md5("text").alias("print"))
    first = prints.groupBy("print").agg(F.min("id").alias("first"))
    return prints.join(first, "print").where("id > first").select(F.col("id").alias("copy")).distinct()


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Documents without the bytes that earlier documents hold: (id, n_bytes, removed, kept).

    A byte goes if a string of ``length`` bytes that covers it also starts in a document with a
    smaller id. Strings are compared as they stand in the input, overlaps included, and never across
    documents. ``removed`` lists the maximal removed ranges as (start, end), ``kept`` holds the other
    bytes. A null text is empty. Ids are integers that identify documents; repeated rows
    get the same result, and rows with a null id are kept whole and remove nothing. Every row gives
    one row.
    ``length`` is at least 2 * GRAM.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = rows.where("id IS NOT NULL")
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    n_groups = max(1, 2 * total // (length - GRAM + 2) // GROUP_GRAMS)
    # All uses of the texts begin with this very join, so that they are shuffled once and read again from there.
    marked = texts.join(later_copies(texts, length), F.col("id") == F.col("copy"), "left")
    spans = repeated_strings(marked.where("copy IS NULL").select("id", "text"), length, n_groups)

    @F.pandas_udf("n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    def cut(texts: pd.Series, copies: pd.Series, spans: pd.Series) -> pd.DataFrame:
        sizes, removed, kept = [], [], []
        for text, copy, found in zip(_raw(texts), copies, spans):
            merged: list[list[int]] = [[0, len(text)]] if copy else []
            for start, end in sorted((s["start"], s["end"]) for s in (found if found is not None else [])):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            edges = [0, *[edge for span in merged for edge in span], len(text)]
            sizes.append(len(text))
            removed.append([{"start": a, "end": b} for a, b in merged])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pd.DataFrame({"n_bytes": sizes, "removed": removed, "kept": kept})

    joined = marked.join(spans.withColumnRenamed("id", "holder"), F.col("id") == F.col("holder"), "left")
    judged = joined.select("id", "text", F.col("copy").isNotNull().alias("copy"), "spans")
    without_id = rows.where("id IS NULL").select("id", "text", F.lit(False), F.lit(None))
    return judged.union(without_id).select(F.col("id").alias(id_col), cut("text", "copy", "spans").alias("cut")).select(id_col, "cut.*")
