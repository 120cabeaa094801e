"""Group documents whose sets of word shingles are similar, without losing a link.

Documents with equal sets are one from the start. For the others, shingles are ordered from rare to
common. If two sets overlap enough, they share a shingle among the first few of each; only those
first shingles leave a document's task.

1. Groups: each document is compared with its hubs, the documents that lead its first shingles.
   Documents that prove similar form groups. One hub would not do: it may itself be an outlier of a
   large group, whose other documents would then all have to be compared with each other.
2. Token-group matrix: for every first shingle and group, the matrix keeps the least position and the
   range of set sizes in the group, the union of what its documents could contribute.
3. Two groups that share a shingle can hold a similar pair only if the overlap bound from the matrix
   reaches the threshold. Only such groups are opened, and their documents compared.

A thousand near copies thus cost a few thousand comparisons with hubs, not a million with each other.
The order by frequency comes from counts over all shingles in a table of fixed size.

Sets are large, so a pair is first judged by sketches of two to four bits a shingle. They bound from below
how much two sets differ, and rule out nearly all pairs under the threshold and none above it. Only
sets of the pairs left move between tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kgframe.llm.components import link_components
from kgframe.llm.shingles import shingle_sets
from kgframe.session import ensure_checkpoints, work_dir

#: Slots of the table of shingle counts; it has this size for any amount of text.
SLOT_BITS = 22
#: Slots of the table that are summed up together.
PART_SLOTS = 1 << 14

#: Pairs of ids, 16 bytes each, up to which a list of pairs is sent to all tasks.
BROADCAST_PAIRS = 2_000_000


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The shingle sets of a batch's texts, which are taken one by one, not turned into strings all at once."""
    return shingle_sets((text.as_py() for text in batch.column("text")), size)


def shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each slot are over all of ``texts`` (id, text): 0 to 255, in steps of a quarter of a doubling."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.uint32)
        for batch in batches:
            for hashes in _sets(batch, size):
                np.add.at(total, (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), np.uint32(1))
        # All low bytes come first, then the higher ones, which are nearly all zero and compress well.
        parts = total.view(np.uint8).reshape(-1, PART_SLOTS, 4).transpose(0, 2, 1)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(parts)), pa.int32()), "counts": [part.tobytes() for part in parts]})

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(PART_SLOTS, np.int64)
        for counts in pdf["counts"]:
            total += np.frombuffer(counts, np.uint8).reshape(4, PART_SLOTS).T.copy().view(np.uint32)[:, 0]
        return pd.DataFrame({"part": pdf["part"].iloc[:1], "common": [np.minimum(255, 4 * np.log2(total + 1)).astype(np.uint8).tobytes()]})

    found = texts.mapInArrow(count, "part int, counts binary").groupBy("part").applyInPandas(add, "part int, common binary").collect()
    common = np.zeros(1 << SLOT_BITS, np.uint8)
    for row in found:
        common[row.part * PART_SLOTS :][:PART_SLOTS] = np.frombuffer(row.common, np.uint8)
    return common


def sketch(hashes: np.ndarray) -> bytes:
    """For each remainder of the hashes by a power of two, whether an odd number of them has it."""
    width = max(64, 1 << (2 * len(hashes) - 1).bit_length()) if len(hashes) else 64
    odd = np.bincount((hashes & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """The least number of hashes that only one of two sets holds, from their sketches."""
    if len(a) > len(b):
        a, b = b, a
    x, y, width = int.from_bytes(a, "little"), int.from_bytes(b, "little"), 8 * len(b)
    while width > 8 * len(a):  # both halves of the wider sketch together are the sketch of half the width
        width //= 2
        y = (y >> width) ^ (y & ((1 << width) - 1))
    return (x ^ y).bit_count()


def first_shingles(texts: DataFrame, common: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per document: set size ``n``, a digest and a sketch of the set, and its first shingles, rare ones first."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches, firsts = [], [], [], [np.empty(0, np.int64)]
            for hashes in _sets(batch, size):
                n = len(hashes)
                length = n - -(-percent * n // 100) + 1 if n else 0
                slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                order = (common[slots].astype(np.uint64) << np.uint64(56)) | (hashes >> np.uint64(8))
                if length < n:
                    order = np.partition(order, length - 1)[:length]
                sizes.append(n)
                digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                sketches.append(sketch(hashes))
                firsts.append(np.sort(order).view(np.int64))
            ends = np.cumsum([len(some) for some in firsts]).astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "n": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "sketch": pa.array(sketches, pa.binary()),
                    "first": pa.ListArray.from_arrays(ends, np.concatenate(firsts)),
                }
            )

    return texts.mapInArrow(first, "id long, n long, digest binary, sketch binary, first array<long>")


def _may_overlap(n_a: Column, at_a: Column, n_b: Column, at_b: Column, percent: int) -> Column:
    """Whether sets whose first common shingle stands at these places can be similar enough."""
    return (100 + percent) * F.least(n_a - at_a, n_b - at_b) >= percent * (n_a + n_b)


def possible_pairs(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) without those whose sketches in ``known`` (id, n, sketch) differ too much for similar sets."""

    @F.pandas_udf("long")
    def apart(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([least_difference(a, b) for a, b in zip(left, right)], dtype="int64")

    left, right = (known.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}")) for side in "ab")
    both = pairs.join(left, "a").join(right, "b")
    most = (100 - percent) * (F.col("n_a") + F.col("n_b"))  # for the sizes of similar sets' differences, times 100 + percent
    alike = both.where((100 + percent) * F.abs(F.col("n_a") - F.col("n_b")) <= most)
    return alike.where((100 + percent) * apart("sketch_a", "sketch_b") <= most).select("a", "b").distinct()


def similar_pairs(pairs: DataFrame, known: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar: 100 * intersection >= percent * union."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([hashes.tobytes() for hashes in _sets(batch, size)], pa.binary())
            yield batch.drop_columns("text").append_column("set", found)

    near = possible_pairs(pairs, known, percent).checkpoint()
    seconds = near.select(F.col("b").alias("second")).distinct()
    if near.count() <= BROADCAST_PAIRS:  # else the texts are shuffled to the ids
        near, seconds = F.broadcast(near), F.broadcast(seconds)

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def compare(a: bytes, b: bytes) -> bool:
            x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(x) + len(y) - len(np.union1d(x, y))
            return 100 * both >= percent * (len(x) + len(y) - both)

        return pd.Series([compare(a, b) for a, b in zip(left, right)], dtype=bool)

    # The first set of a pair moves once, straight to the second one.
    left = texts.join(near, F.col("id") == F.col("a")).select("a", "b", "text").mapInArrow(sets, "a long, b long, set binary")
    right = texts.join(seconds, F.col("id") == F.col("second"), "left_semi").select("id", "text").mapInArrow(sets, "id long, set binary")
    met = left.withColumnRenamed("set", "set_a").join(right.withColumnRenamed("set", "set_b"), F.col("b") == F.col("id"))
    return met.where(similar("set_a", "set_b")).select("a", "b")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by similar shingle sets: (id, n_shingles, component_id).

    Two documents are linked if 100 times the size of their sets' intersection is at least ``percent``
    times that of their union; ``component_id`` is the smallest id that a document reaches by links.
    Texts without words, null texts included, are linked with nothing. Ids are integers that identify
    documents; a row with a null id is a component of its own, with a null ``component_id``. Every
    row gives one row.
    """
    spark = docs.sparkSession
    ensure_checkpoints(spark)
    folder = work_dir(spark, "shingles")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    firsts = first_shingles(texts, shingle_counts(texts, size), size, percent)

    def stored(df: DataFrame, name: str) -> DataFrame:
        """Tables read more than once are written compressed to the shared folder."""
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    known = stored(firsts.select("id", "n", "digest", "sketch"), "sets")
    usable = known.where("n > 0 AND id IS NOT NULL")
    copies = usable.join(usable.groupBy("digest").agg(F.min("id").alias("copy_of")), "digest").where("id > copy_of").select("id", "copy_of")

    # One pass over each shingle's documents in the order of its place among their first ones.
    by_place = W.partitionBy("token").orderBy("at", "id")
    tokens = firsts.where("n > 0 AND id IS NOT NULL").select("id", "n", F.posexplode("first").alias("at", "token"))
    leader = F.first(F.struct("id", "n", "at")).over(by_place)
    common = tokens.withColumn("hub", leader).withColumn("next", F.lead("id").over(by_place))
    common = stored(common.where("id <> hub.id OR next IS NOT NULL").drop("next"), "tokens")

    led = common.where(F.col("id") != F.col("hub.id")).where(_may_overlap(F.col("n"), F.col("at"), F.col("hub.n"), F.col("hub.at"), percent))
    # Copies follow their first document without a comparison.
    hubs = led.join(copies.select("id"), "id", "left_anti").select(F.col("id").alias("a"), F.col("hub.id").alias("b")).distinct().checkpoint()
    links = similar_pairs(hubs, known, texts, size, percent).union(copies.toDF("a", "b")).checkpoint()

    groups = link_components(links).select(F.col("id").alias("member"), "component")
    single = common.join(copies.select("id"), "id", "left_anti")
    grouped = single.join(groups, F.col("id") == F.col("member"), "left").select(
        "token", "id", "n", "at", F.coalesce("component", "id").alias("group")
    )
    matrix = grouped.groupBy("token", "group").agg(F.min("at").alias("at"), F.min("n").alias("least"), F.max("n").alias("most"))
    left, right = (matrix.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("group", "at", "least", "most")]) for side in "ab")
    reachable = (100 + percent) * F.least(F.col("most_a") - F.col("at_a"), F.col("most_b") - F.col("at_b")) >= percent * (F.col("least_a") + F.col("least_b"))
    opened = left.join(right, "token").where(F.col("group_a") < F.col("group_b")).where(reachable).select("token", "group_a", "group_b")
    a, b = (grouped.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("group", "id", "n", "at")]) for side in "ab")
    pairs = (
        opened.join(a, ["token", "group_a"])
        .join(b, ["token", "group_b"])
        .where(_may_overlap(F.col("n_a"), F.col("at_a"), F.col("n_b"), F.col("at_b"), percent))
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        .distinct()
        .checkpoint()
    )
    further = similar_pairs(pairs, known, texts, size, percent)
    reached = link_components(links.union(further)).select(F.col("id").alias("member"), "component")
    return known.join(reached, F.col("id") == F.col("member"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
