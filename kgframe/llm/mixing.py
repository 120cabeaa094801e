"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. While the budget is at least the source's size, whole epochs
of it are taken. What remains of the budget is filled by an Efraimidis-Spirakis sample: each
document draws an exponential key with its quality as the rate, documents are taken in the order of
their keys, and the one that crosses the budget is taken in part.

The order within a source is never established in one task. Keys are dealt into bins on a
logarithmic scale, finer for larger sources; sums per bin give each bin's offset, and only the rows
of one bin are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kgframe.session import ensure_checkpoints

WORD = r"[^\x20\x09-\x0D]+"

# Rows of a source for which one more step of bin resolution is used.
ROWS_PER_STEP = 50_000


def text_quality(text: Column) -> Column:
    """A quick quality weight from 0.05 to 1: falls with the share of digits and symbols in the text."""
    marks = F.length(text) - F.length(F.translate(text, "0123456789!#$%&*+<=>@\\^_`{|}~", ""))
    return F.greatest(F.lit(0.05), 1 - 3 * marks / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """Word budgets of the sources in ``sizes`` (source, source_size): adds ``target``.

    Sources in code point order, null last, weigh as ``weights``, repeating. Together they get as
    many words as all sources hold. No source gets more than ``max_epochs`` times its size; what it
    leaves is shared among the others by weight. ``sizes`` has one row per source.

    The shares follow one water level: a source gets ``level * weight`` or its limit, whichever is
    less. Sorted by limit per weight, the sources that reach their limit come first.
    """
    n = len(weights)
    everything = W.orderBy(F.lit(1)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    by_limit = W.orderBy("__ratio", "__place")
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    level = (F.col("__total") - F.coalesce(F.sum("__limit").over(before), F.lit(0.0))) / (
        F.col("__weights") - F.coalesce(F.sum("__weight").over(before), F.lit(0.0))
    )
    return (
        sizes.withColumn("__place", place)
        .withColumn("__weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("__place") % n + 1).cast("int")))
        .withColumn("__limit", (max_epochs * F.col("source_size")).cast("double"))
        .withColumn("__ratio", F.col("__limit") / F.col("__weight"))
        .withColumn("__total", F.sum(F.col("source_size").cast("double")).over(everything))
        .withColumn("__weights", F.sum("__weight").over(everything))
        .withColumn("__level", level)
        # The first source whose limit lies above the level sets the level for all that follow.
        .withColumn("__level", F.min(F.when(F.col("__level") <= F.col("__ratio"), F.struct("__ratio", "__place", "__level"))).over(everything)["__level"])
        .withColumn("target", F.least("__limit", F.coalesce(F.col("__level") * F.col("__weight"), F.col("__limit"))))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    quality: Column | None = None,
    weights: tuple[float, ...] = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 1,
    row_col: str | None = None,
) -> DataFrame:
    """How many words of each document the mix takes: (id, size, source_size, target, taken).

    ``size`` counts the text's words (0 for null or empty texts), ``taken`` counts repeats, so it is
    between 0 and ``max_epochs * size``. ``quality`` is a column of positive weights, by default
    :func:`text_quality`; null weights count as the least. The draw depends only on ``seed``, the id
    and the text, so reruns agree. A null source is a source of its own. Rows that are equal in id
    and text are separate documents; ``row_col`` names a column that tells all rows apart, which the
    result then has too. An empty table gives an empty result.
    """
    ensure_checkpoints(docs.sparkSession)
    text = F.col(text_col)
    weight = F.greatest(F.coalesce(text_quality(text) if quality is None else quality, F.lit(0.0)), F.lit(0.01))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), text), 11) + 0.5) / float(2**53)
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (-F.log(draw) / weight).alias("key"),
        (F.col(row_col) if row_col else F.lit(0)).alias("row"),
    ).checkpoint()  # the texts are read once; sums and order need only these columns

    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = source_targets(totals.select("source", "source_size"), weights, max_epochs)
    epochs = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    budgets = totals.select(F.col("source").alias("s"), "n_docs").join(targets, F.col("s").eqNullSafe(F.col("source"))).select(
        "s",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, epochs).otherwise(0).cast("long").alias("epochs"),
        F.ceil(F.col("n_docs") / ROWS_PER_STEP).alias("steps"),
    )
    dealt = sized.join(budgets, F.col("source").eqNullSafe(F.col("s"))).withColumn("bin", F.floor(F.log("key") * F.col("steps")))
    bins = dealt.groupBy("s", "bin").agg(F.sum("size").alias("bin_size"))
    earlier = W.partitionBy("s").orderBy("bin").rowsBetween(W.unboundedPreceding, -1)
    offsets = bins.select(F.col("s").alias("s2"), F.col("bin").alias("bin2"), F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)).alias("offset"))
    in_bin = W.partitionBy("s", "bin").orderBy("key", "id", "size", "row").rowsBetween(W.unboundedPreceding, -1)
    left = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long") - F.col("offset") - F.coalesce(F.col("before"), F.lit(0))
    return (
        dealt.withColumn("before", F.sum("size").over(in_bin))
        .join(offsets, F.col("s").eqNullSafe(F.col("s2")) & (F.col("bin") == F.col("bin2")))
        .select(
            F.col("id").alias(id_col),
            "size",
            "source_size",
            "target",
            (F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))).alias("taken"),
            *([F.col("row").alias(row_col)] if row_col else []),
        )
    )


def take_words(text: Column, size: Column, taken: Column) -> Column:
    """The text repeated for every whole epoch taken, then its first words for the rest, as an array."""
    rest = taken - F.floor(taken / F.greatest(size, F.lit(1))) * size
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    part = F.array_join(F.slice(words, F.lit(1), rest.cast("int")), "")
    whole = F.array_repeat(text, F.floor(taken / F.greatest(size, F.lit(1))).cast("int"))
    return F.when(rest > 0, F.concat(whole, F.array(part))).otherwise(whole)
