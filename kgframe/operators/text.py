"""Text-line operators: field splitting, tokenizing, word pairs and word counts.

Tokens are split on the single space character with Java's split rules (see
:mod:`kgframe.functions.jvm_split`); case, punctuation, tabs and Unicode are kept as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.functions.jvm_split import jvm_split
from kgframe.operators.profile import top_k


def split_fields_col(value: Column) -> Column:
    """Remove every ``{`` and ``}`` and split on commas with Java's rules; no trimming."""
    return jvm_split(F.translate(value, "{}", ""), ",")


def split_fields(df: DataFrame, col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Each line's comma-separated fields, braces removed, as an array column ``fields``."""
    return df.select(*(keep or []), split_fields_col(F.col(col)).alias("fields"))


def sort_fields(df: DataFrame, col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Each line's fields sorted within the row, descending by code points (case-sensitive)."""
    return df.select(*(keep or []), F.sort_array(split_fields_col(F.col(col)), asc=False).alias("fields"))


def tokenize(df: DataFrame, col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token: ``pos`` (0-based position in the line) and ``token``."""
    return df.select(*(keep or []), F.posexplode(jvm_split(F.col(col), " ")).alias("pos", "token")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def word_pairs(df: DataFrame, col: str = "value") -> DataFrame:
    """``(word, 1)`` for every token, not summed."""
    return df.select(F.explode(jvm_split(F.col(col), " ")).alias("word")).select(
        "word", F.lit(1).cast("int").alias("n")
    )


def word_counts(df: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each word; empty tokens are not words. Counted with a map-side partial
    aggregate, so a very common word sends one row per task to the shuffle."""
    words = word_pairs(df, col).where(F.col("word") != F.lit(""))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def approx_top_words(df: DataFrame, k: int = 20, epsilon: float = 0.001, col: str = "value") -> DataFrame:
    """Approximate ``k`` most frequent words, each estimate at most ``epsilon * N`` from its true count
    (``N`` = number of non-empty tokens).

    A frequent-items sketch tracks ``4 / epsilon`` words per task, and the sketches are merged, so memory
    and the shuffle are bounded whatever the vocabulary. The sketch's error is below 3.5 parts in the
    number of words tracked, so any word whose count exceeds the k-th largest by more than
    ``2 * epsilon * N`` is sure to be returned. All tracked words are ranked, so ties go by word.
    """
    tracked = math.ceil(4 / epsilon)
    words = word_pairs(df, col).where(F.col("word") != F.lit(""))
    found = words.agg(F.expr(f"approx_top_k(word, {tracked}, {tracked})").alias("found")).select(F.inline("found"))
    counts = found.select(F.col("item").alias("word"), F.col("count").alias("est_n"))
    return top_k(counts, k, [F.col("est_n").desc(), F.col("word")]).select("rank", "word", F.col("est_n").cast("bigint").alias("est_n"))
