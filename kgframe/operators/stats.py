"""Exact and approximate counts over a triple DataFrame.

``graph_stats`` computes all five counts in one aggregation: Spark plans the distinct counts as one
scan, an ``Expand`` and map-side partial aggregation, so duplicates collapse before the shuffle and
the text is parsed once instead of once per count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.functions.terms import OBJECT_COLUMNS, SUBJECT_COLUMNS, TRIPLE_COLUMNS

# count(DISTINCT a, b) skips rows where any column is null, which would drop every non-literal
# object; a struct is never null and its fields compare null-equal, so distinct counts use structs.


def n_rows_col():
    return F.count(F.lit(1))


def n_triples_col():
    return F.count_distinct(F.struct(*TRIPLE_COLUMNS))


def n_subjects_col():
    return F.count_distinct(F.struct(*SUBJECT_COLUMNS))


def n_predicates_col():
    return F.count_distinct(F.col("p"))


def n_objects_col():
    return F.count_distinct(F.struct(*OBJECT_COLUMNS))


def count_rows(df: DataFrame) -> DataFrame:
    """Number of rows (statements or lines), repeats included."""
    return df.agg(n_rows_col().alias("n_rows"))


def count_triples(g: DataFrame) -> DataFrame:
    """Number of distinct triples."""
    return g.agg(n_triples_col().alias("n_triples"))


def count_subjects(g: DataFrame) -> DataFrame:
    """Number of distinct subjects ``(s, s_kind)``."""
    return g.agg(n_subjects_col().alias("n_subjects"))


def count_predicates(g: DataFrame) -> DataFrame:
    """Number of distinct predicates."""
    return g.agg(n_predicates_col().alias("n_predicates"))


def count_objects(g: DataFrame) -> DataFrame:
    """Number of distinct objects ``(o, o_kind, o_datatype, o_lang)``."""
    return g.agg(n_objects_col().alias("n_objects"))


def graph_stats(g: DataFrame) -> DataFrame:
    """One row: statements, distinct triples, subjects, predicates and objects."""
    return g.agg(
        n_rows_col().alias("n_rows"),
        n_triples_col().alias("n_triples"),
        n_subjects_col().alias("n_subjects"),
        n_predicates_col().alias("n_predicates"),
        n_objects_col().alias("n_objects"),
    )


def approx_graph_stats(g: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact statement count and HyperLogLog++ estimates of the four distinct counts.

    Each estimate is a fixed-size sketch merged across tasks, so memory does not grow with the
    graph and no distinct values are shuffled. ``rsd`` is the target relative standard deviation.
    """
    return g.agg(
        n_rows_col().cast("double").alias("n_rows"),
        F.approx_count_distinct(F.struct(*TRIPLE_COLUMNS), rsd).cast("double").alias("est_triples"),
        F.approx_count_distinct(F.struct(*SUBJECT_COLUMNS), rsd).cast("double").alias("est_subjects"),
        F.approx_count_distinct(F.col("p"), rsd).cast("double").alias("est_predicates"),
        F.approx_count_distinct(F.struct(*OBJECT_COLUMNS), rsd).cast("double").alias("est_objects"),
    )
