"""Profiles of a triple DataFrame: how properties, classes, literals and subjects are used.

Every profile is a grouped aggregate. Spark aggregates each task's rows before the shuffle, so a
hot predicate or subject sends one partial row per task, not its statements, to the reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgframe.functions.terms import BLANK, IRI, LITERAL, RDF_TYPE, SUBJECT_COLUMNS, TRIPLE_COLUMNS


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank. Each task keeps only its own top ``k``
    before the final merge, so the result never gathers more than ``k`` rows per task."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def predicate_usage(g: DataFrame) -> DataFrame:
    """Per property: statements, distinct triples and distinct subjects using it."""
    return g.groupBy("p").agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.count_distinct(F.struct(*TRIPLE_COLUMNS)).alias("n_triples"),
        F.count_distinct(F.struct(*SUBJECT_COLUMNS)).alias("n_subjects"),
    )


def class_instance_counts(g: DataFrame) -> DataFrame:
    """Per class IRI: distinct resources typed with it (asserted types only) and type statements."""
    typed = g.where((F.col("p") == F.lit(RDF_TYPE)) & (F.col("o_kind") == F.lit(IRI)))
    return typed.groupBy(F.col("o").alias("class_iri")).agg(
        F.count_distinct(F.struct(*SUBJECT_COLUMNS)).alias("n_instances"),
        F.count(F.lit(1)).alias("n_statements"),
    )


def literal_datatype_profile(g: DataFrame) -> DataFrame:
    """Per property and datatype: literal statements, distinct values and value lengths in code points."""
    lits = g.where(F.col("o_kind") == F.lit(LITERAL))
    return lits.groupBy("p", "o_datatype").agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.count_distinct(F.struct("o", "o_lang")).alias("n_values"),
        F.min(F.char_length("o")).cast("int").alias("min_chars"),
        F.max(F.char_length("o")).cast("int").alias("max_chars"),
    )


def duplicate_statements(g: DataFrame) -> DataFrame:
    """Triples stated on two or more lines, with the number of lines and of files stating them."""
    return (
        g.groupBy(*TRIPLE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("file_name").alias("n_files"))
        .where(F.col("n_lines") >= 2)
    )


def subject_degrees(g: DataFrame) -> DataFrame:
    """Per subject: the number of distinct triples it is the subject of."""
    return g.select(*TRIPLE_COLUMNS).distinct().groupBy(*SUBJECT_COLUMNS).agg(F.count(F.lit(1)).alias("degree"))


def top_subjects_by_degree(g: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` subjects with the most distinct statements; ties by ``s`` then ``s_kind``."""
    ranked = top_k(subject_degrees(g), k, [F.col("degree").desc(), F.col("s"), F.col("s_kind")])
    return ranked.select("rank", "s", "s_kind", "degree")


def untyped_subjects(g: DataFrame) -> DataFrame:
    """Subjects with no rdf:type statement, and how many statements describe them."""
    return (
        g.groupBy(*SUBJECT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("n_statements"),
            F.max((F.col("p") == F.lit(RDF_TYPE)).cast("int")).alias("__typed"),
        )
        .where(F.col("__typed") == 0)
        .drop("__typed")
    )


def dangling_objects(g: DataFrame, namespace: str) -> DataFrame:
    """IRI objects under ``namespace`` that no statement describes: links to missing resources.

    One scan: each statement contributes a link fact for its IRI object and a description fact for
    its IRI subject (both under the namespace), and one aggregation per IRI counts the links and
    checks for a description, instead of two scans joined.
    """
    def in_ns(c: str):
        return F.startswith(F.col(c), F.lit(namespace))

    facts = F.array(
        F.when((F.col("o_kind") == F.lit(IRI)) & in_ns("o"), F.struct(F.col("o").alias("iri"), F.col("p").alias("link_p"))),
        F.when((F.col("s_kind") == F.lit(IRI)) & in_ns("s"), F.struct(F.col("s").alias("iri"), F.lit(None).cast("string").alias("link_p"))),
    )
    per_iri = g.select(F.inline(F.array_compact(facts))).groupBy("iri").agg(
        F.count("link_p").alias("n_statements"),
        F.count_distinct("link_p").alias("n_predicates"),
        F.max(F.col("link_p").isNull()).alias("__described"),
    )
    return per_iri.where((F.col("n_statements") > 0) & ~F.col("__described")).select(
        F.col("iri").alias("o"), "n_statements", "n_predicates"
    )


def orphan_nodes(g: DataFrame) -> DataFrame:
    """Blank nodes, scoped per file, that are described in their file but never linked to there.

    One scan: blank subjects and blank objects become facts keyed by ``(file_name, label)``, and one
    aggregation counts descriptions and looks for links."""
    facts = F.array(
        F.when(F.col("s_kind") == F.lit(BLANK), F.struct(F.col("s").alias("label"), F.lit(True).alias("described"))),
        F.when(F.col("o_kind") == F.lit(BLANK), F.struct(F.col("o").alias("label"), F.lit(False).alias("described"))),
    )
    per_node = g.select("file_name", F.inline(F.array_compact(facts))).groupBy("file_name", "label").agg(
        F.count_if(F.col("described")).alias("n_statements"),
        F.count_if(~F.col("described")).alias("__links"),
    )
    return per_node.where((F.col("n_statements") > 0) & (F.col("__links") == 0)).select("file_name", "label", "n_statements")
