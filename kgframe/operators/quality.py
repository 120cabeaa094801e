"""Data-quality measures of a graph against its own schema statements.

``domain_completeness`` asks, for every property with a declared ``rdfs:domain`` class, how many of
that class's (asserted) instances state the property at all. ``multi_valued_properties`` counts,
per property, the subjects that state more than one distinct value, the cases where a
single-valued view (such as the tweet table) has to choose one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.functions.terms import IRI, OBJECT_COLUMNS, RDFS, SUBJECT_COLUMNS
from kgframe.operators.ontology import asserted_types

RDFS_DOMAIN = RDFS + "domain"


def declared_domains(g: DataFrame) -> DataFrame:
    """Distinct ``(p, class_iri)`` from rdfs:domain statements between IRIs."""
    return (
        g.where((F.col("p") == F.lit(RDFS_DOMAIN)) & (F.col("s_kind") == F.lit(IRI)) & (F.col("o_kind") == F.lit(IRI)))
        .select(F.col("s").alias("p"), F.col("o").alias("class_iri"))
        .distinct()
    )


def domain_completeness(g: DataFrame) -> DataFrame:
    """Per declared ``(p, class_iri)``: instances of the class, how many state ``p``, and the share.

    Instances are joined with the declarations on the class, a hot key (most resources share a
    few classes). The declarations come out of a shuffle (``distinct``), so adaptive execution
    measures their real size before planning the join and broadcasts them when small (they grow
    with the schema, not the data); counting them up front would cost a second scan. Which
    instances state which property is one distinct projection of the statements, joined on
    ``(s, s_kind, p)``.
    """
    domains = declared_domains(g)
    instances = asserted_types(g)
    expected = instances.join(domains, "class_iri").select("s", "s_kind", "p", "class_iri")
    stated = g.select(*SUBJECT_COLUMNS, "p").distinct().withColumn("__has", F.lit(1))
    checked = expected.join(stated, ["s", "s_kind", "p"], "left")
    return (
        checked.groupBy("p", "class_iri")
        .agg(F.count(F.lit(1)).alias("n_instances"), F.count("__has").alias("n_stating"))
        .select("p", "class_iri", "n_instances", "n_stating", (F.col("n_stating") / F.col("n_instances")).alias("completeness"))
    )


def multi_valued_properties(g: DataFrame) -> DataFrame:
    """Per property: subjects using it, and subjects stating two or more distinct values."""
    per_subject = g.groupBy("p", *SUBJECT_COLUMNS).agg(F.count_distinct(F.struct(*OBJECT_COLUMNS)).alias("__values"))
    return per_subject.groupBy("p").agg(
        F.count(F.lit(1)).alias("n_subjects"),
        F.count_if(F.col("__values") >= 2).alias("n_multi_valued"),
        F.max("__values").alias("max_values"),
    )
