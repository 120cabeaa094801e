"""Resources that belong to two classes which exclude each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.functions.terms import IRI, OWL, RDF, RDF_TYPE, SUBJECT_COLUMNS, TRIPLE_COLUMNS
from kgframe.operators.inference import rdfs_inference
from kgframe.session import store


def _list_nodes(heads: DataFrame, rest: DataFrame) -> DataFrame:
    """(list, node): every node reached from each list's head over ``rest`` (node, next).

    Each round follows steps twice as long as the one before, so a list of n nodes takes about log2(n) rounds
    and n rows.
    """
    reached, steps, size = store(heads.distinct(), "nodes"), rest.distinct(), 0
    while (found := reached.count()) > size:
        size = found
        steps = store(steps, "steps")
        ahead = reached.join(steps, "node").select("list", F.col("next").alias("node"))
        reached = store(reached.union(ahead).distinct(), "nodes")
        second = steps.select(F.col("node").alias("next"), F.col("next").alias("after"))
        steps = steps.join(second, "next").select("node", F.col("after").alias("next")).distinct()
    return reached


def disjoint_classes(g: DataFrame) -> DataFrame:
    """Pairs of different classes that the graph declares disjoint: (class_a, class_b), class_a first by
    code point. Declared by owl:disjointWith, or as members of an owl:AllDisjointClasses list."""
    node, target = F.struct(*SUBJECT_COLUMNS), F.struct(F.col("o").alias("s"), F.col("o_kind").alias("s_kind"))
    links = store(g.where(F.col("p").isin(RDF_TYPE, OWL + "members", OWL + "disjointWith", RDF + "first", RDF + "rest")), "declarations")
    declared = links.where((F.col("p") == RDF_TYPE) & (F.col("o") == OWL + "AllDisjointClasses") & (F.col("o_kind") == IRI)).select(node.alias("list"))
    heads = links.where(F.col("p") == OWL + "members").select(node.alias("list"), target.alias("node")).join(declared, "list", "left_semi")
    nodes = _list_nodes(heads, links.where(F.col("p") == RDF + "rest").select(node.alias("node"), target.alias("next")))
    firsts = links.where((F.col("p") == RDF + "first") & (F.col("o_kind") == IRI)).select(node.alias("node"), F.col("o").alias("class"))
    members = nodes.join(firsts, "node").select("list", "class").distinct()
    both = members.withColumnRenamed("class", "class_a").join(members.withColumnRenamed("class", "class_b"), "list").select("class_a", "class_b")
    stated = links.where((F.col("p") == OWL + "disjointWith") & (F.col("s_kind") == IRI) & (F.col("o_kind") == IRI))
    pairs = both.union(stated.select(F.least("s", "o"), F.greatest("s", "o")))
    return pairs.where("class_a < class_b").distinct()


def contradictions(g: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Disjoint classes with the resources of each, and the resources that have both.

    The first table has one row per pair: (class_a, class_b, n_a, n_b, n_both). The second has one row per
    contradiction: (s, s_kind, class_a, class_b). Types count whether stated or implied. Blank nodes are told
    apart by their labels alone; scope them by file first where labels are reused.
    """
    g = store(g.select(*TRIPLE_COLUMNS), "graph")
    pairs = store(disjoint_classes(g), "pairs")
    classes = pairs.select(F.explode(F.array("class_a", "class_b")).alias("o")).distinct()
    is_type = (F.col("p") == RDF_TYPE) & (F.col("o_kind") == IRI)
    typed = g.where(is_type).union(rdfs_inference(g).where(is_type)).join(classes, "o", "left_semi")
    typed = store(typed.select(*SUBJECT_COLUMNS, F.col("o").alias("class")).distinct(), "typed")
    # A resource has few classes, so it is compared with itself, not with the others of its class.
    of_a, of_b = (typed.withColumnRenamed("class", f"class_{side}") for side in "ab")
    found = store(of_a.join(of_b, SUBJECT_COLUMNS).join(pairs, ["class_a", "class_b"]), "contradictions")
    sizes = typed.groupBy("class").agg(F.count(F.lit(1)).alias("n"))
    counts = found.groupBy("class_a", "class_b").agg(F.count(F.lit(1)).alias("n_both"))
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("class").alias(f"class_{side}"), F.col("n").alias(f"n_{side}")), f"class_{side}", "left")
    report = pairs.join(counts, ["class_a", "class_b"], "left").fillna(0, ["n_a", "n_b", "n_both"])
    return report.select("class_a", "class_b", "n_a", "n_b", "n_both"), found.select(*SUBJECT_COLUMNS, "class_a", "class_b")
