"""What a graph implies by its subclass, subproperty, domain and range declarations.

The declarations are few beside the statements. So they are closed first: each property gets all
properties above it and all classes that its subjects and objects belong to, and each class all classes
above it. One pass of the statements over these rules then gives everything that follows, and a second
one is needed only where a declaration is about ``rdf:type`` or the schema terms themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.functions.terms import IRI, LITERAL, RDF_TYPE, RDFS_DOMAIN, RDFS_RANGE, RDFS_SUBCLASSOF, RDFS_SUBPROPERTYOF, TRIPLE_COLUMNS
from kgframe.operators.closure import transitive_closure
from kgframe.session import store

SCHEMA_PROPERTIES = (RDFS_SUBCLASSOF, RDFS_SUBPROPERTYOF, RDFS_DOMAIN, RDFS_RANGE)


def _triple(s: Column, s_kind: Column, p: Column, o: Column) -> Column:
    """A triple with an IRI object, as a struct of the triple columns."""
    none = F.lit(None).cast("string")
    return F.struct(*[value.alias(name) for name, value in zip(TRIPLE_COLUMNS, (s, s_kind, p, o, F.lit(IRI), none, none))])


def _hierarchies(graph: DataFrame) -> DataFrame:
    """The closed class and property hierarchies as triples."""
    links = graph.where(F.col("p").isin(*SCHEMA_PROPERTIES[:2]) & (F.col("s_kind") == IRI) & (F.col("o_kind") == IRI))
    # One closure for both: the name of the hierarchy is part of each node.
    node = {end: F.struct("p", F.col(end).alias("name")) for end in ("s", "o")}
    pairs = transitive_closure(links.select(node["s"].alias("sub"), node["o"].alias("super")), "sub", "super")
    return pairs.select(F.inline(F.array(_triple(F.col("sub.name"), F.lit(IRI), F.col("sub.p"), F.col("super.name")))))


def _rules(graph: DataFrame, hierarchies: DataFrame) -> DataFrame:
    """Rules (given, key, adds, value): a statement whose property, or whose stated class, is ``key``
    adds the property ``value`` between its terms, or the class ``value`` to its subject or object."""
    above = {p: hierarchies.where(F.col("p") == p).select(F.col("s").alias("below"), F.col("o").alias("above")) for p in SCHEMA_PROPERTIES[:2]}
    classes, properties = above[RDFS_SUBCLASSOF], above[RDFS_SUBPROPERTYOF]
    declared = graph.where(F.col("p").isin(RDFS_DOMAIN, RDFS_RANGE) & (F.col("s_kind") == IRI) & (F.col("o_kind") == IRI)).select(
        F.lit("property").alias("given"), F.col("s").alias("key"), F.when(F.col("p") == RDFS_DOMAIN, "subject").otherwise("object").alias("adds"), F.col("o").alias("value")
    )
    inherited = declared.join(properties, F.col("key") == F.col("above")).select("given", F.col("below").alias("key"), "adds", "value")
    ends = declared.union(inherited)
    wider = ends.join(classes, F.col("value") == F.col("below")).select("given", "key", "adds", F.col("above").alias("value"))
    return reduce(
        DataFrame.union,
        [
            ends,
            wider,
            classes.select(F.lit("class"), "below", F.lit("subject"), "above"),
            properties.select(F.lit("property"), "below", F.lit("property"), "above"),
        ],
    ).distinct()


def _apply(rules: DataFrame, facts: DataFrame) -> DataFrame:
    """The triples that the rules add to ``facts``, with repeats."""
    key = F.struct(F.lit("property").alias("given"), F.col("p").alias("key"))
    of_class = F.when((F.col("p") == RDF_TYPE) & (F.col("o_kind") == IRI), F.struct(F.lit("class").alias("given"), F.col("o").alias("key")))
    matched = facts.select(*TRIPLE_COLUMNS, F.inline(F.array_compact(F.array(key, of_class)))).join(rules, ["given", "key"])
    same_terms = F.struct(*[(F.col("value") if c == "p" else F.col(c)).alias(c) for c in TRIPLE_COLUMNS])
    added = (
        F.when(F.col("adds") == "property", same_terms)
        .when(F.col("adds") == "subject", _triple(F.col("s"), F.col("s_kind"), F.lit(RDF_TYPE), F.col("value")))
        .when(F.col("o_kind") != LITERAL, _triple(F.col("o"), F.col("o_kind"), F.lit(RDF_TYPE), F.col("value")))
    )
    return matched.select(F.inline(F.array_compact(F.array(added))))


def _new(derived: DataFrame, known: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``derived`` triples that are not among the ``known`` ones. Of these, only the properties
    that rules can add are compared."""
    made = rules.where("adds = 'property'").select("value").union(known.sparkSession.createDataFrame([(p,) for p in (RDF_TYPE, *SCHEMA_PROPERTIES[:2])], "value string"))
    like = known.join(made, F.col("p") == F.col("value"), "left_semi")
    flagged = derived.withColumn("known", F.lit(False)).union(like.select(*TRIPLE_COLUMNS, F.lit(True)))
    return flagged.groupBy(*TRIPLE_COLUMNS).agg(F.max("known").alias("known")).where(~F.col("known")).select(*TRIPLE_COLUMNS)


def rdfs_inference(g: DataFrame) -> DataFrame:
    """Every distinct triple that follows from the graph but is not stated.

    With p, q, C and D as IRIs, these rules apply until nothing new follows:

    - (p domain C), (s p o): (s type C)
    - (p range C), (s p o) and o is no literal: (o type C)
    - (p subPropertyOf q), (s p o): (s q o)
    - (C subClassOf D), (s type C): (s type D)
    - subClassOf and subPropertyOf are transitive.

    Blank nodes are told apart by their labels alone; scope them by file first where labels are reused.
    Each round after the first joins only what the last one found. The rules grow with the vocabulary and
    not with the data: they are broadcast while they are small, and joined by a shuffle beyond that.
    """
    stated = store(g.select(*TRIPLE_COLUMNS), "triples")
    found: list[DataFrame] = []
    facts, earlier = stated, None
    while True:
        known = reduce(DataFrame.union, [stated, *found])
        hierarchies = store(_hierarchies(known), "hierarchies")
        rules = store(_rules(known, hierarchies), "rules")
        if earlier is not None and not rules.exceptAll(earlier).isEmpty():
            facts = known  # new rules hold for old statements, too
        derived = hierarchies.union(_apply(rules, facts.select(*TRIPLE_COLUMNS).union(hierarchies)))
        fresh = store(_new(derived, known, rules), "inferred")
        found.append(fresh)
        # Rules are closed, so what they add is complete, unless it is a declaration or a type that they
        # take up again.
        again = ((F.col("adds") == "property") & F.col("value").isin(RDF_TYPE, *SCHEMA_PROPERTIES)) | (
            (F.col("given") == "property") & (F.col("key") == RDF_TYPE)
        )
        if rules.where(again).isEmpty() or fresh.isEmpty():
            return reduce(DataFrame.union, found)
        facts, earlier = fresh, rules
