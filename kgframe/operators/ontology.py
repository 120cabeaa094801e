"""Schema-level work on a triple DataFrame: subclass closure, inferred types, declared ranges,
literal validity and connected components.

The iterative jobs (closure, components) run one Spark job per round and cut the lineage after
each round with ``checkpoint()``, into the folder the cluster names in ``spark.checkpoint.dir``, so
the plan stays small and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.functions.terms import BLANK, IRI, LITERAL, OWL, RDF, RDF_TYPE, RDFS, RDFS_RANGE, RDFS_SUBCLASSOF, XSD
from kgframe.functions.xsd import is_valid_lexical
from kgframe.operators.closure import transitive_closure
from kgframe.session import ensure_checkpoints


def subclass_edges(g: DataFrame) -> DataFrame:
    """Distinct ``(sub_class, super_class)`` from subClassOf statements between IRIs."""
    return (
        g.where((F.col("p") == F.lit(RDFS_SUBCLASSOF)) & (F.col("s_kind") == F.lit(IRI)) & (F.col("o_kind") == F.lit(IRI)))
        .select(F.col("s").alias("sub_class"), F.col("o").alias("super_class"))
        .distinct()
    )


def subclass_closure(g: DataFrame) -> DataFrame:
    """All ``(sub_class, super_class)`` pairs joined by a chain of one or more subClassOf edges,
    with the length of the shortest chain. A class is its own superclass only on a cycle."""
    return transitive_closure(subclass_edges(g), "sub_class", "super_class")


def asserted_types(g: DataFrame) -> DataFrame:
    """Distinct ``(s, s_kind, class_iri)`` from rdf:type statements with an IRI object."""
    return (
        g.where((F.col("p") == F.lit(RDF_TYPE)) & (F.col("o_kind") == F.lit(IRI)))
        .select("s", "s_kind", F.col("o").alias("class_iri"))
        .distinct()
    )


def inferred_types(g: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Every type of every resource: asserted types plus all their superclasses.

    ``asserted`` is true when the type is stated directly.
    """
    if closure is None:
        ensure_checkpoints(g.sparkSession)
        # Type and subclass statements are read twice (asserted types, closure): keep them once.
        g = g.where(F.col("p").isin(RDF_TYPE, RDFS_SUBCLASSOF)).checkpoint()
        closure = subclass_closure(g)
    asserted = asserted_types(g)
    closure = closure.select("sub_class", "super_class")
    # Most resources share a few classes, so a shuffle join on the class would send a hot class to
    # one task. Adaptive execution measures the closure, which grows with the number of classes, not
    # of resources: it is broadcast while it is small, else skewed partitions are split.
    implied = asserted.join(closure, asserted["class_iri"] == closure["sub_class"]).select(
        "s", "s_kind", F.col("super_class").alias("class_iri"), F.lit(False).alias("asserted")
    )
    both = asserted.withColumn("asserted", F.lit(True)).unionByName(implied)
    return both.groupBy("s", "s_kind", "class_iri").agg(F.max("asserted").alias("asserted"))


def range_violations(g: DataFrame) -> DataFrame:
    """Statements of each property checked against the ranges the graph declares for it.

    An XSD range needs a literal of exactly that datatype; any other range needs an IRI or blank
    object. One scan reduces the statements to counts per ``(p, o_kind, o_datatype)`` and, in the
    same aggregation, collects the declarations (``rdfs:range`` between IRIs); the map-side
    aggregate makes both small however skewed the properties are, and the final join is between
    two small tables.
    """
    ensure_checkpoints(g.sparkSession)
    is_decl = (F.col("p") == F.lit(RDFS_RANGE)) & (F.col("s_kind") == F.lit(IRI)) & (F.col("o_kind") == F.lit(IRI))
    none = F.lit(None).cast("string")
    facts = F.array(
        F.struct(F.col("p").alias("p"), F.col("o_kind").alias("kind"), F.col("o_datatype").alias("dt"), none.alias("range_iri")),
        F.when(is_decl, F.struct(F.col("s").alias("p"), none.alias("kind"), none.alias("dt"), F.col("o").alias("range_iri"))),
    )
    summary = (
        g.select(F.inline(F.array_compact(facts)))
        .groupBy("p", "kind", "dt", "range_iri")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    ranges = summary.where(F.col("range_iri").isNotNull()).select("p", "range_iri")
    shapes = summary.where(F.col("range_iri").isNull()).select("p", F.col("kind").alias("o_kind"), F.col("dt").alias("o_datatype"), "n")
    joined = ranges.join(shapes, "p", "left")
    xsd_range = F.startswith(F.col("range_iri"), F.lit(XSD))
    ok = F.when(
        xsd_range,
        (F.col("o_kind") == F.lit(LITERAL)) & (F.col("o_datatype") == F.col("range_iri")),
    ).otherwise(F.col("o_kind").isin(IRI, BLANK))
    return joined.groupBy("p", "range_iri").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_statements"),
        F.coalesce(F.sum(F.when(~ok, F.col("n"))), F.lit(0)).cast("bigint").alias("n_violations"),
    )


def literal_validity(g: DataFrame) -> DataFrame:
    """Per property and datatype: literal statements, and those outside the datatype's lexical space."""
    lits = g.where(F.col("o_kind") == F.lit(LITERAL))
    return lits.groupBy("p", "o_datatype").agg(
        F.count(F.lit(1)).alias("n_literals"),
        F.sum((~is_valid_lexical(F.col("o"), F.col("o_datatype"))).cast("long")).cast("bigint").alias("n_invalid"),
    )


SCHEMA_NAMESPACES = (RDF, RDFS, OWL)


def resource_edges(g: DataFrame, file_scoped_blanks: bool = True) -> DataFrame:
    """Links between resources as ``(src, dst)`` node names, schema vocabulary excluded.

    A blank node is named ``_:`` + file name + ``/`` + label, so labels never join across files.
    """
    links = g.where(F.col("o_kind").isin(IRI, BLANK))
    for ns in SCHEMA_NAMESPACES:
        links = links.where(~F.startswith(F.col("p"), F.lit(ns)))

    def name(value: str, kind: str):
        if not file_scoped_blanks:
            return F.when(F.col(kind) == F.lit(BLANK), F.concat(F.lit("_:"), F.col(value))).otherwise(F.col(value))
        return F.when(
            F.col(kind) == F.lit(BLANK), F.concat(F.lit("_:"), F.col("file_name"), F.lit("/"), F.col(value))
        ).otherwise(F.col(value))

    return links.select(name("s", "s_kind").alias("src"), name("o", "o_kind").alias("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the least node name of its undirected component, and the component size.

    Nodes are numbered in name order, and the rounds work on the numbers. Each round lowers a node's
    label to the least label among itself and its neighbours, then jumps to the label's own label,
    which halves long chains; it stops when a round changes nothing. Only nodes whose label changed
    in the previous round send their label along their links. A round is one checkpointed job; what
    changed is read back from the checkpoint.
    """
    ensure_checkpoints(edges.sparkSession)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
    names = ends.orderBy("name").select("name", F.monotonically_increasing_id().alias("node")).checkpoint()
    src, dst = (names.select(F.col("name").alias(end), F.col("node").alias(f"{end}_node")) for end in ("src", "dst"))
    links = edges.select("src", "dst").join(src, "src").join(dst, "dst").where("src_node <> dst_node").select("src_node", "dst_node")
    both = links.union(links.select("dst_node", "src_node")).distinct().checkpoint()
    labels = names.select("node", F.col("node").alias("label"))
    active = labels
    while True:
        offers = both.join(active, F.col("src_node") == F.col("node")).select(
            F.col("dst_node").alias("node"), "label", F.lit(None).cast("long").alias("old")
        )
        lowered = (
            labels.select("node", "label", F.col("label").alias("old"))
            .unionByName(offers)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.max("old").alias("old"))
        )
        hop = lowered.alias("a").join(lowered.alias("b"), F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"), F.least("a.label", "b.label").alias("label"), F.col("a.old").alias("old")
        ).checkpoint()
        labels = hop.select("node", "label")
        active = hop.where(F.col("label") != F.col("old")).select("node", "label")
        if active.isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    components = sizes.join(names, F.col("label") == F.col("node")).select("label", F.col("name").alias("component"), "size")
    return labels.join(names, "node").join(components, "label").select(F.col("name").alias("node"), "component", "size")


def node_components(g: DataFrame) -> DataFrame:
    """Connected components of the resource graph, links followed in both directions."""
    return connected_components(resource_edges(g))
