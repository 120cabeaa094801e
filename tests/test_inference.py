"""Inferred triples compared with a plain-Python loop that tries every rule until nothing new follows."""

import random

import pytest

from kgframe.functions.terms import RDF, RDFS, TRIPLE_COLUMNS
from kgframe.operators.closure import transitive_closure
from kgframe.operators.inference import rdfs_inference
from kgframe.plans import graph_queries
from tests.ntriples_oracle import parse_line

TYPE, SUB, SUBP, DOM, RANGE = RDF + "type", RDFS + "subClassOf", RDFS + "subPropertyOf", RDFS + "domain", RDFS + "range"
SCHEMA = ", ".join(f"{c} string" for c in TRIPLE_COLUMNS)


def link(s, p, o, s_kind="iri", o_kind="iri"):
    return (s, s_kind, p, o, o_kind, None, None)


def text(s, p, o):
    return (s, "iri", p, o, "literal", "http://www.w3.org/2001/XMLSchema#string", None)


def plain_inference(stated):
    known = set(stated)
    while True:
        links = {p: {(t[0], t[3]) for t in known if t[2] == p and t[1] == t[4] == "iri"} for p in (SUB, SUBP, DOM, RANGE)}
        new = {link(a, p, d) for p in (SUB, SUBP) for a, b in links[p] for c, d in links[p] if b == c}
        for s, s_kind, p, o, o_kind, datatype, lang in known:
            new |= {link(s, TYPE, c, s_kind) for q, c in links[DOM] if q == p}
            if o_kind != "literal":
                new |= {link(o, TYPE, c, o_kind) for q, c in links[RANGE] if q == p}
            new |= {(s, s_kind, q, o, o_kind, datatype, lang) for sub, q in links[SUBP] if sub == p}
            if p == TYPE and o_kind == "iri":
                new |= {link(s, TYPE, d, s_kind) for c, d in links[SUB] if c == o}
        if new <= known:
            return known - set(stated)
        known |= new


def infer(spark, triples):
    rows = [tuple(r) for r in rdfs_inference(spark.createDataFrame(triples, SCHEMA)).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


GRAPHS = {
    "nothing declared": [link("a", "p", "b"), text("a", "q", "b")],
    "every rule": [
        link("p", DOM, "C"), link("p", RANGE, "D"), link("r", SUBP, "p"), link("t", SUBP, "r"), link("C", SUB, "E"), link("E", SUB, "C"),
        link("E", SUB, "F"), link("a", "t", "b"), text("c", "t", "b"), link("x", "p", "y", "blank", "blank"), link("a", TYPE, "C"), link("a", TYPE, "C"),
    ],
    "blank and literal declarations do not count": [
        link("p", DOM, "n", o_kind="blank"), text("p", RANGE, "D"), link("n", SUB, "C", s_kind="blank"), link("a", "p", "b"), link("a", TYPE, "n", o_kind="blank"),
    ],
    "a property of types": [link("kind", SUBP, TYPE), link("a", "kind", "C"), link("C", SUB, "D"), link(TYPE, SUBP, "is"), link(TYPE, DOM, "Thing"), link(TYPE, RANGE, "Class")],
    "a property that declares classes": [link("below", SUBP, SUB), link("C", "below", "D"), link("D", SUB, "E"), link("a", TYPE, "C"), link(SUB, RANGE, "Class"), link("Class", "below", "Thing")],
    "a declaration of declarations": [link("covers", SUBP, DOM), link("p", "covers", "C"), link("a", "p", "b"), link("b", "q", "c"), link("q", SUBP, "p"), link("more", SUBP, SUBP), link("z", "more", "q"), link("u", "z", "v")],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_rules_on_small_graphs(spark, name):
    stated = GRAPHS[name]
    found = infer(spark, stated)
    assert found == plain_inference(stated)
    assert infer(spark, [*stated, *found]) == set()


def test_random_graphs(spark):
    rng = random.Random(3)
    names = ["a", "b", "c", "p", "q", TYPE, SUB, SUBP, DOM, RANGE]
    for _ in range(4):
        stated = [link(rng.choice(names), rng.choice(names[3:]), rng.choice(names[:6])) for _ in range(12)]
        assert infer(spark, stated) == plain_inference(stated)


def test_empty_graph(spark):
    assert infer(spark, []) == set()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dump(spark, data_dir, folder):
    lines = [r.line for r in spark.read.parquet(f"{data_dir}/{folder}/nt_lines.parquet").select("line").collect()]
    stated = [triple for kind, triple in map(parse_line, lines) if kind == "statement"]
    got = [tuple(r) for r in graph_queries.rdfs_inference(spark, f"{data_dir}/{folder}").collect()]
    assert len(got) == len(set(got)) and set(got) == plain_inference(stated)
    assert got


def test_long_chains_take_few_rounds(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(70)] + [(70, 60), (5, 5)], "a int, b int")
    found = {(r.a, r.b): r.min_depth for r in transitive_closure(edges, "a", "b").collect()}
    assert found[0, 70] == 70 and found[60, 60] == 11 and found[5, 5] == 1 and (0, 0) not in found
    assert len(found) == sum(70 - i for i in range(60)) + 1 + 11 * 11
