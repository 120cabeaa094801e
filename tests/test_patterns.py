"""Graph queries of several patterns compared with nested loops over the triples."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from kgframe.functions.terms import TRIPLE_COLUMNS, XSD_STRING, literal
from kgframe.operators.patterns import Var, join_order, match_patterns
from kgframe.plans import graph_queries
from tests.ntriples_oracle import parse_line

SCHEMA = ", ".join(f"{c} string" for c in TRIPLE_COLUMNS)
A, B, C = Var("a"), Var("b"), Var("c")


def plain_solutions(triples, patterns):
    """Each solution as a tuple of (name, term), a term being (value, kind, datatype, lang)."""
    found = [{}]
    for pattern in patterns:
        wider = []
        for solution in found:
            for s, s_kind, p, o, o_kind, datatype, lang in set(triples):
                bound = dict(solution)
                for part, term in zip(pattern, ((s, s_kind, None, None), (p, "iri", None, None), (o, o_kind, datatype, lang))):
                    if isinstance(part, Var):
                        if bound.setdefault(part.name, term) != term:
                            break
                    elif term != ((part, "iri", None, None) if isinstance(part, str) else (part.value, part.kind, part.datatype, part.lang)):
                        break
                else:
                    wider.append(bound)
        found = wider
    return sorted((tuple(sorted(s.items())) for s in found), key=repr)


def solutions(df):
    return sorted((tuple(sorted((name, tuple(term)) for name, term in row.asDict().items())) for row in df.collect()), key=repr)


def link(s, p, o, kind="iri"):
    return (s, "iri", p, o, kind, None, None)


def word(s, p, o, lang=None):
    return (s, "iri", p, o, "literal", "tagged" if lang else XSD_STRING, lang)


GRAPH = [
    link("x", "knows", "y"), link("x", "knows", "y"), link("y", "knows", "x"), link("x", "knows", "x"), link("y", "knows", "n", "blank"), link("y", "knows", "n"),
    word("x", "name", "X"), word("x", "name", "X", "en"), word("y", "name", "X"), word("n", "name", "N"), link("knows", "name", "x"), link("z", "likes", "knows"),
]
QUERIES = [
    [(A, "knows", B)],
    [(A, "knows", A)],
    [(A, "knows", B), (B, "knows", A)],
    [(A, "knows", B), (A, "name", C), (B, "name", C)],
    [(A, B, C), ("z", "likes", B)],
    [(A, "name", literal("X")), (A, "knows", B)],
    [(A, "knows", B), (B, "hates", C)],
]


@pytest.mark.parametrize("number", range(len(QUERIES)))
def test_solutions_in_any_order_of_patterns(spark, number):
    graph = spark.createDataFrame(GRAPH, SCHEMA)
    expected = plain_solutions(GRAPH, QUERIES[number])
    assert bool(expected) == (number < len(QUERIES) - 1)
    for patterns in permutations(QUERIES[number]):
        assert solutions(match_patterns(graph, list(patterns))) == expected


def test_order_starts_with_the_rarest_and_stays_linked():
    chain = [(A, "p", B), (B, "q", C), (C, "r", Var("d"))]
    assert join_order(chain, [10, 1000, 1]) == [2, 1, 0]
    assert join_order(chain, [10, 20, 30]) == [0, 1, 2]


def test_patterns_that_nothing_links_are_refused(spark):
    graph = spark.createDataFrame(GRAPH, SCHEMA)
    for patterns in ([(A, "knows", B), (C, "name", "X")], [("x", "knows", "y")], []):
        with pytest.raises(ValueError):
            match_patterns(graph, patterns)


def test_no_cross_join_in_the_plan(spark, data_dir):
    plan = graph_queries.pattern_join(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hashtags_of_verified_users(spark, data_dir, folder):
    lines = [r.line for r in spark.read.parquet(f"{data_dir}/{folder}/nt_lines.parquet").select("line").collect()]
    triples = {triple for kind, triple in map(parse_line, lines) if kind == "statement"}
    by = {}
    for s, s_kind, p, o, o_kind, datatype, lang in triples:
        by.setdefault(p.rsplit("#")[-1], {}).setdefault((s, s_kind), set()).add((o, o_kind, datatype, lang))
    expected = []
    for tweet, users in by["hasUser"].items():
        for user in users:
            if (graph_queries.ONTOLOGY + "VerifiedUser", "iri", None, None) in by["type"].get(user[:2], ()):
                for name in by["hasName"].get(user[:2], ()):
                    for tag in by["hasHashtag"].get(tweet, ()):
                        expected += [(tweet, user[:2], name, tag[:2], value) for value in by["hasHashtagValue"].get(tag[:2], ())]

    def shown(term):
        return "_:" + term[0] if term[1] == "blank" else term[0]

    expected = sorted(tuple(map(shown, row)) for row in expected)
    assert expected
    assert sorted(tuple(r) for r in graph_queries.pattern_join(spark, f"{data_dir}/{folder}").collect()) == expected
