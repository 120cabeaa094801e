"""Hashtag trends, repaired literals and contradictions, compared with plain-Python versions."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

from kgframe.functions.terms import OWL, RDF, RDFS, TRIPLE_COLUMNS, XSD
from kgframe.operators.disjoint import contradictions
from kgframe.operators.repair import repaired_literals
from kgframe.plans import graph_jobs, graph_queries, rdfxml_jobs
from tests.test_inference import link, plain_inference

ONT = "http://example.org/mb/ontology#"
WEEK = 7 * 86400
SCHEMA = ", ".join(f"{c} string" for c in TRIPLE_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hashtag_trends(spark, data_dir, folder):
    sf = f"{data_dir}/{folder}"
    tweets, tags, created = set(), defaultdict(set), {}
    for r in graph_queries.read_ntriples(spark, sf).collect() + rdfxml_jobs.read_rdfxml(spark, sf).collect():
        if r.s_kind == "iri" and r.p == RDF + "type" and r.o in (ONT + "Tweet", ONT + "Retweet"):
            tweets.add(r.s)
        elif r.s_kind == "iri" and r.p == ONT + "hasHashtag" and r.o_kind == "iri":
            tags[r.s].add(r.o)
        elif r.s_kind == "iri" and r.p == ONT + "hasTimeStampMs":
            created[r.s] = min(r.o, created.get(r.s, r.o))
    counts = Counter()
    for tweet in tweets:
        if re.fullmatch("[0-9]+", created.get(tweet, "")) and int(created[tweet]) < 4102444800000:
            counts.update((int(created[tweet]) // 1000 // WEEK, tag) for tag in tags[tweet])
    weeks = defaultdict(dict)
    for week, tag in list(counts):
        for w in (week, week + 1):
            weeks[w][tag] = (counts[w, tag], counts[w - 1, tag])
    want = {
        (datetime.fromtimestamp(week * WEEK, timezone.utc).replace(tzinfo=None), tag, n, before, n - before, 1 + sum(a - b > n - before for a, b in found.values()))
        for week, found in weeks.items() for tag, (n, before) in found.items()
    }
    got = [tuple(r) for r in graph_jobs.hashtag_trends(spark, sf).collect()]
    assert set(got) == want and len(got) == len(want)


# Literals made up for the test: text, datatype and what they become (None: cannot be repaired).
LITERALS = [
    ("TRUE", "boolean", "true"), ("false", "boolean", "false"), ("yes", "boolean", None), ("12.0", "long", "12"), ("-3.000", "long", "-3"), ("12.5", "long", None),
    ("-1.0", "unsignedLong", None), ("7.", "long", None), ("Mon Apr 21 12:22:54 +0000 2025", "date", "2025-04-21T12:22:54Z"), ("Xyz Dec 31 23:30:00 -0130 2024", "dateTime", "2025-01-01T01:00:00Z"),
    ("Mon Feb 30 12:22:54 +0000 2025", "date", None), ("Mon Anf 01 12:22:54 +0000 2025", "date", None), ("Mon Apr 21 25:22:54 +0000 2025", "date", None), ("2025-04-21", "date", "2025-04-21"),
    ("12.0", "double", "12.0"), ("TRUE", "string", "TRUE"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_repaired_literals(spark, zone):
    rows = [(str(i), "iri", "p", text, "literal", XSD + datatype, None) for i, (text, datatype, _) in enumerate(LITERALS)] + [link("x", "p", "TRUE")]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r.s: r for r in repaired_literals(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for i, (text, datatype, fixed) in enumerate(LITERALS):
        r = got[str(i)]
        assert (r.o, r.valid, r.repaired) == (fixed or text, fixed is not None, fixed not in (None, text)), text
        assert r.o_datatype == XSD + ("dateTime" if fixed and fixed.endswith("Z") else datatype)
    assert got["x"].valid and not got["x"].repaired


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_graph_repair(spark, data_dir, tmp_folder, folder):
    kept = graph_jobs.graph_repair(spark, f"{data_dir}/{folder}", f"{tmp_folder}/out")
    aside = spark.read.parquet(f"{tmp_folder}/out").where("NOT valid")
    stated = {(r.file_name, r.line_no): r for r in graph_queries.read_ntriples(spark, f"{data_dir}/{folder}").collect()}
    rows = kept.collect()
    assert len(rows) + aside.count() == len(stated) and any(r.repaired for r in rows)
    assert all((tuple(r)[:-1] == tuple(stated[r.file_name, r.line_no])) != r.repaired for r in rows)
    again = repaired_literals(kept.drop("repaired"))
    assert again.where("repaired OR NOT valid").isEmpty()


def plain_contradictions(stated):
    types = defaultdict(set)
    for s, s_kind, p, o, o_kind, *_ in set(stated) | plain_inference(stated):
        if p == RDF + "type" and o_kind == "iri":
            types[s, s_kind].add(o)
    out = defaultdict(lambda: defaultdict(set))
    for s, s_kind, p, o, o_kind, *_ in stated:
        out[p][s, s_kind].add((o, o_kind))
    pairs = {tuple(sorted((s, o))) for (s, k), found in out[OWL + "disjointWith"].items() for o, kind in found if k == kind == "iri"}
    for declared in [s for s, found in types.items() if (OWL + "AllDisjointClasses", "iri") in out[RDF + "type"][s]]:
        nodes, todo = set(), list(out[OWL + "members"][declared])
        while todo:
            node = todo.pop()
            if node not in nodes:
                nodes.add(node)
                todo += out[RDF + "rest"][node]
        members = {o for node in nodes for o, kind in out[RDF + "first"][node] if kind == "iri"}
        pairs |= {(a, b) for a in members for b in members if a < b}
    has = {c: {s for s, own in types.items() if c in own} for pair in pairs for c in pair}
    return {(a, b, len(has[a]), len(has[b]), len(has[a] & has[b])) for a, b in pairs if a != b}


def test_contradictions(spark):
    classes = [f"C{i}" for i in range(9)]
    stated = [link("d", RDF + "type", OWL + "AllDisjointClasses", "blank"), link("d", OWL + "members", "n0", "blank", "blank"), link("n8", RDF + "rest", RDF + "nil", "blank")]
    for i, name in enumerate(classes):
        stated += [link(f"n{i}", RDF + "first", name, "blank"), link(f"r{i}", RDF + "type", name)]
        stated += [link(f"n{i}", RDF + "rest", f"n{i + 1}", "blank", "blank")] if i < 8 else []
    stated += [link("r0", RDF + "type", "C8"), link("r1", RDF + "type", "Sub"), link("Sub", RDFS + "subClassOf", "C2"), link("Z", OWL + "disjointWith", "A"), link("A", OWL + "disjointWith", "A")]
    report, found = contradictions(spark.createDataFrame(stated + stated[:5], SCHEMA))
    rows = [tuple(r) for r in report.collect()]
    assert set(rows) == plain_contradictions(stated) and len(rows) == 37
    assert {tuple(r) for r in found.collect()} == {("r0", "iri", "C0", "C8"), ("r1", "iri", "C1", "C2")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_graph_consistency(spark, data_dir, folder):
    rows = graph_queries.read_ntriples(spark, f"{data_dir}/{folder}").collect()

    def name(r, value, kind):
        return f"{r.file_name}/{value}" if kind == "blank" else value

    stated = [(name(r, r.s, r.s_kind), r.s_kind, r.p, name(r, r.o, r.o_kind), r.o_kind, r.o_datatype, r.o_lang) for r in rows]
    got = [tuple(r) for r in graph_jobs.graph_consistency(spark, f"{data_dir}/{folder}").collect()]
    assert set(got) == plain_contradictions(stated) and got
