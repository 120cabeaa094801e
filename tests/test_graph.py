from collections import Counter

from pyspark.sql import functions as F

from kgframe.functions.terms import TRIPLE_COLUMNS, blank, is_literal, is_variable, iri, literal
from kgframe.operators import graph, microblog, ontology, profile, stats
from kgframe.plans import device_jobs, graph_jobs, graph_queries, log_jobs
from kgframe.plans.tables import statements
from kgframe.sinks.files import write_parquet
from kgframe.sources.files import read_parquet

EX = "http://ex.org/"
TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
SUB = "http://www.w3.org/2000/01/rdf-schema#subClassOf"
XSD = "http://www.w3.org/2001/XMLSchema#"

# A tiny made-up graph: repeated statements, blank nodes in two files, a literal spelling an IRI,
# the same lexical form with two datatypes, and a subclass cycle.
ROWS = [
    ("f1", 1, EX + "a", "iri", TYPE, EX + "C", "iri", None, None),
    ("f1", 2, EX + "a", "iri", TYPE, EX + "C", "iri", None, None),
    ("f1", 3, EX + "a", "iri", EX + "p", EX + "b", "literal", XSD + "string", None),
    ("f1", 4, EX + "a", "iri", EX + "p", EX + "b", "iri", None, None),
    ("f1", 5, EX + "a", "iri", EX + "n", "1", "literal", XSD + "long", None),
    ("f1", 6, EX + "a", "iri", EX + "n", "1", "literal", XSD + "int", None),
    ("f1", 7, "c0", "blank", EX + "q", "x", "literal", "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString", "en"),
    ("f2", 1, "c0", "blank", EX + "q", "x", "literal", "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString", "en"),
    ("f2", 2, EX + "b", "iri", EX + "r", "c0", "blank", None, None),
    ("f1", 8, EX + "C", "iri", SUB, EX + "D", "iri", None, None),
    ("f1", 9, EX + "D", "iri", SUB, EX + "E", "iri", None, None),
    ("f1", 10, EX + "E", "iri", SUB, EX + "D", "iri", None, None),
]
SCHEMA = "file_name string, line_no int, s string, s_kind string, p string, o string, o_kind string, o_datatype string, o_lang string"


def graph_df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_graph_stats_brute_force(spark):
    row = stats.graph_stats(graph_df(spark)).collect()[0]
    triples = {r[2:] for r in ROWS}
    assert row.n_rows == len(ROWS)
    assert row.n_triples == len(triples)
    assert row.n_subjects == len({(t[0], t[1]) for t in triples})
    assert row.n_predicates == len({t[2] for t in triples})
    assert row.n_objects == len({t[3:] for t in triples})


def test_patterns_and_kind_filters(spark):
    g = graph_df(spark)
    assert graph.find(g).count() == len(ROWS)
    assert graph.find_by_object(g, "<" + EX + "b>").count() == 1
    assert graph.find_by_object(g, literal(EX + "b")).count() == 1
    assert graph.find(g, s=blank("c0"), p=EX + "q").count() == 2
    assert graph.find_by_subject(g, iri("c0")).count() == 0
    assert graph.exclude_subject(graph.find_by_predicate(g, EX + "q"), EX + "a").count() == 2
    assert graph.filter_predicates(g, is_variable).count() == 0
    assert graph.filter_objects(g, is_literal).count() == 5
    assert graph.distinct_matches(g, p=TYPE).count() == 1


def test_format_triples(spark):
    texts = {r.line_no: r.text for r in graph.format_triples(graph_df(spark).where("file_name = 'f1'"), ["line_no"]).collect()}
    assert texts[3] == f'{EX}a -- {EX}p -- "{EX}b"'
    assert texts[5] == f'{EX}a -- {EX}n -- "1"^^{XSD}long'
    assert texts[7] == f'_:c0 -- {EX}q -- "x"@en'


def test_profiles(spark):
    g = graph_df(spark)
    dup = {(r.s, r.p): (r.n_lines, r.n_files) for r in profile.duplicate_statements(g).collect()}
    assert dup == {(EX + "a", TYPE): (2, 1), ("c0", EX + "q"): (2, 2)}
    orphans = {(r.file_name, r.label) for r in profile.orphan_nodes(g).collect()}
    assert orphans == {("f1", "c0")}
    top = profile.top_subjects_by_degree(g, 1).collect()
    assert (top[0].rank, top[0].s, top[0].degree) == (1, EX + "a", 5)
    untyped = {r.s for r in profile.untyped_subjects(g).collect()}
    assert untyped == {"c0", EX + "b", EX + "C", EX + "D", EX + "E"}


def test_subclass_closure_and_types(spark):
    g = graph_df(spark)
    closure = {(r.sub_class, r.super_class): r.min_depth for r in ontology.subclass_closure(g).collect()}
    assert closure == {
        (EX + "C", EX + "D"): 1, (EX + "D", EX + "E"): 1, (EX + "E", EX + "D"): 1,
        (EX + "C", EX + "E"): 2, (EX + "D", EX + "D"): 2, (EX + "E", EX + "E"): 2,
    }
    types = {(r.s, r.class_iri): r.asserted for r in ontology.inferred_types(g).collect()}
    assert types == {(EX + "a", EX + "C"): True, (EX + "a", EX + "D"): False, (EX + "a", EX + "E"): False}


def test_connected_components(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y"), ("d", "c")], "src string, dst string")
    got = {r.node: (r.component, r.size) for r in ontology.connected_components(edges).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "x": ("x", 2), "y": ("x", 2)}


def test_sf_queries_against_python(spark, data_dir):
    g = statements(spark, f"{data_dir}/sf0.001")
    rows = [tuple(r[c] for c in TRIPLE_COLUMNS) for r in g.collect()]
    usage = {r.p: (r.n_statements, r.n_triples) for r in profile.predicate_usage(g).collect()}
    counts = Counter(t[2] for t in rows)
    assert {p: v[0] for p, v in usage.items()} == dict(counts)
    assert {p: v[1] for p, v in usage.items()} == dict(Counter(t[2] for t in set(rows)))
    hashtags = microblog.top_hashtags(g, 5).collect()
    tag_p = microblog.ONTOLOGY + "hasHashtag"
    per_tag = Counter(o for (s, sk, p, o, ok, _, _) in set(rows) if p == tag_p and ok == "iri" and sk == "iri")
    expected = sorted(per_tag.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert [(r.hashtag, r.n_tweets) for r in hashtags] == expected


def test_filters_push_down_to_parquet(spark, data_dir, tmp_folder):
    write_parquet(statements(spark, f"{data_dir}/sf0.001"), tmp_folder + "/triples", "error")
    g = read_parquet(spark, tmp_folder + "/triples")
    plan = graph.find_by_predicate(g, EX + "p").select("s")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(p), EqualTo(p,http://ex.org/p)]" in plan
    assert "ReadSchema: struct<s:string,p:string>" in plan
    stats_plan = stats.graph_stats(g)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in stats_plan and "ArrowEvalPython" not in stats_plan
    assert stats_plan.count("FileScan parquet") == 1


def test_operators_read_an_ingested_triple_table(spark, data_dir, tmp_folder):
    sf = f"{data_dir}/sf0.01"
    graph_jobs.ntriples_ingest(spark, sf, tmp_folder).collect()
    g = graph_jobs.read_triple_table(spark, tmp_folder)
    columns = graph_queries.read_ntriples(spark, sf).columns
    assert sorted(map(tuple, g.select(*columns).collect())) == sorted(map(tuple, graph_queries.read_ntriples(spark, sf).collect()))
    assert stats.graph_stats(g).collect() == graph_queries.graph_stats(spark, sf).collect()
    plan = graph.find_by_predicate(g, "http://example.org/mb/ontology#hasUser")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(p,http://example.org/mb/ontology#hasUser)" in plan
    # Two folders in one session give their own counts.
    small = graph_queries.count_rows(spark, f"{data_dir}/sf0.001").first()[0]
    assert small < graph_queries.count_rows(spark, sf).first()[0]


def test_expensive_work_appears_once_in_plans(spark, data_dir):
    sf = f"{data_dir}/sf0.001"

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    filtered = graph_queries.read_ntriples(spark, sf).where(F.col("p") == F.lit(EX + "p"))
    assert plan(filtered).count("regexp_replace(") == 1
    assert plan(stats.graph_stats(statements(spark, sf))).count("regexp_replace(") == 1
    assert plan(device_jobs.decode_notifications(spark, sf)).count("parseJson") == 1
    assert plan(log_jobs.log_stream_counts(spark, sf)).count("parseJson") == 1
