"""The merged dump holds each triple of both kinds of files once, and reads back as the same graph."""

import hashlib

import pytest

from kgframe.functions.terms import TRIPLE_COLUMNS
from kgframe.plans import graph_jobs, graph_queries, rdfxml_jobs
from kgframe.sources.ntriples import parse_ntriples, read_ntriples


def plain_line(row):
    def term(value, kind):
        return f"<{value}>" if kind == "iri" else "_:b" + hashlib.sha256(f"{row.file_name}/{value}".encode()).hexdigest()

    if row.o_kind != "literal":
        obj = term(row.o, row.o_kind)
    else:
        obj = '"' + row.o.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n").replace("\r", "\\r") + '"'
        if row.o_lang is not None:
            obj += "@" + row.o_lang
        elif row.o_datatype != "http://www.w3.org/2001/XMLSchema#string":
            obj += f"^^<{row.o_datatype}>"
    return f"{term(row.s, row.s_kind)} <{row.p}> {obj} ."


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export(spark, data_dir, tmp_folder, folder):
    sf, path = f"{data_dir}/{folder}", f"{tmp_folder}/dump"
    lines = [r.line for r in graph_jobs.graph_export(spark, sf, path).collect()]
    stated = graph_queries.read_ntriples(spark, sf).collect() + rdfxml_jobs.read_rdfxml(spark, sf).collect()
    assert len(lines) == len(set(lines)) and set(lines) == {plain_line(row) for row in stated}
    # Every line is a statement, and writing what was read gives the same lines.
    read = read_ntriples(spark, path, on_malformed="raise")
    assert read.count() == len(lines)
    graph_jobs.export_graph(read.where("s_kind <> 'blank' AND o_kind <> 'blank'"), f"{tmp_folder}/again")
    again = {r.value for r in spark.read.text(f"{tmp_folder}/again").collect()}
    assert again == {line for line in lines if not line.startswith("_:") and " _:b" not in line.split('"')[0]}


def test_one_label_in_two_files_is_two_nodes(spark, tmp_folder):
    text = '_:x <p> _:x .'
    g = parse_ntriples(spark.createDataFrame([(f, 1, text) for f in ("a.nt", "b.nt", "a.nt")], "file_name string, line_no int, line string"))
    graph_jobs.export_graph(g, f"{tmp_folder}/dump")
    merged = parse_ntriples(spark.read.text(f"{tmp_folder}/dump"), "value").select(*TRIPLE_COLUMNS).collect()
    assert len(merged) == 2 and all(r.s == r.o for r in merged) and merged[0].s != merged[1].s
