"""One large RDF/XML file, read in many pieces, gives the triples of the file parsed as a whole."""

import pyarrow as pa
import pytest

from kgframe.functions.terms import RDF, TRIPLE_COLUMNS
from kgframe.plans.rdfxml_jobs import load_rdfxml_dump
from kgframe.sources.rdfxml import _parse_batches, document_triples, read_rdfxml_dump

HEAD = f"""<?xml version='1.0' encoding='UTF-8'?>
<!-- <r:RDF> -->
<!DOCTYPE r:RDF [<!ENTITY ns "urn:x#">]>
<r:RDF xmlns:r="{RDF}" xmlns:x='urn:x#' xml:lang="EN" x:note="a > b">"""
NODES = [
    '<r:Description r:about="urn:{i}"><x:p r:resource="&ns;{i}"/><x:q>\n text {i} &lt;é \r\n</x:q></r:Description>',
    '<r:Description r:nodeID="n{i}"><x:p r:nodeID="m"/><x:d r:datatype="urn:d">00{i}</x:d></r:Description >',
    '<r:Description r:about="urn:none"/>\n<x:Kind r:about="urn:{i}"><x:p/></x:Kind>',
    '<r:Description r:about="urn:same"><x:p xml:lang="De">twice</x:p></r:Description>\n',
]


@pytest.fixture()
def small_blocks(spark):
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10007")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


@pytest.mark.parametrize("n_nodes", [0, 1, 3, 2001])
def test_dump_equals_the_document_parsed_whole(spark, tmp_folder, small_blocks, n_nodes):
    text = HEAD + "".join(NODES[i % 4].format(i=i) for i in range(n_nodes)) + "\n</r:RDF>\n"
    with open(f"{tmp_folder}/dump.rdf", "w", newline="", encoding="utf-8") as file:
        file.write(text)
    found = read_rdfxml_dump(spark, f"{tmp_folder}/dump.rdf")
    assert n_nodes < 2000 or found.rdd.getNumPartitions() > 10
    expected = sorted(document_triples(text), key=repr)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == expected
    loaded = load_rdfxml_dump(spark, f"{tmp_folder}/dump.rdf", f"{tmp_folder}/triples")
    assert loaded.columns == TRIPLE_COLUMNS and loaded.count() == len(expected)


def test_broken_dumps_fail(spark, tmp_folder):
    for name, text in (("no-root", "<a><b/></a>"), ("cut", HEAD + NODES[0].format(i=1) + "<r:Description r:about='x'><x:p>")):
        with open(f"{tmp_folder}/{name}.rdf", "w") as file:
            file.write(text)
        with pytest.raises(Exception, match="rdf:RDF|well-formed"):
            read_rdfxml_dump(spark, f"{tmp_folder}/{name}.rdf").collect()


def test_triples_of_many_documents_leave_in_small_batches():
    text = HEAD + "".join(NODES[i % 4].format(i=i) for i in range(3000)) + "\n</r:RDF>\n"
    docs = [text] * 20 + [None, "<a>"]
    batch = pa.RecordBatch.from_pydict({"file_name": [str(i) for i in range(22)], "xml": docs})
    found = [result.to_pylist() for result in _parse_batches([batch])]
    assert max(map(len, found)) < 10
    expected = [tuple(triple) for triple in document_triples(text)]
    rows = [row for some in found for row in some]
    assert [row["file_name"] for row in rows] == batch.column("file_name").to_pylist()
    assert [row["well_formed"] for row in rows] == [True] * 20 + [False] * 2
    assert all([tuple(t.values()) for t in row["triples"]] == expected for row in rows[:20]) and not rows[20]["triples"] + rows[21]["triples"]
