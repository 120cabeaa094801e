from pyspark.sql import functions as F

from kgframe.functions.terms import TRIPLE_COLUMNS, XSD_STRING
from kgframe.operators import stats
from kgframe.plans.tables import statements
from kgframe.sinks.ntriples import write_ntriples
from kgframe.sources.ntriples import read_ntriples

KG = "http://example.org/kg#"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
XSD = "http://www.w3.org/2001/XMLSchema#"


def test_dump_lines_round_trip(spark, data_dir, tmp_folder):
    g = statements(spark, f"{data_dir}/sf0.01").select(*TRIPLE_COLUMNS)
    write_ntriples(g, tmp_folder + "/nt")
    back = read_ntriples(spark, tmp_folder + "/nt").select(*TRIPLE_COLUMNS)
    assert g.exceptAll(back).count() == 0 and back.exceptAll(g).count() == 0


def _iri(expr):
    return F.struct(F.concat(F.lit(KG), expr).alias("v"), F.lit("iri").alias("k"))


def _lit(expr, datatype=None, lang=None):
    return F.struct(expr.cast("string").alias("v"), F.lit("literal").alias("k"),
                    (F.lit(datatype) if datatype else F.lit(None).cast("string")).alias("dt"),
                    (F.lower(lang) if lang is not None else F.lit(None).cast("string")).alias("lang"))


def _rows(df, s, p, o):
    literal = "dt" in df.select(o.alias("o")).schema["o"].dataType.fieldNames()
    none = F.lit(None).cast("string")
    return df.select(
        s["v"].alias("s"), s["k"].alias("s_kind"), F.lit(p).alias("p"),
        o["v"].alias("o"), o["k"].alias("o_kind"),
        (o["dt"] if literal else none).alias("o_datatype"),
        (o["lang"] if literal else none).alias("o_lang"),
    )


def fixture_graph(spark, sf_dir):
    """The test graph of ten projections of the events, customer and documents tables."""
    events = spark.read.parquet(f"{sf_dir}/events.parquet")
    customer = spark.read.parquet(f"{sf_dir}/customer.parquet")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ev = _iri(F.concat(F.lit("event_"), F.col("event_id").cast("string")))
    tenth = events.where(F.col("event_id") % 10 == 0)
    coord = F.struct(F.concat(F.lit("c"), F.col("event_id").cast("string")).alias("v"), F.lit("blank").alias("k"))
    user = _iri(F.concat(F.lit("user_"), F.col("c_custkey").cast("string")))
    langstring = "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString"
    parts = [
        _rows(events, ev, RDF_TYPE, _iri(F.lit("Event"))),
        _rows(events, ev, KG + "hasId", _lit(F.col("event_id"), XSD + "long")),
        _rows(events, ev, KG + "hasUser", _iri(F.concat(F.lit("user_"), F.col("user_id").cast("string")))),
        _rows(events, ev, KG + "hasHashtag", _iri(F.concat(F.lit("tag_"), F.col("event_type")))),
        _rows(events, _iri(F.concat(F.lit("tag_"), F.col("event_type"))), KG + "hasHashtagValue", _lit(F.col("event_type"), XSD_STRING)),
        _rows(tenth, ev, KG + "hasCoordinates", coord),
        _rows(tenth, coord, KG + "hasLatitude", _lit(F.col("event_id") % 90, XSD + "double")),
        _rows(customer, user, RDF_TYPE, _iri(F.lit("User"))),
        _rows(customer, user, KG + "hasName", _lit(F.col("c_name"), XSD_STRING)),
        _rows(documents, _iri(F.concat(F.lit("doc_"), F.col("doc_id").cast("string"))), KG + "hasText",
              _lit(F.col("text"), langstring, F.col("lang"))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def test_fixture_graph_through_ntriples(spark, data_dir, tmp_folder):
    g = fixture_graph(spark, f"{data_dir}/sf0.001")
    write_ntriples(g, tmp_folder + "/fixture")
    back = read_ntriples(spark, tmp_folder + "/fixture")
    assert tuple(stats.graph_stats(back).collect()[0]) == (5700, 4705, 1455, 9, 1475)
    assert g.select(*TRIPLE_COLUMNS).exceptAll(back.select(*TRIPLE_COLUMNS)).count() == 0
