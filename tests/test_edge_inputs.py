"""Inputs at the edges of the rules: clean and all-bad tables, odd text ends, equal arrival times."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kgframe.functions.json_checks import is_array, is_object, parse
from kgframe.functions.jvm_split import jvm_split
from kgframe.functions.xsd import to_double, to_iso_date, to_long
from kgframe.operators import anomalies, books, ontology
from kgframe.operators.logs import iso_utc_timestamp
from kgframe.operators.tables import preview
from kgframe.plans import device_jobs, graph_jobs, log_jobs
from kgframe.sinks.files import read_entity_json, write_entity_json
from kgframe.sources.files import read_json
from kgframe.sources.rdfxml import document_triples
from kgframe.streaming import jobs

GOOD_MESSAGE = '{"imei": "1", "metric": "m", "data": [{"timestamp": 5, "currentDischarge": 1.5, "currentCharge": 2}]}'
GOOD_LOG = '{"log": {"log": "x"}, "stream": "stdout", "time": "2025-01-01T00:00:00Z"}'


@pytest.mark.parametrize("payloads,n_readings", [([GOOD_MESSAGE], 1), (["{"], 0), ([], 0)])
def test_notification_ingest_with_one_kind_of_message(spark, tmp_folder, payloads, n_readings):
    rows = [(i, dt.datetime(2025, 1, 1), p) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, "msg_id long, received_at timestamp, payload string").write.parquet(f"{tmp_folder}/notification_msgs.parquet")
    assert device_jobs.notification_ingest(spark, tmp_folder).count() == n_readings


@pytest.mark.parametrize("raws,n_parsed", [([GOOD_LOG], 1), (["{"], 0), ([], 0)])
def test_log_ingest_with_one_kind_of_line(spark, tmp_folder, raws, n_parsed):
    spark.createDataFrame([(i, "s", r) for i, r in enumerate(raws)], "line_id long, source string, raw string").write.parquet(f"{tmp_folder}/log_lines.parquet")
    assert log_jobs.log_ingest(spark, tmp_folder, f"{tmp_folder}/out").count() == n_parsed
    assert log_jobs.log_quarantine(spark, f"{tmp_folder}/out").count() == len(raws) - n_parsed


@pytest.mark.parametrize("lines", [["<a:a> <a:b> <a:c> ."], ["junk"], []])
def test_graph_ingest_with_one_kind_of_line(spark, tmp_folder, lines):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    graph_jobs.ingest_lines(df, tmp_folder).collect()
    good, bad = graph_jobs.read_triple_table(spark, tmp_folder).count(), graph_jobs.read_quarantine(spark, tmp_folder).count()
    assert (good, bad) == (len(lines) - lines.count("junk"), lines.count("junk"))


def test_patterns_end_at_the_end_of_the_text(spark):
    row = spark.range(1).select(
        jvm_split(F.lit("foo \u2028"), " ").alias("tokens"), to_long(F.lit("12\n")).alias("n"), to_double(F.lit("1.5\n")).alias("d"),
        to_iso_date(F.lit("2025-01-01\n")).alias("date"), iso_utc_timestamp(F.lit("2025-01-01T00:00:00Z\n")).alias("ts"),
    ).first()
    assert tuple(row) == (["foo", "\u2028"], None, None, None, None)


def test_json_text_is_one_whole_value(spark):
    texts = ['{"a": 1}', ' {"a": [1, 2]} ', '{"a": 1} junk', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', '{"a": 1},0]', '{"a": 1', "", "null", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", F.to_json(parse(F.col("t"))).alias("v"))
    assert [r.v for r in df.orderBy("i").collect()] == ['{"a":1}', '{"a":[1,2]}', None, None, None, None, None, None, "null", None]


def test_long_chains_are_followed_to_the_end(spark):
    n = 30
    links = spark.createDataFrame([(f"n{i:03}", f"n{i + 1:03}") for i in range(n)], "src string, dst string")
    assert ontology.connected_components(links).select("component", "size").distinct().collect() == [("n000", n + 1)]


def test_small_and_constant_groups_are_scored(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [("small", "m", i, x, at) for i, x in enumerate([1.0, 1.1, 0.9, 1.0, 1.2, 0.8, 1.1, 0.9, 50.0])]
    rows += [("mostly equal", "m", i, 1.0 if i else 9.0, at) for i in range(20)] + [("equal", "m", i, 1.0, at) for i in range(5)]
    df = spark.createDataFrame(rows, "imei string, metric string, ts long, current_discharge double, received_at timestamp")
    got = {(r.imei, r.current_discharge) for r in anomalies.discharge_anomalies(df).collect()}
    assert got == {("small", 50.0), ("mostly equal", 9.0)}


def test_a_far_reading_does_not_hide_a_near_one(spark):
    value = F.when(F.col("id") == 0, 1001.0).when(F.col("id") == 1, 2.0).otherwise(1.0)
    df = spark.range(20_000).select(
        F.lit("idle").alias("imei"), F.lit("m").alias("metric"), F.col("id").alias("ts"), value.alias("current_discharge"), F.lit(dt.datetime(2025, 1, 1)).alias("received_at")
    )
    got = {r.ts: r.score for r in anomalies.discharge_anomalies(df).collect()}
    mean = 1001 / 20_000
    assert got == {0: pytest.approx(1000 / (1.2533 * mean)), 1: pytest.approx(1 / (1.2533 * mean))}


@pytest.mark.parametrize("cuts", [[4], [1, 4], [2, 4], [1, 2, 3, 4]])
def test_late_audit_does_not_depend_on_batches(spark, tmp_folder, cuts):
    """Two rows arrive at the same time: neither is late because of the other."""
    minute = [dt.datetime(2025, 1, 1, 0, m) for m in (0, 1, 1, 2)]
    rows = list(zip(["a"] * 4, ["m"] * 4, [10_000, 90_000, 20_000, 20_000], minute))
    schema = "imei string, metric string, ts long, received_at timestamp"
    start = 0
    for end in cuts:
        spark.createDataFrame(rows[start:end], schema).coalesce(1).write.mode("append").parquet(f"{tmp_folder}/in")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_folder}/in")
        jobs.start_late_audit(stream, f"{tmp_folder}/checkpoint", f"{tmp_folder}/out").awaitTermination()
        start = end
    assert [tuple(r) for r in jobs.late_audit_result(spark, f"{tmp_folder}/out").collect()] == [("a", 4, 1)]


def test_preview_takes_the_first_rows(spark):
    df = spark.createDataFrame([(i, -i) for i in range(50)], "a int, b int")
    assert [r.b for r in preview(df, 3, ["b"]).collect()] == [-49, -48, -47]


def test_books_at_any_depth(spark):
    text = "<?xml version='1.0' encoding='ISO-8859-1'?><c><shelf><book id='a'><title>\u00e9 &lt;x&gt;</title></book> tail</shelf><!-- <book/> --><book id='b'/></c>"
    docs = spark.createDataFrame([("f", text), ("g", "<c><book>"), ("h", None), ("i", "<book id='r'><title/></book>")], "file_name string, xml string")
    assert [(r.file_name, r.pos, r.book_id, r.title or None) for r in books.book_records(docs).orderBy("file_name", "pos").collect()] == [
        ("f", 0, "a", "\u00e9 <x>"), ("f", 1, "b", None), ("i", 0, "r", None)]


def test_books_with_namespaces_comments_and_cdata(spark):
    texts = {
        "default": "<c xmlns='urn:x'><book id='1'><title>a</title></book></c>",
        "prefix": "<b:c xmlns:b='urn:x'><b:book id='1'><b:title>a</b:title></b:book><b:book\n id='>' /><b:books/></b:c>",
        "aside": "<c><![CDATA[<book id='0'/>]]><book id='1'><!-- </book> --><title><![CDATA[</book>]]></title></book ></c>",
        "long": "<c><book id='1'><title>a</title>" + "<x>1</x>" * 50_000 + "</book></c>",
        "cut off": "<c><book id='1'><title>a</title></book><book id='2'><title>",
    }
    docs = spark.createDataFrame(list(texts.items()), "file_name string, xml string")
    records = books.book_records(docs)
    found = sorted((r.file_name, r.pos, r.book_id, r.title) for r in records.collect())
    assert found == [("aside", 0, "1", "</book>"), ("cut off", 0, "1", "a"), ("default", 0, "1", "a"), ("long", 0, "1", "a"), ("prefix", 0, "1", "a"), ("prefix", 1, ">", None)]
    assert "Python" not in records._jdf.queryExecution().executedPlan().toString()


def test_rdfxml_text_ignores_its_encoding_line():
    rdf = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
    text = f"<?xml version='1.0' encoding='ISO-8859-1'?><r:RDF xmlns:r='{rdf}' xmlns:x='x:'><r:Description r:about='a:a'><x:p>\u00e9</x:p></r:Description></r:RDF>"
    assert [triple[3] for triple in document_triples(text)] == ["\u00e9"]


def test_entity_json_keeps_empty_and_odd_keys(spark, tmp_folder):
    keys = [("", "007"), ("m", ""), (" m/%", " 1 "), (None, "1")]
    rows = spark.createDataFrame([(m, i, "x") for m, i in keys], "metric string, imei string, message string")
    folder = write_entity_json(rows, tmp_folder, "1D", dt.datetime(2026, 4, 1))
    assert {(r.metric, r.id) for r in read_entity_json(spark, folder, "message string").collect()} == set(keys)


def test_export_writes_one_file_per_device_in_many_tasks(spark, tmp_folder):
    start = int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    readings = spark.range(40 * 30).selectExpr(
        "cast(id % 40 as string) imei", "'m' metric", f"{start} + 86400 * (id div 40) ts", "1.5D current_discharge", "2D current_charge"
    )
    readings.write.parquet(f"{tmp_folder}/readings.parquet")
    assert device_jobs.notification_export(spark, tmp_folder, base=f"{tmp_folder}/out").count() == 40 * 30
    files = list(Path(tmp_folder, "out").rglob("*.json"))
    assert len(files) == len({file.parent for file in files}) == 40
    assert len({file.name.split("-")[1] for file in files}) > 1  # numbers of the tasks
    assert sum(len(file.read_text().splitlines()) for file in files) == 40 * 30


def test_json_records_are_whole_values(spark, tmp_folder):
    payloads = ['{"a": 1}', '{"a": 2} junk', '{"a": 3}{"a": 4}', '{"a":\n5}', '{"a": "x\ny"}', ""]
    spark.createDataFrame([(p,) for p in payloads], "value string").coalesce(1).write.option("lineSep", "\x1e").text(f"{tmp_folder}/t")
    found = read_json(spark, f"{tmp_folder}/t", variant_column="v", line_sep="\x1e").select(F.try_variant_get("v", "$.a", "int").alias("a"))
    assert sorted(r.a or 0 for r in found.collect()) == [0, 0, 0, 0, 1, 5]


def test_outer_json_types_do_not_look_inside(spark):
    objects, arrays = ["{}", '{"a":[]}', '{"a":null}'], ["[]", '[{"a":1},"b",null]']
    others = [None, "null", "1", "true", '""', '"{}"', '"[]"', "{", '{"a":1} x']
    value = parse(F.col("text"))
    rows = spark.createDataFrame([(t,) for t in [*objects, *arrays, *others]], "text string").select("text", is_object(value).alias("o"), is_array(value).alias("a"))
    got = rows.collect()
    assert [r.text for r in got if r.o] == objects and [r.text for r in got if r.a] == arrays
    assert None not in {r.o for r in got} | {r.a for r in got}
    assert "SchemaOfVariant" not in rows._jdf.queryExecution().executedPlan().toString()
