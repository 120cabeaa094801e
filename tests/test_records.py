import math
from collections import Counter
from datetime import datetime, timezone

import pandas as pd
import pytest

from kgframe.functions.jvm_split import jvm_split
from kgframe.operators import books, logs, notifications, readings, text
from kgframe.sinks.files import read_csv, write_avro, write_csv, write_parquet
from kgframe.sources.files import read_avro, read_parquet
from kgframe.sources.rdfxml import document_triples, rdfxml_triples
from kgframe.sources.ntriples import parse_ntriples
from pyspark.sql import functions as F


def java_split(value: str, sep: str):
    """Java String.split(sep) with limit 0: trailing empty strings removed, "" gives [""]."""
    if value == "":
        return [""]
    parts = value.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


SPLIT_CASES = ["", " ", "   ", "a b", " a  b ", "a\tb c", "{a,b,c}", "{}", "{,,}", ",a,,b,,", "{ x, y ,}", "ÉTÉ 😀 x"]


def test_jvm_split_matches_java_rules(spark):
    df = spark.createDataFrame([(v,) for v in SPLIT_CASES], "v string")
    got = df.select("v", jvm_split(F.col("v"), " ").alias("sp"), text.split_fields_col(F.col("v")).alias("f")).collect()
    for r in got:
        assert r.sp == java_split(r.v, " "), r.v
        assert r.f == java_split(r.v.replace("{", "").replace("}", ""), ","), r.v


def test_tokens_and_word_counts(spark):
    df = spark.createDataFrame([(v,) for v in SPLIT_CASES], "value string")
    tokens = [t for v in SPLIT_CASES for t in java_split(v, " ")]
    assert sorted(r.word for r in text.word_pairs(df).collect()) == sorted(tokens)
    counts = {r.word: r.n for r in text.word_counts(df).collect()}
    assert counts == dict(Counter(t for t in tokens if t))
    fields = text.sort_fields(df).collect()
    assert all(r.fields == sorted(r.fields, reverse=True) for r in fields)


def test_approx_top_words_bounds(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/text_lines.parquet")
    exact = {r.word: r.n for r in text.word_counts(lines).collect()}
    total = sum(exact.values())
    k = 20
    top = text.approx_top_words(lines.repartition(6), k, epsilon=0.001).collect()
    assert [r.rank for r in top] == list(range(1, k + 1))
    for r in top:
        assert 0 <= exact[r.word] - r.est_n <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[k - 1]
    must = {w for w, n in exact.items() if n > kth + 0.002 * total}
    assert must <= {r.word for r in top}


# Readings made up for the test: repeats, corrections, NaN and null currents, a millisecond ts.
NAN = float("nan")
READINGS = [
    ("d1", "m", 1000, 1.0, 2.0, "2025-01-01 00:00:00"),
    ("d1", "m", 1000, 1.0, 2.0, "2025-01-01 00:00:01"),
    ("d1", "m", 1000, 3.0, NAN, "2025-01-02 00:00:00"),
    ("d1", "m", 90000, None, 1.0, "2025-01-02 00:00:00"),
    ("d1", "m", 90000, 2.0, None, "2025-01-02 00:00:00"),
    ("d1", "m", 200000, 5.0, 1.0, "2025-01-03 00:00:00"),
    ("d1", None, 1000, 1.0, 1.0, "2025-01-01 00:00:00"),
    ("d2", "m", 1735689600000, 1.0, 1.0, "2025-01-01 00:00:00"),
]


def readings_df(spark):
    rows = [(i, m, t, d, c, datetime.fromisoformat(r).replace(tzinfo=timezone.utc)) for i, m, t, d, c, r in READINGS]
    return spark.createDataFrame(rows, "imei string, metric string, ts long, current_discharge double, current_charge double, received_at timestamp")


def test_reading_gaps_brute_force(spark):
    df = readings_df(spark)
    got = [(r.gap_start, r.gap_end) for r in readings.reading_gaps(df, 50000).collect()]
    ts = sorted({t for i, m, t, *_ in READINGS if m is not None and 0 <= t < readings.TS_LIMIT and i == "d1"})
    assert got == [(a, b) for a, b in zip(ts, ts[1:]) if b - a > 50000]


def test_duplicates_latest_and_merge(spark):
    df = readings_df(spark)
    dup = {(r.imei, r.metric, r.ts): (r.n_rows, r.n_versions) for r in readings.duplicate_readings(df).collect()}
    assert dup == {("d1", "m", 1000): (3, 2), ("d1", "m", 90000): (2, 2)}
    latest = {(r.imei, r.metric): r for r in readings.latest_per_key(df.where("metric is not null")).collect()}
    assert latest[("d1", "m")].ts == 200000 and latest[("d2", "m")].ts == 1735689600000
    first = readings.latest_per_key(df.where("metric is not null and ts < 100000"))
    later = df.where("metric is not null and ts >= 100000")
    merged = readings.merge_latest(first, later)
    again = readings.merge_latest(merged, later)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, again.collect()))
    tie = readings.latest_per_key(df.where("ts = 90000")).collect()[0]
    assert tie.current_discharge == 2.0


def test_months_before_and_period_kpis(spark):
    as_of = datetime(2026, 3, 31, 6, 0, tzinfo=timezone.utc)
    assert readings.months_before(as_of, 1) == datetime(2026, 2, 28, 6, 0, tzinfo=timezone.utc)
    assert readings.months_before(datetime(2026, 4, 1, tzinfo=timezone.utc), 5) == datetime(2025, 11, 1, tzinfo=timezone.utc)
    df = readings_df(spark)
    kpis = readings.period_kpis(df, "1D", datetime(1970, 1, 5, tzinfo=timezone.utc)).collect()
    by_start = {r.period_start.replace(tzinfo=timezone.utc).timestamp(): r for r in kpis}
    assert by_start[0].n_readings == 3 and by_start[0].avg_charge == 2.0
    assert by_start[86400].avg_discharge == 2.0 and by_start[86400].avg_charge is None


def test_encode_then_decode_is_identity(spark):
    df = readings_df(spark)
    msgs = readings.encode_notifications(df).select(F.monotonically_increasing_id().alias("msg_id"), F.col("message").alias("payload"))
    decoded = notifications.decode_notifications(msgs, keep=[]).select("imei", "metric", "ts", "current_discharge", "current_charge")
    valid = df.where(readings.valid_pair()).select("imei", "metric", "ts", "current_discharge", "current_charge")
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, valid.collect()))


# Payloads made up for the test, one per rejection reason and some accepted ones.
PAYLOADS = [
    (1, '{"imei":"1","metric":"m","data":[{"timestamp":5,"currentDischarge":1.5,"currentCharge":2}]}', None),
    (2, '{"metric":"m", "imei":"1", "fw":"x", "data":[]}', None),
    (3, '{"imei":"1","metric":"m","data":[{"timestamp":5,"currentDischarge":1', "malformed_json"),
    (4, '{"imei":null,"metric":"m","data":[]}', "missing_imei"),
    (5, '{"imei":7,"metric":"m","data":[]}', "missing_imei"),
    (6, '{"imei":"1","data":[]}', "missing_metric"),
    (7, '{"imei":"1","metric":"m","data":null}', "missing_data"),
    (8, '{"imei":"1","metric":"m","data":[{"timestamp":"5","currentDischarge":1,"currentCharge":1}]}', "bad_element"),
    (9, '{"imei":"1","metric":"m","data":[{"timestamp":5,"currentDischarge":null,"currentCharge":1}]}', "bad_element"),
    (10, '{"imei":"1","metric":"m","data":[{"timestamp":5,"currentDischarge":1}]}', "bad_element"),
    (11, '[1,2]', "malformed_json"),
]


def test_notification_rules(spark):
    msgs = spark.createDataFrame([(i, p) for i, p, _ in PAYLOADS], "msg_id long, payload string")
    got = {r.msg_id: r.reason for r in notifications.checked_messages(msgs).collect()}
    assert got == {i: reason for i, _, reason in PAYLOADS}
    rows = notifications.decode_notifications(msgs, keep=["msg_id"]).collect()
    assert [(r.msg_id, r.pos, r.ts, r.current_discharge, r.current_charge) for r in rows] == [(1, 0, 5, 1.5, 2.0)]


# Log records made up for the test.
LOGS = [
    (1, '{"log":{"log":"2025-01-01 10:00:00 ERROR [A] boom\\n"},"stream":"stderr","time":"2025-01-01T10:00:00.123456789Z"}'),
    (2, '{"log":{"log":"2025-01-01 10:30:00 INFO [A] ok\\n"},"time":"2025-01-01T10:30:00+00:00"}'),
    (3, '{"log":{"log":"x"},"stream":"stdout","time":""}'),
    (4, '{"log":{"log":"x"},"stream":"stdout"'),
    (5, '{"log":"flat","stream":"stdout"}'),
]


def test_log_parsing(spark):
    df = spark.createDataFrame(LOGS, "line_id long, raw string")
    table = {r.line_id: r for r in logs.log_table(df, keep=["line_id"]).collect()}
    assert set(table) == {1, 2, 3}
    assert table[1].message.endswith("boom\n") and table[2].stream is None
    assert table[1].ts == datetime(2025, 1, 1, 10, 0, 0, 123456) and table[3].ts is None
    counts = {(r.stream, r.n_error) for r in logs.stream_counts(logs.log_table(df, keep=["line_id"])).collect()}
    assert counts == {("stderr", 1), (None, 0)}
    parsed = {r.line_id: r for r in logs.parse_log_lines(df, keep=["line_id"]).collect()}
    assert parsed[4].message is None and parsed[5].message is None and parsed[5].stream == "stdout"


# A catalog made up for the test: entities, a missing price, N/A, US dates, two records on a line,
# a record without an id and a repeated id.
CATALOG = """<?xml version="1.0"?>
<catalog>
   <book id="b1"><author>A &amp; B</author><genre>Computer</genre><price>10.5</price><publish_date>2001-02-03</publish_date>
      <description>
      two
      lines &lt;x&gt;
      </description></book><book id="b2"><genre>Computer</genre><price>N/A</price><publish_date>02/03/2001</publish_date></book>
   <book><genre>Horror</genre><price>3</price></book>
   <book id="b1"><genre>Fantasy</genre><price>7</price></book>
</catalog>"""


def test_book_records(spark):
    docs = spark.createDataFrame([("c1.xml", CATALOG), ("c0.xml", "<catalog><book id='b1'><genre>Old</genre></book></catalog>")],
                                 "file_name string, xml string")
    recs = books.book_records(docs).collect()
    assert len(recs) == 5
    first = [r for r in recs if r.file_name == "c1.xml" and r.pos == 0][0]
    assert first.author == "A & B" and first.price == 10.5 and str(first.publish_date) == "2001-02-03"
    assert first.description == "two\n      lines <x>"
    b2 = [r for r in recs if r.book_id == "b2"][0]
    assert b2.price is None and b2.publish_date is None
    latest = {r.book_id: r.genre for r in books.latest_books(books.book_records(docs)).collect()}
    assert latest == {"b1": "Fantasy", "b2": "Computer"}
    summary = {r.genre: (r.n_books, r.n_priced) for r in books.genre_summary(books.latest_books(books.book_records(docs))).collect()}
    assert summary == {"Fantasy": (1, 1), "Computer": (1, 0)}


# The same made-up graph as RDF/XML and as N-Triples.
RDFXML = """<?xml version="1.0"?>
<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns:ex="http://ex.org/">
  <rdf:Description rdf:about="http://ex.org/a">
    <ex:p rdf:resource="http://ex.org/b"/>
    <ex:n rdf:datatype="http://www.w3.org/2001/XMLSchema#long">007</ex:n>
    <ex:t xml:lang="EN">two
lines &amp; more</ex:t>
    <ex:e></ex:e>
    <ex:c rdf:nodeID="A0"/>
    <ex:c rdf:nodeID="A0"/>
  </rdf:Description>
  <rdf:Description rdf:nodeID="A0"><ex:v>1&#233;</ex:v></rdf:Description>
</rdf:RDF>"""
NTRIPLES = [
    '<http://ex.org/a> <http://ex.org/p> <http://ex.org/b> .',
    '<http://ex.org/a> <http://ex.org/n> "007"^^<http://www.w3.org/2001/XMLSchema#long> .',
    '<http://ex.org/a> <http://ex.org/t> "two\\nlines & more"@en .',
    '<http://ex.org/a> <http://ex.org/e> "" .',
    '<http://ex.org/a> <http://ex.org/c> _:A0 .',
    '<http://ex.org/a> <http://ex.org/c> _:A0 .',
    '_:A0 <http://ex.org/v> "1\\u00E9" .',
]


def test_rdfxml_and_ntriples_agree(spark):
    docs = spark.createDataFrame([("g.rdf", RDFXML), ("bad.rdf", RDFXML[:200])], "file_name string, xml string")
    from_xml = sorted(tuple(r)[1:] for r in rdfxml_triples(docs).collect())
    lines = spark.createDataFrame([("g.nt", i, l) for i, l in enumerate(NTRIPLES)], "file_name string, line_no int, line string")
    from_nt = sorted(tuple(r) for r in parse_ntriples(lines, keep=[]).collect())
    assert from_xml == from_nt
    assert document_triples(RDFXML[:200]) is None


def test_file_round_trips(spark, tmp_folder):
    df = spark.createDataFrame(
        [("f", 1, "  lead and trail  "), ("f", 2, ""), ("f", 3, '\ttab, "quote" {b}'), ("f", 4, "ü 😀")],
        "file_name string, line_no int, value string",
    )
    write_csv(df, tmp_folder + "/csv", "error")
    back = read_csv(spark, tmp_folder + "/csv", "file_name string, line_no int, value string")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    r = readings_df(spark)
    write_parquet(r, tmp_folder + "/pq", "overwrite")
    write_parquet(r, tmp_folder + "/pq", "overwrite")
    write_parquet(r, tmp_folder + "/pq", "append")
    assert read_parquet(spark, tmp_folder + "/pq").count() == 2 * len(READINGS)
    write_avro(r, tmp_folder + "/av", "error")
    write_avro(r, tmp_folder + "/av", "ignore")
    with pytest.raises(Exception):
        write_avro(r, tmp_folder + "/av", "error")
    got = read_avro(spark, tmp_folder + "/av").toPandas()
    want = r.toPandas()
    key = ["imei", "metric", "ts", "received_at", "current_discharge", "current_charge"]
    pd.testing.assert_frame_equal(got.sort_values(key, na_position="first").reset_index(drop=True),
                                  want.sort_values(key, na_position="first").reset_index(drop=True))
    with pytest.raises(Exception):
        read_parquet(spark, tmp_folder + "/missing").count()
    assert math.isnan(got["current_charge"].iloc[[i for i, v in enumerate(got["current_charge"]) if v != v][0]])


def test_utc_results_do_not_depend_on_session_zone(spark, data_dir):
    from kgframe.plans import device_jobs, log_jobs

    sf = f"{data_dir}/sf0.001"
    queries = [device_jobs.daily_discharge_change, device_jobs.encode_notifications, device_jobs.period_kpis,
               device_jobs.period_buckets, log_jobs.log_stream_counts]
    before = [sorted(map(repr, q(spark, sf).collect())) for q in queries]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = [sorted(map(repr, q(spark, sf).collect())) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_day_before_follows_the_zone_calendar(spark):
    from kgframe.operators.readings import day_before

    # 2025-03-30 12:00 in Madrid is just after the spring clock change, so the day before had 23 hours.
    df = spark.createDataFrame([(1743328800,), (1743415200,), (None,)], "ts long")
    for session_zone in ("UTC", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        try:
            got = {r.ts: r.ts_day_before for r in day_before(df, "ts", "Europe/Madrid").collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == {1743328800: 1743328800 - 82800, 1743415200: 1743415200 - 86400, None: None}


def test_every_period_code(spark):
    as_of = datetime(2026, 4, 1, tzinfo=timezone.utc)
    ts = int(datetime(2026, 3, 31, 23, 30, tzinfo=timezone.utc).timestamp())
    old = int(datetime(2025, 2, 1, tzinfo=timezone.utc).timestamp())
    df = spark.createDataFrame(
        [("d", "m", ts, 1.0, 2.0, as_of), ("d", "m", old, 1.0, 2.0, as_of)],
        "imei string, metric string, ts long, current_discharge double, current_charge double, received_at timestamp",
    )
    expected = {"1M": (28 * 86400, 672, 13), "1W": (7 * 86400, 168, 5), "1D": (86400, 24, 4), "1H": (3600, 1, 2), "1m": (3600, 1, 2)}
    for code, (seconds, hours, months) in expected.items():
        rows = readings.period_kpis(df, code, as_of).collect()
        keeps_old = old >= int(readings.months_before(as_of, months).timestamp())
        assert len(rows) == (2 if keeps_old else 1), code
        recent = [r for r in rows if r.period_end.replace(tzinfo=timezone.utc).timestamp() > ts][0]
        start = recent.period_start.replace(tzinfo=timezone.utc).timestamp()
        assert start == ts // seconds * seconds and recent.period_hours == hours, code
        assert (recent.period_end - recent.period_start).total_seconds() == seconds, code
