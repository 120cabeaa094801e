"""Device, notification, log and book queries checked against plain-Python versions at sf0.01."""

import json
import os
import math
import re
import xml.etree.ElementTree as ET
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from kgframe.plans import book_jobs, device_jobs, log_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(data_dir, request):
    return f"{data_dir}/{request.param}"


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v):
    return (isinstance(v, (int, float)) and not isinstance(v, bool)) and not (isinstance(v, float) and math.isnan(v))


def _check(payload):
    try:
        doc = json.loads(payload)
    except ValueError:
        return "malformed_json", None
    if not isinstance(doc, dict):
        return "malformed_json", None
    if not isinstance(doc.get("imei"), str):
        return "missing_imei", None
    if not isinstance(doc.get("metric"), str):
        return "missing_metric", None
    if not isinstance(doc.get("data"), list):
        return "missing_data", None
    for e in doc["data"]:
        if not (isinstance(e, dict) and _is_int(e.get("timestamp")) and _is_num(e.get("currentDischarge")) and _is_num(e.get("currentCharge"))):
            return "bad_element", None
    return None, doc


def test_notifications(spark, sf):
    msgs = spark.read.parquet(f"{sf}/notification_msgs.parquet").collect()
    decoded, reasons = [], defaultdict(list)
    for m in msgs:
        reason, doc = _check(m.payload)
        if reason:
            reasons[reason].append(m.msg_id)
            continue
        for i, e in enumerate(doc["data"]):
            decoded.append((m.msg_id, i, doc["imei"], doc["metric"], e["timestamp"], float(e["currentDischarge"]), float(e["currentCharge"]), m.received_at))
    got = sorted(tuple(r) for r in device_jobs.decode_notifications(spark, sf).collect())
    assert got == sorted(d[:7] for d in decoded)
    got_rejects = sorted(tuple(r) for r in device_jobs.notification_rejects(spark, sf).collect())
    assert got_rejects == sorted((k, len(v), min(v)) for k, v in reasons.items())
    best = {}
    for d in decoded:
        key, rank = d[2:5], (d[7], d[0], d[1])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, d[5:7])
    got_ingest = sorted(tuple(r) for r in device_jobs.notification_ingest(spark, sf).collect())
    assert got_ingest == sorted(k + v for k, (_, v) in best.items())


ISO = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|\+00:00)")


def _ts(text):
    m = ISO.fullmatch(text or "")
    if not m:
        return None
    micros = int(((m.group(5) or ".")[1:] + "000000")[:6])
    try:
        return datetime(int(m.group(1)[:4]), int(m.group(1)[5:7]), int(m.group(1)[8:10]), int(m.group(2)), int(m.group(3)), int(m.group(4)), micros)
    except ValueError:
        return None


def test_logs(spark, sf):
    lines = spark.read.parquet(f"{sf}/log_lines.parquet").collect()
    parsed, table = [], []
    for r in lines:
        try:
            doc = json.loads(r.raw)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            parsed.append((r.line_id, None, None, None))
            continue
        inner = doc.get("log")
        msg = inner.get("log") if isinstance(inner, dict) and isinstance(inner.get("log"), str) else None
        stream = doc.get("stream") if isinstance(doc.get("stream"), str) else None
        time = doc.get("time") if isinstance(doc.get("time"), str) else None
        parsed.append((r.line_id, msg, stream, time))
        if msg is not None:
            table.append((r.line_id, r.source, msg, stream, time, _ts(time)))
    assert sorted((tuple(x) for x in log_jobs.parse_log_lines(spark, sf).collect()), key=repr) == sorted(parsed, key=repr)
    assert sorted((tuple(x) for x in log_jobs.log_ingest(spark, sf).collect()), key=repr) == sorted(table, key=repr)
    counts = defaultdict(lambda: [0, 0])
    for _, _, msg, stream, _, ts in table:
        if ts is None:
            continue
        key = (stream, ts.replace(minute=0, second=0, microsecond=0))
        counts[key][0] += 1
        toks = msg.split(" ")
        counts[key][1] += 1 if len(toks) >= 3 and toks[2] == "ERROR" else 0
    got = sorted((tuple(x) for x in log_jobs.log_stream_counts(spark, sf).collect()), key=repr)
    assert got == sorted(((k[0], k[1], a, b) for k, (a, b) in counts.items()), key=repr)


def _strip(t):
    return None if t is None else t.strip()


def test_books(spark, sf):
    docs = spark.read.parquet(f"{sf}/book_catalogs.parquet").collect()
    recs = []
    for d in sorted(docs, key=lambda d: d.file_name):
        for pos, b in enumerate(ET.fromstring(d.xml.encode()).iter("book")):
            def text(tag):
                el = b.find(tag)
                return None if el is None else _strip("".join(el.itertext()))
            price = text("price")
            pub = text("publish_date")
            pval = float(price) if price is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", price) else None
            dval = None
            if pub is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", pub):
                try:
                    dval = date(int(pub[:4]), int(pub[5:7]), int(pub[8:10]))
                except ValueError:
                    pass
            recs.append((d.file_name, pos, b.get("id"), text("author"), text("title"), text("genre"), pval, dval, text("description"), text("isbn")))
    got = sorted((tuple(r) for r in book_jobs.read_xml(spark, sf).collect()), key=repr)
    assert got == sorted((r[:1] + r[2:] for r in recs), key=repr)
    latest = {}
    for r in recs:
        if r[2] is not None:
            latest[r[2]] = r
    got_books = {r.book_id: tuple(r) for r in book_jobs.book_catalog_ingest(spark, sf).collect()}
    assert got_books == {k: (k,) + v[3:9] for k, v in latest.items()}
    genres = defaultdict(list)
    for r in latest.values():
        genres[r[5]].append(r)
    want = {}
    for g, rs in genres.items():
        prices = [r[6] for r in rs if r[6] is not None]
        dates = [r[7] for r in rs if r[7] is not None]
        want[g] = (g, len(rs), len(prices), sum(prices) / len(prices) if prices else None, min(dates) if dates else None)
    got_genres = {r.genre: tuple(r) for r in book_jobs.book_genre_summary(spark, sf).collect()}
    assert got_genres.keys() == want.keys()
    for g in want:
        assert got_genres[g][:3] == want[g][:3] and got_genres[g][4] == want[g][4]
        assert (got_genres[g][3] is None) == (want[g][3] is None)
        assert want[g][3] is None or abs(got_genres[g][3] - want[g][3]) < 1e-9


def _valid_discharge(r):
    return r.ts is not None and r.metric is not None and r.current_discharge is not None \
        and not math.isnan(r.current_discharge) and 0 <= r.ts < 4102444800


def test_readings(spark, sf):
    rows = spark.read.parquet(f"{sf}/readings.parquet").collect()
    # period_kpis for 1D at 2026-04-01: four calendar months back
    lo, hi = int(datetime(2025, 12, 1, tzinfo=timezone.utc).timestamp()), int(datetime(2026, 4, 1, tzinfo=timezone.utc).timestamp())
    groups = defaultdict(list)
    for r in rows:
        if _valid_discharge(r) and lo <= r.ts < hi:
            groups[(r.imei, r.metric, r.ts // 86400 * 86400)].append(r)
    got = {(r.imei, r.metric, int(r.period_start.replace(tzinfo=timezone.utc).timestamp())): r
           for r in device_jobs.period_kpis(spark, sf).collect()}
    assert got.keys() == groups.keys()
    for k, rs in groups.items():
        g = got[k]
        charges = [r.current_charge for r in rs if r.current_charge is not None and not math.isnan(r.current_charge)]
        assert g.n_readings == len(rs) and g.period_hours == 24
        assert abs(g.avg_discharge - sum(r.current_discharge for r in rs) / len(rs)) < 1e-9
        assert (g.avg_charge is None) == (not charges)
        assert not charges or abs(g.avg_charge - sum(charges) / len(charges)) < 1e-9

    # encode_notifications
    msgs = defaultdict(list)
    for r in rows:
        ok = r.ts is not None and r.metric is not None and 0 <= r.ts < 4102444800 and all(
            v is not None and not math.isnan(v) for v in (r.current_discharge, r.current_charge))
        if ok:
            msgs[(r.imei, r.metric, datetime.fromtimestamp(r.ts, timezone.utc).date())].append((r.ts, r.current_discharge, r.current_charge))
    got = {(r.imei, r.metric, r.day): r for r in device_jobs.encode_notifications(spark, sf).collect()}
    assert got.keys() == msgs.keys()
    for k, elems in msgs.items():
        doc = json.loads(got[k].message)
        assert doc["imei"] == k[0] and doc["metric"] == k[1] and got[k].n_readings == len(elems)
        assert [(e["timestamp"], e["currentDischarge"], e["currentCharge"]) for e in doc["data"]] == sorted(elems)

    # device_state_upsert: the rule applied to all rows at once
    best = {}
    for r in rows:
        if r.metric is None or r.ts is None:
            continue
        def score(v):
            return (0, 0.0) if v is None else (2, 0.0) if math.isnan(v) else (1, v)
        rank = (r.ts, r.received_at, score(r.current_discharge), score(r.current_charge))
        key = (r.imei, r.metric)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    got = {(r.imei, r.metric): r for r in device_jobs.device_state_upsert(spark, sf).collect()}
    assert got.keys() == best.keys()
    for k, (_, r) in best.items():
        g = got[k]
        assert (g.ts, g.received_at) == (r.ts, r.received_at)
        for a, b in ((g.current_discharge, r.current_discharge), (g.current_charge, r.current_charge)):
            assert (a is None and b is None) or (a is not None and b is not None and (a == b or (math.isnan(a) and math.isnan(b))))

    # approximate quantiles: each value's rank lies within 0.01 * n of q * n
    vals = defaultdict(list)
    for r in rows:
        if _valid_discharge(r):
            vals[(r.imei, r.metric)].append(r.current_discharge)
    for r in device_jobs.approx_discharge_quantiles(spark, sf).collect():
        xs = sorted(vals[(r.imei, r.metric)])
        n = len(xs)
        assert r.n_readings == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo_rank = sum(1 for x in xs if x < v) + 1
            hi_rank = sum(1 for x in xs if x <= v)
            assert lo_rank - 0.01 * n - 1 <= q * n <= hi_rank + 0.01 * n, (r, q)


def test_periods_lookback_and_day_before(spark, sf):
    rows = spark.read.parquet(f"{sf}/readings.parquet").collect()
    week = 7 * 86400 * 1_000_000
    got = device_jobs.period_buckets(spark, sf).collect()
    assert len(got) == sum(1 for r in rows if r.received_at is not None)
    for r in got:
        micros = int(r.received_at.replace(tzinfo=timezone.utc).timestamp() * 1_000_000)
        start = micros // week * week
        assert int(r.period_start.replace(tzinfo=timezone.utc).timestamp() * 1_000_000) == start
        assert r.period_end - r.period_start == timedelta(days=7)
        assert r.period_hours == 168
    cutoff = datetime(2025, 11, 1)
    lookback = device_jobs.lookback_filter(spark, sf).collect()
    assert len(lookback) == sum(1 for r in rows if r.received_at.replace(microsecond=0) >= cutoff)
    before = device_jobs.day_before(spark, sf).collect()
    assert sorted((r.ts, r.ts_day_before) for r in before if r.ts is not None) == sorted((r.ts, r.ts - 86400) for r in rows if r.ts is not None)
    assert all(r.ts_day_before is None for r in before if r.ts is None)


def test_entity_json_export_round_trip(spark, sf):
    messages = {(r.metric, r.imei, r.day): json.loads(r.message) for r in device_jobs.encode_notifications(spark, sf).collect()}
    back = {(r.metric, r.id, r.day): json.loads(r.message) for r in device_jobs.write_entity_json_roundtrip(spark, sf).collect()}
    assert back == messages


def test_rdfxml_ingest_counts(spark, sf):
    from xml.dom import minidom

    from kgframe.plans import rdfxml_jobs

    want = {}
    for d in spark.read.parquet(f"{sf}/rdf_docs.parquet").collect():
        try:
            root = minidom.parseString(d.xml.encode("utf-8")).documentElement
        except Exception:
            want[d.file_name] = (False, 0)
            continue
        nodes = [n for n in root.childNodes if n.nodeType == n.ELEMENT_NODE]
        want[d.file_name] = (True, sum(1 for n in nodes for prop in n.childNodes if prop.nodeType == prop.ELEMENT_NODE))
    got = {r.file_name: (r.well_formed, r.n_triples) for r in rdfxml_jobs.rdfxml_ingest(spark, sf).collect()}
    assert got == want


def _java_split(value, sep):
    if value == "":
        return [""]
    parts = value.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_and_sort_fields(spark, sf):
    from kgframe.plans import text_jobs

    lines = {(r.file_name, r.line_no): r.value for r in spark.read.parquet(f"{sf}/text_lines.parquet").collect()}
    fields = {(r.file_name, r.line_no): list(r.fields) for r in text_jobs.split_fields(spark, sf).collect()}
    assert fields == {k: _java_split(v.replace("{", "").replace("}", ""), ",") for k, v in lines.items()}
    ordered = {(r.file_name, r.line_no): list(r.fields) for r in text_jobs.sort_fields(spark, sf).collect()}
    assert ordered == {k: sorted(v, reverse=True) for k, v in fields.items()}


def test_notification_export_layout(spark, sf, tmp_path):
    import glob

    base = str(tmp_path / "exports")
    got = {(r.imei, r.metric, r.day): json.loads(r.message) for r in device_jobs.notification_export(spark, sf, base=base).collect()}
    lo, hi = 1764547200, 1775001600
    rows = spark.read.parquet(f"{sf}/readings.parquet").collect()
    want = defaultdict(list)
    for r in rows:
        ok = r.ts is not None and r.metric is not None and lo <= r.ts < hi and all(
            v is not None and not math.isnan(v) for v in (r.current_discharge, r.current_charge))
        if ok:
            want[(r.imei, r.metric, datetime.fromtimestamp(r.ts, timezone.utc).date())].append((r.ts, r.current_discharge, r.current_charge))
    assert got.keys() == want.keys()
    for k, doc in got.items():
        assert [(e["timestamp"], e["currentDischarge"], e["currentCharge"]) for e in doc["data"]] == sorted(want[k])
    folders = {os.path.relpath(p, base) for p in glob.glob(os.path.join(base, "1D", "20260401", "063000", "metric=*", "id=*"))}
    assert len(folders) == len({(k[1], k[0]) for k in want})


def test_rdfxml_graph_stats(spark, sf):
    from xml.dom import minidom

    from kgframe.plans import rdfxml_jobs

    rdf = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
    rows = []
    for d in spark.read.parquet(f"{sf}/rdf_docs.parquet").collect():
        try:
            root = minidom.parseString(d.xml.encode("utf-8")).documentElement
        except Exception:
            continue
        for node in (n for n in root.childNodes if n.nodeType == n.ELEMENT_NODE):
            about, node_id = node.getAttributeNS(rdf, "about"), node.getAttributeNS(rdf, "nodeID")
            s = (about, "iri") if node.hasAttributeNS(rdf, "about") else (node_id, "blank")
            for prop in (c for c in node.childNodes if c.nodeType == c.ELEMENT_NODE):
                p = prop.namespaceURI + prop.localName
                if prop.hasAttributeNS(rdf, "resource"):
                    o = (prop.getAttributeNS(rdf, "resource"), "iri", None, None)
                elif prop.hasAttributeNS(rdf, "nodeID"):
                    o = (prop.getAttributeNS(rdf, "nodeID"), "blank", None, None)
                else:
                    text = "".join(t.data for t in prop.childNodes if t.nodeType in (t.TEXT_NODE, t.CDATA_SECTION_NODE))
                    lang = prop.getAttributeNS("http://www.w3.org/XML/1998/namespace", "lang")
                    if prop.hasAttributeNS(rdf, "datatype"):
                        o = (text, "literal", prop.getAttributeNS(rdf, "datatype"), None)
                    elif lang:
                        o = (text, "literal", rdf + "langString", lang.lower())
                    else:
                        o = (text, "literal", "http://www.w3.org/2001/XMLSchema#string", None)
                rows.append(s + (p,) + o)
    uniq = set(rows)
    want = (len(rows), len(uniq), len({t[:2] for t in uniq}), len({t[2] for t in uniq}), len({t[3:] for t in uniq}))
    assert tuple(rdfxml_jobs.rdfxml_graph_stats(spark, sf).collect()[0]) == want
