"""Graph queries checked against plain-Python versions over the same dump lines.

The Python side parses lines with ``tests.ntriples_oracle`` and computes each result from its
definition with sets and dictionaries, independently of the Spark code.
"""

import re
from collections import Counter, defaultdict

import pytest

from kgframe.plans import graph_jobs, graph_queries
from tests.ntriples_oracle import parse_line

ONT = "http://example.org/mb/ontology#"
RES = "http://example.org/mb/resource/"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
XSD = "http://www.w3.org/2001/XMLSchema#"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def parsed(spark, data_dir, request):
    sf = f"{data_dir}/{request.param}"
    rows = spark.read.parquet(f"{sf}/nt_lines.parquet").collect()
    stmts = []
    for r in rows:
        cls, t = parse_line(r.line)
        if cls == "statement":
            stmts.append((r.file_name, r.line_no) + t)
    return sf, stmts


def triples(stmts):
    return [s[2:] for s in stmts]


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_located_queries(spark, parsed):
    sf, stmts = parsed
    user = RES + "User9000000000001"
    expect = {
        "find_by_subject": [s for s in stmts if s[2] == user and s[3] == "iri"],
        "find_by_predicate": [s for s in stmts if s[4] == ONT + "hasUser"],
        "find_by_object": [s for s in stmts if s[5] == RES + "Hashtag_trending" and s[6] == "iri"],
        "find_pattern": [s for s in stmts if s[4] == ONT + "hasHashtag" and s[5] == RES + "Hashtag_trending" and s[6] == "iri"],
        "exclude_subject": [s for s in stmts if s[4] == ONT + "hasId" and not (s[2] == RES + "Tweet1800000000000000000" and s[3] == "iri")],
        "exclude_object": [s for s in stmts if s[4] == ONT + "hasUser" and not (s[5] == user and s[6] == "iri")],
        "filter_subjects": [s for s in stmts if s[3] == "iri"],
        "filter_objects": [s for s in stmts if s[6] == "literal"],
        "filter_predicates": [],
        "read_ntriples": stmts,
    }
    for name, want in expect.items():
        got = rows_of(getattr(graph_queries, name)(spark, sf))
        assert sorted(got, key=repr) == sorted(want, key=repr), name


def test_counts_and_report(spark, parsed):
    sf, stmts = parsed
    ts = triples(stmts)
    uniq = set(ts)
    stats = graph_queries.graph_stats(spark, sf).collect()[0]
    assert tuple(stats) == (len(ts), len(uniq), len({t[:2] for t in uniq}), len({t[2] for t in uniq}), len({t[3:] for t in uniq}))
    report = dict(rows_of(graph_jobs.graph_report(spark, sf)))
    user, tweet = RES + "User9000000000001", RES + "Tweet1800000000000000000"
    assert report == {
        "subject_match": sum(1 for t in ts if t[0] == user and t[1] == "iri"),
        "ids_except": sum(1 for t in ts if t[2] == ONT + "hasId" and not (t[0] == tweet and t[1] == "iri")),
        "users_except": sum(1 for t in ts if t[2] == ONT + "hasUser" and not (t[3] == user and t[4] == "iri")),
        "coordinates_distinct": len({t for t in uniq if t[2] == ONT + "hasCoordinates"}),
        "hashtags_distinct": len({t for t in uniq if t[2] == ONT + "hasHashtag"}),
        "object_match": sum(1 for t in ts if t[3] == RES + "Hashtag_trending" and t[4] == "iri"),
        "triples": stats.n_triples, "subjects": stats.n_subjects, "predicates": stats.n_predicates, "objects": stats.n_objects,
        "iri_subjects": sum(1 for t in ts if t[1] == "iri"),
        "variable_predicates": 0,
        "literal_objects": sum(1 for t in ts if t[4] == "literal"),
    }


def test_profiles(spark, parsed):
    sf, stmts = parsed
    ts = triples(stmts)
    uniq = set(ts)
    subjects_typed = {t[:2] for t in ts if t[2] == RDF_TYPE}
    untyped = Counter(t[:2] for t in ts if t[:2] not in subjects_typed)
    assert sorted(rows_of(graph_queries.untyped_subjects(spark, sf))) == sorted((s, k, n) for (s, k), n in untyped.items())

    lines_per = Counter(ts)
    files_per = defaultdict(set)
    for s in stmts:
        files_per[s[2:]].add(s[0])
    dup = sorted((t + (n, len(files_per[t])) for t, n in lines_per.items() if n >= 2), key=repr)
    assert sorted(rows_of(graph_queries.duplicate_statements(spark, sf)), key=repr) == dup

    degree = Counter(t[:2] for t in uniq)
    top = sorted(degree.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:20]
    assert rows_of(graph_queries.top_subjects_by_degree(spark, sf)) == [(i + 1, s, k, d) for i, ((s, k), d) in enumerate(top)]

    described = {t[0] for t in ts if t[1] == "iri"}
    dangling = defaultdict(list)
    for t in ts:
        if t[4] == "iri" and t[3].startswith(RES) and t[3] not in described:
            dangling[t[3]].append(t[2])
    assert sorted(rows_of(graph_queries.dangling_objects(spark, sf))) == sorted((o, len(ps), len(set(ps))) for o, ps in dangling.items())

    linked = {(s[0], s[5]) for s in stmts if s[6] == "blank"}
    orphans = Counter((s[0], s[2]) for s in stmts if s[3] == "blank" and (s[0], s[2]) not in linked)
    assert sorted(rows_of(graph_queries.orphan_nodes(spark, sf))) == sorted((f, l, n) for (f, l), n in orphans.items())

    classes = defaultdict(list)
    for t in ts:
        if t[2] == RDF_TYPE and t[4] == "iri":
            classes[t[3]].append(t[:2])
    assert sorted(rows_of(graph_queries.class_instance_counts(spark, sf))) == sorted((c, len(set(v)), len(v)) for c, v in classes.items())

    lits = defaultdict(list)
    for t in ts:
        if t[4] == "literal":
            lits[(t[2], t[5])].append(t)
    want = sorted((p, d, len(v), len({(t[3], t[6]) for t in v}), min(len(t[3]) for t in v), max(len(t[3]) for t in v)) for (p, d), v in lits.items())
    assert sorted(rows_of(graph_queries.literal_datatype_profile(spark, sf))) == want

    usage = defaultdict(list)
    for t in ts:
        usage[t[2]].append(t)
    want = sorted((p, len(v), len(set(v)), len({t[:2] for t in v})) for p, v in usage.items())
    assert sorted(rows_of(graph_queries.predicate_usage(spark, sf))) == want


def _least(values):
    return min(values) if values else None


def _to_long(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def test_microblog_tables(spark, parsed):
    sf, stmts = parsed
    ts = triples(stmts)
    props = defaultdict(lambda: defaultdict(set))
    for s, sk, p, o, ok, dt, lang in ts:
        if sk == "iri":
            props[s][(p, ok)].add(o)

    def vals(s, name, kind=None):
        return {o for (p, ok), os in props[s].items() if p == ONT + name and (kind is None or ok == kind) for o in os}

    tweets = {}
    for s in props:
        types = {o for (p, ok), os in props[s].items() if p == RDF_TYPE and ok == "iri" for o in os}
        if types & {ONT + "Tweet", ONT + "Retweet"}:
            created = _least(vals(s, "hasTimeStampMs"))
            tweets[s] = (
                s, ONT + "Retweet" in types, _to_long(_least(vals(s, "hasId"))), _least(vals(s, "hasText")),
                _least(vals(s, "hasLang")), _least(vals(s, "hasUser", "iri")),
                int(created) if created is not None and re.fullmatch(r"[0-9]+", created) else None,
                sorted(vals(s, "hasHashtag", "iri")),
            )
    got = {r.tweet: (r.tweet, r.is_retweet, r.tweet_id, r.text, r.lang, r.user_iri,
                     None if r.created_ms is None else int(r.created_ms), list(r.hashtags))
           for r in graph_queries.tweet_table(spark, sf).collect()}
    assert got == tweets

    links = defaultdict(set)
    for s, sk, p, o, ok, dt, lang in ts:
        if p == ONT + "hasUser" and ok == "iri":
            links[o].add((s, sk))
    subjects_iri = {t[0] for t in ts if t[1] == "iri"}
    assert sorted(rows_of(graph_queries.tweets_per_user(spark, sf))) == sorted((u, len(v), u in subjects_iri) for u, v in links.items())

    users = {}
    for s in props:
        types = {o for (p, ok), os in props[s].items() if p == RDF_TYPE and ok == "iri" for o in os}
        if types & {ONT + "User", ONT + "VerifiedUser"}:
            ver = _least(vals(s, "isVerified"))
            users[s] = (s, _to_long(_least(vals(s, "hasUserId"))), _least(vals(s, "hasName")),
                        _to_long(_least(vals(s, "hasFollowersCount"))),
                        True if ver in ("true", "1") else False if ver in ("false", "0") else None, len(links.get(s, ())))
    assert {r[0]: tuple(r) for r in graph_queries.user_table(spark, sf).collect()} == users

    tag_sets = defaultdict(set)
    for s, sk, p, o, ok, dt, lang in ts:
        if p == ONT + "hasHashtag" and sk == "iri" and ok == "iri":
            tag_sets[s].add(o)
    pairs = Counter((a, b) for tags in tag_sets.values() for a in tags for b in tags if a < b)
    assert sorted(rows_of(graph_queries.hashtag_cooccurrence(spark, sf))) == sorted((a, b, n) for (a, b), n in pairs.items())
    per_tag = Counter(o for tags in tag_sets.values() for o in tags)
    top = sorted(per_tag.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert rows_of(graph_queries.top_hashtags(spark, sf)) == [(i + 1, h, n) for i, (h, n) in enumerate(top)]


def test_geo_tweets(spark, parsed):
    sf, stmts = parsed
    pos = defaultdict(lambda: defaultdict(set))
    for f, _, s, sk, p, o, ok, dt, lang in stmts:
        if sk == "blank" and ok == "literal" and p in (ONT + "hasLatitude", ONT + "hasLongitude"):
            pos[(f, s)][p].add(o)

    def num(values):
        v = _least(values)
        if v is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
            return None
        return float(v)

    want = set()
    for f, _, s, sk, p, o, ok, dt, lang in stmts:
        if p == ONT + "hasCoordinates" and sk == "iri" and ok == "blank":
            node = pos.get((f, o), {})
            want.add((s, f, o, num(node.get(ONT + "hasLatitude", set())), num(node.get(ONT + "hasLongitude", set()))))
    got = set(rows_of(graph_queries.geo_tweets(spark, sf)))
    assert got == want and len(got) == len(rows_of(graph_queries.geo_tweets(spark, sf)))


def _valid(o, dt):
    tz = r"(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))?"
    if dt == XSD + "long":
        return _to_long(o) is not None
    if dt == XSD + "unsignedLong":
        return bool(re.fullmatch(r"\+?[0-9]+", o)) and int(o) <= 18446744073709551615
    if dt == XSD + "double":
        return bool(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?INF|NaN", o))
    if dt == XSD + "boolean":
        return o in ("true", "false", "1", "0")
    if dt in (XSD + "date", XSD + "dateTime"):
        pat = r"[0-9]{4}-[0-9]{2}-[0-9]{2}" + ("" if dt.endswith("date") else r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?") + tz
        if not re.fullmatch(pat, o):
            return False
        import datetime

        try:
            datetime.date(int(o[:4]), int(o[5:7]), int(o[8:10]))
            return True
        except ValueError:
            return False
    if dt == XSD + "language":
        return bool(re.fullmatch(r"[a-zA-Z]{1,8}(-[a-zA-Z0-9]{1,8})*", o))
    if dt == XSD + "normalizedString":
        return not re.search(r"[\r\n\t]", o)
    return True


def test_validity_and_ranges(spark, parsed):
    sf, stmts = parsed
    ts = triples(stmts)
    groups = defaultdict(lambda: [0, 0])
    for t in ts:
        if t[4] == "literal":
            groups[(t[2], t[5])][0] += 1
            groups[(t[2], t[5])][1] += 0 if _valid(t[3], t[5]) else 1
    assert sorted(rows_of(graph_queries.literal_validity(spark, sf))) == sorted((p, d, a, b) for (p, d), (a, b) in groups.items())

    ranges = {(t[0], t[3]) for t in ts if t[2] == "http://www.w3.org/2000/01/rdf-schema#range" and t[1] == "iri" and t[4] == "iri"}
    want = []
    for p, r in ranges:
        mine = [t for t in ts if t[2] == p]
        if r.startswith(XSD):
            bad = sum(1 for t in mine if not (t[4] == "literal" and t[5] == r))
        else:
            bad = sum(1 for t in mine if t[4] not in ("iri", "blank"))
        want.append((p, r, len(mine), bad))
    assert sorted(rows_of(graph_queries.range_violations(spark, sf))) == sorted(want)


def test_closure_types_and_components(spark, parsed):
    sf, stmts = parsed
    ts = triples(stmts)
    edges = {(t[0], t[3]) for t in ts if t[2] == "http://www.w3.org/2000/01/rdf-schema#subClassOf" and t[1] == "iri" and t[4] == "iri"}
    closure = {}
    for start in {a for a, _ in edges}:
        frontier, depth, seen = {start}, 0, {}
        while frontier:
            depth += 1
            nxt = {b for a in frontier for (x, b) in edges if x == a}
            fresh = {b for b in nxt if b not in seen}
            for b in fresh:
                seen[b] = depth
            frontier = fresh
        for b, d in seen.items():
            closure[(start, b)] = d
    assert {(a, b): d for a, b, d in rows_of(graph_queries.subclass_closure(spark, sf))} == closure

    asserted = {(t[0], t[1], t[3]) for t in ts if t[2] == RDF_TYPE and t[4] == "iri"}
    inferred = {k: True for k in asserted}
    for s, k, c in asserted:
        for (a, b) in closure:
            if a == c and (s, k, b) not in inferred:
                inferred[(s, k, b)] = False
    assert {(s, k, c): a for s, k, c, a in rows_of(graph_queries.inferred_types(spark, sf))} == inferred

    def name(f, v, kind):
        return f"_:{f}/{v}" if kind == "blank" else v

    skip = ("http://www.w3.org/1999/02/22-rdf-syntax-ns#", "http://www.w3.org/2000/01/rdf-schema#", "http://www.w3.org/2002/07/owl#")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for f, _, s, sk, p, o, ok, dt, lang in stmts:
        if ok in ("iri", "blank") and not p.startswith(skip):
            a, b = find(name(f, s, sk)), find(name(f, o, ok))
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {n: (c, size) for n, c, size in rows_of(graph_queries.node_components(spark, sf))}
    assert got == want


def test_ingest_counts_per_file(spark, parsed, data_dir):
    sf, _ = parsed
    counts = defaultdict(Counter)
    for r in spark.read.parquet(f"{sf}/nt_lines.parquet").collect():
        counts[r.file_name][parse_line(r.line)[0]] += 1
    want = sorted((f, sum(c.values()), c["statement"], c["skipped"], c["malformed"]) for f, c in counts.items())
    assert sorted(rows_of(graph_jobs.ntriples_ingest(spark, sf))) == want


def test_quality_measures(spark, parsed):
    sf, stmts = parsed
    ts = triples(stmts)
    domains = {(t[0], t[3]) for t in ts if t[2] == "http://www.w3.org/2000/01/rdf-schema#domain" and t[1] == "iri" and t[4] == "iri"}
    typed = defaultdict(set)
    for t in ts:
        if t[2] == RDF_TYPE and t[4] == "iri":
            typed[t[3]].add(t[:2])
    stated = {(t[0], t[1], t[2]) for t in ts}
    want = []
    for p, c in domains:
        inst = typed.get(c, set())
        if inst:
            n = sum(1 for s, k in inst if (s, k, p) in stated)
            want.append((p, c, len(inst), n, n / len(inst)))
    got = rows_of(graph_queries.domain_completeness(spark, sf))
    assert sorted(got) == sorted(want)
    values = defaultdict(set)
    for t in ts:
        values[(t[2], t[0], t[1])].add(t[3:])
    per_p = defaultdict(list)
    for (p, s, k), v in values.items():
        per_p[p].append(len(v))
    want = sorted((p, len(v), sum(1 for x in v if x >= 2), max(v)) for p, v in per_p.items())
    assert sorted(rows_of(graph_queries.multi_valued_properties(spark, sf))) == want


def test_approx_graph_stats_within_five_percent(spark, parsed):
    sf, stmts = parsed
    ts = triples(stmts)
    uniq = set(ts)
    exact = (len(uniq), len({t[:2] for t in uniq}), len({t[2] for t in uniq}), len({t[3:] for t in uniq}))
    row = graph_queries.approx_graph_stats(spark, sf).collect()[0]
    assert row.n_rows == len(ts)
    for est, n in zip((row.est_triples, row.est_subjects, row.est_predicates, row.est_objects), exact):
        assert abs(est - n) <= 0.05 * n, (est, n)
