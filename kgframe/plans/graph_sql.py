"""Reference SQL for the graph queries: DuckDB over the ``nt_lines`` table as a view.

``STATEMENTS_SQL`` parses the dump lines with the same W3C N-Triples grammar (written for RE2, which
needs no possessive quantifiers) and decodes literal escapes piece by piece; each query's SQL then
selects from its ``statements`` CTE. The tests compare every query with its SQL.
"""

# Character classes of the N-Triples grammar (RDF 1.1 N-Triples, productions 157s-166s), RE2 syntax.
PN_CHARS_BASE = r"A-Za-z\x{00C0}-\x{00D6}\x{00D8}-\x{00F6}\x{00F8}-\x{02FF}\x{0370}-\x{037D}\x{037F}-\x{1FFF}\x{200C}-\x{200D}\x{2070}-\x{218F}\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFFD}\x{10000}-\x{EFFFF}"
PN_CHARS_U = PN_CHARS_BASE + "_:"
PN_CHARS = PN_CHARS_U + r"\-0-9\x{00B7}\x{0300}-\x{036F}\x{203F}-\x{2040}"
UCHAR = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
IRIREF = r"<(?:[^\x00-\x20<>\"{}|^`\\]|" + UCHAR + r")*>"
BLANK_NODE_LABEL = r"_:[" + PN_CHARS_U + r"0-9](?:[" + PN_CHARS + r".]*[" + PN_CHARS + r"])?"
STRING_LITERAL_QUOTE = r"\"((?:[^\"\\\r\n]|\\[tbnrf\"'\\]|" + UCHAR + r")*)\""
LANGTAG = r"@[a-zA-Z]+(?:-[a-zA-Z0-9]+)*"
WS = r"[ \t]*"
STATEMENT = (
    "^" + WS + "(" + IRIREF + "|" + BLANK_NODE_LABEL + ")" + WS + "(" + IRIREF + ")" + WS
    + "(" + IRIREF + "|" + BLANK_NODE_LABEL + "|" + STRING_LITERAL_QUOTE
    + r"(?:\^\^(" + IRIREF + ")|(" + LANGTAG + "))?)" + WS + r"\." + WS + r"(?:#[^\n]*)?\r*$"
)
SKIPPABLE = r"^[ \t]*(?:#[^\n]*)?\r*$"


def _quoted(pattern: str) -> str:
    return pattern.replace("'", "''")


# The statements of the dump lines: (file_name, line_no, s, s_kind, p, o, o_kind, o_datatype, o_lang).
STATEMENTS_SQL = r"""
WITH m AS (
  SELECT file_name, line_no, line,
         regexp_matches(line, '<STATEMENT>') AS is_stmt,
         regexp_matches(line, '<SKIPPABLE>') AS is_skip
  FROM nt_lines),
parts AS (
  SELECT file_name, line_no,
         regexp_extract(line, '<STATEMENT>', 1) AS sub,
         regexp_extract(line, '<STATEMENT>', 2) AS pre,
         regexp_extract(line, '<STATEMENT>', 3) AS obj,
         regexp_extract(line, '<STATEMENT>', 4) AS lex,
         regexp_extract(line, '<STATEMENT>', 5) AS dt,
         regexp_extract(line, '<STATEMENT>', 6) AS lang
  FROM m WHERE is_stmt),
pieces AS (
  SELECT *, regexp_extract_all(lex, '\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\.|[^\\]+') AS ps
  FROM parts),
statements AS (
  SELECT file_name, line_no,
    CASE WHEN sub[1] = '<' THEN sub[2:-2] ELSE sub[3:] END AS s,
    CASE WHEN sub[1] = '<' THEN 'iri' ELSE 'blank' END AS s_kind,
    pre[2:-2] AS p,
    CASE WHEN obj[1] = '<' THEN obj[2:-2] WHEN obj[1] = '_' THEN obj[3:]
         WHEN position('\' IN lex) = 0 THEN lex
         ELSE array_to_string(list_transform(ps, lambda x:
           CASE WHEN x[1] <> '\' THEN x
                WHEN length(x) = 12 THEN chr((((('0x' || x[3:6])::INTEGER) - 55296) * 1024) + ((('0x' || x[9:12])::INTEGER) - 56320) + 65536)
                WHEN x[2] = 'u' AND ('0x' || x[3:6])::INTEGER BETWEEN 55296 AND 57343 THEN chr(65533)
                WHEN x[2] = 'u' THEN chr(('0x' || x[3:6])::INTEGER)
                WHEN x[2] = 'U' AND (('0x' || x[3:10])::BIGINT > 1114111 OR ('0x' || x[3:10])::BIGINT BETWEEN 55296 AND 57343) THEN chr(65533)
                WHEN x[2] = 'U' THEN chr(('0x' || x[3:10])::INTEGER)
                WHEN x[2] = 't' THEN chr(9) WHEN x[2] = 'b' THEN chr(8) WHEN x[2] = 'n' THEN chr(10)
                WHEN x[2] = 'r' THEN chr(13) WHEN x[2] = 'f' THEN chr(12)
                ELSE x[2] END), '') END AS o,
    CASE WHEN obj[1] = '<' THEN 'iri' WHEN obj[1] = '_' THEN 'blank' ELSE 'literal' END AS o_kind,
    CASE WHEN obj[1] IN ('<', '_') THEN NULL
         WHEN lang <> '' THEN 'http://www.w3.org/1999/02/22-rdf-syntax-ns#langString'
         WHEN dt <> '' THEN dt[2:-2]
         ELSE 'http://www.w3.org/2001/XMLSchema#string' END AS o_datatype,
    CASE WHEN obj[1] NOT IN ('<', '_') AND lang <> '' THEN lower(lang[2:]) END AS o_lang
  FROM pieces)
""".replace("<STATEMENT>", _quoted(STATEMENT)).replace("<SKIPPABLE>", _quoted(SKIPPABLE))

# Every line with its class: statement, skipped or malformed.
CLASSIFIED_LINES_SQL = STATEMENTS_SQL.replace(
    "statements AS (",
    "classes AS (SELECT file_name, CASE WHEN is_stmt THEN 'statement' WHEN is_skip THEN 'skipped' ELSE 'malformed' END AS cls FROM m),\nstatements AS (",
    1,
)

CLASS_INSTANCE_COUNTS_SQL = STATEMENTS_SQL + r"""
SELECT o AS class_iri, count(DISTINCT (s, s_kind))::BIGINT AS n_instances, count(*)::BIGINT AS n_statements FROM statements WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind = 'iri' GROUP BY o
"""

COUNT_OBJECTS_SQL = STATEMENTS_SQL + r"""
SELECT count(*)::BIGINT AS n_objects FROM (SELECT DISTINCT o, o_kind, o_datatype, o_lang FROM statements)
"""

COUNT_PREDICATES_SQL = STATEMENTS_SQL + r"""
SELECT count(DISTINCT p)::BIGINT AS n_predicates FROM statements
"""

COUNT_ROWS_SQL = STATEMENTS_SQL + r"""
SELECT count(*)::BIGINT AS n_rows FROM statements
"""

COUNT_SUBJECTS_SQL = STATEMENTS_SQL + r"""
SELECT count(*)::BIGINT AS n_subjects FROM (SELECT DISTINCT s, s_kind FROM statements)
"""

COUNT_TRIPLES_SQL = STATEMENTS_SQL + r"""
SELECT count(*)::BIGINT AS n_triples FROM (SELECT DISTINCT s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements)
"""

DANGLING_OBJECTS_SQL = STATEMENTS_SQL + r"""
SELECT o, count(*)::BIGINT AS n_statements, count(DISTINCT p)::BIGINT AS n_predicates FROM statements WHERE o_kind = 'iri' AND starts_with(o, 'http://example.org/mb/resource/') AND o NOT IN (SELECT s FROM statements WHERE s_kind = 'iri') GROUP BY o
"""

DISTINCT_MATCHES_SQL = STATEMENTS_SQL + r"""
SELECT DISTINCT s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements WHERE p = 'http://example.org/mb/ontology#hasHashtag'
"""

DOMAIN_COMPLETENESS_SQL = STATEMENTS_SQL + r"""
SELECT d.p, d.class_iri, count(*)::BIGINT AS n_instances, count(x.s)::BIGINT AS n_stating, count(x.s) / count(*) AS completeness FROM (SELECT DISTINCT s AS p, o AS class_iri FROM statements WHERE p = 'http://www.w3.org/2000/01/rdf-schema#domain' AND s_kind = 'iri' AND o_kind = 'iri') d JOIN (SELECT DISTINCT s, s_kind, o AS class_iri FROM statements WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind = 'iri') i ON i.class_iri = d.class_iri LEFT JOIN (SELECT DISTINCT s, s_kind, p FROM statements) x ON x.s = i.s AND x.s_kind = i.s_kind AND x.p = d.p GROUP BY d.p, d.class_iri
"""

DUPLICATE_STATEMENTS_SQL = STATEMENTS_SQL + r"""
SELECT s, s_kind, p, o, o_kind, o_datatype, o_lang, count(*)::BIGINT AS n_lines, count(DISTINCT file_name)::BIGINT AS n_files FROM statements GROUP BY ALL HAVING count(*) >= 2
"""

EXCLUDE_OBJECT_SQL = STATEMENTS_SQL + r"""
SELECT file_name, line_no, s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements WHERE p = 'http://example.org/mb/ontology#hasUser' AND NOT (o = 'http://example.org/mb/resource/User9000000000001' AND o_kind = 'iri')
"""

EXCLUDE_SUBJECT_SQL = STATEMENTS_SQL + r"""
SELECT file_name, line_no, s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements WHERE p = 'http://example.org/mb/ontology#hasId' AND NOT (s = 'http://example.org/mb/resource/Tweet1800000000000000000' AND s_kind = 'iri')
"""

FILTER_OBJECTS_SQL = STATEMENTS_SQL + r"""
SELECT file_name, line_no, s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements WHERE o_kind = 'literal'
"""

FILTER_PREDICATES_SQL = STATEMENTS_SQL + r"""
SELECT file_name, line_no, s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements WHERE false
"""

FILTER_SUBJECTS_SQL = STATEMENTS_SQL + r"""
SELECT file_name, line_no, s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements WHERE s_kind = 'iri'
"""

FIND_BY_OBJECT_SQL = STATEMENTS_SQL + r"""
SELECT file_name, line_no, s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements WHERE o = 'http://example.org/mb/resource/Hashtag_trending' AND o_kind = 'iri'
"""

FIND_BY_PREDICATE_SQL = STATEMENTS_SQL + r"""
SELECT file_name, line_no, s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements WHERE p = 'http://example.org/mb/ontology#hasUser'
"""

FIND_BY_SUBJECT_SQL = STATEMENTS_SQL + r"""
SELECT file_name, line_no, s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements WHERE s = 'http://example.org/mb/resource/User9000000000001' AND s_kind = 'iri'
"""

FIND_PATTERN_SQL = STATEMENTS_SQL + r"""
SELECT file_name, line_no, s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements WHERE p = 'http://example.org/mb/ontology#hasHashtag' AND o = 'http://example.org/mb/resource/Hashtag_trending' AND o_kind = 'iri'
"""

FORMAT_TRIPLES_SQL = STATEMENTS_SQL + r"""
SELECT file_name, line_no, CASE WHEN s_kind = 'iri' THEN s ELSE '_:' || s END || ' -- ' || p || ' -- ' || CASE WHEN o_kind = 'iri' THEN o WHEN o_kind = 'blank' THEN '_:' || o WHEN o_lang IS NOT NULL THEN '"' || o || '"@' || o_lang WHEN o_datatype = 'http://www.w3.org/2001/XMLSchema#string' THEN '"' || o || '"' ELSE '"' || o || '"^^' || o_datatype END AS text FROM statements
"""

GEO_TWEETS_SQL = STATEMENTS_SQL + r"""
SELECT l.s AS tweet, l.file_name, l.o AS node,
  CASE WHEN regexp_matches(c.lat, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(c.lat AS DOUBLE) END AS latitude,
  CASE WHEN regexp_matches(c.lon, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(c.lon AS DOUBLE) END AS longitude
FROM (SELECT DISTINCT s, file_name, o FROM statements WHERE p = 'http://example.org/mb/ontology#hasCoordinates' AND s_kind = 'iri' AND o_kind = 'blank') l
LEFT JOIN (SELECT file_name, s, min(o) FILTER (WHERE p = 'http://example.org/mb/ontology#hasLatitude') AS lat, min(o) FILTER (WHERE p = 'http://example.org/mb/ontology#hasLongitude') AS lon
           FROM statements WHERE s_kind = 'blank' AND o_kind = 'literal' GROUP BY file_name, s) c ON c.file_name = l.file_name AND c.s = l.o
"""

GRAPH_REPORT_SQL = STATEMENTS_SQL + r"""
SELECT section, CAST(n AS BIGINT) AS n FROM (VALUES
  ('subject_match', (SELECT count(*) FROM statements WHERE s = 'http://example.org/mb/resource/User9000000000001' AND s_kind = 'iri')),
  ('ids_except', (SELECT count(*) FROM statements WHERE p = 'http://example.org/mb/ontology#hasId' AND NOT (s = 'http://example.org/mb/resource/Tweet1800000000000000000' AND s_kind = 'iri'))),
  ('users_except', (SELECT count(*) FROM statements WHERE p = 'http://example.org/mb/ontology#hasUser' AND NOT (o = 'http://example.org/mb/resource/User9000000000001' AND o_kind = 'iri'))),
  ('coordinates_distinct', (SELECT count(*) FROM (SELECT DISTINCT s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements WHERE p = 'http://example.org/mb/ontology#hasCoordinates'))),
  ('hashtags_distinct', (SELECT count(*) FROM (SELECT DISTINCT s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements WHERE p = 'http://example.org/mb/ontology#hasHashtag'))),
  ('object_match', (SELECT count(*) FROM statements WHERE o = 'http://example.org/mb/resource/Hashtag_trending' AND o_kind = 'iri')),
  ('triples', (SELECT count(*) FROM (SELECT DISTINCT s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements))),
  ('subjects', (SELECT count(*) FROM (SELECT DISTINCT s, s_kind FROM statements))),
  ('predicates', (SELECT count(DISTINCT p) FROM statements)),
  ('objects', (SELECT count(*) FROM (SELECT DISTINCT o, o_kind, o_datatype, o_lang FROM statements))),
  ('iri_subjects', (SELECT count(*) FROM statements WHERE s_kind = 'iri')),
  ('variable_predicates', 0),
  ('literal_objects', (SELECT count(*) FROM statements WHERE o_kind = 'literal'))) AS r(section, n)
"""

GRAPH_STATS_SQL = STATEMENTS_SQL + r"""
SELECT (SELECT count(*) FROM statements)::BIGINT AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements))::BIGINT AS n_triples, (SELECT count(*) FROM (SELECT DISTINCT s, s_kind FROM statements))::BIGINT AS n_subjects, (SELECT count(DISTINCT p) FROM statements)::BIGINT AS n_predicates, (SELECT count(*) FROM (SELECT DISTINCT o, o_kind, o_datatype, o_lang FROM statements))::BIGINT AS n_objects
"""

HASHTAG_COOCCURRENCE_SQL = STATEMENTS_SQL + r"""
SELECT a.o AS tag_a, b.o AS tag_b, count(*)::BIGINT AS n_tweets FROM (SELECT DISTINCT s, o FROM statements WHERE p = 'http://example.org/mb/ontology#hasHashtag' AND o_kind = 'iri' AND s_kind = 'iri') a JOIN (SELECT DISTINCT s, o FROM statements WHERE p = 'http://example.org/mb/ontology#hasHashtag' AND o_kind = 'iri' AND s_kind = 'iri') b ON a.s = b.s AND a.o < b.o GROUP BY a.o, b.o
"""

LITERAL_DATATYPE_PROFILE_SQL = STATEMENTS_SQL + r"""
SELECT p, o_datatype, count(*)::BIGINT AS n_statements, count(DISTINCT (o, o_lang))::BIGINT AS n_values, min(length(o))::INTEGER AS min_chars, max(length(o))::INTEGER AS max_chars FROM statements WHERE o_kind = 'literal' GROUP BY p, o_datatype
"""

MULTI_VALUED_PROPERTIES_SQL = STATEMENTS_SQL + r"""
SELECT p, count(*)::BIGINT AS n_subjects, count(*) FILTER (WHERE v >= 2)::BIGINT AS n_multi_valued, max(v)::BIGINT AS max_values FROM (SELECT p, s, s_kind, count(DISTINCT (o, o_kind, o_datatype, o_lang)) AS v FROM statements GROUP BY p, s, s_kind) GROUP BY p
"""

ORPHAN_NODES_SQL = STATEMENTS_SQL + r"""
SELECT file_name, s AS label, count(*)::BIGINT AS n_statements FROM statements WHERE s_kind = 'blank' AND (file_name, s) NOT IN (SELECT (file_name, o) FROM statements WHERE o_kind = 'blank') GROUP BY file_name, s
"""

PREDICATE_USAGE_SQL = STATEMENTS_SQL + r"""
SELECT p, count(*)::BIGINT AS n_statements, count(DISTINCT (s, s_kind, p, o, o_kind, o_datatype, o_lang))::BIGINT AS n_triples, count(DISTINCT (s, s_kind))::BIGINT AS n_subjects FROM statements GROUP BY p
"""

PREDICATES_SQL = STATEMENTS_SQL + r"""
SELECT file_name, line_no, p FROM statements
"""

RANGE_VIOLATIONS_SQL = STATEMENTS_SQL + r"""
SELECT r.p, r.range_iri, count(t.p)::BIGINT AS n_statements, count(t.p) FILTER (WHERE CASE WHEN starts_with(r.range_iri, 'http://www.w3.org/2001/XMLSchema#') THEN NOT (t.o_kind = 'literal' AND t.o_datatype = r.range_iri) ELSE t.o_kind NOT IN ('iri', 'blank') END)::BIGINT AS n_violations FROM (SELECT DISTINCT s AS p, o AS range_iri FROM statements WHERE p = 'http://www.w3.org/2000/01/rdf-schema#range' AND s_kind = 'iri' AND o_kind = 'iri') r LEFT JOIN statements t ON t.p = r.p GROUP BY r.p, r.range_iri
"""

READ_NTRIPLES_SQL = STATEMENTS_SQL + r"""
SELECT file_name, line_no, s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements
"""

SUBCLASS_CLOSURE_SQL = STATEMENTS_SQL + r"""
SELECT sub AS sub_class, sup AS super_class, CAST(min(d) AS INTEGER) AS min_depth FROM (
  WITH RECURSIVE e AS (SELECT DISTINCT s AS sub, o AS sup FROM statements WHERE p = 'http://www.w3.org/2000/01/rdf-schema#subClassOf' AND s_kind = 'iri' AND o_kind = 'iri'),
  c(sub, sup, d) AS (SELECT sub, sup, 1 FROM e UNION ALL SELECT c.sub, e.sup, c.d + 1 FROM c JOIN e ON c.sup = e.sub WHERE c.d < (SELECT count(*) FROM e))
  SELECT * FROM c) GROUP BY sub, sup
"""

SUBJECTS_SQL = STATEMENTS_SQL + r"""
SELECT file_name, line_no, s, s_kind FROM statements
"""

TOP_HASHTAGS_SQL = STATEMENTS_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY n_tweets DESC, hashtag) AS INTEGER) AS rank, hashtag, n_tweets FROM (SELECT o AS hashtag, count(DISTINCT s)::BIGINT AS n_tweets FROM statements WHERE p = 'http://example.org/mb/ontology#hasHashtag' AND o_kind = 'iri' AND s_kind = 'iri' GROUP BY o) ORDER BY n_tweets DESC, hashtag LIMIT 10
"""

TOP_SUBJECTS_BY_DEGREE_SQL = STATEMENTS_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY degree DESC, s, s_kind) AS INTEGER) AS rank, s, s_kind, degree FROM (SELECT s, s_kind, count(*)::BIGINT AS degree FROM (SELECT DISTINCT s, s_kind, p, o, o_kind, o_datatype, o_lang FROM statements) GROUP BY s, s_kind) ORDER BY degree DESC, s, s_kind LIMIT 20
"""

TWEETS_PER_USER_SQL = STATEMENTS_SQL + r"""
SELECT o AS user_iri, count(DISTINCT (s, s_kind))::BIGINT AS n_tweets, o IN (SELECT s FROM statements WHERE s_kind = 'iri') AS described FROM statements WHERE p = 'http://example.org/mb/ontology#hasUser' AND o_kind = 'iri' GROUP BY o
"""

UNTYPED_SUBJECTS_SQL = STATEMENTS_SQL + r"""
SELECT s, s_kind, count(*)::BIGINT AS n_statements FROM statements GROUP BY s, s_kind HAVING count(*) FILTER (WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type') = 0
"""

USER_TABLE_SQL = STATEMENTS_SQL + r"""
SELECT u.s AS user_iri,
  CASE WHEN regexp_matches(u.id, '^[+-]?[0-9]+$') THEN TRY_CAST(u.id AS BIGINT) END AS user_id, u.name,
  CASE WHEN regexp_matches(u.fol, '^[+-]?[0-9]+$') THEN TRY_CAST(u.fol AS BIGINT) END AS followers,
  CASE WHEN u.ver IN ('true', '1') THEN true WHEN u.ver IN ('false', '0') THEN false END AS verified,
  coalesce(t.n, 0)::BIGINT AS n_tweets
FROM (SELECT s, min(o) FILTER (WHERE p = 'http://example.org/mb/ontology#hasUserId') AS id, min(o) FILTER (WHERE p = 'http://example.org/mb/ontology#hasName') AS name,
             min(o) FILTER (WHERE p = 'http://example.org/mb/ontology#hasFollowersCount') AS fol, min(o) FILTER (WHERE p = 'http://example.org/mb/ontology#isVerified') AS ver,
             bool_or(p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind = 'iri' AND o IN ('http://example.org/mb/ontology#User', 'http://example.org/mb/ontology#VerifiedUser')) AS is_user
      FROM statements WHERE s_kind = 'iri' GROUP BY s) u
LEFT JOIN (SELECT o, count(DISTINCT (s, s_kind)) AS n FROM statements WHERE p = 'http://example.org/mb/ontology#hasUser' AND o_kind = 'iri' GROUP BY o) t ON t.o = u.s
WHERE u.is_user
"""

NTRIPLES_INGEST_SQL = CLASSIFIED_LINES_SQL + r"""
SELECT file_name, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE cls = 'statement')::BIGINT AS n_statements,
  count(*) FILTER (WHERE cls = 'skipped')::BIGINT AS n_skipped, count(*) FILTER (WHERE cls = 'malformed')::BIGINT AS n_malformed FROM classes GROUP BY file_name
"""

INFERRED_TYPES_SQL = STATEMENTS_SQL + r"""
, e AS (SELECT DISTINCT s AS sub, o AS sup FROM statements WHERE p = 'http://www.w3.org/2000/01/rdf-schema#subClassOf' AND s_kind = 'iri' AND o_kind = 'iri'),
closure AS (SELECT DISTINCT sub_class, super_class FROM (
  WITH RECURSIVE c(sub_class, super_class, d) AS (SELECT sub, sup, 1 FROM e UNION ALL
    SELECT c.sub_class, e.sup, c.d + 1 FROM c JOIN e ON c.super_class = e.sub WHERE c.d < (SELECT count(*) FROM e))
  SELECT * FROM c)),
a AS (SELECT DISTINCT s, s_kind, o AS class_iri FROM statements WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind = 'iri')
SELECT s, s_kind, class_iri, bool_or(asserted) AS asserted FROM (
  SELECT s, s_kind, class_iri, true AS asserted FROM a
  UNION ALL SELECT a.s, a.s_kind, closure.super_class, false FROM a JOIN closure ON a.class_iri = closure.sub_class)
GROUP BY s, s_kind, class_iri
"""

LITERAL_VALIDITY_SQL = STATEMENTS_SQL + r"""
SELECT p, o_datatype, count(*)::BIGINT AS n_literals, count(*) FILTER (WHERE NOT CASE
  WHEN o_datatype = 'http://www.w3.org/2001/XMLSchema#long' THEN regexp_matches(o, '^[+-]?[0-9]+$') AND TRY_CAST(o AS BIGINT) IS NOT NULL
  WHEN o_datatype = 'http://www.w3.org/2001/XMLSchema#unsignedLong' THEN regexp_matches(o, '^\+?[0-9]+$') AND coalesce(TRY_CAST(o AS HUGEINT) <= 18446744073709551615, false)
  WHEN o_datatype = 'http://www.w3.org/2001/XMLSchema#double' THEN regexp_matches(o, '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?INF|NaN)$')
  WHEN o_datatype = 'http://www.w3.org/2001/XMLSchema#boolean' THEN o IN ('true', 'false', '1', '0')
  WHEN o_datatype = 'http://www.w3.org/2001/XMLSchema#date' THEN regexp_matches(o, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))?$') AND try_strptime(o[1:10], '%Y-%m-%d') IS NOT NULL
  WHEN o_datatype = 'http://www.w3.org/2001/XMLSchema#dateTime' THEN regexp_matches(o, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))?$') AND try_strptime(o[1:10], '%Y-%m-%d') IS NOT NULL
  WHEN o_datatype = 'http://www.w3.org/2001/XMLSchema#language' THEN regexp_matches(o, '^[a-zA-Z]{1,8}(-[a-zA-Z0-9]{1,8})*$')
  WHEN o_datatype = 'http://www.w3.org/2001/XMLSchema#normalizedString' THEN NOT regexp_matches(o, '[\r\n\t]')
  ELSE true END)::BIGINT AS n_invalid
FROM statements WHERE o_kind = 'literal' GROUP BY p, o_datatype
"""

NODE_COMPONENTS_SQL = STATEMENTS_SQL + r"""
, edges AS (SELECT DISTINCT
      CASE WHEN s_kind = 'blank' THEN '_:' || file_name || '/' || s ELSE s END AS a,
      CASE WHEN o_kind = 'blank' THEN '_:' || file_name || '/' || o ELSE o END AS b
    FROM statements WHERE o_kind IN ('iri', 'blank')
      AND NOT starts_with(p, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#')
      AND NOT starts_with(p, 'http://www.w3.org/2000/01/rdf-schema#')
      AND NOT starts_with(p, 'http://www.w3.org/2002/07/owl#')),
und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
nodes AS (SELECT a AS node FROM und UNION SELECT b FROM und),
reach AS (SELECT * FROM (
  WITH RECURSIVE r(node, other) USING KEY (node, other) AS (
    SELECT node, node FROM nodes
    UNION SELECT r.node, und.b FROM r JOIN und ON r.other = und.a)
  SELECT * FROM r)),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node, component, count(*) OVER (PARTITION BY component)::BIGINT AS size FROM comp
"""
