import math

import duckdb
import pytest

from kgframe.plans import device_jobs, graph_jobs, graph_queries, graph_sql, log_jobs, text_jobs

CASES = [
    ("duplicate_readings", device_jobs.duplicate_readings, device_jobs.DUPLICATE_READINGS_SQL),
    ("daily_discharge_change", device_jobs.daily_discharge_change, device_jobs.DAILY_DISCHARGE_CHANGE_SQL),
    ("word_counts", text_jobs.word_counts, text_jobs.WORD_COUNTS_SQL),
    ("reading_gaps", device_jobs.reading_gaps, device_jobs.READING_GAPS_SQL),
    ("notification_rejects", device_jobs.notification_rejects, device_jobs.NOTIFICATION_REJECTS_SQL),
    ("decode_notifications", device_jobs.decode_notifications, device_jobs.DECODE_NOTIFICATIONS_SQL),
    ("parse_log_lines", log_jobs.parse_log_lines, log_jobs.PARSE_LOG_LINES_SQL),
    ("tokenize", text_jobs.tokenize, text_jobs.TOKENIZE_SQL),
    ("word_pairs", text_jobs.word_pairs, text_jobs.WORD_PAIRS_SQL),
    ("write_csv", text_jobs.write_csv_roundtrip, text_jobs.TEXT_LINES_CSV_ROUNDTRIP_SQL),
    ("notification_ingest", device_jobs.notification_ingest, device_jobs.NOTIFICATION_INGEST_SQL),
]


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, name, query, sql, folder):
    sf = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for table in ("readings", "text_lines", "notification_msgs", "log_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf}/{table}.parquet')")
    expected = sorted((_norm(r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((_norm(tuple(r)) for r in query(spark, sf).collect()), key=repr)
    assert got == expected


GRAPH_CASES = sorted(n[:-4].lower() for n in dir(graph_sql) if n.endswith("_SQL") and n not in ("STATEMENTS_SQL", "CLASSIFIED_LINES_SQL"))


@pytest.mark.parametrize("name", GRAPH_CASES)
def test_graph_query_matches_reference_sql(spark, data_dir, name):
    sf = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW nt_lines AS SELECT * FROM read_parquet('{sf}/nt_lines.parquet')")
    expected = sorted((_norm(r) for r in con.execute(getattr(graph_sql, name.upper() + "_SQL")).fetchall()), key=repr)
    query = getattr(graph_queries, name, None) or getattr(graph_jobs, name)
    got = sorted((_norm(tuple(r)) for r in query(spark, sf).collect()), key=repr)
    assert got == expected
