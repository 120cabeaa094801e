"""The library's operators in one namespace: ``from kgframe import api``.

Readers take a session and a path; everything else takes and returns DataFrames. ``g`` below is
a triple DataFrame (see :mod:`kgframe.functions.terms`), ``df`` any DataFrame.
"""

from kgframe.functions.terms import (
    Term,
    blank,
    iri,
    is_blank,
    is_iri,
    is_literal,
    is_variable,
    literal,
)
from kgframe.operators.books import book_records, genre_summary, latest_books
from kgframe.operators.charges import charge_balance, registry_audit
from kgframe.operators.clean_readings import clean_readings
from kgframe.operators.disjoint import contradictions
from kgframe.operators.graph import (
    distinct_matches,
    exclude_object,
    exclude_subject,
    filter_objects,
    filter_predicates,
    filter_subjects,
    find,
    find_by_object,
    find_by_predicate,
    find_by_subject,
    format_triples,
    predicates,
    subjects,
)
from kgframe.operators.inference import rdfs_inference
from kgframe.operators.logs import classify_logs, log_table, parse_log_lines, stream_counts
from kgframe.operators.notifications import (
    classify_messages,
    collapse_readings,
    decode_notifications,
    rejection_counts,
)
from kgframe.operators.patterns import Var, match_patterns
from kgframe.operators.readings import (
    daily_discharge_change,
    day_before,
    discharge_quantiles,
    duplicate_readings,
    encode_notifications,
    latest_per_key,
    lookback_filter,
    merge_latest,
    period_buckets,
    period_kpis,
    reading_gaps,
)
from kgframe.operators.registry import model_kpis
from kgframe.operators.repair import repaired_literals
from kgframe.operators.stats import (
    approx_graph_stats,
    count_objects,
    count_predicates,
    count_rows,
    count_subjects,
    count_triples,
    graph_stats,
)
from kgframe.operators.tables import preview
from kgframe.operators.text import approx_top_words, sort_fields, split_fields, tokenize, word_counts, word_pairs
from kgframe.plans.graph_jobs import export_graph
from kgframe.plans.reading_jobs import load_readings, publish_kpis, refresh_kpis
from kgframe.plans.text_jobs import kpi_step, token_job
from kgframe.sinks.files import read_csv, read_entity_json, write_avro, write_csv, write_entity_json, write_parquet, write_run
from kgframe.sinks.ntriples import write_ntriples
from kgframe.sources.files import read_avro, read_json, read_parquet
from kgframe.sources.ntriples import classify_ntriples, parse_ntriples, read_ntriples
from kgframe.sources.rdfxml import read_rdfxml, read_rdfxml_dump, rdfxml_triples
from kgframe.sources.text import read_numbered_lines, read_text
from kgframe.sources.xml import read_xml, xml_records

__all__ = [
    "Term", "blank", "iri", "literal", "is_blank", "is_iri", "is_literal", "is_variable",
    "read_ntriples", "parse_ntriples", "classify_ntriples", "read_rdfxml", "rdfxml_triples", "read_xml",
    "xml_records", "read_text", "read_numbered_lines", "read_parquet", "read_avro", "read_json",
    "write_parquet", "write_avro", "write_csv", "read_csv", "write_run", "write_entity_json", "read_entity_json", "write_ntriples",
    "find", "find_by_subject", "find_by_predicate", "find_by_object", "exclude_subject", "exclude_object",
    "filter_subjects", "filter_predicates", "filter_objects", "subjects", "predicates", "distinct_matches",
    "format_triples", "count_rows", "count_triples", "count_subjects", "count_predicates", "count_objects",
    "graph_stats", "approx_graph_stats", "preview", "split_fields", "sort_fields", "tokenize", "word_pairs",
    "word_counts", "approx_top_words", "token_job", "kpi_step", "period_buckets", "lookback_filter",
    "day_before", "period_kpis", "daily_discharge_change", "reading_gaps", "duplicate_readings",
    "discharge_quantiles", "latest_per_key", "merge_latest", "encode_notifications", "decode_notifications",
    "classify_messages", "collapse_readings", "rejection_counts", "parse_log_lines", "log_table",
    "classify_logs", "stream_counts", "book_records", "latest_books", "genre_summary",
    "Var", "match_patterns", "rdfs_inference", "contradictions", "repaired_literals", "export_graph", "read_rdfxml_dump",
    "clean_readings", "load_readings", "publish_kpis", "refresh_kpis", "model_kpis", "charge_balance", "registry_audit",
]
