"""End-to-end graph jobs: loading N-Triples dumps into a triple table, and the graph report.

``ntriples_ingest`` parses every line once and writes it once, partitioned by line class: the
triple table, the quarantine and the per-file counts all come from that one write; later queries
read the Parquet triple table with filters and columns pruned at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.functions.terms import IRI, LITERAL, TRIPLE_COLUMNS, iri
from kgframe.operators import graph, microblog, stats
from kgframe.operators.disjoint import contradictions
from kgframe.operators.microblog import ONTOLOGY
from kgframe.operators.repair import repaired_literals
from kgframe.plans.graph_queries import FIRST_TWEET, HOT_USER, TRENDING
from kgframe.plans.tables import statements, table
from kgframe.session import join_path, work_dir
from kgframe.sinks.ntriples import ntriples_line, with_global_blank_nodes
from kgframe.sources.ntriples import MALFORMED_CLASS, SKIPPED_CLASS, STATEMENT_CLASS, classify_ntriples, read_ntriples
from kgframe.sources.rdfxml import rdfxml_triples
from kgframe.sources.text import read_numbered_lines


LINE_SCHEMA = ", ".join(["file_name string", "line_no int", "text string", *[f"{c} string" for c in TRIPLE_COLUMNS], "line_class string"])


def _lines(spark: SparkSession, base: str) -> DataFrame:
    """All lines written by :func:`ingest_lines`; with the schema given, any line class may be missing."""
    return spark.read.schema(LINE_SCHEMA).parquet(join_path(base, "lines"))


def triple_table_path(base: str) -> str:
    """Where :func:`ingest_lines` leaves the triple table."""
    return join_path(base, "lines", f"line_class={STATEMENT_CLASS}")


def quarantine_path(base: str) -> str:
    """Where :func:`ingest_lines` leaves the malformed lines (file_name, line_no, text)."""
    return join_path(base, "lines", f"line_class={MALFORMED_CLASS}")


def ingest_lines(lines: DataFrame, base: str) -> DataFrame:
    """Parse a DataFrame of ``file_name, line_no, line`` once and write it once, partitioned by line
    class under ``base/lines``: the ``statement`` partition is the triple table, the ``malformed``
    one the quarantine (with the line's text), the ``skipped`` one only locations. Returns per-file
    line counts, read from the partition column and file name alone."""
    spark = lines.sparkSession
    classified = classify_ntriples(lines.select("file_name", "line_no", "line"), "line").select(
        "file_name", F.col("line_no").cast("int"), F.when(F.col("line_class") == F.lit(MALFORMED_CLASS), F.col("line")).alias("text"),
        *TRIPLE_COLUMNS, "line_class",
    )
    staged = join_path(base, "lines")
    classified.write.mode("error").partitionBy("line_class").parquet(staged)
    cls = F.col("line_class")
    return _lines(spark, base).select("file_name", "line_class").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(cls == STATEMENT_CLASS, 1)).alias("n_statements"),
        F.count(F.when(cls == SKIPPED_CLASS, 1)).alias("n_skipped"),
        F.count(F.when(cls == MALFORMED_CLASS, 1)).alias("n_malformed"),
    )


def read_triple_table(spark: SparkSession, base: str) -> DataFrame:
    """The triple table written by :func:`ingest_lines` (``file_name``, ``line_no`` and the triple)."""
    return _lines(spark, base).where(F.col("line_class") == STATEMENT_CLASS).select("file_name", "line_no", *TRIPLE_COLUMNS)


def read_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The malformed lines quarantined by :func:`ingest_lines`."""
    return _lines(spark, base).where(F.col("line_class") == MALFORMED_CLASS).select("file_name", "line_no", "text")


def ntriples_ingest(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Load the dataset's N-Triples dump lines into a triple table; per-file line counts."""
    base = base or work_dir(spark, "ntriples-ingest")
    return ingest_lines(table(spark, tables_dir, "nt_lines"), base)


def ingest_ntriples_files(spark: SparkSession, path: str, base: str) -> DataFrame:
    """Load N-Triples files (file, folder or glob) into a triple table; per-file line counts."""
    return ingest_lines(read_numbered_lines(spark, path).withColumnRenamed("value", "line"), base)


def export_graph(g: DataFrame, path: str) -> None:
    """Write the distinct triples of several files as one N-Triples dump of UTF-8 text files.

    ``g`` has a ``file_name``, by which blank nodes get names that hold across files.
    """
    with_global_blank_nodes(g).select(ntriples_line().alias("value")).distinct().write.text(path)


def _all_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statements of the dataset's N-Triples and RDF/XML files together."""
    columns = ["file_name", *TRIPLE_COLUMNS]
    return statements(spark, tables_dir).select(*columns).union(rdfxml_triples(table(spark, tables_dir, "rdf_docs")).select(*columns))


def graph_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The dataset's N-Triples and RDF/XML files merged into one dump; its lines, read back."""
    path = path or work_dir(spark, "graph-export")
    export_graph(_all_files(spark, tables_dir), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def hashtag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags that gain or lose tweets from week to week, over all graph files."""
    return microblog.hashtag_trends(microblog.tweet_table(_all_files(spark, tables_dir)))


def graph_repair(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """The dataset's statements with their literals repaired, written under ``base/valid=true``; statements
    whose literal cannot be repaired are set aside under ``base/valid=false``."""
    base = base or work_dir(spark, "graph-repair")
    repaired = repaired_literals(statements(spark, tables_dir).select("file_name", "line_no", *TRIPLE_COLUMNS))
    repaired.write.partitionBy("valid").parquet(base)
    return spark.read.schema(repaired.schema).parquet(base).where("valid").drop("valid")


def graph_consistency(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Disjoint classes of the dataset's graph and how many resources have both; these resources are written
    to ``base``."""
    base = base or work_dir(spark, "graph-consistency")
    report, found = contradictions(with_global_blank_nodes(statements(spark, tables_dir)))
    found.write.parquet(base)
    return report


HAS = {name: ONTOLOGY + name for name in ("hasId", "hasUser", "hasCoordinates", "hasHashtag")}


def p_is(name: str):
    return F.col("p") == F.lit(HAS[name])


def report_sections(g: DataFrame, subject: str = HOT_USER, tweet: str = FIRST_TWEET, user: str = HOT_USER,
                    obj: str = TRENDING) -> dict[str, DataFrame]:
    """The statements behind each report section (the id section rendered as text)."""
    ids = graph.find_by_predicate(g, iri(HAS["hasId"]))
    users = graph.find_by_predicate(g, iri(HAS["hasUser"]))
    return {
        "subject_match": graph.find_by_subject(g, iri(subject)),
        "ids_except": graph.format_triples(graph.exclude_subject(ids, iri(tweet)), ["file_name", "line_no"]),
        "users_except": graph.exclude_object(users, iri(user)),
        "coordinates_distinct": graph.distinct_matches(g, p=iri(HAS["hasCoordinates"])),
        "hashtags_distinct": graph.distinct_matches(g, p=iri(HAS["hasHashtag"])),
        "object_match": graph.find_by_object(g, iri(obj)),
        "iri_subjects": g.where(F.col("s_kind") == F.lit(IRI)),
        "variable_predicates": g.where(F.lit(False)),
        "literal_objects": g.where(F.col("o_kind") == F.lit(LITERAL)),
    }


def report_counts(g: DataFrame, subject: str = HOT_USER, tweet: str = FIRST_TWEET, user: str = HOT_USER,
                  obj: str = TRENDING) -> DataFrame:
    """One row per report section with the number of statements it yields, all thirteen counts from
    one aggregation over one scan."""
    s, o = F.col("s"), F.col("o")
    s_iri, o_iri = F.col("s_kind") == F.lit(IRI), F.col("o_kind") == F.lit(IRI)
    triple = F.struct(*TRIPLE_COLUMNS)
    obj_iri = iri(obj).value
    counts = g.agg(
        F.count_if(s_iri & (s == F.lit(iri(subject).value))).alias("subject_match"),
        F.count_if(p_is("hasId") & ~(s_iri & (s == F.lit(iri(tweet).value)))).alias("ids_except"),
        F.count_if(p_is("hasUser") & ~(o_iri & (o == F.lit(iri(user).value)))).alias("users_except"),
        F.count_distinct(F.when(p_is("hasCoordinates"), triple)).alias("coordinates_distinct"),
        F.count_distinct(F.when(p_is("hasHashtag"), triple)).alias("hashtags_distinct"),
        F.count_if(o_iri & (o == F.lit(obj_iri))).alias("object_match"),
        stats.n_triples_col().alias("triples"),
        stats.n_subjects_col().alias("subjects"),
        stats.n_predicates_col().alias("predicates"),
        stats.n_objects_col().alias("objects"),
        F.count_if(s_iri).alias("iri_subjects"),
        F.lit(0).cast("bigint").alias("variable_predicates"),
        F.count_if(F.col("o_kind") == F.lit(LITERAL)).alias("literal_objects"),
    )
    names = counts.columns
    pairs = ", ".join(f"'{n}', cast(`{n}` as bigint)" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) as (section, n)")


def graph_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's section counts over the dataset's N-Triples dump lines."""
    return report_counts(statements(spark, tables_dir))


def graph_report_files(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The graph-query job over every ``.nt`` file under ``path``: section counts and statements."""
    g = read_ntriples(spark, join_path(path, "*.nt"))
    return report_counts(g), report_sections(g)
