"""Jobs over RDF/XML documents: triples of every document, and loading them into the triple table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.functions.terms import TRIPLE_COLUMNS
from kgframe.operators.stats import graph_stats
from kgframe.plans.tables import table
from kgframe.session import join_path, work_dir
from kgframe.sinks.files import write_parquet
from kgframe.sources.files import read_parquet
from kgframe.sources.rdfxml import parse_rdfxml_documents, rdfxml_triples, read_rdfxml_dump


def read_rdfxml(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rdfxml_triples(table(spark, tables_dir, "rdf_docs"))


def rdfxml_ingest(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Triples of well-formed documents written to the triple table, the others quarantined; one
    row per document with its triple count (0 when it is not well-formed).

    Documents are parsed once and kept (memory, spilling to disk) while the triple table, the
    quarantine and the per-document summary are written from them; a lost executor re-parses only
    its own documents.
    """
    base = base or work_dir(spark, "rdfxml-ingest")
    docs = table(spark, tables_dir, "rdf_docs")
    parsed = parse_rdfxml_documents(docs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(parsed.where("well_formed").select("file_name", F.inline("triples")).select("file_name", *TRIPLE_COLUMNS),
                      join_path(base, "triples"), "error")
        bad = parsed.where(~F.col("well_formed")).select("file_name")
        write_parquet(bad.join(docs.select("file_name", "xml"), "file_name"), join_path(base, "quarantine"), "error")
        summary = join_path(base, "files")
        write_parquet(parsed.select("file_name", "well_formed", F.size("triples").cast("bigint").alias("n_triples")), summary, "error")
    finally:
        parsed.unpersist()
    return read_parquet(spark, summary)


def load_rdfxml_dump(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load one large RDF/XML file into the triple table ``output``, which is returned."""
    write_parquet(read_rdfxml_dump(spark, path), output, "error")
    return read_parquet(spark, output)


def rdfxml_graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements, distinct triples, subjects, predicates and objects of the RDF/XML documents, with
    the same definitions as for the N-Triples dumps, so the two serializations can be compared."""
    return graph_stats(rdfxml_triples(table(spark, tables_dir, "rdf_docs")))
