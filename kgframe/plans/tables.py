"""Loading the raw input tables of a dataset folder.

A dataset folder holds one Parquet table per raw input (``nt_lines``, ``rdf_docs``,
``book_catalogs``, ``text_lines``, ``readings``, ``notification_msgs``, ``log_lines``). Jobs take the
folder as an argument and read only the columns and rows they use; Catalyst prunes the rest at the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kgframe.session import join_path
from kgframe.sources.files import read_parquet
from kgframe.sources.ntriples import parse_ntriples


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` of a dataset folder."""
    return read_parquet(spark, join_path(tables_dir, f"{name}.parquet"))


def statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements of the N-Triples dump lines, with ``file_name`` and ``line_no``.

    To run many operators over one dump, load it once with ``graph_jobs.ntriples_ingest`` and pass them
    ``graph_jobs.read_triple_table`` instead: filters and columns then reach the Parquet scan.
    """
    return parse_ntriples(table(spark, tables_dir, "nt_lines"), "line", ["file_name", "line_no"])
