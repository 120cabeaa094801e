"""Jobs over XML book catalogs, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.operators import books
from kgframe.plans.tables import table
from kgframe.session import join_path, work_dir
from kgframe.sinks.files import write_parquet
from kgframe.sources.files import read_parquet


def read_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``<book>`` record of every catalog document, typed, with its file name."""
    recs = books.book_records(table(spark, tables_dir, "book_catalogs"))
    return recs.select("file_name", "book_id", "author", "title", "genre", "price", "publish_date", "description", "isbn")


def book_catalog_ingest(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """The book table, one row per id (the last record wins), written as Parquet; records without an
    id are quarantined with their file name. The catalogs are parsed once into a staging table
    that both outputs read."""
    base = base or work_dir(spark, "book-ingest")
    staged = join_path(base, "records")
    write_parquet(books.book_records(table(spark, tables_dir, "book_catalogs")), staged, "error")
    recs = read_parquet(spark, staged)
    write_parquet(recs.where(F.col("book_id").isNull()), join_path(base, "quarantine"), "error")
    target = join_path(base, "books")
    write_parquet(books.latest_books(recs), target, "error")
    return read_parquet(spark, target)


def book_genre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return books.genre_summary(books.latest_books(books.book_records(table(spark, tables_dir, "book_catalogs"))))
