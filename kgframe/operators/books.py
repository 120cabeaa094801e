"""Book catalogs: XML records to a typed book table, deduplicated by book id, and genre summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.functions.xsd import to_iso_date
from kgframe.sources.xml import xml_records

BOOK_FIELDS = (
    "_id string, author string, title string, genre string, price string, "
    "publish_date string, description string, isbn string"
)
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks); inner text is kept."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def book_records(docs: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Every ``<book>`` of every catalog document, typed: price a double when it is a decimal number,
    publish_date a date when it is ``YYYY-MM-DD``, text fields stripped of surrounding white space."""
    recs = xml_records(docs, xml_col, "book", BOOK_FIELDS, ["file_name"])
    price = strip_space(F.col("price"))
    date = strip_space(F.col("publish_date"))
    return recs.select(
        "file_name",
        "pos",
        F.col("_id").alias("book_id"),
        *[strip_space(F.col(c)).alias(c) for c in ("author", "title", "genre")],
        F.when(price.rlike(DECIMAL_PATTERN), price.try_cast("double")).alias("price"),
        to_iso_date(date).alias("publish_date"),
        strip_space(F.col("description")).alias("description"),
        strip_space(F.col("isbn")).alias("isbn"),
    )


BOOK_COLUMNS = ["book_id", "author", "title", "genre", "price", "publish_date", "description"]


def latest_books(records: DataFrame) -> DataFrame:
    """One row per book id: the record last in (file name, position) order. Records without an id
    are left out. ``max_by`` keeps one partial winner per task, so repeats collapse map-side."""
    fields = [c for c in BOOK_COLUMNS if c != "book_id"]
    winner = F.max_by(F.struct(*fields), F.struct("file_name", "pos"))
    return (
        records.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(winner.alias("__w"))
        .select("book_id", *[F.col("__w")[c].alias(c) for c in fields])
    )


def genre_summary(books: DataFrame) -> DataFrame:
    """Per genre (null its own group): books, priced books, mean price and earliest publication."""
    return books.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.count("price").alias("n_priced"),
        F.avg("price").alias("avg_price"),
        F.min("publish_date").alias("first_published"),
    )
