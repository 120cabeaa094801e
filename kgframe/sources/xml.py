"""XML records: files read with a row tag, or documents already held in a string column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kgframe.functions.once import with_column_once


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: StructType | str | None = None) -> DataFrame:
    """One row per ``row_tag`` element of the XML files under ``path``, with ``file_name``.

    Without a schema, Spark infers one (an extra pass over the data). A row tag that no file holds
    gives no rows and no error. Attributes become ``_name`` columns.
    """
    reader = spark.read.option("rowTag", row_tag).option("ignoreSurroundingSpaces", "false")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.xml(path)
    return df.select(F.col("_metadata.file_name").alias("file_name"), *df.columns) if df.columns else df


def _record_pattern(row_tag: str) -> str:
    """Matches a record element, whatever its namespace prefix. Comments and CDATA sections match as a
    whole, so that what looks like a tag inside them is passed over.

    Repeated parts never give back what they took, so records of any length match without deep recursion.
    """
    name = rf"(?:[^\s<>/:]++:)?\Q{row_tag}\E"
    aside = r"<!--.*?-->|<!\[CDATA\[.*?\]\]>"
    attributes = r"""[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+"""
    content = rf"[^<]*+(?:(?:{aside}|<(?!/{name}\s*+>))[^<]*+)*+"
    return rf"(?s){aside}|<{name}(?=[\s/>]){attributes}>(?:(?<=/>)|{content}</{name}\s*+>)"


def xml_records(docs: DataFrame, xml_col: str, row_tag: str, fields: str, keep: list[str] | None = None) -> DataFrame:
    """One row per ``row_tag`` element anywhere in each document, with its 0-based ``pos`` in document order.

    ``fields`` is the record schema as DDL (``"_id string, title string"``). Namespace prefixes are ignored,
    and entities and character references are decoded. A null document has no records, and one that breaks
    off has those before the break. An element inside another of the same name is part of that record.
    """
    found = F.regexp_extract_all(F.col(xml_col), F.lit(_record_pattern(row_tag)), F.lit(0))
    elements = F.filter(found, lambda text: ~text.startswith("<!"))
    records = docs.select(*(keep or []), F.posexplode(elements).alias("pos", "__xml"))
    options = {"ignoreSurroundingSpaces": "false", "ignoreNamespace": "true"}
    parsed = with_column_once(records, "__rec", F.from_xml("__xml", fields, options))
    return parsed.select(*(keep or []), F.col("pos").cast("int").alias("pos"), "__rec.*")
