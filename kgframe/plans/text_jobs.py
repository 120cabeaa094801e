"""Text jobs: field splitting, tokens, word counts, and the word-pair jobs that read folders of files.

The table-level queries take the dataset folder and read its ``text_lines`` table. The word-pair
jobs read every file of an input folder as lines and write ``(word, 1)`` pairs as Parquet to
``<output>/out``, replacing any earlier output; errors propagate and fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kgframe.operators import text
from kgframe.operators.books import BOOK_FIELDS
from kgframe.plans.tables import table
from kgframe.session import join_path, work_dir
from kgframe.sinks.files import read_csv, write_csv, write_parquet
from kgframe.sources.files import read_parquet
from kgframe.sources.text import read_text
from kgframe.sources.xml import read_xml

LOCATION = ["file_name", "line_no"]


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.split_fields(table(spark, tables_dir, "text_lines"), "value", LOCATION)


def sort_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.sort_fields(table(spark, tables_dir, "text_lines"), "value", LOCATION)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.tokenize(table(spark, tables_dir, "text_lines"), "value", LOCATION)


def word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_pairs(table(spark, tables_dir, "text_lines"))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_counts(table(spark, tables_dir, "text_lines"))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return text.approx_top_words(table(spark, tables_dir, "text_lines"), k)


def write_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the text lines as gzip CSV with a header to a fresh folder and read them back."""
    folder = work_dir(spark, "text-lines-csv")
    write_csv(table(spark, tables_dir, "text_lines"), folder, "error")
    return read_csv(spark, folder, "file_name string, line_no int, value string")


def token_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read every file under ``input_path`` as lines, write their ``(word, 1)`` pairs to
    ``output_path/out`` in overwrite mode and return the written table."""
    out = join_path(output_path, "out")
    write_parquet(text.word_pairs(read_text(spark, input_path)), out, "overwrite")
    return read_parquet(spark, out)


def kpi_step(spark: SparkSession, input_path: str, output_path: str, period: str = "1H",
             catalog_glob: str = "*.xml", row_tag: str = "book", fields: str = BOOK_FIELDS) -> DataFrame:
    """The step job: every input file read as text lines, the XML catalogs read as records, and the
    lines' ``(word, 1)`` pairs written to ``output_path/out``, replacing earlier output.

    The catalogs' records go to ``output_path/records``; they add no pairs beyond their text lines. The
    period code selects the reporting period and does not change the rows.
    """
    write_parquet(read_xml(spark, join_path(input_path, catalog_glob), row_tag, fields), join_path(output_path, "records"), "overwrite")
    return token_job(spark, input_path, output_path)


# Reference SQL (DuckDB, over the raw tables as views): empty tokens are dropped, so DuckDB's
# split, which keeps trailing empty strings, gives the same words as Java's.
WORD_COUNTS_SQL = """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""

# Tokens by Java's split rules: an empty line is one empty token, a line of only spaces none,
# trailing empty tokens dropped, leading and inner ones kept.
_TOKENS_SQL = """
WITH t AS (
  SELECT file_name, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
  FROM text_lines)
"""

TOKENIZE_SQL = _TOKENS_SQL + """
SELECT file_name, line_no, CAST(pos - 1 AS INTEGER) AS pos, token
FROM (SELECT file_name, line_no, unnest(tokens) AS token, unnest(range(1, len(tokens) + 1)) AS pos FROM t)
"""

WORD_PAIRS_SQL = _TOKENS_SQL + """
SELECT unnest(tokens) AS word, CAST(1 AS INTEGER) AS n FROM t
"""

TEXT_LINES_CSV_ROUNDTRIP_SQL = """
SELECT file_name, line_no, value FROM text_lines
"""
