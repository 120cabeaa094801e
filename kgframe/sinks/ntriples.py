"""Triples to N-Triples text.

Terms are rendered with column expressions: IRIs in angle brackets, blank nodes as ``_:label``,
literals quoted with backslash, quote and line-break escapes, then ``^^<datatype>`` (omitted for
xsd:string) or ``@lang``. Reading the written files back gives the same triples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.functions.terms import BLANK, IRI, RDF_LANGSTRING, XSD_STRING


def escape_literal(text: Column) -> Column:
    """Escape a lexical form for a quoted N-Triples literal (backslash first, then the rest)."""
    escaped = F.regexp_replace(text, r"\\", r"\\\\")
    for raw, esc in (('"', '\\\\"'), ("\n", "\\\\n"), ("\r", "\\\\r")):
        escaped = F.regexp_replace(escaped, raw, esc)
    return escaped


def _term(value: Column, kind: Column) -> Column:
    return F.when(kind == F.lit(IRI), F.concat(F.lit("<"), value, F.lit(">"))).when(
        kind == F.lit(BLANK), F.concat(F.lit("_:"), value)
    )


def ntriples_line() -> Column:
    """The N-Triples statement of the current row's triple."""
    quoted = F.concat(F.lit('"'), escape_literal(F.col("o")), F.lit('"'))
    literal = (
        F.when(F.col("o_lang").isNotNull() & (F.col("o_datatype") == F.lit(RDF_LANGSTRING)), F.concat(quoted, F.lit("@"), F.col("o_lang")))
        .when(F.col("o_datatype").isNull() | (F.col("o_datatype") == F.lit(XSD_STRING)), quoted)
        .otherwise(F.concat(quoted, F.lit("^^<"), F.col("o_datatype"), F.lit(">")))
    )
    obj = F.coalesce(_term(F.col("o"), F.col("o_kind")), literal)
    return F.concat_ws(" ", _term(F.col("s"), F.col("s_kind")), F.concat(F.lit("<"), F.col("p"), F.lit(">")), obj, F.lit("."))


def with_global_blank_nodes(g: DataFrame) -> DataFrame:
    """``g`` with blank nodes named by the SHA-256 of their file and label, so that graphs of several files
    can be merged: one label in two files is two nodes, and the same file read again gives the same names."""

    def name(term: str) -> Column:
        digest = F.sha2(F.concat_ws("/", "file_name", term).cast("binary"), 256)
        return F.when(F.col(f"{term}_kind") == BLANK, F.concat(F.lit("b"), digest)).otherwise(F.col(term))

    return g.withColumns({term: name(term) for term in ("s", "o")})


def write_ntriples(g: DataFrame, path: str, mode: str = "error", compression: str | None = None) -> None:
    """Write a triple DataFrame as N-Triples text files, one statement per line."""
    writer = g.select(ntriples_line().alias("value")).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
