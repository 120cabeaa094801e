"""N-Triples: lines to triples.

The parse is one regular-expression rewrite per line plus column arithmetic, all inside the JVM,
so a scan of N-Triples text is a map-only stage that pipelines into whatever follows. Repeated
statements are kept: a graph is a bag until a job asks for ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.functions.ntriples_grammar import SKIPPABLE, STATEMENT, STATEMENT_PARTS, decode_escapes
from kgframe.functions.terms import BLANK, IRI, LITERAL, RDF_LANGSTRING, XSD_STRING
from kgframe.sources.text import read_numbered_lines

STATEMENT_CLASS, SKIPPED_CLASS, MALFORMED_CLASS = "statement", "skipped", "malformed"


def _strip_brackets(term: Column) -> Column:
    """Drop the first and last character: ``<iri>`` to ``iri``."""
    return F.substring(term, F.lit(2), F.length(term) - F.lit(2))


def _term_value(term: Column) -> Column:
    """IRI without its brackets, or blank label without ``_:``."""
    return F.when(F.substring(term, 1, 1) == F.lit("<"), _strip_brackets(term)).otherwise(
        F.substring(term, F.lit(3), F.length(term) - F.lit(2))
    )


def _term_kind(term: Column) -> Column:
    first = F.substring(term, 1, 1)
    return F.when(first == F.lit("<"), F.lit(IRI)).when(first == F.lit("_"), F.lit(BLANK)).otherwise(F.lit(LITERAL))


def _rewrite(line: Column) -> Column:
    """The line rewritten to its statement parts, each after a line feed; unchanged otherwise."""
    return F.regexp_replace(line, F.lit(STATEMENT), F.lit(STATEMENT_PARTS))


def _triple_columns(parts: Column) -> list[Column]:
    """The seven triple columns from the split statement parts (all null when ``parts`` is null)."""
    subj, pred, obj = parts[1], parts[2], parts[3]
    lex, dtype, lang = parts[4], parts[5], parts[6]
    o_kind = _term_kind(obj)
    is_lit = o_kind == F.lit(LITERAL)
    has_lang = F.length(lang) > 0
    return [
        _term_value(subj).alias("s"),
        _term_kind(subj).alias("s_kind"),
        _strip_brackets(pred).alias("p"),
        F.when(is_lit, decode_escapes(lex)).otherwise(_term_value(obj)).alias("o"),
        F.when(parts.isNotNull(), o_kind).alias("o_kind"),
        F.when(is_lit & has_lang, F.lit(RDF_LANGSTRING))
        .when(is_lit & (F.length(dtype) > 0), _strip_brackets(dtype))
        .when(is_lit, F.lit(XSD_STRING))
        .alias("o_datatype"),
        F.when(is_lit & has_lang, F.lower(F.substring(lang, F.lit(2), F.length(lang)))).alias("o_lang"),
    ]


def classify_ntriples(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``line_class`` (statement, skipped or malformed) and the seven triple columns.

    A statement follows the W3C N-Triples grammar: terms separated by optional spaces or tabs, a
    final dot, an optional comment, and optional trailing carriage returns. Empty, white-space-only
    and comment lines are skipped; every other line is malformed. Triple columns are null unless
    the line is a statement.
    """
    line = F.col(line_col)
    rewritten = lines.select("*", _rewrite(line).alias("__rw"))
    rw = F.col("__rw")
    is_statement = F.startswith(rw, F.lit("\n"))
    staged = rewritten.select(
        *lines.columns,
        F.when(is_statement, F.split(rw, "\n", -1)).alias("__parts"),
        F.when(is_statement, F.lit(STATEMENT_CLASS))
        .when(line.rlike(SKIPPABLE), F.lit(SKIPPED_CLASS))
        .otherwise(F.lit(MALFORMED_CLASS))
        .alias("line_class"),
    )
    return staged.select(*lines.columns, "line_class", *_triple_columns(F.col("__parts")))


def parse_ntriples(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None,
                   on_malformed: str = "drop", scope_blank_nodes: bool = False) -> DataFrame:
    """Statements of a DataFrame of N-Triples lines, one row per statement line, repeats kept.

    ``keep`` names the input columns carried along (by default ``file_name`` and ``line_no`` when
    present). Skipped lines give no rows. Malformed lines are dropped (``on_malformed="drop"``) or
    fail the job with their location (``"raise"``); :func:`classify_ntriples` shows them instead.
    With ``scope_blank_nodes``, blank-node labels are prefixed with a hash of ``file_name`` so that
    the same label in unrelated files names different nodes; by default labels stay as written.

    The grammar match runs once per line. Non-statements are dropped by exploding a zero- or
    one-element array rather than by a filter: Catalyst would push such a filter below the
    projection and run the match a second time to evaluate it.
    """
    if on_malformed not in ("drop", "raise"):
        raise ValueError("on_malformed must be 'drop' or 'raise'")
    if keep is None:
        keep = [c for c in ("file_name", "line_no") if c in lines.columns]
    line = F.col(line_col)
    rewritten = lines.select(*keep, *([] if on_malformed == "drop" else [line.alias("__line")]),
                             _rewrite(line).alias("__rw"))
    rw = F.col("__rw")
    is_statement = F.startswith(rw, F.lit("\n"))
    parts = F.when(is_statement, F.split(rw, "\n", -1))
    if on_malformed == "raise":
        where = F.concat_ws(":", *[F.col(c).cast("string") for c in keep]) if keep else F.lit("?")
        parts = parts.when(~F.col("__line").rlike(SKIPPABLE), F.raise_error(
            F.concat(F.lit("malformed N-Triples line "), where, F.lit(": "), F.col("__line"))
        ))
    one_or_none = F.array_compact(F.array(parts))
    statements = rewritten.select(*keep, F.explode(one_or_none).alias("__parts"))
    triples = statements.select(*keep, *_triple_columns(F.col("__parts")))
    if scope_blank_nodes:
        if "file_name" not in keep:
            raise ValueError("scope_blank_nodes needs the file_name column")
        scope = F.concat(F.lower(F.hex(F.xxhash64("file_name"))), F.lit("-"))
        triples = triples.withColumn("s", F.when(F.col("s_kind") == F.lit(BLANK), F.concat(scope, F.col("s"))).otherwise(F.col("s")))
        triples = triples.withColumn("o", F.when(F.col("o_kind") == F.lit(BLANK), F.concat(scope, F.col("o"))).otherwise(F.col("o")))
    return triples


def read_ntriples(spark: SparkSession, path: str, on_malformed: str = "drop", scope_blank_nodes: bool = False) -> DataFrame:
    """Scan N-Triples files (a file, folder or glob) into triples with ``file_name`` and ``line_no``.
    See :func:`parse_ntriples` for the options."""
    lines = read_numbered_lines(spark, path).withColumnRenamed("value", "line")
    return parse_ntriples(lines, "line", ["file_name", "line_no"], on_malformed, scope_blank_nodes)
