"""RDF terms as DataFrame columns.

A triple DataFrame has seven flat columns, so that filters push down to Parquet and every column
compares directly:

====== =========================================================================
s      IRI without ``<>``, or blank-node label without ``_:``
s_kind ``iri`` or ``blank``
p      predicate IRI
o      IRI, blank-node label, or the literal's decoded lexical form
o_kind ``iri``, ``blank`` or ``literal``
o_datatype  datatype IRI of a literal (plain literals get xsd:string, tagged ones
            rdf:langString); null for IRIs and blank nodes
o_lang lower-cased language tag, else null
====== =========================================================================

A subject's identity is ``(s, s_kind)``; an object's is ``(o, o_kind, o_datatype, o_lang)``.
Terms compare as terms, not values: ``"1"`` and ``"01"`` differ.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespaces of the W3C vocabularies the graph jobs read.
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"

RDF_TYPE = RDF + "type"
RDF_LANGSTRING = RDF + "langString"
RDFS_SUBCLASSOF = RDFS + "subClassOf"
RDFS_SUBPROPERTYOF = RDFS + "subPropertyOf"
RDFS_DOMAIN = RDFS + "domain"
RDFS_RANGE = RDFS + "range"
XSD_STRING = XSD + "string"

TRIPLE_COLUMNS = ["s", "s_kind", "p", "o", "o_kind", "o_datatype", "o_lang"]
SUBJECT_COLUMNS = ["s", "s_kind"]
OBJECT_COLUMNS = ["o", "o_kind", "o_datatype", "o_lang"]

IRI, BLANK, LITERAL = "iri", "blank", "literal"


@dataclass(frozen=True)
class Term:
    """One RDF term: an IRI, a blank node or a literal."""

    value: str
    kind: str = IRI
    datatype: str | None = None
    lang: str | None = None


def iri(value: str) -> Term:
    """An IRI term. One enclosing pair of angle brackets is removed, so ``<x>`` and ``x`` agree."""
    if len(value) >= 2 and value.startswith("<") and value.endswith(">"):
        value = value[1:-1]
    return Term(value, IRI)


def blank(label: str) -> Term:
    """A blank node, by its label with or without the ``_:`` prefix."""
    return Term(label[2:] if label.startswith("_:") else label, BLANK)


def literal(value: str, datatype: str | None = None, lang: str | None = None) -> Term:
    """A literal; without datatype or language it is an xsd:string, with a language an rdf:langString."""
    if lang:
        return Term(value, LITERAL, RDF_LANGSTRING, lang.lower())
    return Term(value, LITERAL, datatype or XSD_STRING, None)


def as_term(term: Term | str) -> Term:
    """A bare string is an IRI."""
    return term if isinstance(term, Term) else iri(term)


def subject_matches(term: Term | str) -> Column:
    t = as_term(term)
    return (F.col("s") == F.lit(t.value)) & (F.col("s_kind") == F.lit(t.kind))


def predicate_matches(term: Term | str) -> Column:
    t = as_term(term)
    if t.kind != IRI:
        return F.lit(False)
    return F.col("p") == F.lit(t.value)


def object_matches(term: Term | str) -> Column:
    t = as_term(term)
    cond = (F.col("o") == F.lit(t.value)) & (F.col("o_kind") == F.lit(t.kind))
    if t.kind == LITERAL:
        cond = cond & F.col("o_datatype").eqNullSafe(F.lit(t.datatype)) & F.col("o_lang").eqNullSafe(F.lit(t.lang))
    return cond


# A term test maps a struct(value, kind, datatype, lang) column to a boolean column, so it stays
# an expression Catalyst can fold and push down.
TermTest = Callable[[Column], Column]


def subject_term() -> Column:
    return F.struct(F.col("s").alias("value"), F.col("s_kind").alias("kind"),
                    F.lit(None).cast("string").alias("datatype"), F.lit(None).cast("string").alias("lang"))


def predicate_term() -> Column:
    return F.struct(F.col("p").alias("value"), F.lit(IRI).alias("kind"),
                    F.lit(None).cast("string").alias("datatype"), F.lit(None).cast("string").alias("lang"))


def object_term() -> Column:
    return F.struct(F.col("o").alias("value"), F.col("o_kind").alias("kind"),
                    F.col("o_datatype").alias("datatype"), F.col("o_lang").alias("lang"))


def is_iri(term: Column) -> Column:
    return term["kind"] == F.lit(IRI)


def is_blank(term: Column) -> Column:
    return term["kind"] == F.lit(BLANK)


def is_literal(term: Column) -> Column:
    return term["kind"] == F.lit(LITERAL)


def is_variable(term: Column) -> Column:
    """A query variable. Data read from N-Triples or RDF/XML never holds one, so this folds to false."""
    return F.lit(False)


def render_term(value: Column, kind: Column, datatype: Column | None = None, lang: Column | None = None) -> Column:
    """Text form of a term: an IRI bare, a blank node as ``_:label``, a literal as ``"lex"``
    (xsd:string), ``"lex"@lang`` or ``"lex"^^datatype``. The lexical form is not re-escaped."""
    rendered = (
        F.when(kind == F.lit(IRI), value)
        .when(kind == F.lit(BLANK), F.concat(F.lit("_:"), value))
    )
    if datatype is None:
        return rendered
    quoted = F.concat(F.lit('"'), value, F.lit('"'))
    return (
        rendered
        .when(lang.isNotNull(), F.concat(quoted, F.lit("@"), lang))
        .when(datatype == F.lit(XSD_STRING), quoted)
        .otherwise(F.concat(quoted, F.lit("^^"), datatype))
    )
