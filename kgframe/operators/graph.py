"""Triple-pattern matching, term-kind filters and projections over a triple DataFrame.

All functions return lazy DataFrames whose conditions are plain column expressions, so Catalyst
pushes them into a Parquet scan of a stored triple table and folds impossible tests away.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.functions.terms import (
    TRIPLE_COLUMNS,
    Term,
    TermTest,
    object_matches,
    object_term,
    predicate_matches,
    predicate_term,
    render_term,
    subject_matches,
    subject_term,
)


def pattern_condition(s: Term | str | None = None, p: Term | str | None = None, o: Term | str | None = None) -> Column:
    """The condition of a triple pattern; ``None`` is a wildcard and bound positions are ANDed."""
    conds = []
    if s is not None:
        conds.append(subject_matches(s))
    if p is not None:
        conds.append(predicate_matches(p))
    if o is not None:
        conds.append(object_matches(o))
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def find(g: DataFrame, s: Term | str | None = None, p: Term | str | None = None, o: Term | str | None = None) -> DataFrame:
    """Statements matching one triple pattern. All wildcards return the whole bag, repeats kept."""
    if s is None and p is None and o is None:
        return g
    return g.where(pattern_condition(s, p, o))


def find_by_subject(g: DataFrame, term: Term | str) -> DataFrame:
    """All statements about one resource (a blank node with the same label does not match an IRI)."""
    return g.where(subject_matches(term))


def find_by_predicate(g: DataFrame, term: Term | str) -> DataFrame:
    """All statements that use one property."""
    return g.where(predicate_matches(term))


def find_by_object(g: DataFrame, term: Term | str) -> DataFrame:
    """All statements that point at one term; ``<iri>`` and ``iri`` are the same IRI."""
    return g.where(object_matches(term))


def exclude_subject(g: DataFrame, term: Term | str) -> DataFrame:
    """Statements except those about one subject. A non-IRI never equals an IRI, so it is kept."""
    return g.where(~subject_matches(term))


def exclude_object(g: DataFrame, term: Term | str) -> DataFrame:
    """Statements except those pointing at one object."""
    return g.where(~object_matches(term))


def filter_subjects(g: DataFrame, test: TermTest) -> DataFrame:
    """Whole statements whose subject passes a term test."""
    return g.where(test(subject_term()))


def filter_predicates(g: DataFrame, test: TermTest) -> DataFrame:
    """Whole statements whose predicate passes a term test."""
    return g.where(test(predicate_term()))


def filter_objects(g: DataFrame, test: TermTest) -> DataFrame:
    """Whole statements whose object passes a term test."""
    return g.where(test(object_term()))


def subjects(g: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The subject of every statement, repeats kept."""
    return g.select(*(keep or []), "s", "s_kind")


def predicates(g: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The predicate of every statement, repeats kept."""
    return g.select(*(keep or []), "p")


def distinct_matches(g: DataFrame, s: Term | str | None = None, p: Term | str | None = None, o: Term | str | None = None) -> DataFrame:
    """Distinct whole triples among a pattern's matches (nulls compare equal)."""
    return find(g, s, p, o).select(*TRIPLE_COLUMNS).distinct()


def format_triple_text() -> Column:
    """``subject -- predicate -- object`` text of the current row's triple."""
    return F.concat_ws(
        " -- ",
        render_term(F.col("s"), F.col("s_kind")),
        F.col("p"),
        render_term(F.col("o"), F.col("o_kind"), F.col("o_datatype"), F.col("o_lang")),
    )


def format_triples(g: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each statement rendered as ``S -- P -- O`` in a ``text`` column."""
    return g.select(*(keep or []), format_triple_text().alias("text"))
