"""Graph queries of several triple patterns that share variables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.functions.terms import BLANK, TRIPLE_COLUMNS, Term, object_term, predicate_term, subject_term
from kgframe.operators.graph import pattern_condition
from kgframe.session import store


@dataclass(frozen=True)
class Var:
    """A variable of a graph query; the same name stands for the same term in every pattern."""

    name: str


Pattern = tuple[Term | str | Var, Term | str | Var, Term | str | Var]


def _variables(pattern: Pattern) -> dict[str, list[Column]]:
    """The terms that each variable of a pattern stands for in the current triple."""
    found: dict[str, list[Column]] = {}
    for part, term in zip(pattern, (subject_term(), predicate_term(), object_term())):
        if isinstance(part, Var):
            found.setdefault(part.name, []).append(term)
    return found


def _condition(pattern: Pattern) -> Column:
    """Whether the current triple matches: constants are equal, and so are places of one variable."""
    bound = pattern_condition(*[None if isinstance(part, Var) else part for part in pattern])
    equal = [a == b for terms in _variables(pattern).values() for a, b in zip(terms, terms[1:])]
    return reduce(lambda a, b: a & b, equal, bound)


def join_order(patterns: list[Pattern], sizes: list[int]) -> list[int]:
    """Patterns by number: the smallest first, then always the smallest that shares a variable with
    those before it. Patterns that share none would have to be multiplied, which is an error."""
    names = [set(_variables(pattern)) for pattern in patterns]
    order, bound, left = [], set(), set(range(len(patterns)))
    while left:
        linked = [i for i in left if not order or names[i] & bound]
        if not linked:
            raise ValueError(f"no variable links {patterns[min(left)]} with the other patterns")
        nearest = min(linked, key=lambda i: (sizes[i], i))
        order.append(nearest)
        bound |= names[nearest]
        left.remove(nearest)
    return order


def match_patterns(g: DataFrame, patterns: list[Pattern]) -> DataFrame:
    """One row per solution: a term for every variable that makes all patterns triples of the graph.

    Each variable is a column, a struct of value, kind, datatype and lang; terms are equal when all four
    are. The graph counts as a set, so repeated statements add no solutions. The order of the patterns
    does not matter: one pass over the graph keeps and counts the triples that match any of them, and the
    joins start from the rarest pattern. Each join is on shared variables.
    """
    if not patterns or not all(_variables(pattern) for pattern in patterns):
        raise ValueError("every pattern needs a variable")
    conditions = [_condition(pattern) for pattern in patterns]
    join_order(patterns, [0] * len(patterns))  # fails before any work is done
    matching = store(g.where(reduce(lambda a, b: a | b, conditions)).select(*TRIPLE_COLUMNS), "matching")
    sizes = matching.agg(*[F.count_if(condition) for condition in conditions]).first()
    solutions = None
    for i in join_order(patterns, list(sizes)):
        terms = {name: same[0] for name, same in _variables(patterns[i]).items()}
        matches = matching.where(conditions[i]).select(*[term.alias(name) for name, term in terms.items()]).distinct()
        if solutions is None:
            solutions = matches
        else:
            solutions = solutions.join(matches, [name for name in matches.columns if name in solutions.columns])
    return solutions


def term_text(term: Column) -> Column:
    """An IRI, a blank node's label after ``_:``, or a literal's lexical form."""
    return F.when(term["kind"] == BLANK, F.concat(F.lit("_:"), term["value"])).otherwise(term["value"])
