"""Typed access to JSON text through Spark's VARIANT type.

``from_json`` is lenient: it turns a number into a string for a string field and accepts missing
fields. Parsing into a VARIANT keeps each value's JSON type, so checks such as "imei is a string"
or "timestamp is an integer" are exact, and all of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))$"


# Follows the text in a list, to show that the text was one whole JSON value.
_END = "\u2403"


def parse(text: Column) -> Column:
    """JSON text as a VARIANT; null when the text is not exactly one complete JSON value.

    The parser stops after the first value and ignores what follows. So the text is parsed as the
    first element of a list: only if it is a single value does the end mark come second.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = F.filter(F.array(listed), lambda v: F.try_variant_get(v, "$[1]", "string") == F.lit(_END))
    return F.try_variant_get(F.get(whole, F.lit(0)), "$[0]", "variant")


def type_of(value: Column) -> Column:
    """JSON type of a VARIANT: ``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``BIGINT``, ``VOID`` (null)..."""
    return F.schema_of_variant(value)


def field(value: Column, path: str) -> Column:
    """The VARIANT at a JSON path; null when absent."""
    return F.try_variant_get(value, path, "variant")


# type_of() of an object or array works out the types of all that it holds. A cast looks at the outside only.


def is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def is_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>").isNotNull()


def is_string(value: Column) -> Column:
    return F.coalesce(type_of(value) == F.lit("STRING"), F.lit(False))


def is_integer(value: Column) -> Column:
    return F.coalesce(type_of(value).rlike(INTEGER_TYPES) & F.try_variant_get(value, "$", "bigint").isNotNull(), F.lit(False))


def is_number(value: Column) -> Column:
    return F.coalesce(type_of(value).rlike(NUMBER_TYPES), F.lit(False))


def string_at(value: Column, path: str) -> Column:
    """The string at a JSON path; null when absent, null or not a string."""
    v = field(value, path)
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))

