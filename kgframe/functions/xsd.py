"""Lexical spaces of XSD datatypes as column tests, and conversions of literal text to Spark types.

Surrounding white space makes a non-string value invalid, so every test anchors its pattern and no
conversion trims.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kgframe.functions.terms import XSD

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
UNSIGNED_PATTERN = r"^\+?[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"
DOUBLE_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?INF|NaN)\z"
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMEZONE = r"(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}" + TIMEZONE + r"?\z"
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?" + TIMEZONE + r"?\z"
LANGUAGE_PATTERN = r"^[a-zA-Z]{1,8}(-[a-zA-Z0-9]{1,8})*\z"
UNSIGNED_LONG_MAX = "18446744073709551615"


def to_long(text: Column) -> Column:
    """Optionally signed integer text as BIGINT; null when not an integer or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def to_unsigned(text: Column) -> Column:
    """Digits as DECIMAL(20,0); null unless the text is digits only."""
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("decimal(20,0)"))


def to_double(text: Column) -> Column:
    """Decimal or exponent notation as DOUBLE; null for anything else, NaN and INF included."""
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def to_boolean(text: Column) -> Column:
    """``true``/``1`` to true, ``false``/``0`` to false, anything else to null."""
    return F.when(text.isin("true", "1"), F.lit(True)).when(text.isin("false", "0"), F.lit(False))


def to_iso_date(text: Column) -> Column:
    """``YYYY-MM-DD`` as DATE when it is a real date; null otherwise."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def _real_date(text: Column) -> Column:
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()


def is_valid_lexical(value: Column, datatype: Column) -> Column:
    """True when ``value`` lies in the lexical space of ``datatype``; types without a rule pass."""
    unsigned = F.when(value.rlike(UNSIGNED_PATTERN), value.try_cast("decimal(38,0)"))
    return (
        F.when(datatype == F.lit(XSD + "long"), to_long(value).isNotNull())
        .when(datatype == F.lit(XSD + "unsignedLong"),
              F.coalesce(unsigned <= F.lit(UNSIGNED_LONG_MAX).cast("decimal(38,0)"), F.lit(False)))
        .when(datatype == F.lit(XSD + "double"), value.rlike(DOUBLE_PATTERN))
        .when(datatype == F.lit(XSD + "boolean"), value.isin("true", "false", "1", "0"))
        .when(datatype == F.lit(XSD + "date"), value.rlike(DATE_PATTERN) & _real_date(value))
        .when(datatype == F.lit(XSD + "dateTime"), value.rlike(DATETIME_PATTERN) & _real_date(value))
        .when(datatype == F.lit(XSD + "language"), value.rlike(LANGUAGE_PATTERN))
        .when(datatype == F.lit(XSD + "normalizedString"), ~value.rlike("[\r\n\t]"))
        .otherwise(F.lit(True))
    )
