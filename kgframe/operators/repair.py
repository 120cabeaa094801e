"""Literals that are not valid for their datatype, repaired where their meaning is clear."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.functions.once import with_column_once
from kgframe.functions.terms import LITERAL, XSD
from kgframe.functions.xsd import is_valid_lexical
from kgframe.operators.readings import utc_day

#: Dates as microblogs write them, such as ``Mon Apr 21 12:22:54 +0000 2025``.
POST_DATE = r"^[A-Z][a-z]{2} ([A-Z][a-z]{2}) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{2})([0-9]{2}) ([0-9]{4})\z"
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _post_date(text: Column) -> Column:
    """A microblog date as an XSD dateTime in UTC; null where it is none."""

    def seconds(date: Column) -> Column:  # such as 2025-Apr-21 12:22:54+00:00
        place = F.instr(F.lit(MONTHS), F.substring(date, 6, 3))
        month = F.when(place % 3 == 1, F.lpad(((place + 2) / 3).cast("int").cast("string"), 2, "0"))
        return F.unix_seconds(F.concat(F.substring(date, 1, 5), month, F.substring(date, 9, 100)).try_cast("timestamp"))

    def written(time: Column) -> Column:  # from the seconds, so that the session's time zone does not matter
        clock = F.pmod(time, F.lit(86400))
        parts = F.floor(clock / 3600), F.floor(clock / 60) % 60, clock % 60
        return F.when(time.isNotNull(), F.format_string("%sT%02d:%02d:%02dZ", utc_day(time).cast("string"), *parts))

    date = F.regexp_replace(text, POST_DATE, "$6-$1-$2 $3$4:$5")
    return F.when(text.rlike(POST_DATE), _with(_with(date, seconds), written))


def repaired_literals(g: DataFrame) -> DataFrame:
    """Every statement with its literal repaired where needed, ``repaired`` (whether it was) and ``valid``.

    - A boolean in other letter case becomes lower case.
    - An integer loses a decimal point with zeros only.
    - A date as microblogs write it becomes an xsd:dateTime in UTC.

    Literals that no rule mends stay as they are, with ``valid`` false.
    """
    value, datatype = F.col("o"), F.col("o_datatype")
    fine = (F.col("o_kind") != LITERAL) | is_valid_lexical(value, datatype)
    fixed = (
        F.when(datatype == XSD + "boolean", F.lower(value))
        .when(datatype.isin(XSD + "long", XSD + "unsignedLong"), F.regexp_replace(value, r"\.0+\z", ""))
        .when(datatype.isin(XSD + "date", XSD + "dateTime"), _post_date(value))
    )
    fixed_type = F.when(datatype == XSD + "date", XSD + "dateTime").otherwise(datatype)
    tried = with_column_once(with_column_once(g, "__fine", fine), "__fixed", F.when(~F.col("__fine"), F.struct(fixed.alias("o"), fixed_type.alias("o_datatype"))))
    good = F.col("__fixed.o").isNotNull() & is_valid_lexical(F.col("__fixed.o"), F.col("__fixed.o_datatype"))
    judged = with_column_once(tried, "__repaired", F.coalesce(good, F.lit(False)))
    repaired = F.col("__repaired")
    columns = [F.when(repaired, F.col(f"__fixed.{c}")).otherwise(F.col(c)).alias(c) if c in ("o", "o_datatype") else F.col(c) for c in g.columns]
    return judged.select(*columns, repaired.alias("repaired"), (F.col("__fine") | repaired).alias("valid"))
