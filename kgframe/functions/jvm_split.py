"""Java ``String.split`` semantics as Spark column expressions.

Java's split (limit 0) differs from Spark's ``split``: an empty input gives one empty element, an
input of only delimiters gives none, and trailing empty elements are dropped while leading and
inner ones are kept. Spark's ``split`` keeps trailing empty elements, so they are trimmed first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def jvm_split(text: Column, delimiter: str) -> Column:
    """Split ``text`` on the literal ``delimiter`` with Java's rules; null stays null."""
    quoted = re.escape(delimiter)
    trimmed = F.regexp_replace(text, F.lit(f"(?:{quoted})+\\z"), F.lit(""))
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, quoted, -1))
    )
