"""The W3C N-Triples statement grammar as Java regular expressions, and escape decoding as columns.

Patterns use possessive quantifiers: Java runs a possessive repetition as a loop rather than a
recursion, so a literal tens of thousands of characters long cannot overflow the task's stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes of the N-Triples grammar (RDF 1.1 N-Triples, productions 157s-166s).
PN_CHARS_BASE = (
    r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C-\u200D"
    r"\u2070-\u218F\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\x{10000}-\x{EFFFF}"
)
PN_CHARS_U = PN_CHARS_BASE + r"_:"
PN_CHARS = PN_CHARS_U + r"\-0-9\u00B7\u0300-\u036F\u203F-\u2040"

UCHAR = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}"
ECHAR = r"\\[tbnrf\"'\\]"
IRIREF = r"<(?:[^\x00-\x20<>\"{}|^`\\]++|" + UCHAR + r")*+>"
BLANK_NODE_LABEL = r"_:[" + PN_CHARS_U + r"0-9](?:[" + PN_CHARS + r".]*[" + PN_CHARS + r"])?"
STRING_LITERAL_QUOTE = r"\"((?:[^\"\\\r\n]++|" + ECHAR + "|" + UCHAR + r")*+)\""
LANGTAG = r"@[a-zA-Z]++(?:-[a-zA-Z0-9]++)*+"
WS = r"[ \t]*+"

# Groups: 1 subject, 2 predicate, 3 whole object, 4 lexical form, 5 datatype with its <>, 6 @language.
STATEMENT = (
    r"^" + WS
    + r"(" + IRIREF + r"|" + BLANK_NODE_LABEL + r")" + WS
    + r"(" + IRIREF + r")" + WS
    + r"(" + IRIREF + r"|" + BLANK_NODE_LABEL + r"|" + STRING_LITERAL_QUOTE
    + r"(?:\^\^(" + IRIREF + r")|(" + LANGTAG + r"))?)" + WS
    + r"\." + WS + r"(?:#[^\n]*+)?\r*+\z"
)

# Lines that hold no statement and are not errors: empty, white space only, or a comment.
SKIPPABLE = r"^[ \t]*+(?:#[^\n]*+)?\r*+\z"

# A statement line rewritten to its groups, each preceded by a line feed. No group can hold a raw
# line feed, so the feed is a safe separator, and only rewritten lines start with one.
STATEMENT_PARTS = "\n$1\n$2\n$3\n$4\n$5\n$6"

# Pieces of a lexical form: a surrogate pair written as two \u escapes, one \u or \U escape, a
# one-character escape, or a run of ordinary characters.
_ESCAPE_PIECE = (
    r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
    r"|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\.|[^\\]++"
)

# One-character escapes of N-Triples string literals (ECHAR) and what they stand for.
_SINGLE_ESCAPES = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}

REPLACEMENT_CHARACTER = "\ufffd"


def _decode_piece(piece: Column) -> Column:
    marker = F.substring(piece, 2, 1)
    hex4 = F.substring(piece, 3, 4)
    hex8 = F.substring(piece, 3, 8)
    code4 = F.conv(hex4, 16, 10).cast("long")
    code8 = F.conv(hex8, 16, 10).cast("long")
    surrogate4 = code4.between(0xD800, 0xDFFF)
    invalid8 = (code8 > 0x10FFFF) | code8.between(0xD800, 0xDFFF)
    decoded = F.when(F.substring(piece, 1, 1) != F.lit("\\"), piece)
    decoded = decoded.when(
        F.length(piece) == 12,
        F.decode(F.unhex(F.concat(hex4, F.substring(piece, 9, 4))), "UTF-16BE"),
    )
    decoded = decoded.when((marker == F.lit("u")) & surrogate4, F.lit(REPLACEMENT_CHARACTER))
    decoded = decoded.when(marker == F.lit("u"), F.decode(F.unhex(hex4), "UTF-16BE"))
    decoded = decoded.when((marker == F.lit("U")) & invalid8, F.lit(REPLACEMENT_CHARACTER))
    decoded = decoded.when(marker == F.lit("U"), F.decode(F.unhex(hex8), "UTF-32"))
    for escape, char in _SINGLE_ESCAPES.items():
        decoded = decoded.when(marker == F.lit(escape), F.lit(char))
    return decoded.otherwise(marker)


def decode_escapes(text: Column) -> Column:
    """Decode N-Triples string escapes (``\\t \\b \\n \\r \\f \\" \\' \\\\ \\uXXXX \\UXXXXXXXX``).

    Text without a backslash is returned as is, so the array work runs only for the few literals
    that hold escapes. An escaped backslash followed by ``n`` stays a backslash and an ``n``.
    """
    pieces = F.regexp_extract_all(text, F.lit(_ESCAPE_PIECE), F.lit(0))
    decoded = F.array_join(F.transform(pieces, _decode_piece), "")
    return F.when(F.instr(text, "\\") > 0, decoded).otherwise(text)
