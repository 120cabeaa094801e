"""A plain-Python N-Triples line parser used as the brute-force check of the Spark reader.

It walks each line character by character following the W3C grammar, independently of the
regular expression the library uses.
"""

from __future__ import annotations

import re

XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"
RDF_LANGSTRING = "http://www.w3.org/1999/02/22-rdf-syntax-ns#langString"

_IRI_BAD = set('<>"{}|^`\\') | {chr(c) for c in range(0x21)}
_ESC = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}
_PN_BASE = re.compile(
    "[A-Za-zÀ-ÖØ-öø-˿Ͱ-ͽͿ-῿‌-‍"
    "⁰-↏Ⰰ-⿯、-퟿豈-﷏ﷰ-�\U00010000-\U000EFFFF]"
)


def _pn_chars_u(c):
    return bool(_PN_BASE.match(c)) or c in "_:"


def _pn_chars(c):
    return _pn_chars_u(c) or c == "-" or c.isdigit() and c.isascii() or c == "·" or "̀" <= c <= "ͯ" or "‿" <= c <= "⁀"


class _Bad(Exception):
    pass


def _ws(s, i):
    while i < len(s) and s[i] in " \t":
        i += 1
    return i


def _iri(s, i):
    if i >= len(s) or s[i] != "<":
        raise _Bad
    j = i + 1
    while j < len(s) and s[j] != ">":
        if s[j] == "\\":
            if s[j + 1:j + 2] == "u" and re.fullmatch(r"[0-9A-Fa-f]{4}", s[j + 2:j + 6]):
                j += 6
                continue
            if s[j + 1:j + 2] == "U" and re.fullmatch(r"[0-9A-Fa-f]{8}", s[j + 2:j + 10]):
                j += 10
                continue
            raise _Bad
        if s[j] in _IRI_BAD:
            raise _Bad
        j += 1
    if j >= len(s):
        raise _Bad
    return s[i + 1:j], j + 1


def _blank(s, i):
    if s[i:i + 2] != "_:":
        raise _Bad
    j = i + 2
    if j >= len(s) or not (_pn_chars_u(s[j]) or s[j].isascii() and s[j].isdigit()):
        raise _Bad
    j += 1
    while j < len(s) and (_pn_chars(s[j]) or s[j] == "."):
        j += 1
    while s[j - 1] == ".":
        j -= 1
    return s[i + 2:j], j


def _literal(s, i):
    j = i + 1
    out = []
    while True:
        if j >= len(s) or s[j] in "\r\n":
            raise _Bad
        c = s[j]
        if c == '"':
            break
        if c == "\\":
            n = s[j + 1:j + 2]
            if n in _ESC:
                out.append(_ESC[n])
                j += 2
            elif n == "u" and re.fullmatch(r"[0-9A-Fa-f]{4}", s[j + 2:j + 6]):
                code = int(s[j + 2:j + 6], 16)
                if 0xD800 <= code <= 0xDBFF and s[j + 6:j + 8] == "\\u" and re.fullmatch(r"[dD][c-fC-F][0-9A-Fa-f]{2}", s[j + 8:j + 12]):
                    low = int(s[j + 8:j + 12], 16)
                    out.append(chr(0x10000 + ((code - 0xD800) << 10) + (low - 0xDC00)))
                    j += 12
                else:
                    out.append("�" if 0xD800 <= code <= 0xDFFF else chr(code))
                    j += 6
            elif n == "U" and re.fullmatch(r"[0-9A-Fa-f]{8}", s[j + 2:j + 10]):
                code = int(s[j + 2:j + 10], 16)
                out.append("�" if code > 0x10FFFF or 0xD800 <= code <= 0xDFFF else chr(code))
                j += 10
            else:
                raise _Bad
        else:
            out.append(c)
            j += 1
    j += 1
    dt, lang = None, None
    if s[j:j + 2] == "^^":
        dt, j = _iri(s, j + 2)
    elif s[j:j + 1] == "@":
        m = re.match(r"@([a-zA-Z]+(?:-[a-zA-Z0-9]+)*)", s[j:])
        if not m:
            raise _Bad
        lang = m.group(1).lower()
        j += m.end()
    if lang:
        return ("".join(out), "literal", RDF_LANGSTRING, lang), j
    return ("".join(out), "literal", dt or XSD_STRING, None), j


def parse_line(line: str):
    """``("statement", triple)``, ``("skipped", None)`` or ``("malformed", None)``."""
    s = line.rstrip("\r")
    if re.fullmatch(r"[ \t]*(#[^\n]*)?", s):
        return "skipped", None
    try:
        i = _ws(s, 0)
        if s[i:i + 1] == "<":
            subj, i = _iri(s, i)
            sk = "iri"
        else:
            subj, i = _blank(s, i)
            sk = "blank"
        i = _ws(s, i)
        pred, i = _iri(s, i)
        i = _ws(s, i)
        if s[i:i + 1] == "<":
            o, i = _iri(s, i)
            obj = (o, "iri", None, None)
        elif s[i:i + 2] == "_:":
            o, i = _blank(s, i)
            obj = (o, "blank", None, None)
        elif s[i:i + 1] == '"':
            obj, i = _literal(s, i)
        else:
            raise _Bad
        i = _ws(s, i)
        if s[i:i + 1] != ".":
            raise _Bad
        i = _ws(s, i + 1)
        if i < len(s) and s[i] != "#":
            raise _Bad
        return "statement", (subj, sk, pred, *obj)
    except (_Bad, IndexError):
        return "malformed", None
