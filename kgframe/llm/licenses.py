"""Find licences in texts: notice phrases and licence tags with expressions.

An Aho-Corasick automaton looks for all phrases in one pass over the text's words. Where it meets a
licence tag (``SPDX-License-Identifier: MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``), a
shunting-yard parser evaluates the expression that follows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are runs of digits, letters a-z (upper case folded) and bytes beyond ASCII.
_WORD_BYTES = set(range(0x30, 0x3A)) | set(range(0x61, 0x7B)) | set(range(0x80, 0x100))
_FOLD = bytes(c if c in _WORD_BYTES else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))

#: Notices whose places are counted, with the label that each gives.
NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Further phrases that give a label.
OTHER_PHRASES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

#: How freely a text under a licence may be reused, from 0 to 1; 0.5 for licences not listed.
FREEDOM = {
    "mit": 1.0, "apache-2": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "mpl": 0.7, "lgpl": 0.6,
    "cc-by-sa": 0.6, "gpl-2": 0.5, "gpl-3": 0.5, "agpl": 0.4, "cc-by-nc": 0.2, "all-rights-reserved": 0.0,
}

# Identifiers in expressions that have a label of their own here; others are used in lower case.
_IDENTIFIER = [
    (re.compile(r"apache-2(\.0)?$"), "apache-2"), (re.compile(r"bsd-\d-clause.*$"), "bsd"), (re.compile(r"gpl-2.*$"), "gpl-2"),
    (re.compile(r"gpl-3.*$"), "gpl-3"), (re.compile(r"lgpl-.*$"), "lgpl"), (re.compile(r"agpl-.*$"), "agpl"), (re.compile(r"mpl-.*$"), "mpl"),
    (re.compile(r"cc-by-nc-.*$"), "cc-by-nc"), (re.compile(r"cc-by-sa-.*$"), "cc-by-sa"), (re.compile(r"cc0-.*$"), "cc0"),
]
_TOKEN = re.compile(rb"(?:\s|\xC2\xA0)*([()]|[A-Za-z0-9.+:-]+)")
_TAG_END = re.compile(rb"[ \t:]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def _label(identifier: str) -> str:
    name = identifier.lower()
    return next((label for pattern, label in _IDENTIFIER if pattern.match(name)), name)


def evaluate_expression(text: bytes, at: int = 0, end: int | None = None) -> tuple[set[str], float] | None:
    """Labels named in the licence expression that starts at ``at`` and the freedom it grants.

    OR lets the reader choose (the freer side counts), AND demands both (the stricter side counts),
    WITH adds an exception to the licence on its left. WITH binds tightest, then AND, then OR. The
    expression ends where the next token cannot continue it, at another tag or at ``end``. None if there is
    no valid expression.
    """
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        name, right, left = operators.pop(), values.pop(), values.pop()
        if name == "with":
            values.append(left)
        else:
            values.append((left[0] | right[0], (max if name == "or" else min)(left[1], right[1])))

    operand = True  # whether an identifier or an opening bracket must follow
    while m := _TOKEN.match(text, at, len(text) if end is None else end):
        token = m[1].decode().lower()
        if token.startswith(TAG.replace(" ", "-")):
            break
        if operand and token == "(":
            operators.append(token)
        elif operand and token != ")" and token not in _BINDS:
            label = _label(token)
            values.append(({label}, FREEDOM.get(label, 0.5)))
            operand = False
        elif not operand and token in _BINDS:
            while operators and operators[-1] != "(" and _BINDS[operators[-1]] >= _BINDS[token]:
                apply()
            operators.append(token)
            operand = True
        elif not operand and token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
        at = m.end()
    if operand or "(" in operators:
        return None
    while operators:
        apply()
    return values[0]


def phrase_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*NOTICES, *OTHER_PHRASES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """(words, notice places, first and last word of a notice, notice labels, all labels, score)."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    folded = raw.translate(_FOLD)  # as long as the raw bytes
    words = folded.split()
    # One character per byte, so that characters count bytes.
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    places, base, labels, freedom = [], set(), set(), []
    found = [(end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(line)]
    # The number of the word at which each phrase starts: one per space before it.
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 0x20) if found else None
    numbers = np.searchsorted(spaces, [begin for begin, _ in found]).tolist() if found else []
    if any(phrase == TAG for _, phrase in found):
        solid = np.frombuffer(folded, np.uint8) != 0x20
        word_ends = np.flatnonzero(solid & ~np.r_[solid[1:], False]) + 1
        line_ends = np.r_[np.flatnonzero(np.frombuffer(raw, np.uint8) == 0x0A), len(raw)]
    for number, (_, phrase) in zip(numbers, found):
        if phrase == TAG:
            # The expression follows the tag's last word, on the same line.
            begin = int(word_ends[number + len(TAG.split()) - 1])
            line_end = int(line_ends[np.searchsorted(line_ends, begin)])
            if expression := evaluate_expression(raw, _TAG_END.match(raw, begin).end(), line_end):
                labels |= expression[0]
                freedom.append(expression[1])
            continue
        label = NOTICES.get(phrase) or OTHER_PHRASES[phrase]
        labels.add(label)
        freedom.append(FREEDOM[label])
        if phrase in NOTICES:
            places.append(number)
            base.add(label)
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), min(freedom, default=0.0)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every text.

    Returns the id column, ``n_words``, ``n_notices`` (places of the phrases in ``NOTICES``),
    ``first_word`` and ``last_word`` (smallest and largest word number at which one starts, else
    null), ``notice_labels``, ``labels`` (also those of ``OTHER_PHRASES`` and of licence tags; both
    sorted and joined by commas) and ``score``: how freely the text may be reused under everything
    found, 0 if nothing was found. A null text counts as empty. Every row gives one row.
    """
    fields = "n_words long, n_notices long, first_word long, last_word long, notice_labels string, labels string, score double"
    names = [field.split()[0] for field in fields.split(", ")]

    @F.pandas_udf(fields)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = phrase_automaton()
        for texts in batches:
            found = pd.DataFrame([scan_text(text, automaton) for text in texts], columns=names)
            yield found.astype({"first_word": "Int64", "last_word": "Int64", "notice_labels": object, "labels": object})

    return docs.select(F.col(id_col), scan(F.col(text_col)).alias("found")).select(id_col, "found.*")
