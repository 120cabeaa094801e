"""Turn prompt, instruction and message records into one chat format with a loss mask.

Data sets name and nest the same conversation differently: a prompt beside its completion, an
instruction with an input, a list of messages. Each record is a JSON object. The paths of its fields are
hashed to a fingerprint, and the fingerprint picks one of the mappings in :data:`LAYOUTS`, which say
where each turn's role and text stand. A new layout is a new entry there, not new code.

Everything is a Spark SQL expression on one row, so formatting needs neither a shuffle nor Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.functions.once import with_column_once

#: Roles under which some data sets file the user and the assistant.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Turns:
    """One turn per (role, fields); the fields that a record has are joined by a blank line."""

    turns: tuple[tuple[str, tuple[str, ...]], ...]
    optional: tuple[str, ...] = ()

    def shapes(self) -> list[list[str]]:
        """The field paths of a record in this layout, for every choice of optional fields."""
        needed = [field for _, fields in self.turns for field in fields if field not in self.optional]
        return [sorted([*needed, *some]) for n in range(len(self.optional) + 1) for some in combinations(self.optional, n)]

    def read(self, record: Column) -> Column:
        def turn(role: str, fields: tuple[str, ...]) -> Column:
            values = [F.try_variant_get(record, f"$.{field}", "string") for field in fields]
            values = values[:1] + [F.when(value != "", value) for value in values[1:]]
            present = reduce(lambda a, b: a | b, (_holds(record, field) for field in fields))
            return F.when(present, F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *values).alias("text")))

        return F.array_compact(F.array(*[turn(*one) for one in self.turns]))


@dataclass(frozen=True)
class Messages:
    """A list of messages, each with its role and text."""

    field: str
    role: str
    text: str

    def shapes(self) -> list[list[str]]:
        return [sorted([f"{self.field}[].{self.role}", f"{self.field}[].{self.text}"])]

    def read(self, record: Column) -> Column:
        messages = F.try_variant_get(record, f"$.{self.field}", f"array<struct<`{self.role}`: string, `{self.text}`: string>>")

        def turn(message: Column) -> Column:
            role = F.coalesce(message[self.role], F.lit(""))
            known = reduce(lambda found, name: found.when(role == name, ROLE_NAMES[name]), ROLE_NAMES, F)
            return F.struct(known.otherwise(role).alias("role"), F.coalesce(message[self.text], F.lit("")).alias("text"))

        return F.transform(messages, turn)


LAYOUTS: dict[str, Turns | Messages] = {
    "completion": Turns((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), ("system",)),
    "response": Turns((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), ("system",)),
    "instruction": Turns((("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), ("system", "input")),
    "question": Turns((("user", ("question",)), ("assistant", ("answer",)))),
    "messages": Messages("messages", "role", "content"),
    "message values": Messages("messages", "from", "value"),
    "conversations": Messages("conversations", "from", "value"),
    "conversation contents": Messages("conversations", "role", "content"),
}


def _holds(record: Column, path: str) -> Column:
    """Whether a record has a field, be it null; ``list[].field`` asks for any element with it."""
    field, _, inner = path.partition("[].")
    if not inner:
        return F.try_variant_get(record, f"$.{field}", "variant").isNotNull()
    elements = F.try_variant_get(record, f"$.{field}", "array<variant>")
    return F.coalesce(F.exists(elements, lambda element: F.try_variant_get(element, f"$.{inner}", "variant").isNotNull()), F.lit(False))


def canonical_turns(records: DataFrame, record_col: str = "record", layouts: dict[str, Turns | Messages] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout``, the name of the record's layout, and ``turns``, an array of (role, text).

    ``record_col`` holds JSON objects. Fields that no layout names, such as ids and dates, are ignored.
    A missing or null text is an empty one, as is a role. ``layout`` and ``turns`` are null where the
    record is null, is not a JSON object or has a combination of fields that no layout has. Rows and
    other columns stay; existing columns of these two names are replaced.
    """
    shapes = [(name, shape) for name, layout in layouts.items() for shape in layout.shapes()]
    paths = sorted({path for _, shape in shapes for path in shape})
    parsed = with_column_once(records, "__record", F.try_parse_json(record_col))
    record = F.col("__record")
    held = F.array_compact(F.array(*[F.when(_holds(record, path), F.lit(path)) for path in paths]))
    marked = with_column_once(parsed, "__fields", F.xxhash64(held))
    layout, turns = F, F
    for name, shape in shapes:
        found = F.col("__fields") == F.xxhash64(F.array(*[F.lit(path) for path in shape]))
        layout, turns = layout.when(found, F.lit(name)), turns.when(found, layouts[name].read(record))
    others = [F.col(c) for c in records.columns if c not in ("layout", "turns")]
    return marked.select(*others, layout.alias("layout"), turns.alias("turns"))


def escape(text: Column) -> Column:
    """``text`` with a backslash put into every turn mark that it holds, so that none is left.

    Marks that already have backslashes get one more, which makes the change reversible.
    """
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<$1\\$2")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\(/?turn)", "<$1$2")


def chat_pieces(turns: Column, trained: str = "assistant") -> Column:
    """The formatted chat as an array of (text, loss); the texts joined are the chat.

    A turn is ``<turn ROLE>``, a line break, the escaped text, ``</turn>`` and a line break. ``loss`` is
    true for the texts of the ``trained`` role and for nothing else. Null turns give null.
    """

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit("<turn "), F.url_encode(turn["role"]), F.lit(">\n"))
        return F.array(
            piece(head, F.lit(False)), piece(escape(turn["text"]), turn["role"] == trained), piece(F.lit("</turn>\n"), F.lit(False))
        )

    return F.flatten(F.transform(turns, pieces))


def chat_text(pieces: Column) -> Column:
    """The formatted chat of :func:`chat_pieces`."""
    return F.array_join(F.transform(pieces, lambda piece: piece["text"]), "")


def loss_text(pieces: Column) -> Column:
    """What the loss mask of :func:`chat_pieces` covers, unescaped."""
    return F.array_join(F.transform(F.filter(pieces, lambda piece: piece["loss"]), lambda piece: unescape(piece["text"])), "")


def read_turns(chat: Column) -> Column:
    """The turns of a formatted chat, as an array of (role, text)."""

    def turn(part: Column) -> Column:
        head = F.substring_index(part, ">\n", 1)
        text = F.substring(part, F.length(head) + 3, F.length(part))
        role = F.url_decode(F.substring(head, F.lit(len("<turn ") + 1), F.length(head)))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(chat, "</turn>\n", -1), lambda part: part != ""), turn)


def gather_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation from one row per turn: (id, turns), with turns as an array of (role, text).

    Turns are in order of ``turn_col``, then role, then text; repeated rows repeat. Null roles and texts
    are empty.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    gathered = rows.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
