"""Formatting of conversations as training text, from a declarative template.

A template gives each role the marks around its text and whether the text is
learned.  All marks begin with ``[`` or ``<``; inside texts a backslash is put
after each of these characters and after each backslash, so no text can imitate a
mark and the original can be read back.  A finite-state machine over the roles tells
where a conversation breaks the order of turns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """Marks around a role's text, the roles that may follow, and whether the text is learned."""

    opening: str
    closing: str
    then: tuple[str, ...]
    learned: bool = False


TEMPLATE = {
    "system": Turn("[SYSTEM]", "[/SYSTEM]", ("user",)),
    "user": Turn("[INST]", "[/INST]", ("assistant",)),
    "assistant": Turn("[REPLY]", "</s>", ("user",), learned=True),
}
FIRST = ("system", "user")
#: Any other role: its name stands between the first two marks.
OTHER = ("[ROLE]", "[/ROLE]", "</s>")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\[<\\])\\", "$1")


def format_conversations(turns: DataFrame, template: dict[str, Turn] = TEMPLATE) -> DataFrame:
    """``(conv_id, segments, first_error)`` from ``conv_id, turn, role, text``.

    ``segments`` is an array of ``(text, loss)``: marks and texts in the order of
    ``turn`` (ties by role, then text), with ``loss`` true for the texts to learn.
    ``first_error`` is the 1-based place of the first turn whose role may not stand
    there, null if all do.  Null roles and texts count as empty; a role that the
    template lacks is written by name and is always out of order.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segments(t: Column) -> Column:
        opening, closing, learned = F.concat(F.lit(OTHER[0]), escape(t.role), F.lit(OTHER[1])), F.lit(OTHER[2]), F.lit(False)
        for name, own in template.items():
            here = t.role == name
            opening = F.when(here, own.opening).otherwise(opening)
            closing = F.when(here, own.closing).otherwise(closing)
            learned = F.when(here, own.learned).otherwise(learned)
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(opening, F.lit(False)), piece(escape(t.text), learned), piece(closing, F.lit(False)))

    def misplaced(t: Column, i: Column) -> Column:
        before = F.get("turns", F.greatest(i - 1, F.lit(0))).role
        allowed = F.when(i == 0, t.role.isin(*FIRST))
        for name, own in template.items():
            allowed = allowed.when(before == name, t.role.isin(*own.then))
        return F.when(allowed.otherwise(False), None).otherwise(i + 1)

    return talks.select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), F.array_min(F.transform("turns", misplaced)).alias("first_error")
    )


def formatted_text(segments: str = "segments") -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(text: Column, template: dict[str, Turn] = TEMPLATE) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, read back from its text alone."""
    openings = [OTHER[0], *(t.opening for t in template.values())]
    start = "(?=" + "|".join(re.escape(o) for o in openings) + ")"

    def inner(piece: Column, opening: str, closing: str) -> Column:
        return unescape(F.substring(piece, F.lit(len(opening) + 1), F.char_length(piece) - len(opening) - len(closing)))

    def turn(piece: Column) -> Column:
        name = F.substring_index(F.substring(piece, F.lit(len(OTHER[0]) + 1), F.char_length(piece)), OTHER[1], 1)
        rest = F.substring(piece, F.char_length(name) + len(OTHER[0]) + len(OTHER[1]) + 1, F.char_length(piece))
        role, text = unescape(name), inner(rest, "", OTHER[2])
        for known, own in template.items():
            here = F.startswith(piece, F.lit(own.opening))
            role = F.when(here, known).otherwise(role)
            text = F.when(here, inner(piece, own.opening, own.closing)).otherwise(text)
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.split(text, start), turn)


def learned_text(segments: str = "segments") -> Column:
    """All text to learn, as it was before formatting, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")
