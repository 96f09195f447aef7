"""Column expressions that parse adjacency lines.

A link line reads ``SRC: DST DST ...``.  Everything here is a built-in Spark
expression, so parsing runs inside whole-stage code generation on the
executors and never leaves the JVM.

The rule, in full:

* a line that is empty or holds only spaces is *blank* and is skipped;
* the source is the text before the first colon (the whole line when there is
  no colon), with spaces trimmed; nothing there is an ``empty_source``;
* the targets are the tokens between the first and the second colon, split on
  single spaces with empty tokens dropped; text after a second colon is
  ignored;
* every id must be an optional ``+`` or ``-`` followed by ASCII digits, within
  the signed 64-bit range; a tab is not a separator.  A bad source id gives
  ``bad_source``, a bad target id ``bad_target``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = "blank"
MALFORMED = "malformed"
PARSED = "parsed"

EMPTY_SOURCE = "empty_source"
BAD_SOURCE = "bad_source"
BAD_TARGET = "bad_target"

# One id token: an optional sign, then ASCII digits (\z, as $ also matches before a final line end).
_ID_TOKEN = r"^[+-]?[0-9]+\z"
# A target field is malformed when it holds a character that can be in no
# token, a sign that is not followed by a digit, or a sign inside a token.
# The pattern never repeats a group, so it scans a 60 kB line in linear time
# without deep regex recursion.
_BAD_TARGET_FIELD = r"[^0-9+ -]|[+-](?![0-9])|[0-9+-][+-]"
# Digit runs long enough to overflow a signed 64-bit id.
_LONG_DIGIT_RUN = r"[0-9]{19}"


def is_blank(line: Column) -> Column:
    """True for an empty line or a line of spaces only."""
    return line.rlike(r"^ *\z")


def source_text(line: Column) -> Column:
    """Text before the first colon (the whole line without one), spaces trimmed."""
    return F.trim(F.split(line, ":", 2).getItem(0), F.lit(" "))


def target_text(line: Column) -> Column:
    """Text between the first and the second colon; '' when there is no colon."""
    return F.coalesce(F.get(F.split(line, ":", 3), 1), F.lit(""))


def parse_id(token: Column) -> Column:
    """The id a token spells, or null when it is not a valid 64-bit id."""
    return F.when(token.rlike(_ID_TOKEN), token.try_cast("bigint"))


def target_ids(targets: Column) -> Column:
    """Target ids in line order, duplicates kept; null entries mark bad tokens.

    The trimmed text is split on runs of spaces (on single spaces, the fast
    path, when it holds no double space) and the token array is cast as a
    whole, which stays inside generated code (no per-element lambda).
    """
    trimmed = F.trim(targets, F.lit(" "))
    tokens = F.when(trimmed.contains("  "), F.split(trimmed, " +")).otherwise(F.split(trimmed, " "))
    return F.when(trimmed == F.lit(""), F.array().cast("array<bigint>")).otherwise(
        tokens.try_cast("array<bigint>")
    )


def targets_malformed(targets: Column, ids: Column) -> Column:
    """True when some target token is not a valid id (shape or 64-bit range).

    Only a run of 19 or more digits can leave the 64-bit range, so the
    per-element null test runs for such lines alone.
    """
    return targets.rlike(_BAD_TARGET_FIELD) | (
        targets.rlike(_LONG_DIGIT_RUN) & F.exists(ids, lambda x: x.isNull())
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``status``, ``reason``, ``src`` and ``dsts`` for the link line in ``line``.

    ``status`` is one of ``blank``, ``malformed`` or ``parsed``; ``reason`` is
    set for malformed lines only; ``src`` and ``dsts`` for parsed lines only.

    Each step is a projection of its own.  In a single one, every column would split the
    line and read its ids again for each mention of the others.
    """
    line, source, targets = F.col("line"), F.col("__source"), F.col("__targets")
    kept = [c for c in lines.columns if c not in ("status", "reason", "src", "dsts")]
    texts = lines.select(*kept, source_text(line).alias("__source"), target_text(line).alias("__targets"))
    ids = texts.select(*kept, "__source", "__targets", parse_id(source).alias("__src"), target_ids(targets).alias("__dsts"))
    reason = (
        F.when(is_blank(line), F.lit(BLANK))
        .when(source == F.lit(""), F.lit(EMPTY_SOURCE))
        .when(F.col("__src").isNull(), F.lit(BAD_SOURCE))
        .when(targets_malformed(targets, F.col("__dsts")), F.lit(BAD_TARGET))
        .otherwise(F.lit(PARSED))
    )
    judged = ids.select(*kept, "__src", "__dsts", reason.alias("__reason"))
    sound = F.col("__reason").isin(BLANK, PARSED)
    parsed = F.col("__reason") == PARSED
    return judged.select(
        *kept,
        F.when(sound, F.col("__reason")).otherwise(F.lit(MALFORMED)).alias("status"),
        F.when(~sound, F.col("__reason")).alias("reason"),
        F.when(parsed, F.col("__src")).alias("src"),
        F.when(parsed, F.col("__dsts")).alias("dsts"),
    )
