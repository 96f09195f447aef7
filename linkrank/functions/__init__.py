"""Reusable column expressions: link-line parsing and result-line formatting."""

from linkrank.functions.parsing import (
    BAD_SOURCE,
    BAD_TARGET,
    BLANK,
    EMPTY_SOURCE,
    MALFORMED,
    PARSED,
    classify_lines,
    is_blank,
    parse_id,
    source_text,
    target_ids,
    target_text,
)
from linkrank.functions.text import pair_line, score_text

__all__ = [
    "BAD_SOURCE",
    "BAD_TARGET",
    "BLANK",
    "EMPTY_SOURCE",
    "MALFORMED",
    "PARSED",
    "classify_lines",
    "is_blank",
    "pair_line",
    "parse_id",
    "score_text",
    "source_text",
    "target_ids",
    "target_text",
]
