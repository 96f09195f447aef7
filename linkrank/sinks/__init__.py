"""Sinks: the text result folders of a topic search."""

from linkrank.sinks.text import (
    AUTHORITY_SCORES,
    BASE_SET,
    HUB_SCORES,
    ROOT_SET,
    base_set_lines,
    root_set_lines,
    score_lines,
    write_authority_scores,
    write_base_set,
    write_hub_scores,
    write_root_set,
)

__all__ = [
    "AUTHORITY_SCORES",
    "BASE_SET",
    "HUB_SCORES",
    "ROOT_SET",
    "base_set_lines",
    "root_set_lines",
    "score_lines",
    "write_authority_scores",
    "write_base_set",
    "write_hub_scores",
    "write_root_set",
]
