"""Sources: link lines, title lines and search requests."""

from linkrank.sources.lines import load_lines, read_line_table, read_text_lines
from linkrank.sources.links import ParsedLinks, classify_link_lines, parse_link_lines, read_adjacency
from linkrank.sources.titles import TitleTable, file_ranges, number_titles, read_titles

__all__ = [
    "ParsedLinks",
    "TitleTable",
    "classify_link_lines",
    "file_ranges",
    "load_lines",
    "number_titles",
    "parse_link_lines",
    "read_adjacency",
    "read_line_table",
    "read_text_lines",
    "read_titles",
]
