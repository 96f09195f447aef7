"""Command line: ``python -m linkrank LINKS TITLES TERM OUT [--method hits]``.

Reads link and title files (text, or Parquet line tables ending in
``.parquet``), searches for TERM and writes RootSet, BaseSet,
AuthorityScores and HubScores under OUT.  Malformed link lines go to
OUT/Quarantine.  A term that matches no title is reported and nothing is
written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from linkrank.plans.topic_search import HITS, LINK_SHARE, load_graph, topic_search


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linkrank", description=__doc__.splitlines()[0])
    parser.add_argument("links", help="link files: a folder or file of text lines, or a .parquet line table")
    parser.add_argument("titles", help="title files, in the same forms")
    parser.add_argument("term", help="search term, matched literally and case-sensitively")
    parser.add_argument("out", help="output folder; none of the four result folders may exist yet")
    parser.add_argument("--method", choices=[LINK_SHARE, HITS], default=LINK_SHARE)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("linkrank").getOrCreate()
    graph = load_graph(spark, args.links, args.titles)
    written = topic_search(graph, args.term, args.method).write(args.out)
    return 0 if written else 1


if __name__ == "__main__":
    sys.exit(main())
