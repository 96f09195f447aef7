"""linkrank: topic search over large directed link graphs on Apache Spark.

Given link lines (``SRC: DST DST ...``), title lines (a page's id is the
position of its title line) and a search term, linkrank finds the pages whose
title contains the term, expands them one hop in both directions and ranks
the pages either by their share of the links into that neighbourhood or by
HITS hub and authority scores.  Every step is a DataFrame operator built from
Spark's own expressions.
"""

from linkrank.plans.topic_search import (
    HITS,
    LINK_SHARE,
    LinkGraph,
    TopicSearchResult,
    load_graph,
    run_topic_search,
    topic_search,
)

__all__ = [
    "HITS",
    "LINK_SHARE",
    "LinkGraph",
    "TopicSearchResult",
    "load_graph",
    "run_topic_search",
    "topic_search",
]
