"""Reference SQL for the table-level jobs, written for DuckDB.

Each constant states, over the tables registered as views ``link_lines``,
``title_lines`` and ``search_requests``, exactly what one job of
:mod:`linkrank.plans.jobs` returns, for the job's default parameters.  The
test suite runs both and compares.  The SQL is deliberately naive (global
windows, unrolled HITS rounds): it states results, it is not a plan for
large data.
"""

from __future__ import annotations

TERM = "plou"
ROUNDS = 25

# Parsing, numbering and edges shared by every statement.
GRAPH_CTES = r"""
classified AS (
  SELECT file, line_no, line,
         regexp_full_match(line, ' *') AS blank,
         trim(split_part(line, ':', 1), ' ') AS src_txt,
         CASE WHEN strpos(line, ':') > 0 THEN split_part(line, ':', 2) ELSE '' END AS tgt_txt
  FROM link_lines),
checked AS (
  SELECT *,
         list_filter(string_split(tgt_txt, ' '), lambda x: x <> '') AS tokens,
         CASE WHEN regexp_full_match(src_txt, '[+-]?[0-9]+')
              THEN TRY_CAST(ltrim(src_txt, '+') AS BIGINT) END AS src_id
  FROM classified),
reasoned AS (
  SELECT *,
         CASE WHEN blank THEN NULL
              WHEN src_txt = '' THEN 'empty_source'
              WHEN src_id IS NULL THEN 'bad_source'
              WHEN len(list_filter(tokens, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+')
                                         OR TRY_CAST(ltrim(x, '+') AS BIGINT) IS NULL)) > 0
                   THEN 'bad_target'
         END AS reason
  FROM checked),
adjacency AS (
  SELECT file, line_no, src_id AS src,
         list_transform(tokens, lambda x: CAST(ltrim(x, '+') AS BIGINT)) AS dsts
  FROM reasoned WHERE NOT blank AND reason IS NULL),
edges AS (SELECT src, unnest(dsts) AS dst FROM adjacency),
dangling AS (SELECT DISTINCT src AS id FROM adjacency WHERE len(dsts) = 0),
titles AS (
  SELECT row_number() OVER (ORDER BY file, line_no) AS id, line AS title, file
  FROM title_lines),
n_titles AS (SELECT count(*) AS n FROM title_lines),
nodes AS (SELECT src AS id FROM adjacency UNION SELECT dst FROM edges)
"""


def _term_ctes(term: str) -> str:
    quoted = term.replace("'", "''")
    return f"""
root AS (SELECT id, title FROM titles WHERE contains(title, '{quoted}')),
base AS (
  SELECT id FROM root
  UNION SELECT dst FROM edges WHERE src IN (SELECT id FROM root)
  UNION SELECT src FROM edges WHERE dst IN (SELECT id FROM root)),
counted AS (
  SELECT src AS id, count(*) AS links FROM edges WHERE dst IN (SELECT id FROM base) GROUP BY src
  UNION ALL
  SELECT id, 0 FROM dangling WHERE id IN (SELECT id FROM base)),
c AS (SELECT id, sum(links) AS links FROM counted GROUP BY id),
shares AS (
  SELECT id, links,
         CASE WHEN (SELECT sum(links) FROM c) = 0 THEN NULL
              ELSE links / (SELECT sum(links) FROM c) END AS score
  FROM c),
titled_shares AS (
  SELECT s.id, t.title, s.score FROM shares s JOIN titles t USING (id)),
induced AS (
  SELECT src, dst FROM edges
  WHERE src IN (SELECT id FROM base) AND dst IN (SELECT id FROM base))
"""


TERM_CTES = _term_ctes(TERM)


def _hits_ctes(edges: str, nodes: str, rounds: int, keys: tuple[str, ...] = ()) -> str:
    """Unrolled HITS rounds over ``edges`` (src, dst, *keys) and ``nodes`` (id, *keys).

    Defines ``hits_result`` (*keys, id, authority, hub).
    """
    k_sel = "".join(f"e.{k}, " for k in keys)
    k_grp = "".join(f"e.{k}, " for k in keys)
    k_on = "".join(f" AND e.{k} = v.{k}" for k in keys)
    k_part = ", ".join(keys)
    over = f"OVER (PARTITION BY {k_part})" if keys else "OVER ()"
    k_cols = "".join(f"{k}, " for k in keys)
    parts = [
        f"hw AS MATERIALIZED (SELECT {k_cols}src, dst, count(*) AS w FROM {edges} GROUP BY {k_cols}src, dst)",
        f"h0 AS MATERIALIZED (SELECT {k_cols}id, CAST(1.0 AS DOUBLE) AS s FROM {nodes})",
    ]
    prev = "h0"
    for r in range(1, rounds + 1):
        parts.append(
            f"a{r}r AS MATERIALIZED (SELECT {k_sel}e.dst AS id, sum(e.w * v.s) AS s "
            f"FROM hw e JOIN {prev} v ON e.src = v.id{k_on} GROUP BY {k_grp}e.dst)"
        )
        parts.append(
            f"a{r} AS MATERIALIZED (SELECT {k_cols}id, CASE WHEN sum(s) {over} = 0 THEN 0.0 "
            f"ELSE s / sum(s) {over} END AS s FROM a{r}r)"
        )
        parts.append(
            f"h{r}r AS MATERIALIZED (SELECT {k_sel}e.src AS id, sum(e.w * v.s) AS s "
            f"FROM hw e JOIN a{r} v ON e.dst = v.id{k_on} GROUP BY {k_grp}e.src)"
        )
        parts.append(
            f"h{r} AS MATERIALIZED (SELECT {k_cols}id, CASE WHEN sum(s) {over} = 0 THEN 0.0 "
            f"ELSE s / sum(s) {over} END AS s FROM h{r}r)"
        )
        prev = f"h{r}"
    using = ", ".join([*keys, "id"])
    parts.append(
        f"hits_result AS (SELECT {''.join(f'n.{k}, ' for k in keys)}n.id, "
        f"coalesce(a.s, 0.0) AS authority, coalesce(h.s, 0.0) AS hub "
        f"FROM {nodes} n LEFT JOIN a{rounds} a USING ({using}) LEFT JOIN h{rounds} h USING ({using}))"
    )
    return ",\n".join(parts)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


# ---------------------------------------------------------------- sources

READ_ADJACENCY_SQL = _with(GRAPH_CTES) + "SELECT file, line_no, src, dsts FROM adjacency"

VALIDATE_LINK_LINES_SQL = _with(GRAPH_CTES) + (
    "SELECT file, line_no, line, reason FROM reasoned WHERE reason IS NOT NULL"
)

READ_TITLES_SQL = _with(GRAPH_CTES) + "SELECT id, title FROM titles"

TITLE_FILE_RANGES_SQL = _with(GRAPH_CTES) + (
    "SELECT file, count(*) AS lines, min(id) AS first_id, max(id) AS last_id FROM titles GROUP BY file"
)

LINK_FILE_REPORT_SQL = _with(GRAPH_CTES) + """
SELECT file, count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE reason IS NOT NULL) AS malformed,
       count(*) FILTER (WHERE NOT blank AND reason IS NULL) AS parsed,
       coalesce(sum(len(tokens)) FILTER (WHERE NOT blank AND reason IS NULL), 0) AS links,
       count(*) FILTER (WHERE NOT blank AND reason IS NULL AND len(tokens) = 0) AS dangling_lines
FROM reasoned GROUP BY file
"""

# ---------------------------------------------------------------- graph

TO_EDGES_SQL = _with(GRAPH_CTES) + "SELECT src, dst FROM edges"

DANGLING_NODES_SQL = _with(GRAPH_CTES) + "SELECT id FROM dangling"

INVERT_LINKS_SQL = _with(GRAPH_CTES) + "SELECT dst, list(src ORDER BY src) AS srcs FROM edges GROUP BY dst"

_DEGREES = """
degrees AS (
  SELECT n.id,
         coalesce((SELECT count(*) FROM edges e WHERE e.src = n.id), 0) AS out_links,
         coalesce((SELECT count(*) FROM edges e WHERE e.dst = n.id), 0) AS in_links,
         (SELECT count(*) FROM adjacency a WHERE a.src = n.id) AS lines,
         n.id IN (SELECT id FROM dangling) AS dangling,
         n.id BETWEEN 1 AND (SELECT n FROM n_titles) AS has_title
  FROM nodes n)
"""

DEGREE_TABLE_SQL = _with(GRAPH_CTES, _DEGREES) + (
    "SELECT id, out_links, in_links, lines, dangling, has_title FROM degrees"
)

DUPLICATE_LINKS_SQL = _with(GRAPH_CTES) + (
    "SELECT src, dst, count(*) AS copies FROM edges GROUP BY src, dst HAVING count(*) >= 2"
)

SELF_LINKS_SQL = _with(GRAPH_CTES) + (
    "SELECT src AS id, count(*) AS copies FROM edges WHERE src = dst GROUP BY src"
)

UNTITLED_LINK_IDS_SQL = _with(GRAPH_CTES, _DEGREES) + (
    "SELECT id, out_links AS links_out, in_links AS links_in FROM degrees WHERE NOT has_title"
)

MULTI_LINE_SOURCES_SQL = _with(GRAPH_CTES) + """
SELECT src, count(*) AS lines, sum(len(dsts)) AS links,
       count(*) FILTER (WHERE len(dsts) = 0) AS empty_lines
FROM adjacency GROUP BY src HAVING count(*) >= 2
"""

REPEATED_LINK_LINES_SQL = _with(GRAPH_CTES) + """
SELECT src, dsts, count(*) AS copies,
       arg_min(file, (file, line_no)) AS first_file,
       arg_min(line_no, (file, line_no)) AS first_line_no
FROM adjacency GROUP BY src, dsts HAVING count(*) >= 2
"""

GRAPH_SUMMARY_SQL = _with(GRAPH_CTES) + """
SELECT
  (SELECT count(*) FROM link_lines) AS link_lines,
  (SELECT count(*) FROM reasoned WHERE blank) AS blank_lines,
  (SELECT count(*) FROM reasoned WHERE reason IS NOT NULL) AS malformed_lines,
  (SELECT count(*) FROM adjacency) AS adjacency_rows,
  (SELECT count(*) FROM edges) AS links,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)) AS distinct_links,
  (SELECT count(*) FROM edges WHERE src = dst) AS self_links,
  (SELECT count(*) FROM nodes) AS nodes,
  (SELECT count(*) FROM dangling) AS dangling_nodes,
  (SELECT count(*) FROM title_lines) AS titled_pages,
  (SELECT count(*) FROM nodes WHERE id NOT BETWEEN 1 AND (SELECT n FROM n_titles)) AS untitled_nodes,
  (SELECT count(*) FROM title_lines WHERE regexp_full_match(line, ' *')) AS blank_titles
"""

DUPLICATE_TITLES_SQL = _with(GRAPH_CTES) + (
    "SELECT title, count(*) AS copies, min(id) AS first_id, max(id) AS last_id "
    "FROM titles GROUP BY title HAVING count(*) >= 2"
)

TITLED_PAGES_WITHOUT_LINE_SQL = _with(GRAPH_CTES) + """
SELECT t.id, t.title, (SELECT count(*) FROM edges e WHERE e.dst = t.id) AS in_links
FROM titles t WHERE t.id NOT IN (SELECT src FROM adjacency)
"""

MOST_LINKED_PAGES_SQL = _with(GRAPH_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY in_links DESC, id) AS INTEGER) AS position,
       id, (SELECT title FROM titles t WHERE t.id = x.id) AS title, in_links, sources
FROM (SELECT dst AS id, count(*) AS in_links, count(DISTINCT src) AS sources
      FROM edges GROUP BY dst ORDER BY in_links DESC, id LIMIT 20) x
"""

# ---------------------------------------------------------------- one term

ROOT_SET_SQL = _with(GRAPH_CTES, TERM_CTES) + "SELECT id, title FROM root"

OUT_NEIGHBORS_SQL = _with(GRAPH_CTES, TERM_CTES) + (
    "SELECT dst AS id FROM edges WHERE src IN (SELECT id FROM root)"
)

IN_NEIGHBORS_SQL = _with(GRAPH_CTES, TERM_CTES) + (
    "SELECT DISTINCT src AS id FROM edges WHERE dst IN (SELECT id FROM root)"
)

BASE_SET_SQL = _with(GRAPH_CTES, TERM_CTES) + "SELECT id FROM base"

INDUCED_SUBGRAPH_SQL = _with(GRAPH_CTES, TERM_CTES) + "SELECT src, dst FROM induced"

LINK_SHARE_SCORES_SQL = _with(GRAPH_CTES, TERM_CTES) + (
    "SELECT id, score AS authority, score AS hub FROM shares"
)

TOPIC_SEARCH_SQL = _with(GRAPH_CTES, TERM_CTES) + """
SELECT id, title, score, CAST(rank() OVER (ORDER BY score DESC NULLS LAST) AS INTEGER) AS rank
FROM titled_shares
"""

RANK_SCORES_SQL = _with(GRAPH_CTES, TERM_CTES) + """
SELECT id, title, score, row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS position
FROM titled_shares
"""

TOP_K_AUTHORITIES_SQL = _with(GRAPH_CTES, TERM_CTES) + """
SELECT id, title, score, position FROM (
  SELECT id, title, score, row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS position
  FROM titled_shares) WHERE position <= 10
"""

LINK_SHARE_OUTSIDE_BASE_SQL = _with(GRAPH_CTES, TERM_CTES) + """
SELECT s.id, t.title, s.links AS links_into_base, s.score
FROM shares s LEFT JOIN titles t USING (id)
WHERE s.id NOT IN (SELECT id FROM base)
"""

WRITE_ROOT_SET_SQL = _with(GRAPH_CTES, TERM_CTES) + (
    "SELECT '(' || CAST(id AS VARCHAR) || ',' || title || ')' AS line FROM root"
)

WRITE_BASE_SET_SQL = _with(GRAPH_CTES, TERM_CTES) + "SELECT CAST(id AS VARCHAR) AS line FROM base"

_STEP_CTES = """
sw AS (SELECT src, dst, count(*) AS w FROM induced GROUP BY src, dst),
a_raw AS (SELECT dst AS id, sum(w) AS s FROM sw GROUP BY dst),
a_step AS (SELECT id, s / sum(s) OVER () AS authority FROM a_raw),
h_raw AS (SELECT sw.src AS id, sum(sw.w * a.authority) AS s FROM sw JOIN a_step a ON sw.dst = a.id GROUP BY sw.src),
h_step AS (SELECT id, s / sum(s) OVER () AS hub FROM h_raw)
"""

AUTHORITY_STEP_SQL = _with(GRAPH_CTES, TERM_CTES, _STEP_CTES) + "SELECT id, authority FROM a_step"

HUB_STEP_SQL = _with(GRAPH_CTES, TERM_CTES, _STEP_CTES) + "SELECT id, hub FROM h_step"

HITS_SQL = _with(GRAPH_CTES, TERM_CTES, _hits_ctes("induced", "base", ROUNDS)) + (
    "SELECT id, authority, hub FROM hits_result"
)

TOPIC_SEARCH_HITS_SQL = _with(GRAPH_CTES, TERM_CTES, _hits_ctes("induced", "base", ROUNDS)) + (
    "SELECT h.id, t.title, h.authority, h.hub FROM hits_result h JOIN titles t USING (id)"
)

HITS_TOP_PAGES_SQL = _with(GRAPH_CTES, TERM_CTES, _hits_ctes("induced", "base", ROUNDS)) + """
, ranked AS (SELECT h.id, t.title, h.authority, h.hub FROM hits_result h JOIN titles t USING (id))
SELECT kind, position, id, title, score FROM (
  SELECT 'authority' AS kind, id, title, authority AS score,
         CAST(row_number() OVER (ORDER BY authority DESC, id) AS INTEGER) AS position FROM ranked
  UNION ALL
  SELECT 'hub', id, title, hub,
         CAST(row_number() OVER (ORDER BY hub DESC, id) AS INTEGER) FROM ranked)
WHERE position <= 10
"""

GLOBAL_HITS_SQL = _with(GRAPH_CTES, _hits_ctes("edges", "nodes", ROUNDS)) + (
    "SELECT id, authority, hub FROM hits_result"
)

RELATED_PAGES_SQL = _with(GRAPH_CTES) + """
, pairs AS (SELECT DISTINCT src, dst FROM edges),
own AS (SELECT src FROM pairs WHERE dst = 500),
counts AS (
  SELECT dst AS id, count(*) AS sources, count(*) FILTER (WHERE src IN (SELECT src FROM own)) AS shared_sources
  FROM pairs WHERE dst <> 500 GROUP BY dst)
SELECT c.id, t.title, shared_sources,
       shared_sources / (sources + (SELECT count(*) FROM own) - shared_sources) AS similarity
FROM counts c LEFT JOIN titles t USING (id) WHERE shared_sources > 0
"""

_UPDATED_LINES = """updated_lines AS (
  SELECT file, line_no, arg_max(line, version) AS line
  FROM (SELECT file, line_no, version, [line] AS line FROM link_updates
        UNION ALL SELECT file, line_no, 1, [line] FROM link_lines)
  GROUP BY file, line_no),
present_lines AS (SELECT file, line_no, line[1] AS line FROM updated_lines WHERE line[1] IS NOT NULL),
"""
_SEARCH_AFTER = "WITH " + _UPDATED_LINES + TOPIC_SEARCH_SQL.replace("FROM link_lines", "FROM present_lines").removeprefix("WITH ")

LINK_SHARE_DELTA_SQL = f"""
SELECT id, coalesce(b.title, a.title) AS title, b.score AS score_before, b.rank AS rank_before,
       a.score AS score_after, a.rank AS rank_after
FROM ({TOPIC_SEARCH_SQL}) b FULL JOIN ({_SEARCH_AFTER}) a USING (id)
"""

# ---------------------------------------------------------------- batches

_BATCH_CTES = """
reqs AS (SELECT DISTINCT request_id, term FROM search_requests),
terms AS (SELECT DISTINCT term FROM search_requests WHERE term IS NOT NULL),
troot AS (SELECT q.term, t.id, t.title FROM terms q JOIN titles t ON contains(t.title, q.term)),
tbase AS (
  SELECT term, id FROM troot
  UNION SELECT r.term, e.dst FROM troot r JOIN edges e ON e.src = r.id
  UNION SELECT r.term, e.src FROM troot r JOIN edges e ON e.dst = r.id),
tcounted AS (
  SELECT b.term, e.src AS id, count(*) AS links FROM tbase b JOIN edges e ON e.dst = b.id GROUP BY b.term, e.src
  UNION ALL
  SELECT b.term, b.id, 0 FROM tbase b WHERE b.id IN (SELECT id FROM dangling)),
tc AS (SELECT term, id, sum(links) AS links FROM tcounted GROUP BY term, id),
tshares AS (
  SELECT term, id, links,
         CASE WHEN sum(links) OVER (PARTITION BY term) = 0 THEN NULL
              ELSE links / sum(links) OVER (PARTITION BY term) END AS score
  FROM tc),
tinduced AS (
  SELECT b.term, e.src, e.dst FROM tbase b JOIN edges e ON e.src = b.id
  WHERE (b.term, e.dst) IN (SELECT (term, id) FROM tbase))
"""

ROOT_SET_BATCH_SQL = _with(GRAPH_CTES, _BATCH_CTES) + "SELECT term, id, title FROM troot"

BASE_SET_BATCH_SQL = _with(GRAPH_CTES, _BATCH_CTES) + "SELECT term, id FROM tbase"

REQUEST_MATCH_COUNTS_SQL = _with(GRAPH_CTES, _BATCH_CTES) + """
SELECT r.request_id, r.term, coalesce(m.n, 0) AS root_size, coalesce(m.n, 0) > 0 AS matched
FROM reqs r LEFT JOIN (SELECT term, count(*) AS n FROM troot GROUP BY term) m USING (term)
"""

BASE_SET_STATS_SQL = _with(GRAPH_CTES, _BATCH_CTES) + """
SELECT q.term,
       coalesce((SELECT count(*) FROM troot r WHERE r.term = q.term), 0) AS root_size,
       coalesce((SELECT count(*) FROM tbase b WHERE b.term = q.term), 0) AS base_size,
       coalesce((SELECT sum(links) FROM tshares s WHERE s.term = q.term), 0) AS links_into_base,
       coalesce((SELECT count(*) FROM tinduced i WHERE i.term = q.term), 0) AS links_inside_base,
       coalesce((SELECT count(*) FROM tshares s WHERE s.term = q.term), 0) AS scored,
       coalesce((SELECT count(*) FROM tshares s WHERE s.term = q.term AND s.score = 0.0), 0) AS zero_scored
FROM terms q
"""

BATCH_TOPIC_SEARCH_SQL = _with(GRAPH_CTES, _BATCH_CTES) + """
, ranked AS (
  SELECT s.term, s.id, t.title, s.score,
         CAST(rank() OVER (PARTITION BY s.term ORDER BY s.score DESC NULLS LAST) AS INTEGER) AS rank
  FROM tshares s JOIN titles t USING (id))
SELECT r.request_id, r.term, k.id, k.title, k.score, k.rank
FROM reqs r JOIN ranked k USING (term) WHERE k.rank <= 10
"""

BATCH_TOPIC_SEARCH_HITS_SQL = _with(
    GRAPH_CTES, _BATCH_CTES, _hits_ctes("tinduced", "tbase", ROUNDS, ("term",))
) + """
, ranked AS (
  SELECT h.term, h.id, t.title, h.authority, h.hub,
         rank() OVER (PARTITION BY h.term ORDER BY h.authority DESC) AS rank
  FROM hits_result h JOIN titles t USING (id))
SELECT term, id, title, authority, hub FROM ranked WHERE rank <= 10
"""

# The streaming jobs end where their batch counterparts do.
LINK_LINES_STREAM_INGEST_SQL = READ_ADJACENCY_SQL
STREAMING_LINK_SHARE_SQL = TOPIC_SEARCH_SQL
REQUEST_STREAM_ANSWERS_SQL = BATCH_TOPIC_SEARCH_SQL

