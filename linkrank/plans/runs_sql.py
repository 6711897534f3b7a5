"""Reference SQL for the jobs over earlier runs' line files, for DuckDB.

``RUN_CTES`` parses adjacency and rank-state lines and the count files; the
rank steps are written out once per iteration, keyed by run.
"""

RUN_CTES = r"""
WITH adj AS (
  SELECT line_id, run_name, line, instr(line, chr(9)) AS tab FROM adjacency_lines
  WHERE NOT regexp_full_match(line, '[\x00-\x20]*')
), adjacency AS (
  SELECT line_id, run_name,
         CASE WHEN tab > 0 THEN substr(line, 1, tab - 1) ELSE line END AS title,
         CASE WHEN tab > 0 THEN list_filter(
                list_transform(string_split(substr(line, tab + 1), chr(9)),
                               lambda p: regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                lambda p: p <> '')
              ELSE [] END AS links
  FROM adj
), rs AS (
  SELECT line_id, run_name, iteration, line, instr(line, chr(9)) AS tab FROM rank_states
), rs_rest AS (
  SELECT *, substr(line, tab + 1) AS rest FROM rs WHERE tab > 0
), rs_fields AS (
  SELECT *, CASE WHEN instr(rest, chr(9)) > 0 THEN substr(rest, 1, instr(rest, chr(9)) - 1) ELSE rest END AS field,
         CASE WHEN instr(rest, chr(9)) > 0 THEN substr(rest, instr(rest, chr(9)) + 1) END AS tail
  FROM rs_rest
), states AS (
  SELECT line_id, run_name, iteration, substr(line, 1, tab - 1) AS title, CAST(field AS DOUBLE) AS rank,
         CASE WHEN tail IS NULL THEN [] ELSE list_filter(
                list_transform(string_split(tail, chr(9)),
                               lambda p: regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                lambda p: p <> '') END AS links
  FROM rs_fields
  WHERE regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|-?Infinity|NaN')
), recorded AS (
  SELECT run_name, CASE WHEN regexp_full_match(line, 'N=[0-9]+') THEN TRY_CAST(substr(line, 3) AS BIGINT) END AS recorded
  FROM count_lines
)
"""

# Adjacency runs merged per title, with N and out-degree per page.
ADJ_GRAPH_CTES = RUN_CTES + r"""
, merged AS (
  SELECT run_name, title, list_sort(flatten(list(links))) AS links FROM adjacency GROUP BY run_name, title
), counts AS (
  SELECT m.run_name, coalesce(CASE WHEN r.recorded > 0 THEN r.recorded END, count(*))::BIGINT AS n
  FROM merged m LEFT JOIN recorded r USING (run_name) GROUP BY m.run_name, r.recorded
), pages AS (
  SELECT m.run_name, m.title, len(m.links)::BIGINT AS deg, c.n FROM merged m JOIN counts c USING (run_name)
), edges AS (
  SELECT e.run_name, e.src, e.dst, count(*) AS mult
  FROM (SELECT run_name, title AS src, unnest(links) AS dst FROM merged) e
  JOIN merged v ON v.run_name = e.run_name AND v.title = e.dst
  GROUP BY e.run_name, e.src, e.dst
)
"""

READ_ADJACENCY_SQL = RUN_CTES + """
SELECT line_id, run_name, title, links FROM adjacency
"""

READ_RANK_STATE_SQL = RUN_CTES + """
SELECT line_id, run_name, iteration, title, rank, links FROM states
"""

ADJACENCY_OUT_DEGREE_SQL = ADJ_GRAPH_CTES + """
SELECT p.run_name, p.title, p.deg AS out_degree, (p.deg - coalesce(k.kept, 0))::BIGINT AS red_links
FROM pages p LEFT JOIN (SELECT run_name, src, sum(mult) AS kept FROM edges GROUP BY run_name, src) k
  ON k.run_name = p.run_name AND k.src = p.title
"""

MERGE_ADJACENCY_RUNS_SQL = RUN_CTES + """
SELECT title, list_sort(flatten(list(links))) AS links, count(*)::BIGINT AS n_lines,
       count(DISTINCT run_name)::BIGINT AS n_runs
FROM adjacency GROUP BY title
"""

INIT_RANK_STATE_SQL = ADJ_GRAPH_CTES + """
SELECT p.run_name, p.title, CAST(CAST(1.0 / p.n AS FLOAT) AS DOUBLE) AS rank, m.links
FROM pages p JOIN merged m USING (run_name, title)
"""

# One rank step for every run: prev → cur over the run's own pages and edges.
_ADJ_STEP = """
, {cur} AS (
  SELECT p.run_name, p.title,
         (1.0::DOUBLE - 0.85::DOUBLE) / p.n + coalesce(c.received, 0.0) * 0.85::DOUBLE AS rank
  FROM pages p LEFT JOIN (
    SELECT e.run_name, e.dst,
           sum(CAST(CAST(CAST(CAST(r.rank AS FLOAT) AS DOUBLE) / s.deg AS FLOAT) AS DOUBLE) * e.mult) AS received
    FROM edges e JOIN {prev} r ON r.run_name = e.run_name AND r.title = e.src
    JOIN pages s ON s.run_name = e.run_name AND s.title = e.src
    GROUP BY e.run_name, e.dst
  ) c ON c.run_name = p.run_name AND c.dst = p.title
)"""

RANK_ADJACENCY_SQL = (
    ADJ_GRAPH_CTES
    + """
, a0 AS (SELECT run_name, title, CAST(CAST(1.0 / n AS FLOAT) AS DOUBLE) AS rank FROM pages)"""
    + "".join(_ADJ_STEP.format(prev=f"a{t - 1}", cur=f"a{t}") for t in range(1, 9))
    + """
, picked AS (
  SELECT 1 AS iteration, run_name, title, rank FROM a1 UNION ALL SELECT 8, run_name, title, rank FROM a8
)
SELECT k.run_name, CAST(k.iteration AS INTEGER) AS iteration, k.title, CAST(k.rank AS FLOAT) AS rank
FROM picked k JOIN pages p USING (run_name, title)
WHERE NOT isnan(CAST(k.rank AS FLOAT)) AND CAST(k.rank AS FLOAT) >= CAST(5.0 / p.n AS FLOAT)
"""
)

# Saved states merged per (run, iteration), with N and out-degree per page.
SAVED_GRAPH_CTES = RUN_CTES + r"""
, smerged AS (
  SELECT run_name, iteration, title, list_sort(flatten(list(links))) AS links, max(rank) AS rank
  FROM states GROUP BY run_name, iteration, title
), scounts AS (
  SELECT m.run_name, m.iteration, coalesce(CASE WHEN r.recorded > 0 THEN r.recorded END, count(*))::BIGINT AS n
  FROM smerged m LEFT JOIN recorded r USING (run_name) GROUP BY m.run_name, m.iteration, r.recorded
), spages AS (
  SELECT m.run_name, m.iteration, m.title, len(m.links)::BIGINT AS deg, c.n, m.rank, m.links
  FROM smerged m JOIN scounts c USING (run_name, iteration)
), sedges AS (
  SELECT e.run_name, e.iteration, e.src, e.dst, count(*) AS mult
  FROM (SELECT run_name, iteration, title AS src, unnest(links) AS dst FROM smerged) e
  JOIN smerged v ON v.run_name = e.run_name AND v.iteration = e.iteration AND v.title = e.dst
  GROUP BY e.run_name, e.iteration, e.src, e.dst
)
"""

RANK_ITERATION_SQL = SAVED_GRAPH_CTES + """
SELECT p.run_name, CAST(p.iteration + 1 AS INTEGER) AS iteration, p.title,
       (1.0::DOUBLE - 0.85::DOUBLE) / p.n + coalesce(c.received, 0.0) * 0.85::DOUBLE AS rank, p.links
FROM spages p LEFT JOIN (
  SELECT e.run_name, e.iteration, e.dst,
         sum(CAST(CAST(CAST(CAST(s.rank AS FLOAT) AS DOUBLE) / s.deg AS FLOAT) AS DOUBLE) * e.mult) AS received
  FROM sedges e JOIN spages s ON s.run_name = e.run_name AND s.iteration = e.iteration AND s.title = e.src
  GROUP BY e.run_name, e.iteration, e.dst
) c ON c.run_name = p.run_name AND c.iteration = p.iteration AND c.dst = p.title
"""

SORT_RANK_REPORT_SQL = SAVED_GRAPH_CTES + """
, rows AS (
  SELECT run_name, CAST(iteration AS INTEGER) AS iteration, title, CAST(rank AS FLOAT) AS rank
  FROM spages WHERE NOT isnan(CAST(rank AS FLOAT)) AND CAST(rank AS FLOAT) >= CAST(5.0 / n AS FLOAT)
)
SELECT run_name, iteration, title, rank,
       row_number() OVER (PARTITION BY run_name, iteration ORDER BY rank DESC, title)::BIGINT AS position
FROM rows
"""

# A run resumes from its last saved iteration k <= 8; step t applies when k + t <= 8.
_RESUME_STEP = """
, {cur} AS (
  SELECT p.run_name, p.title,
         CASE WHEN p.k + {t} <= 8
              THEN (1.0::DOUBLE - 0.85::DOUBLE) / p.n + coalesce(c.received, 0.0) * 0.85::DOUBLE
              ELSE r0.rank END AS rank
  FROM rpages p JOIN {prev} r0 ON r0.run_name = p.run_name AND r0.title = p.title
  LEFT JOIN (
    SELECT e.run_name, e.dst,
           sum(CAST(CAST(CAST(CAST(r.rank AS FLOAT) AS DOUBLE) / s.deg AS FLOAT) AS DOUBLE) * e.mult) AS received
    FROM redges e JOIN {prev} r ON r.run_name = e.run_name AND r.title = e.src
    JOIN rpages s ON s.run_name = e.run_name AND s.title = e.src
    GROUP BY e.run_name, e.dst
  ) c ON c.run_name = p.run_name AND c.dst = p.title
)"""

RESUME_RANK_STATE_SQL = (
    SAVED_GRAPH_CTES
    + """
, lastk AS (SELECT run_name, max(iteration) AS k FROM spages WHERE iteration <= 8 GROUP BY run_name)
, rpages AS (SELECT p.*, l.k FROM spages p JOIN lastk l ON l.run_name = p.run_name AND l.k = p.iteration)
, redges AS (SELECT e.* FROM sedges e JOIN lastk l ON l.run_name = e.run_name AND l.k = e.iteration)
, q0 AS (SELECT run_name, title, rank FROM rpages)"""
    + "".join(_RESUME_STEP.format(prev=f"q{t - 1}", cur=f"q{t}", t=t) for t in range(1, 9))
    + """
SELECT q.run_name, q.title, q.rank,
       (NOT isnan(CAST(q.rank AS FLOAT)) AND CAST(q.rank AS FLOAT) >= CAST(5.0 / p.n AS FLOAT)) AS reported
FROM q8 q JOIN rpages p USING (run_name, title)
"""
)

LATEST_CHECKPOINT_PER_RUN_SQL = RUN_CTES + """
, lastk AS (SELECT run_name, max(iteration) AS last_iteration FROM rank_states GROUP BY run_name)
, at_last AS (
  SELECT l.run_name, l.last_iteration, count(*)::BIGINT AS lines
  FROM lastk l JOIN rank_states r ON r.run_name = l.run_name AND r.iteration = l.last_iteration
  GROUP BY l.run_name, l.last_iteration
), t_last AS (
  SELECT l.run_name, count(DISTINCT s.title)::BIGINT AS titles
  FROM lastk l JOIN states s ON s.run_name = l.run_name AND s.iteration = l.last_iteration GROUP BY l.run_name
), t_start AS (
  SELECT run_name, count(DISTINCT title)::BIGINT AS start_titles FROM states WHERE iteration = 0 GROUP BY run_name
)
SELECT a.run_name, CAST(a.last_iteration AS INTEGER) AS last_iteration, a.lines,
       coalesce(t.titles, 0)::BIGINT AS titles, s.start_titles,
       coalesce(t.titles = s.start_titles, false) AS complete
FROM at_last a LEFT JOIN t_last t USING (run_name) LEFT JOIN t_start s USING (run_name)
"""

COUNT_LINE_CHECK_SQL = RUN_CTES + """
, runs AS (
  SELECT run_name FROM adjacency_lines UNION SELECT run_name FROM rank_states UNION SELECT run_name FROM count_lines
), actual AS (
  SELECT run_name, count(DISTINCT title)::BIGINT AS actual
  FROM (SELECT run_name, title FROM adjacency UNION ALL SELECT run_name, title FROM states WHERE iteration = 0)
  GROUP BY run_name
)
SELECT r.run_name, c.recorded, a.actual, coalesce(c.recorded = a.actual, false) AS matches
FROM runs r LEFT JOIN recorded c USING (run_name) LEFT JOIN actual a USING (run_name)
"""

ADJACENCY_LINE_ISSUES_SQL = r"""
WITH base AS (
  SELECT line_id, run_name, line, regexp_full_match(line, '[\x00-\x20]*') AS blank,
         instr(line, chr(9)) AS tab
  FROM adjacency_lines
), described AS (
  SELECT *, CASE WHEN tab > 0 THEN substr(line, 1, tab - 1) ELSE line END AS title,
         CASE WHEN tab > 0 THEN string_split(substr(line, tab + 1), chr(9)) ELSE [] END AS pieces
  FROM base
), pieces AS (
  SELECT line_id, p, regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s, len(pieces) AS npieces, title
  FROM (SELECT line_id, title, pieces, unnest(pieces) AS p FROM described WHERE NOT blank)
), per_line AS (
  SELECT line_id,
         bool_or(s = '' AND npieces > 1) AS blank_token,
         bool_or(s <> p) AS padded_token,
         bool_or(s = title) AS self_link,
         count(s) FILTER (WHERE s <> '') > count(DISTINCT s) FILTER (WHERE s <> '') AS repeated_link
  FROM pieces GROUP BY line_id
), titles AS (
  SELECT run_name, title FROM described WHERE NOT blank GROUP BY run_name, title HAVING count(*) > 1
), flags AS (
  SELECT d.line_id, d.run_name, d.blank, d.tab = 0 AS no_tab,
         coalesce(p.blank_token, false) AS blank_token, coalesce(p.padded_token, false) AS padded_token,
         coalesce(p.self_link, false) AS self_link, coalesce(p.repeated_link, false) AS repeated_link,
         t.title IS NOT NULL AS repeated_title
  FROM described d LEFT JOIN per_line p USING (line_id)
  LEFT JOIN titles t ON t.run_name = d.run_name AND t.title = d.title
)
SELECT line_id, run_name, 'blank_line' AS issue FROM flags WHERE blank
UNION ALL SELECT line_id, run_name, 'no_tab' FROM flags WHERE NOT blank AND no_tab
UNION ALL SELECT line_id, run_name, 'blank_token' FROM flags WHERE NOT blank AND blank_token
UNION ALL SELECT line_id, run_name, 'padded_token' FROM flags WHERE NOT blank AND padded_token
UNION ALL SELECT line_id, run_name, 'self_link' FROM flags WHERE NOT blank AND self_link
UNION ALL SELECT line_id, run_name, 'repeated_link' FROM flags WHERE NOT blank AND repeated_link
UNION ALL SELECT line_id, run_name, 'repeated_title' FROM flags WHERE NOT blank AND repeated_title
"""

RANK_STATE_ISSUES_SQL = RUN_CTES + """
, titles AS (
  SELECT run_name, iteration, title, count(*) AS lines FROM states GROUP BY run_name, iteration, title
), foreign_lines AS (
  SELECT DISTINCT m.line_id
  FROM (SELECT line_id, run_name, iteration, unnest(links) AS link FROM states) m
  LEFT JOIN titles t ON t.run_name = m.run_name AND t.iteration = m.iteration AND t.title = m.link
  WHERE t.title IS NULL
)
SELECT line_id, run_name, CAST(iteration AS INTEGER) AS iteration, 'no_rank' AS issue
FROM rank_states WHERE line_id NOT IN (SELECT line_id FROM states)
UNION ALL SELECT line_id, run_name, iteration, 'non_finite' FROM states WHERE isnan(rank) OR isinf(rank)
UNION ALL SELECT line_id, run_name, iteration, 'negative' FROM states WHERE NOT isnan(rank) AND rank < 0
UNION ALL SELECT s.line_id, s.run_name, s.iteration, 'repeated_title' FROM states s
  JOIN titles t ON t.run_name = s.run_name AND t.iteration = s.iteration AND t.title = s.title WHERE t.lines > 1
UNION ALL SELECT line_id, run_name, iteration, 'foreign_link' FROM states WHERE line_id IN (SELECT line_id FROM foreign_lines)
UNION ALL SELECT line_id, run_name, iteration, 'self_link' FROM states WHERE list_contains(links, title)
"""
