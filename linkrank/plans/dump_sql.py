"""Reference SQL for the dump jobs, for DuckDB over the same tables.

Each constant states in plain SQL what a job returns, without sharing the
job's code: tests run it on DuckDB (tables registered as views under their
own names) and compare the rows with the Spark job's. ``DUMP_CTES`` is the
shared prefix: distinct blocks, records, pages, links, the clean graph.
"""

# Distinct blocks → tagged records → pages (title, body) → kept links with
# positions → de-duplicated lists → vertices and edges of the clean graph.
DUMP_CTES = r"""
WITH blocks AS (
  SELECT record_id, any_value(dump_name) AS dump_name, any_value(byte_offset) AS byte_offset,
         any_value(xml) AS xml
  FROM page_records GROUP BY record_id
), spans AS (
  SELECT *, list_filter(string_split(xml, '<page>')[2:], lambda p: contains(p, '</page>')) AS closed
  FROM blocks
), records AS (
  SELECT record_id, dump_name, byte_offset,
         CASE WHEN len(closed) > 0 THEN '<page>' || split_part(closed[1], '</page>', 1) || '</page>' END AS record
  FROM spans
), located AS (
  SELECT *, instr(record, '<title>') AS ts, instr(record, '<text') AS os, instr(record, '</text>') AS ce
  FROM records WHERE record IS NOT NULL
), titled AS (
  SELECT *, CASE WHEN ts > 0 THEN instr(substr(record, ts + 7), '</title>') ELSE 0 END AS te,
         CASE WHEN os > 0 AND instr(substr(record, os + 5), '>') > 0
              THEN os + 4 + instr(substr(record, os + 5), '>') ELSE 0 END AS gt
  FROM located
), raw_pages AS (
  SELECT record_id, dump_name, byte_offset,
         CASE WHEN ts > 0 AND te > 0 THEN substr(record, ts + 7, te - 1) END AS raw_title,
         CASE WHEN gt > 0 AND ce > gt THEN substr(record, gt + 1, ce - gt - 1) ELSE '' END AS body
  FROM titled
), pages AS (
  SELECT record_id, dump_name, byte_offset, raw_title,
         replace(replace(replace(raw_title, '&amp;', '&'), '&quot;', '"'), ' ', '_') AS title, body
  FROM raw_pages WHERE raw_title IS NOT NULL AND raw_title <> ''
), matched AS (
  SELECT record_id, title, unnest(ms) AS m, generate_subscripts(ms, 1) AS i
  FROM (SELECT record_id, title, regexp_extract_all(body, '\[\[[^:\]]*\]\]') AS ms FROM pages)
), targets AS (
  SELECT record_id, title, i,
         regexp_replace(
           replace(replace(regexp_replace(split_part(substr(m, 3, length(m) - 4), '|', 1),
                                          '[ \t\n\x0B\f\r]', '_', 'g'),
                           '&amp;', '&'), '&quot;', '"'),
           '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS target
  FROM matched
  WHERE length(m) + length(regexp_replace(m, '[^\x{10000}-\x{10FFFF}]', '', 'g')) <= 100
), link_rows AS (
  SELECT record_id, title, target,
         CAST(row_number() OVER (PARTITION BY record_id ORDER BY i) AS INTEGER) AS position
  FROM targets WHERE target <> ''
), first_links AS (
  SELECT record_id, title, target, min(position) AS first_pos
  FROM link_rows WHERE target <> title GROUP BY record_id, title, target
), lists AS (
  SELECT p.record_id, p.title,
         coalesce(list(f.target ORDER BY f.first_pos) FILTER (WHERE f.target IS NOT NULL), []) AS links
  FROM pages p LEFT JOIN first_links f USING (record_id)
  GROUP BY p.record_id, p.title
), vertices AS (
  SELECT DISTINCT title FROM pages
), edge_rows AS (
  SELECT f.title AS src, f.target AS dst, f.record_id
  FROM first_links f JOIN vertices v ON v.title = f.target
), edges AS (
  SELECT src, dst, count(*) AS mult FROM edge_rows GROUP BY src, dst
), degrees AS (
  SELECT v.title, coalesce(sum(e.mult), 0)::BIGINT AS out_degree
  FROM vertices v LEFT JOIN edges e ON e.src = v.title GROUP BY v.title
), indegrees AS (
  SELECT v.title, coalesce(sum(e.mult), 0)::BIGINT AS in_degree
  FROM vertices v LEFT JOIN edges e ON e.dst = v.title GROUP BY v.title
), total AS (
  SELECT count(*)::BIGINT AS n FROM vertices
)
"""

READ_TAGGED_RECORDS_SQL = DUMP_CTES + """
SELECT record_id, dump_name, byte_offset, record FROM records WHERE record IS NOT NULL
"""

EXTRACT_PAGES_SQL = DUMP_CTES + """
SELECT record_id, title, body FROM pages
"""

EXTRACT_LINKS_SQL = DUMP_CTES + """
SELECT record_id, title, position, target FROM link_rows
"""

PARSE_DUMP_SQL = DUMP_CTES + """
SELECT record_id, title, links FROM lists
"""

BUILD_LINK_GRAPH_SQL = DUMP_CTES + """
SELECT v.title,
       coalesce(list(e.dst ORDER BY e.dst) FILTER (WHERE e.dst IS NOT NULL), []) AS out_links,
       count(e.dst)::BIGINT AS out_degree
FROM vertices v LEFT JOIN edge_rows e ON e.src = v.title
GROUP BY v.title
"""

INLINKS_SQL = DUMP_CTES + """
SELECT v.title,
       coalesce(list(e.src ORDER BY e.src) FILTER (WHERE e.src IS NOT NULL), []) AS in_links,
       count(e.src)::BIGINT AS in_degree
FROM vertices v LEFT JOIN edge_rows e ON e.dst = v.title
GROUP BY v.title
"""

CALCULATE_N_SQL = DUMP_CTES + """
SELECT n FROM total
"""

# Eight synchronous steps with the 32-bit roundings: r0 = f32(1/N);
# share = f32(f32(r) / outdeg); r' = (1 - 0.85)/N + 0.85 * sum(shares) in double.
RANK_STEPS_CTES = DUMP_CTES + """
, r0 AS (
  SELECT title, CAST(CAST(1.0 / n AS FLOAT) AS DOUBLE) AS rank FROM vertices, total
), r1 AS (
  SELECT v.title, (1.0::DOUBLE - 0.85::DOUBLE) / n + coalesce(s.received, 0.0) * 0.85::DOUBLE AS rank
  FROM vertices v CROSS JOIN total LEFT JOIN (
    SELECT e.dst, sum(CAST(CAST(CAST(CAST(r.rank AS FLOAT) AS DOUBLE) / d.out_degree AS FLOAT) AS DOUBLE) * e.mult) AS received
    FROM edges e JOIN r0 r ON r.title = e.src JOIN degrees d ON d.title = e.src GROUP BY e.dst
  ) s ON s.dst = v.title
), r2 AS (
  SELECT v.title, (1.0::DOUBLE - 0.85::DOUBLE) / n + coalesce(s.received, 0.0) * 0.85::DOUBLE AS rank
  FROM vertices v CROSS JOIN total LEFT JOIN (
    SELECT e.dst, sum(CAST(CAST(CAST(CAST(r.rank AS FLOAT) AS DOUBLE) / d.out_degree AS FLOAT) AS DOUBLE) * e.mult) AS received
    FROM edges e JOIN r1 r ON r.title = e.src JOIN degrees d ON d.title = e.src GROUP BY e.dst
  ) s ON s.dst = v.title
), r3 AS (
  SELECT v.title, (1.0::DOUBLE - 0.85::DOUBLE) / n + coalesce(s.received, 0.0) * 0.85::DOUBLE AS rank
  FROM vertices v CROSS JOIN total LEFT JOIN (
    SELECT e.dst, sum(CAST(CAST(CAST(CAST(r.rank AS FLOAT) AS DOUBLE) / d.out_degree AS FLOAT) AS DOUBLE) * e.mult) AS received
    FROM edges e JOIN r2 r ON r.title = e.src JOIN degrees d ON d.title = e.src GROUP BY e.dst
  ) s ON s.dst = v.title
), r4 AS (
  SELECT v.title, (1.0::DOUBLE - 0.85::DOUBLE) / n + coalesce(s.received, 0.0) * 0.85::DOUBLE AS rank
  FROM vertices v CROSS JOIN total LEFT JOIN (
    SELECT e.dst, sum(CAST(CAST(CAST(CAST(r.rank AS FLOAT) AS DOUBLE) / d.out_degree AS FLOAT) AS DOUBLE) * e.mult) AS received
    FROM edges e JOIN r3 r ON r.title = e.src JOIN degrees d ON d.title = e.src GROUP BY e.dst
  ) s ON s.dst = v.title
), r5 AS (
  SELECT v.title, (1.0::DOUBLE - 0.85::DOUBLE) / n + coalesce(s.received, 0.0) * 0.85::DOUBLE AS rank
  FROM vertices v CROSS JOIN total LEFT JOIN (
    SELECT e.dst, sum(CAST(CAST(CAST(CAST(r.rank AS FLOAT) AS DOUBLE) / d.out_degree AS FLOAT) AS DOUBLE) * e.mult) AS received
    FROM edges e JOIN r4 r ON r.title = e.src JOIN degrees d ON d.title = e.src GROUP BY e.dst
  ) s ON s.dst = v.title
), r6 AS (
  SELECT v.title, (1.0::DOUBLE - 0.85::DOUBLE) / n + coalesce(s.received, 0.0) * 0.85::DOUBLE AS rank
  FROM vertices v CROSS JOIN total LEFT JOIN (
    SELECT e.dst, sum(CAST(CAST(CAST(CAST(r.rank AS FLOAT) AS DOUBLE) / d.out_degree AS FLOAT) AS DOUBLE) * e.mult) AS received
    FROM edges e JOIN r5 r ON r.title = e.src JOIN degrees d ON d.title = e.src GROUP BY e.dst
  ) s ON s.dst = v.title
), r7 AS (
  SELECT v.title, (1.0::DOUBLE - 0.85::DOUBLE) / n + coalesce(s.received, 0.0) * 0.85::DOUBLE AS rank
  FROM vertices v CROSS JOIN total LEFT JOIN (
    SELECT e.dst, sum(CAST(CAST(CAST(CAST(r.rank AS FLOAT) AS DOUBLE) / d.out_degree AS FLOAT) AS DOUBLE) * e.mult) AS received
    FROM edges e JOIN r6 r ON r.title = e.src JOIN degrees d ON d.title = e.src GROUP BY e.dst
  ) s ON s.dst = v.title
), r8 AS (
  SELECT v.title, (1.0::DOUBLE - 0.85::DOUBLE) / n + coalesce(s.received, 0.0) * 0.85::DOUBLE AS rank
  FROM vertices v CROSS JOIN total LEFT JOIN (
    SELECT e.dst, sum(CAST(CAST(CAST(CAST(r.rank AS FLOAT) AS DOUBLE) / d.out_degree AS FLOAT) AS DOUBLE) * e.mult) AS received
    FROM edges e JOIN r7 r ON r.title = e.src JOIN degrees d ON d.title = e.src GROUP BY e.dst
  ) s ON s.dst = v.title
), snapshots AS (
  SELECT 0 AS iteration, title, rank FROM r0 UNION ALL
  SELECT 1, title, rank FROM r1 UNION ALL SELECT 2, title, rank FROM r2 UNION ALL
  SELECT 3, title, rank FROM r3 UNION ALL SELECT 4, title, rank FROM r4 UNION ALL
  SELECT 5, title, rank FROM r5 UNION ALL SELECT 6, title, rank FROM r6 UNION ALL
  SELECT 7, title, rank FROM r7 UNION ALL SELECT 8, title, rank FROM r8
), reports AS (
  SELECT CAST(s.iteration AS INTEGER) AS iteration, s.title, CAST(s.rank AS FLOAT) AS rank
  FROM snapshots s CROSS JOIN total
  WHERE s.iteration IN (1, 8) AND CAST(s.rank AS FLOAT) >= CAST(5.0 / n AS FLOAT)
)
"""

RANK_DUMP_SQL = RANK_STEPS_CTES + """
SELECT iteration, title, rank FROM reports
"""

RANK_SNAPSHOTS_SQL = RANK_STEPS_CTES + """
SELECT CAST(iteration AS INTEGER) AS iteration, title, rank FROM snapshots
"""

RANK_CONTRIBUTIONS_SQL = DUMP_CTES + """
SELECT e.src, e.dst, e.mult::BIGINT AS multiplicity,
       CAST(CAST(CAST(1.0 / t.n AS FLOAT) AS DOUBLE) / d.out_degree AS FLOAT) AS share
FROM edges e JOIN degrees d ON d.title = e.src CROSS JOIN total t
"""

RANK_MASS_PER_ITERATION_SQL = RANK_STEPS_CTES + """
SELECT CAST(s.iteration AS INTEGER) AS iteration, sum(s.rank) AS total,
       coalesce(sum(s.rank) FILTER (WHERE d.out_degree = 0), 0.0) AS dangling,
       any_value(t.n) AS pages
FROM snapshots s JOIN degrees d USING (title) CROSS JOIN total t
GROUP BY s.iteration
"""

RANK_CHANGE_PER_ITERATION_SQL = RANK_STEPS_CTES + """
SELECT CAST(b.iteration AS INTEGER) AS iteration, sum(abs(b.rank - a.rank)) AS l1,
       max(abs(b.rank - a.rank)) AS max_change,
       count(*) FILTER (WHERE CAST(b.rank AS FLOAT) <> CAST(a.rank AS FLOAT))::BIGINT AS moved
FROM snapshots a JOIN snapshots b ON b.title = a.title AND b.iteration = a.iteration + 1
GROUP BY b.iteration
"""

TOP_RANKED_PAGES_SQL = RANK_STEPS_CTES + """
SELECT CAST(row_number() OVER (ORDER BY CAST(r.rank AS FLOAT) DESC, r.title) AS INTEGER) AS position,
       r.title, CAST(r.rank AS FLOAT) AS rank, i.in_degree
FROM r8 r JOIN indegrees i USING (title)
ORDER BY position LIMIT 100
"""

REPORT_MOVERS_SQL = RANK_STEPS_CTES + """
, p1 AS (
  SELECT title, row_number() OVER (ORDER BY rank DESC, title) AS pos1 FROM reports WHERE iteration = 1
), p8 AS (
  SELECT title, row_number() OVER (ORDER BY rank DESC, title) AS pos8 FROM reports WHERE iteration = 8
)
SELECT coalesce(p1.title, p8.title) AS title, p1.pos1::BIGINT AS pos1, p8.pos8::BIGINT AS pos8,
       CASE WHEN p1.pos1 IS NULL THEN 'entered' WHEN p8.pos8 IS NULL THEN 'left'
            WHEN p8.pos8 < p1.pos1 THEN 'up' WHEN p8.pos8 > p1.pos1 THEN 'down' ELSE 'same' END AS status
FROM p1 FULL OUTER JOIN p8 ON p1.title = p8.title
"""

RANK_QUANTILES_SQL = RANK_STEPS_CTES + """
, ordered AS (
  SELECT rank, row_number() OVER (ORDER BY rank, title) AS k FROM r8
), qs AS (
  SELECT unnest([0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1]) AS q
)
SELECT CAST(qs.q AS DOUBLE) AS q, o.rank AS value
FROM qs CROSS JOIN total t
JOIN ordered o ON o.k = greatest(1, CAST(ceil(qs.q * t.n) AS BIGINT))
"""

IN_DEGREE_HISTOGRAM_SQL = DUMP_CTES + """
SELECT in_degree, count(*)::BIGINT AS pages FROM indegrees GROUP BY in_degree
"""

OUT_DEGREE_HISTOGRAM_SQL = DUMP_CTES + """
SELECT out_degree, count(*)::BIGINT AS pages FROM degrees GROUP BY out_degree
"""

TOP_CITED_PAGES_SQL = DUMP_CTES + """
, cited AS (
  SELECT v.title, count(e.src)::BIGINT AS in_degree, count(DISTINCT e.src)::BIGINT AS distinct_sources
  FROM vertices v LEFT JOIN edge_rows e ON e.dst = v.title GROUP BY v.title
)
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, title) AS INTEGER) AS position,
       title, in_degree, distinct_sources
FROM cited ORDER BY position LIMIT 100
"""

DANGLING_PAGES_SQL = DUMP_CTES + """
, per_title AS (
  SELECT l.title, sum(len(l.links))::BIGINT AS raw_links,
         bool_or(regexp_matches(p.body, '^[\\x00-\\x20]*(?i:#redirect)')) AS redirect
  FROM lists l JOIN pages p USING (record_id) GROUP BY l.title
)
SELECT d.title, t.raw_links, t.redirect
FROM degrees d JOIN per_title t USING (title) WHERE d.out_degree = 0
"""

ORPHAN_PAGES_SQL = DUMP_CTES + """
SELECT i.title, d.out_degree FROM indegrees i JOIN degrees d USING (title) WHERE i.in_degree = 0
"""

WANTED_PAGES_SQL = DUMP_CTES + """
SELECT target, count(DISTINCT title)::BIGINT AS linking_pages, count(DISTINCT record_id)::BIGINT AS mentions
FROM first_links WHERE target NOT IN (SELECT title FROM vertices)
GROUP BY target
"""

RECIPROCAL_LINKS_SQL = DUMP_CTES + """
SELECT DISTINCT a.src AS page_a, a.dst AS page_b
FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

NAMESPACE_SUMMARY_SQL = DUMP_CTES + """
, ns AS (
  SELECT title, CASE WHEN contains(title, ':') THEN split_part(title, ':', 1) ELSE '' END AS namespace FROM vertices
)
SELECT ns.namespace, count(*)::BIGINT AS pages,
       coalesce(sum(d.out_degree), 0)::BIGINT AS out_edges, coalesce(sum(i.in_degree), 0)::BIGINT AS in_edges
FROM ns JOIN degrees d USING (title) JOIN indegrees i USING (title)
GROUP BY ns.namespace
"""

REDIRECT_PAGES_SQL = DUMP_CTES + """
, firsts AS (
  SELECT record_id, target FROM link_rows WHERE position = 1
)
SELECT p.record_id, p.title, f.target, coalesce(f.target IN (SELECT title FROM vertices), false) AS target_exists
FROM pages p LEFT JOIN firsts f USING (record_id)
WHERE regexp_matches(p.body, '^[\\x00-\\x20]*(?i:#redirect)')
"""

ANCHOR_AND_CASE_RED_LINKS_SQL = DUMP_CTES + """
, red AS (
  SELECT target, count(DISTINCT record_id)::BIGINT AS mentions
  FROM first_links WHERE target NOT IN (SELECT title FROM vertices) GROUP BY target
), candidates AS (
  SELECT target, mentions, split_part(target, '#', 1) AS anchor_page,
         CASE WHEN length(upper(left(target, 1))) = 1 THEN upper(left(target, 1)) ELSE left(target, 1) END
           || substr(target, 2) AS case_page
  FROM red
)
SELECT c.target,
       CASE WHEN a.title IS NOT NULL THEN 'anchor' ELSE 'case' END AS reason,
       CASE WHEN a.title IS NOT NULL THEN a.title ELSE k.title END AS page,
       c.mentions
FROM candidates c
LEFT JOIN vertices a ON a.title = c.anchor_page
LEFT JOIN vertices k ON k.title = c.case_page
WHERE a.title IS NOT NULL OR k.title IS NOT NULL
"""

REPEATED_EDGES_SQL = DUMP_CTES + """
SELECT src, dst, mult::BIGINT AS multiplicity FROM edges WHERE mult >= 2
"""

PAGE_LINK_STATS_SQL = DUMP_CTES + """
, extracted AS (
  SELECT record_id, count(*) AS n FROM link_rows GROUP BY record_id
), per_title AS (
  SELECT l.title, count(*)::BIGINT AS records, coalesce(sum(x.n), 0)::BIGINT AS extracted,
         sum(len(l.links))::BIGINT AS distinct_targets
  FROM lists l LEFT JOIN extracted x USING (record_id) GROUP BY l.title
)
SELECT t.title, t.records, t.extracted, t.distinct_targets, d.out_degree AS kept,
       t.distinct_targets - d.out_degree AS red
FROM per_title t JOIN degrees d USING (title)
"""

DUPLICATE_TITLE_RECORDS_SQL = DUMP_CTES + """
SELECT title, count(*)::BIGINT AS n_records, list(record_id ORDER BY record_id) AS record_ids,
       count(DISTINCT raw_title)::BIGINT AS n_raw_titles
FROM pages GROUP BY title HAVING count(*) >= 2
"""

INVALID_RECORDS_SQL = DUMP_CTES + """
, status AS (
  SELECT r.record_id, r.dump_name, r.byte_offset,
         CASE WHEN r.record IS NULL THEN 'unterminated'
              WHEN p.raw_title IS NULL THEN 'no_title'
              WHEN p.raw_title = '' THEN 'empty_title' END AS reason
  FROM records r LEFT JOIN raw_pages p USING (record_id)
)
SELECT record_id, dump_name, byte_offset, reason FROM status WHERE reason IS NOT NULL
"""

REJECTED_LINKS_SQL = DUMP_CTES + """
, all_matches AS (
  SELECT record_id, m,
         length(m) + length(regexp_replace(m, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS units,
         regexp_replace(
           replace(replace(regexp_replace(split_part(substr(m, 3, length(m) - 4), '|', 1),
                                          '[ \\t\\n\\x0B\\f\\r]', '_', 'g'), '&amp;', '&'), '&quot;', '"'),
           '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS target
  FROM matched
), counts AS (
  SELECT record_id, count(*) FILTER (WHERE units > 100)::BIGINT AS too_long,
         count(*) FILTER (WHERE units <= 100 AND target = '')::BIGINT AS empty_target
  FROM all_matches GROUP BY record_id
), segments AS (
  SELECT record_id, unnest(parts) AS seg, generate_subscripts(parts, 1) AS i, len(parts) AS n
  FROM (SELECT record_id, string_split(body, ']') AS parts FROM pages WHERE contains(body, '[['))
), colon AS (
  -- A "[[" counts when a colon follows it before the next "]": inside each
  -- "]"-terminated segment, every overlapping "[[" before the last colon.
  SELECT record_id,
         sum(list_sum(list_transform(
               regexp_extract_all(left(seg, length(seg) - strpos(reverse(seg), ':')), '\\[+'),
               lambda r: length(r) - 1)))::BIGINT AS with_colon
  FROM segments WHERE i < n AND contains(seg, ':')
  GROUP BY record_id
)
SELECT p.record_id, p.title, coalesce(c.too_long, 0) AS too_long, coalesce(c.empty_target, 0) AS empty_target,
       coalesce(k.with_colon, 0) AS with_colon
FROM pages p LEFT JOIN counts c USING (record_id) LEFT JOIN colon k USING (record_id)
WHERE coalesce(c.too_long, 0) + coalesce(c.empty_target, 0) + coalesce(k.with_colon, 0) > 0
"""

DUMP_SUMMARY_SQL = DUMP_CTES + """
, loads AS (
  SELECT dump_name, count(*)::BIGINT AS rows, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
  FROM page_records GROUP BY dump_name
), status AS (
  SELECT r.record_id, r.dump_name,
         CASE WHEN r.record IS NULL THEN 'unterminated'
              WHEN p.raw_title IS NULL THEN 'no_title'
              WHEN p.raw_title = '' THEN 'empty_title' END AS reason,
         len(l.links) AS n_links
  FROM records r LEFT JOIN raw_pages p USING (record_id) LEFT JOIN lists l USING (record_id)
), counts AS (
  SELECT dump_name, count(*)::BIGINT AS blocks,
         count(*) FILTER (WHERE reason = 'unterminated')::BIGINT AS unterminated,
         count(*) FILTER (WHERE reason = 'no_title')::BIGINT AS no_title,
         count(*) FILTER (WHERE reason = 'empty_title')::BIGINT AS empty_title,
         count(*) FILTER (WHERE reason IS NULL)::BIGINT AS pages,
         coalesce(sum(n_links) FILTER (WHERE reason IS NULL), 0)::BIGINT AS links
  FROM status GROUP BY dump_name
)
SELECT l.dump_name, l.rows, c.blocks, c.unterminated, c.no_title, c.empty_title, c.pages, c.links,
       l.first_loaded, l.last_loaded
FROM loads l JOIN counts c USING (dump_name)
"""

IN_DEGREES_SQL = DUMP_CTES + """
SELECT title, in_degree FROM indegrees
"""

# Twelve steps with damping 0.9, reporting iterations 1 and 12 at 3/N.
_CUSTOM_STEP = """
, c{cur} AS (
  SELECT v.title, (1.0::DOUBLE - 0.9::DOUBLE) / n + coalesce(s.received, 0.0) * 0.9::DOUBLE AS rank
  FROM vertices v CROSS JOIN total LEFT JOIN (
    SELECT e.dst, sum(CAST(CAST(CAST(CAST(r.rank AS FLOAT) AS DOUBLE) / d.out_degree AS FLOAT) AS DOUBLE) * e.mult) AS received
    FROM edges e JOIN c{prev} r ON r.title = e.src JOIN degrees d ON d.title = e.src GROUP BY e.dst
  ) s ON s.dst = v.title
)"""

RANK_CUSTOM_SQL = (
    DUMP_CTES
    + ", c0 AS (SELECT title, CAST(CAST(1.0 / n AS FLOAT) AS DOUBLE) AS rank FROM vertices, total)"
    + "".join(_CUSTOM_STEP.format(prev=t - 1, cur=t) for t in range(1, 13))
    + """
SELECT CAST(k.iteration AS INTEGER) AS iteration, k.title, CAST(k.rank AS FLOAT) AS rank
FROM (SELECT 1 AS iteration, title, rank FROM c1 UNION ALL SELECT 12, title, rank FROM c12) k CROSS JOIN total t
WHERE CAST(k.rank AS FLOAT) >= CAST(3.0 / t.n AS FLOAT)
"""
)

LINK_HISTORY_SQL = DUMP_CTES + """
, stamped AS (
  SELECT p.record_id, p.title, substr(r.record, instr(r.record, '<timestamp>') + 11) AS rest
  FROM pages p JOIN records r USING (record_id) WHERE contains(r.record, '<timestamp>')
), newest AS (
  SELECT title, split_part(rest, '</timestamp>', 1) AS version, max(record_id) AS record_id
  FROM stamped WHERE contains(rest, '</timestamp>') GROUP BY ALL
), versions AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY version) AS v FROM newest
), listed AS (
  SELECT f.title, f.target, v, v - row_number() OVER (PARTITION BY f.title, f.target ORDER BY v) AS run
  FROM first_links f JOIN versions USING (record_id)
), runs AS (
  SELECT title, target, min(v) AS first, max(v) + 1 AS after FROM listed GROUP BY title, target, run
)
SELECT r.title, r.target, a.version AS added, b.version AS removed
FROM runs r JOIN versions a ON a.title = r.title AND a.v = r.first
LEFT JOIN versions b ON b.title = r.title AND b.v = r.after
"""
