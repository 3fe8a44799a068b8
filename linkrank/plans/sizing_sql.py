"""DuckDB SQL stating the results of the queries that help to choose how to rank.

For the sample fidelity, every sample, and the whole dump under the rate 2, is
ranked as its own graph.
"""

from __future__ import annotations

from linkrank.plans.graph_sql import EDGES, LINK, SEARCH, pagerank_sql
from linkrank.plans.sample_sql import SUBJECTS, md5_mod

_LINES = f"""
SELECT rate, value FROM (SELECT value, {md5_mod('subject', 100)} AS bucket FROM ({SUBJECTS}))
JOIN (VALUES (0.1, 10), (0.25, 25), (0.5, 50), (1.0, 100)) r(rate, buckets) ON bucket < buckets
UNION ALL SELECT 2.0, value FROM dump_lines
"""
_EDGES = f"""
SELECT DISTINCT rate, src, dst FROM (
  SELECT rate, regexp_extract(t.s, '[^/]*$') AS src, regexp_extract(t.o, '[^/]*$') AS dst
  FROM (SELECT rate, regexp_extract(value, '{SEARCH}', ['s', 'p', 'o']) AS t FROM ({_LINES}))
  WHERE t.s <> '' AND t.p = '{LINK}')
WHERE src <> '' AND dst <> ''
"""
SAMPLE_FIDELITY = f"""
WITH ranks AS MATERIALIZED ({pagerank_sql(_EDGES, keys=("rate",))}),
least AS (SELECT rate, min(rank) AS least FROM
          (SELECT rate, rank, row_number() OVER (PARTITION BY rate ORDER BY rank DESC) AS n FROM ranks)
          WHERE n <= 100 GROUP BY rate),
tops AS (SELECT rate, node FROM ranks JOIN least USING (rate) WHERE rank >= least * (1 - 1e-9)),
shared AS (SELECT rate, count(*) AS n FROM tops
           WHERE node IN (SELECT node FROM tops WHERE rate = 2) GROUP BY rate)
SELECT rate::DOUBLE AS rate,
       (SELECT count(*) FROM ranks WHERE ranks.rate = r.rate)::BIGINT AS num_nodes,
       (SELECT count(*) FROM tops WHERE tops.rate = r.rate)::BIGINT AS top_pages,
       coalesce(n, 0)::BIGINT AS shared_pages,
       coalesce(n, 0) / nullif((SELECT count(*) FROM tops WHERE rate = 2), 0) AS found_share
FROM (VALUES (0.1), (0.25), (0.5), (1.0)) r(rate) LEFT JOIN shared USING (rate)
"""
_DEALT = " UNION ALL ".join(
    f"SELECT '{layout}' AS layout, {part} AS part, src, dst FROM e" for layout, part in (
        ("source", md5_mod("src", 100)), ("target", md5_mod("dst", 100)),
        ("pair", md5_mod("src || '>' || dst", 100)),
        ("grid", f"10 * {md5_mod('src', 10)} + {md5_mod('dst', 10)}")))
EDGE_LAYOUTS = f"""
WITH e AS MATERIALIZED ({EDGES}), d AS MATERIALIZED ({_DEALT}),
f AS (SELECT layout, max(n) AS max_edges FROM
      (SELECT layout, part, count(*) AS n FROM d GROUP BY ALL) GROUP BY layout),
c AS (SELECT layout, count(*) AS page_copies FROM
      (SELECT layout, part, src FROM d UNION SELECT layout, part, dst FROM d) GROUP BY layout)
SELECT layout, max_edges::BIGINT AS max_edges,
       max_edges / ((SELECT count(*) FROM e) / 100) AS skew, page_copies::BIGINT AS page_copies,
       page_copies / (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)) AS copies_per_page
FROM f JOIN c USING (layout)
"""
