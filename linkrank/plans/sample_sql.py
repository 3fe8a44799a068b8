"""DuckDB SQL stating the results of the sampling and sharding queries.

The MD5 bucket folds the 32 hex digits in four 8-digit pieces, as the Spark
expression does; ``SUBJECTS`` carries each file's last subject forward with
one window per file, the plain statement of what the Spark plan computes in
line blocks.
"""

from __future__ import annotations

from linkrank.plans.graph_sql import CLASSIFY_LINES, LINK, SEARCH, UNICODE_WS, pagerank_sql


def md5_mod(col: str, m: int) -> str:
    """The MD5 of ``col`` as an unsigned 128-bit integer, modulo ``m``."""
    acc = "0"
    for start in (1, 9, 17, 25):
        piece = f"('0x' || substr(md5({col}), {start}, 8))::BIGINT"
        acc = f"((({acc}) * 4294967296 + {piece}) % {m})"
    return f"({acc})::INTEGER"


SUBJECTS = f"""
SELECT file, line_no, value, subject FROM (
  SELECT file, line_no, value,
         last_value(head IGNORE NULLS) OVER (PARTITION BY file ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS subject
  FROM (SELECT file, line_no, value,
               CASE WHEN starts_with(value, '<')
                    THEN trim(regexp_extract(value, '^[{UNICODE_WS}]*([^{UNICODE_WS}]+)', 1), '<>')
               END AS head
        FROM dump_lines
        WHERE NOT starts_with(value, '#') AND regexp_matches(value, '[^{UNICODE_WS}]')))
WHERE subject IS NOT NULL
"""
STATEMENT_SUBJECTS = SUBJECTS
HASH_BUCKET = (f"SELECT subject, {md5_mod('subject', 10)} AS bucket10, "
               f"{md5_mod('subject', 100)} AS bucket100 FROM (SELECT DISTINCT subject FROM ({SUBJECTS}))")
SAMPLE_BY_SUBJECT = f"SELECT * FROM ({SUBJECTS}) WHERE {md5_mod('subject', 100)} < 10"
KEPT = f"SELECT *, {md5_mod('subject', 10)} AS shard FROM ({SAMPLE_BY_SUBJECT})"
SAMPLE_STATS = f"""
WITH s AS ({SUBJECTS}),
c AS (SELECT (SELECT count(*) FROM dump_lines)::BIGINT AS total_lines,
             count(DISTINCT subject)::BIGINT AS total_subjects,
             count(DISTINCT subject) FILTER (WHERE {md5_mod('subject', 100)} < 10)::BIGINT
               AS sampled_subjects,
             count(*) FILTER (WHERE {md5_mod('subject', 100)} < 10)::BIGINT AS sampled_lines
      FROM s)
SELECT total_lines, total_subjects, sampled_subjects, sampled_lines,
       100.0 * sampled_subjects / total_lines AS subjects_per_100_lines,
       CASE WHEN total_subjects > 0 THEN sampled_subjects / total_subjects END
         AS sampled_subject_share
FROM c
"""
SHARD_SIZES = f"""
SELECT r.shard::INTEGER AS shard, coalesce(c.n, 0)::BIGINT AS n_lines
FROM range(10) r(shard) LEFT JOIN (SELECT shard, count(*) AS n FROM ({KEPT}) GROUP BY shard) c
  ON c.shard = r.shard
"""
SAMPLE_RATE_CURVE = f"""
WITH s AS (SELECT subject, {md5_mod('subject', 100)} AS b, count(*) AS n
           FROM ({SUBJECTS}) GROUP BY subject),
rates(rate, kb) AS (VALUES (0.01, 1), (0.02, 2), (0.05, 5), (0.1, 10), (0.2, 20), (0.5, 50),
                           (1.0, 100)),
k AS (SELECT rate, b % 10 AS shard, count(*) AS subjects, sum(n) AS lines
      FROM rates JOIN s ON s.b < rates.kb GROUP BY rate, shard)
SELECT rates.rate::DOUBLE AS rate, coalesce(sum(subjects), 0)::BIGINT AS sampled_subjects,
       coalesce(sum(lines), 0)::BIGINT AS sampled_lines,
       coalesce(max(lines), 0)::BIGINT AS max_shard_lines
FROM rates LEFT JOIN k USING (rate) GROUP BY rates.rate
"""
SINK_SUBJECT_SHARDS = f"SELECT shard, file, line_no, value FROM ({KEPT})"
SAMPLE_SHARD_JOB = f"SELECT file, line_no, value, subject, shard FROM ({KEPT})"

_SHARD_TRIPLES = (f"SELECT shard, t.s AS subject, t.p AS predicate, t.o AS object FROM ("
                  f"SELECT shard, regexp_extract(value, '{SEARCH}', ['s', 'p', 'o']) AS t "
                  f"FROM ({KEPT})) WHERE t.s <> ''")
SHARD_EDGES = (f"SELECT DISTINCT shard, src, dst FROM ("
               f"SELECT shard, regexp_extract(subject, '[^/]*$') AS src, "
               f"regexp_extract(object, '[^/]*$') AS dst FROM ({_SHARD_TRIPLES}) "
               f"WHERE predicate = '{LINK}') WHERE src <> '' AND dst <> ''")
RANK_EACH_SHARD = pagerank_sql(SHARD_EDGES, keys=("shard",))
SHARD_THEN_RANK = pagerank_sql(
    f"SELECT src, dst FROM ({SHARD_EDGES}) WHERE shard = 0")
SHARD_GRAPH_PROFILE = f"""
WITH e AS ({SHARD_EDGES}),
ends AS (SELECT shard, src AS node, 0 AS i, 1 AS o, (src = dst)::INTEGER AS s FROM e
         UNION ALL SELECT shard, dst, 1, 0, 0 FROM e),
deg AS (SELECT shard, node, sum(i) AS i, sum(o) AS o, sum(s) AS s FROM ends GROUP BY shard, node),
p AS (SELECT shard, sum(o) AS edges, count(*) AS vertices,
             count(*) FILTER (WHERE o = 0) AS no_out_links,
             count(*) FILTER (WHERE i = 0) AS no_in_links, sum(s) AS self_loops,
             max(i)::BIGINT AS max_in_degree, max(o)::BIGINT AS max_out_degree
      FROM deg GROUP BY shard),
l AS (SELECT shard, count(*) AS lines FROM ({KEPT}) GROUP BY shard)
SELECT r.shard::INTEGER AS shard, coalesce(lines, 0)::BIGINT AS lines,
       coalesce(edges, 0)::BIGINT AS edges, coalesce(vertices, 0)::BIGINT AS vertices,
       coalesce(no_out_links, 0)::BIGINT AS no_out_links,
       coalesce(no_in_links, 0)::BIGINT AS no_in_links,
       coalesce(self_loops, 0)::BIGINT AS self_loops, max_in_degree, max_out_degree
FROM range(10) r(shard) LEFT JOIN l ON l.shard = r.shard LEFT JOIN p ON p.shard = r.shard
"""
DUMP_FILE_PROFILE = f"""
WITH k AS ({CLASSIFY_LINES}),
per AS (SELECT file, count(*) AS lines, count(*) FILTER (WHERE kind = 'link') AS link_lines,
               count(*) FILTER (WHERE kind = 'comment') AS comment_lines,
               count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
               count(*) FILTER (WHERE kind NOT IN ('link', 'comment', 'blank')) AS quarantined_lines
        FROM k GROUP BY file),
subj AS (SELECT file, count(DISTINCT subject) AS subjects FROM ({SUBJECTS}) GROUP BY file)
SELECT f.file, f.lang, f.codec, f.modified_at,
       coalesce(lines, 0)::BIGINT AS lines, coalesce(link_lines, 0)::BIGINT AS link_lines,
       coalesce(comment_lines, 0)::BIGINT AS comment_lines,
       coalesce(blank_lines, 0)::BIGINT AS blank_lines,
       coalesce(quarantined_lines, 0)::BIGINT AS quarantined_lines,
       coalesce(subjects, 0)::BIGINT AS subjects
FROM dump_files f LEFT JOIN per USING (file) LEFT JOIN subj USING (file)
"""
_TERM = "<([^>]+)>"
REPAIR_DUMP = f"""
WITH l AS (SELECT d.value, s.subject FROM dump_lines d
           LEFT JOIN ({SUBJECTS}) s ON s.file = d.file AND s.line_no = d.line_no
           WHERE NOT starts_with(d.value, '#')),
t AS (SELECT subject,
        regexp_extract(value, '^[{UNICODE_WS}]*{_TERM}[{UNICODE_WS}]+{_TERM}[{UNICODE_WS}]+{_TERM}',
                       ['s', 'p', 'o']) AS a,
        regexp_extract(value, '^[{UNICODE_WS}]+{_TERM}[{UNICODE_WS}]+{_TERM}[{UNICODE_WS}.;,]*$',
                       ['p', 'o']) AS b FROM l)
SELECT a.s AS subject, a.p AS predicate, a.o AS object FROM t WHERE a.s <> ''
UNION
SELECT subject, b.p, b.o FROM t
WHERE a.s = '' AND b.p <> '' AND subject <> '' AND NOT contains(subject, '>')
"""
