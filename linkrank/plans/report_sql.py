"""DuckDB SQL stating the results of the run-record and ranking-file queries."""

from __future__ import annotations

FILE_NAME = "regexp_extract(source_file, '[^/]*$')"
CONFIG = f"regexp_replace(regexp_replace({FILE_NAME}, '\\.[^.]*$', ''), '[0-9]$', '')"

SCAN_RUN_METADATA = (f"SELECT source_file, {FILE_NAME} AS file_name, written_at, output_path, "
                     f"num_iterations, num_nodes, num_links, total_time_seconds, iteration_times "
                     f"FROM run_records")
RUN_GROUP_KEY = f"SELECT source_file, {CONFIG} AS config FROM run_records"
RUN_SUMMARY = f"""
SELECT {CONFIG} AS config, count(*)::BIGINT AS runs,
       avg(num_nodes) AS nodes_mean, stddev_pop(num_nodes) AS nodes_std,
       avg(num_links) AS links_mean, stddev_pop(num_links) AS links_std,
       avg(total_time_seconds) AS time_mean, stddev_pop(total_time_seconds) AS time_std,
       min(total_time_seconds) AS time_min, max(total_time_seconds) AS time_max,
       avg(avg_iteration_time_seconds) AS iter_mean,
       stddev_pop(avg_iteration_time_seconds) AS iter_std
FROM run_records GROUP BY ALL
"""
SUMMARISE_RUNS_JOB = (f"SELECT *, printf('%.2f', time_mean) || ' ± ' || printf('%.2f', time_std) "
                      f"AS time_text FROM ({RUN_SUMMARY})")
RUN_METRIC_STATS = f"""
SELECT config, metric, avg(v) AS mean, stddev_pop(v) AS std FROM (
  UNPIVOT (SELECT {CONFIG} AS config,
                  coalesce(num_nodes, 0)::DOUBLE AS num_nodes,
                  coalesce(num_links, 0)::DOUBLE AS num_links,
                  coalesce(total_time_seconds, 0)::DOUBLE AS total_time_seconds,
                  coalesce(avg_iteration_time_seconds, 0)::DOUBLE AS avg_iteration_time_seconds
           FROM run_records)
  ON num_nodes, num_links, total_time_seconds, avg_iteration_time_seconds
  INTO NAME metric VALUE v)
GROUP BY config, metric
"""
ITERATION_STATS = f"""
SELECT config, iteration::INTEGER AS iteration, count(*)::BIGINT AS runs, avg(t) AS mean,
       min(t) AS min, max(t) AS max, quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.75) AS q3
FROM (SELECT {CONFIG} AS config, unnest(iteration_times) AS t,
             generate_subscripts(iteration_times, 1) AS iteration
      FROM run_records WHERE iteration_times IS NOT NULL)
WHERE t IS NOT NULL
GROUP BY ALL
"""


def box_sql(values: str) -> str:
    """Box-plot figures per config over a query of (config, v)."""
    return f"""
WITH v AS ({values}),
q AS (SELECT config, count(*)::BIGINT AS n, avg(v) AS mean, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM v GROUP BY config),
w AS (SELECT q.config, min(v.v) FILTER (WHERE v.v >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
             max(v.v) FILTER (WHERE v.v <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
      FROM q JOIN v USING (config) GROUP BY q.config),
o AS (SELECT v.config, count(*) FILTER (WHERE v.v < whisker_lo OR v.v > whisker_hi)::BIGINT
             AS n_outliers FROM v JOIN w USING (config) GROUP BY v.config)
SELECT config, n, mean, q1, median, q3, whisker_lo, whisker_hi, n_outliers
FROM q JOIN w USING (config) JOIN o USING (config)
"""


RUNTIME_BOX_STATS = box_sql(
    f"SELECT {CONFIG} AS config, total_time_seconds AS v FROM run_records "
    f"WHERE total_time_seconds IS NOT NULL")

_CONTENT = ("input_path, output_path, num_iterations, num_nodes, num_links, total_lines, "
            "parsed_lines, wikilink_lines, nodes_with_outlinks, total_time_seconds, "
            "avg_iteration_time_seconds, iteration_times, top_10")
DUPLICATE_RUN_RECORDS = f"""
SELECT min(source_file) AS first_file, count(*)::BIGINT AS n_files,
       list_sort(list(source_file)) AS files, output_path
FROM (SELECT DISTINCT source_file, {_CONTENT} FROM run_records)
GROUP BY {_CONTENT} HAVING count(*) >= 2
"""
RUN_RECORD_VALIDATION = """
SELECT source_file, problems FROM (
  SELECT source_file, list_filter([
    CASE WHEN total_time_seconds IS NULL THEN 'no_total_time' END,
    CASE WHEN num_nodes IS NULL OR num_links IS NULL THEN 'no_counts' END,
    CASE WHEN iteration_times IS NULL THEN 'no_iteration_times' END,
    CASE WHEN iteration_times IS NOT NULL
          AND (num_iterations IS NULL OR len(iteration_times) <> num_iterations)
         THEN 'length_mismatch' END,
    CASE WHEN len(iteration_times) > 0 AND avg_iteration_time_seconds IS NOT NULL
          AND abs(avg_iteration_time_seconds
                  - list_reduce(iteration_times, lambda a, b: a + b) / len(iteration_times)) > 0.01
         THEN 'avg_mismatch' END], lambda x: x IS NOT NULL) AS problems
  FROM (SELECT DISTINCT * FROM run_records))
WHERE len(problems) > 0
"""
_CLUSTER = ("CASE WHEN contains(output_path, '/') THEN regexp_extract(output_path, '[^/]*$') END")
RUN_CLUSTER_MISMATCH = f"""
SELECT source_file, cluster_id, file_label, label AS cluster_label, n_workers FROM (
  SELECT DISTINCT source_file, {_CLUSTER} AS cluster_id,
         TRY_CAST(nullif(regexp_extract({FILE_NAME}, 'runmeta_([0-9]+)_', 1), '') AS INTEGER)
           AS file_label
  FROM run_records) r JOIN clusters USING (cluster_id)
WHERE file_label IS NOT NULL AND (file_label <> label OR file_label <> n_workers)
"""
RUNTIME_BY_CLUSTER = f"""
SELECT cluster_id, n_workers, count(*)::BIGINT AS runs,
       avg(total_time_seconds) AS mean_total_time,
       avg(avg_iteration_time_seconds) AS mean_iteration_time,
       sum(total_time_seconds) * n_workers * worker_vcpus / 3600.0 AS vcpu_hours
FROM (SELECT DISTINCT source_file, {_CLUSTER} AS cluster_id, total_time_seconds,
             avg_iteration_time_seconds FROM run_records) r
JOIN clusters USING (cluster_id)
GROUP BY cluster_id, n_workers, worker_vcpus
"""

NUMBER = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
SCAN_RANK_CSV = f"""
SELECT source_file, line_no, nullif(node, '') AS node,
       CASE WHEN regexp_matches(rank, '{NUMBER}') THEN TRY_CAST(rank AS DOUBLE) END AS rank
FROM ranking_lines
WHERE line_no > 1 AND source_file IN (
  SELECT source_file FROM ranking_lines WHERE line_no = 1 AND node = 'node' AND rank = 'rank')
"""
_RANKED = f"SELECT *, {CONFIG} AS config FROM ({SCAN_RANK_CSV})"
MEAN_RANK_ACROSS_RUNS = f"""
SELECT config, node, avg(rank) AS rank, count(DISTINCT source_file)::BIGINT AS n_files
FROM ({_RANKED}) WHERE node IS NOT NULL AND rank IS NOT NULL GROUP BY config, node
"""
TOP_PAGES_PER_GROUP = f"""
SELECT config, position::INTEGER AS position, node, rank FROM (
  SELECT config, node, rank,
         row_number() OVER (PARTITION BY config ORDER BY rank DESC, node) AS position
  FROM ({MEAN_RANK_ACROSS_RUNS})) WHERE position <= 20
"""
RANK_REPORT_JOB = TOP_PAGES_PER_GROUP
RANK_BOX_STATS = box_sql(f"SELECT config, rank AS v FROM ({_RANKED}) WHERE rank IS NOT NULL")
RANK_HISTOGRAM = f"""
WITH v AS (SELECT config, rank FROM ({_RANKED}) WHERE rank IS NOT NULL),
r AS (SELECT config, CASE WHEN min(rank) = max(rank) THEN min(rank) - 0.5 ELSE min(rank) END AS lo0,
             CASE WHEN min(rank) = max(rank) THEN max(rank) + 0.5 ELSE max(rank) END AS hi0
      FROM v GROUP BY config),
w AS (SELECT config, lo0, (hi0 - lo0) / 50 AS w FROM r),
c AS (SELECT config, least(floor((rank - lo0) / w) + 1, 50)::INTEGER AS bin, count(*) AS n
      FROM v JOIN w USING (config) GROUP BY ALL),
g AS (SELECT config, lo0, w, unnest(range(1, 51)) AS bin FROM w)
SELECT g.config, g.bin::INTEGER AS bin, lo0 + (g.bin - 1) * w AS lo, lo0 + g.bin * w AS hi,
       coalesce(c.n, 0)::BIGINT AS n
FROM g LEFT JOIN c ON c.config = g.config AND c.bin = g.bin
"""
RANKING_AGREEMENT = f"""
WITH u AS (SELECT * FROM ({_RANKED}) WHERE node IS NOT NULL AND rank IS NOT NULL),
m AS ({MEAN_RANK_ACROSS_RUNS})
SELECT u.config, u.source_file, count(DISTINCT u.node)::BIGINT AS n_nodes,
       max(abs(u.rank - m.rank)) AS max_abs_diff
FROM u JOIN m USING (config, node) GROUP BY u.config, u.source_file
"""
MERGE_RUN_RECORDS = """
SELECT output_path, source_file, written_at, input_path, num_iterations, num_nodes, num_links,
       total_time_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY output_path
                                   ORDER BY written_at DESC, source_file) AS k
      FROM run_records WHERE output_path IS NOT NULL)
WHERE k = 1
"""
INGEST_RUN_RECORDS_STREAM = f"""
SELECT source_file, {CONFIG} AS config, written_at, output_path, num_iterations, num_nodes,
       num_links, total_time_seconds, avg_iteration_time_seconds
FROM (SELECT DISTINCT * FROM run_records)
"""
