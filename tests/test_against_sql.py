"""Each query against its DuckDB statement over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from linkrank.plans import graph_queries as gq
from linkrank.plans import graph_sql as g
from linkrank.plans import report_queries as rq
from linkrank.plans import report_sql as r
from linkrank.plans import sample_queries as sq
from linkrank.plans import sample_sql as s

CASES = [
    (gq.scan_text_lines, g.SCAN_TEXT_LINES), (gq.parse_triples, g.PARSE_TRIPLES),
    (gq.parse_triples_anchored, g.PARSE_TRIPLES_ANCHORED),
    (gq.parse_token_edges, g.PARSE_TOKEN_EDGES), (gq.filter_predicate, g.FILTER_PREDICATE),
    (gq.uri_local_name, g.URI_LOCAL_NAME), (gq.drop_empty_endpoints, g.DROP_EMPTY_ENDPOINTS),
    (gq.drop_comment_lines, g.DROP_COMMENT_LINES), (gq.ingest_funnel, g.INGEST_FUNNEL),
    (gq.distinct_predicates, g.DISTINCT_PREDICATES), (gq.predicate_counts, g.PREDICATE_COUNTS),
    (gq.preview_rows, g.PREVIEW_ROWS), (gq.classify_lines, g.CLASSIFY_LINES),
    (gq.parser_disagreements, g.PARSER_DISAGREEMENTS),
    (gq.local_name_collisions, g.LOCAL_NAME_COLLISIONS), (gq.distinct_edges, g.DISTINCT_EDGES),
    (gq.vertex_set, g.VERTEX_SET), (gq.adjacency_list, g.ADJACENCY_LIST),
    (gq.degree_table, g.DEGREE_TABLE), (gq.graph_stats, g.GRAPH_STATS),
    (gq.graph_profile, g.GRAPH_PROFILE), (gq.top_in_degree, g.TOP_IN_DEGREE),
    (gq.init_ranks, g.INIT_RANKS), (gq.rank_contributions, g.RANK_CONTRIBUTIONS),
    (gq.sum_contributions, g.SUM_CONTRIBUTIONS), (gq.fill_missing_ranks, g.FILL_MISSING_RANKS),
    (gq.pagerank, g.PAGERANK), (gq.pagerank_copartitioned, g.PAGERANK),
    (gq.pagerank_broadcast, g.PAGERANK), (gq.sort_ranks, g.SORT_RANKS), (gq.top_k_ranks, g.TOP_K_RANKS),
    (gq.pagerank_from_triples, g.PAGERANK),
    (sq.statement_subjects, s.STATEMENT_SUBJECTS), (sq.hash_bucket, s.HASH_BUCKET),
    (sq.sample_by_subject, s.SAMPLE_BY_SUBJECT), (sq.sample_stats, s.SAMPLE_STATS),
    (sq.shard_sizes, s.SHARD_SIZES), (sq.sample_rate_curve, s.SAMPLE_RATE_CURVE),
    (sq.sink_subject_shards, s.SINK_SUBJECT_SHARDS), (sq.sample_shard_job, s.SAMPLE_SHARD_JOB),
    (sq.shard_then_rank, s.SHARD_THEN_RANK), (sq.rank_each_shard, s.RANK_EACH_SHARD),
    (gq.repair_dump_job, s.REPAIR_DUMP), (gq.dump_file_profile, s.DUMP_FILE_PROFILE), (sq.shard_graph_profile, s.SHARD_GRAPH_PROFILE),
    (rq.scan_run_metadata, r.SCAN_RUN_METADATA), (rq.run_group_key, r.RUN_GROUP_KEY),
    (rq.run_summary, r.RUN_SUMMARY), (rq.summarise_runs_job, r.SUMMARISE_RUNS_JOB),
    (rq.run_metric_stats, r.RUN_METRIC_STATS), (rq.iteration_stats, r.ITERATION_STATS),
    (rq.runtime_box_stats, r.RUNTIME_BOX_STATS),
    (rq.duplicate_run_records, r.DUPLICATE_RUN_RECORDS),
    (rq.run_record_validation, r.RUN_RECORD_VALIDATION),
    (rq.run_cluster_mismatch, r.RUN_CLUSTER_MISMATCH),
    (rq.runtime_by_cluster, r.RUNTIME_BY_CLUSTER), (rq.merge_run_records, r.MERGE_RUN_RECORDS),
    (rq.scan_rank_csv, r.SCAN_RANK_CSV), (rq.mean_rank_across_runs, r.MEAN_RANK_ACROSS_RUNS),
    (rq.top_pages_per_group, r.TOP_PAGES_PER_GROUP), (rq.rank_report_job, r.RANK_REPORT_JOB),
    (rq.rank_box_stats, r.RANK_BOX_STATS), (rq.rank_histogram, r.RANK_HISTOGRAM),
    (rq.ranking_agreement, r.RANKING_AGREEMENT),
]
TABLES = ["dump_lines", "dump_files", "run_records", "ranking_lines", "clusters"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    if hasattr(v, "timestamp"):
        return round(v.timestamp(), 6)
    return v


def close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def sort_key(row):
    return tuple("" if x is None else str(x) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param) if request.param == "odd" else os.path.join(
        data_dir, request.param)
    if request.param == "odd" and not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, tables, query, sql):
    folder, con = tables
    got = sorted((tuple(norm(x) for x in row) for row in query(spark, folder).collect()), key=sort_key)
    want = sorted((tuple(norm(x) for x in row) for row in con.execute(sql).fetchall()), key=sort_key)
    assert len(got) == len(want)
    bad = [(a, b) for a, b in zip(got, want) if not close(a, b)]
    assert not bad, bad[:3]
