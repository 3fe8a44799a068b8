"""Queries over a tables folder's ``dump_lines``: parsing, graph and ranking.

Each function takes (spark, tables_dir) and returns a DataFrame; the reading,
parsing and graph steps are the package's operators composed lazily, so
Catalyst sees one plan per query and prunes the scan to the columns used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import connected
from linkrank.operators import graph as G
from linkrank.operators import ranking as R
from linkrank.operators import triples as P
from linkrank.sources import tables


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.dump_lines(spark, tables_dir)


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.distinct_edges(P.link_pairs(_lines(spark, tables_dir)))


def scan_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump line as (file, line_no, value), unchanged."""
    return _lines(spark, tables_dir)


def parse_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples found by the searching parser."""
    return P.parse_triples(_lines(spark, tables_dir))


def parse_triples_anchored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples found by the anchored parser."""
    return P.parse_triples(_lines(spark, tables_dir), anchored=True)


def parse_token_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token pairs found by the white-space token parser."""
    return P.parse_token_edges(_lines(spark, tables_dir))


def filter_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link triples only."""
    return P.filter_predicate(P.parse_triples(_lines(spark, tables_dir)))


def uri_local_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link triples with both IRIs shortened to their last path segment."""
    return P.uri_local_name(P.filter_predicate(P.parse_triples(_lines(spark, tables_dir))))


def drop_empty_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortened link pairs without empty names, one row per line."""
    return P.link_pairs(_lines(spark, tables_dir))


def drop_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines without comments and white-space-only lines."""
    return P.drop_comment_lines(_lines(spark, tables_dir))


def ingest_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, parsed and carrying the link predicate."""
    return P.ingest_funnel(_lines(spark, tables_dir))


def distinct_predicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 predicates in code-point order."""
    return P.distinct_predicates(P.parse_triples(_lines(spark, tables_dir)))


def predicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct subjects per predicate."""
    return P.predicate_counts(P.parse_triples(_lines(spark, tables_dir)))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 10 lines, cut to 100 characters."""
    return P.preview_rows(_lines(spark, tables_dir))


def classify_lines(spark: SparkSession, tables_dir: str,
                   quarantine_path: str | None = None) -> DataFrame:
    """Every line with its kind; unusable kinds also go to a quarantine table.

    The quarantine (file, line_no, value, kind) is written as Parquet to
    ``quarantine_path``, or to a fresh folder under the checkpoint folder.
    """
    from linkrank.session import scratch_path

    labelled = P.classify_lines(_lines(spark, tables_dir))
    target = quarantine_path or scratch_path(spark, "quarantine-lines")
    (labelled.where(F.col("kind").isin(P.QUARANTINE_KINDS))
     .write.mode("overwrite").parquet(target))
    return labelled.select("file", "line_no", "kind")


def repair_dump(lines: DataFrame, output_path: str) -> DataFrame:
    """Write a dump's distinct triples, one clean line each; return them.

    ``<output>/triples`` holds text lines ``<subject> <predicate> <object> .``,
    which every parser reads alike, and ``<output>/quarantine`` (Parquet) the
    lines that give no triple, with the reason. Links whose subject stands on
    an earlier line are restored.
    """
    from linkrank.operators.repair import line_triples
    from linkrank.session import scratch_path

    spark, base = lines.sparkSession, output_path.rstrip("/")
    found = line_triples(lines)
    # The text is kept for the quarantine alone; both outputs come from one pass.
    parsed = scratch_path(spark, "line-triples")
    lost = F.col("problem").isNotNull()
    (found.withColumns({c: F.when(lost, F.col(c)) for c in ("file", "line_no", "value")})
     .write.parquet(parsed))
    rows = spark.read.schema(found.schema).parquet(parsed)
    (rows.where(lost).select("file", "line_no", "value", "problem")
     .write.mode("overwrite").parquet(f"{base}/quarantine"))
    triples = rows.where(~lost).select("subject", "predicate", "object").distinct()
    triples.select(F.format_string("<%s> <%s> <%s> .", "subject", "predicate", "object").alias("value")
                   ).write.mode("overwrite").text(f"{base}/triples")
    return triples


def repair_dump_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The dump's distinct triples, with those restored that line-by-line parsers lose."""
    from linkrank.session import scratch_path

    return repair_dump(_lines(spark, tables_dir), output_path or scratch_path(spark, "repaired-dump"))


def dump_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: arrival facts and what its lines contribute.

    One row per file of ``dump_files``: lang, codec, modified_at, then its
    lines, link lines, comment and blank lines, lines a quarantine would
    take, and distinct statement subjects (zeros for a file without lines).
    Two per-file aggregates over the lines are joined to the small file
    table.
    """
    from linkrank.operators import sampling as S

    lines = _lines(spark, tables_dir)
    kinds = P.classify_lines(lines).groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "link").alias("link_lines"),
        F.count_if(F.col("kind") == "comment").alias("comment_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind").isin(P.QUARANTINE_KINDS)).alias("quarantined_lines"))
    subjects = S.line_subjects(S.subject_marks(lines)).groupBy("file").agg(
        F.count_distinct("subject").alias("subjects"))
    counts = ["lines", "link_lines", "comment_lines", "blank_lines", "quarantined_lines",
              "subjects"]
    return (tables.dump_files(spark, tables_dir).join(kinds, "file", "left")
            .join(subjects, "file", "left")
            .select("file", "lang", "codec", "modified_at",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]))


def parser_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the two triple parsers treat differently."""
    return P.parser_disagreements(_lines(spark, tables_dir))


def local_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page names shared by several full IRIs."""
    return P.local_name_collisions(P.filter_predicate(P.parse_triples(_lines(spark, tables_dir))))


def distinct_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct link graph (src, dst)."""
    return _edges(spark, tables_dir)


def vertex_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of the link graph."""
    return G.vertex_set(_edges(spark, tables_dir))


def adjacency_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct targets and out-degree per source."""
    return G.adjacency_list(_edges(spark, tables_dir))


def degree_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In- and out-degree of every page."""
    return G.degree_table(_edges(spark, tables_dir))


def graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact graph sizes for a run record."""
    return G.graph_stats(_edges(spark, tables_dir))


def graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the link graph."""
    return G.graph_profile(_edges(spark, tables_dir))


def connected_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's group of connected pages, to see whether the dump falls apart."""
    return connected.connected_pages(_edges(spark, tables_dir))


def top_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most linked-to pages."""
    return G.top_in_degree(_edges(spark, tables_dir))


def approx_graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of the edge and vertex counts."""
    return G.approx_graph_size(P.link_pairs(_lines(spark, tables_dir)))


def init_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the starting rank 1.0."""
    return R.init_ranks(G.vertex_set(_edges(spark, tables_dir)))


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-round shares sent along each distinct edge."""
    edges = _edges(spark, tables_dir)
    return R.rank_contributions(edges, R.init_ranks(G.vertex_set(edges)))


def sum_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-round ranks of pages with in-links."""
    edges = _edges(spark, tables_dir)
    return R.sum_contributions(R.rank_contributions(edges, R.init_ranks(G.vertex_set(edges))))


def fill_missing_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-round ranks of every page, base rank for pages without in-links."""
    edges = _edges(spark, tables_dir)
    vertices = G.vertex_set(edges)
    return R.fill_missing_ranks(
        vertices, R.sum_contributions(R.rank_contributions(edges, R.init_ranks(vertices))))


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after 10 rounds over the distinct link graph."""
    return R.pagerank(_edges(spark, tables_dir))


def pagerank_copartitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after 10 rounds with the graph partitioned once by source and reused."""
    return R.pagerank(_edges(spark, tables_dir), strategy="copartitioned")


def pagerank_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after 10 rounds, broadcasting each round's ranks to the edges.

    The vertex count is checked first; beyond the broadcast limit the graph
    is co-partitioned instead, with the same result.
    """
    return R.pagerank(_edges(spark, tables_dir), strategy="broadcast")


def resume_pagerank(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Ranks after 10 rounds, continuing a stopped run saved at ``state_path``.

    Without saved rounds the run starts from round 0; each finished round is
    saved with its number, so a later call with the same path picks up after
    the last complete one.
    """
    return R.pagerank(_edges(spark, tables_dir), state_path=state_path, resume=True)


def rank_mass_by_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rank, largest rank and largest change for rounds 0 to 10."""
    graph = R.prepare_graph(_edges(spark, tables_dir))
    _, state = R.run_rounds(graph, R.ITERATIONS)
    graph.release()
    return R.rank_mass_by_iteration(state, R.ITERATIONS)


def sort_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages by rank, highest first, with positions."""
    return R.sort_ranks(R.pagerank(_edges(spark, tables_dir)))


def top_k_ranks(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k highest-ranked pages."""
    return R.top_k_ranks(R.pagerank(_edges(spark, tables_dir)), k)


def pagerank_from_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks straight from dump lines; no rows when a stage ends empty."""
    from linkrank.plans.rank_job import pagerank_from_lines

    return pagerank_from_lines(_lines(spark, tables_dir))
