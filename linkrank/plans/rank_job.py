"""The ranking jobs: from dump lines to written rankings and a run record.

``rank_links`` is the whole job: read lines, count the ingest funnel, build
the distinct link graph, rank it, write all ranks and the top 100 as CSV and
the run record as JSON. Its ``anchored`` variant uses the anchored parser,
writes each ranking as one CSV file and records vertices with out-links and
the top 10. Run it from the command line with::

    python -m linkrank.plans.rank_job --input DUMP --output OUT [--iterations 10]
"""

from __future__ import annotations

import argparse
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.stats import reliable
from linkrank.functions.text import LINK_PREDICATE
from linkrank.operators import graph as G
from linkrank.operators import ranking as R
from linkrank.operators import triples as P
from linkrank.sources import fs, sinks
from linkrank.sources.text import read_dump


class EmptyStageError(RuntimeError):
    """A stage of the ranking job produced no rows."""

    def __init__(self, stage: str):
        super().__init__(f"ranking stopped: stage '{stage}' produced no rows")
        self.stage = stage


def pagerank_from_lines(lines: DataFrame, iterations: int = R.ITERATIONS,
                        anchored: bool = False,
                        predicate: str = LINK_PREDICATE) -> DataFrame:
    """Parse, keep links, shorten, de-duplicate and rank; empty when a stage is empty.

    An empty graph simply ranks to no rows: the rounds run over no edges and
    no vertices, so nothing fails and nothing is returned.
    """
    edges = G.distinct_edges(P.link_pairs(lines, anchored, predicate))
    return R.pagerank(edges, iterations)


def edges_and_funnel(lines: DataFrame, anchored: bool = False,
                     predicate: str = LINK_PREDICATE) -> tuple[DataFrame, dict[str, int]]:
    """Distinct edges and the ingest funnel, from one scan of the lines."""
    pairs = reliable(P.counted_link_pairs(lines, anchored, predicate))
    counts = pairs.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in P.FUNNEL]).first()
    return pairs.where(F.col("src").isNotNull()).select("src", "dst"), counts.asDict()


@dataclass
class RankRun:
    ranks: DataFrame
    record: dict


def rank_links(spark: SparkSession, input_path: str, output_path: str,
               iterations: int = R.ITERATIONS, anchored: bool = False,
               single_files: bool | None = None, strategy: str = "auto",
               run_name: str = "metadata", predicate: str = LINK_PREDICATE) -> RankRun:
    """Run the ranking job and write ``ranks``, ``top100`` and ``<run_name>.json``.

    ``run_name`` names the run record, so reports can group runs by name
    (for example ``runmeta_4_df2``: configuration ``runmeta_4_df``, run 2).

    Raises :class:`EmptyStageError` naming the stage when no line parses, no
    triple carries the link predicate, or no edge remains. Outputs replace
    earlier ones at the same path.
    """
    single = anchored if single_files is None else single_files
    t_start = time.perf_counter()
    lines = read_dump(spark, input_path)

    edges, funnel = edges_and_funnel(lines, anchored, predicate)
    if funnel["parsed_lines"] == 0:
        raise EmptyStageError("parse")
    if funnel["wikilink_lines"] == 0:
        raise EmptyStageError("link predicate")
    graph = R.prepare_graph(edges, strategy=strategy)
    if graph.n_edges == 0:
        graph.release()
        raise EmptyStageError("edges")
    nodes_with_outlinks = graph.vertices.where(F.col("nsplit") > 0).count()

    times: list[float] = []
    ranks, state = R.run_rounds(graph, iterations,
                                on_round=lambda k, s: times.append(s))
    top100 = R.top_k_ranks(ranks, 100)
    base = output_path.rstrip("/")
    if single:
        sinks.sink_single_csv(ranks, f"{base}/ranks")
        sinks.sink_single_csv(top100.select("node", "rank"), f"{base}/top100")
    else:
        sinks.sink_ranks_csv(ranks, f"{base}/ranks")
        sinks.sink_ranks_csv(top100.select("node", "rank"), f"{base}/top100")
    total = time.perf_counter() - t_start

    record = {
        "input_path": input_path,
        "output_path": output_path,
        "num_iterations": iterations,
        "num_nodes": graph.n_vertices,
        "num_links": graph.n_edges,
        "total_lines": funnel["total_lines"],
        "total_time_seconds": round(total, 2),
        "avg_iteration_time_seconds": round(sum(times) / len(times), 2) if times else None,
        "iteration_times": [round(t, 2) for t in times],
    }
    if anchored:
        top10 = top100.where(F.col("position") <= 10).orderBy("position").collect()
        record["nodes_with_outlinks"] = nodes_with_outlinks
        record["top_10"] = [(r["node"], round(r["rank"], 6)) for r in top10]
    else:
        record["parsed_lines"] = funnel["parsed_lines"]
        record["wikilink_lines"] = funnel["wikilink_lines"]
    sinks.sink_run_metadata(spark, record, f"{base}/{run_name}.json")
    graph.release()
    # Every output is written; the saved rounds were this run's own scratch.
    fs.delete_own(spark, state.path)
    result = sinks.read_ranks_csv(spark, f"{base}/ranks")
    return RankRun(result, record)


def run_record(spark: SparkSession, lines: DataFrame, iterations: int = R.ITERATIONS) -> DataFrame:
    """Rank ``lines`` once and return its run record as a one-row DataFrame.

    Counts come from the edge-building scan and the prepared graph; times are
    measured per round (each round ends with its saved ranks), rounded to 2
    decimals; the top 10 ranks are rounded to 6 decimals.
    """
    t_start = time.perf_counter()
    edges, funnel = edges_and_funnel(lines)
    graph = R.prepare_graph(edges)
    with_out = graph.vertices.where(F.col("nsplit") > 0).count()
    times: list[float] = []
    ranks, state = R.run_rounds(graph, iterations, on_round=lambda k, s: times.append(s))
    top10 = R.top_k_ranks(ranks, 10).orderBy("position").collect()
    total = time.perf_counter() - t_start
    graph.release()
    fs.delete_own(spark, state.path)
    row = (
        iterations, funnel["total_lines"], funnel["parsed_lines"], funnel["wikilink_lines"],
        graph.n_edges, graph.n_vertices, with_out, [round(t, 2) for t in times],
        round(total, 2), round(sum(times) / len(times), 2) if times else None,
        [(r["node"], round(r["rank"], 6)) for r in top10],
    )
    return spark.createDataFrame([row], sinks.RUN_RECORD_SCHEMA)


def rank_links_job(spark: SparkSession, tables_dir: str,
                   output_path: str | None = None) -> DataFrame:
    """The ranking job over a tables folder's dump_lines; returns the written ranks."""
    from linkrank.session import scratch_path
    from linkrank.sources.tables import table_path

    run = rank_links(spark, table_path(tables_dir, "dump_lines"),
                     output_path or scratch_path(spark, "rank"))
    return run.ranks


def rank_links_anchored_job(spark: SparkSession, tables_dir: str,
                            output_path: str | None = None) -> DataFrame:
    """The anchored-parser ranking job over a tables folder's dump_lines."""
    from linkrank.session import scratch_path
    from linkrank.sources.tables import table_path

    run = rank_links(spark, table_path(tables_dir, "dump_lines"),
                     output_path or scratch_path(spark, "rank-anchored"), anchored=True)
    return run.ranks


def run_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run record of one 10-round ranking of a tables folder's dump_lines."""
    from linkrank.sources.tables import dump_lines

    return run_record(spark, dump_lines(spark, tables_dir))


def sink_ranks_csv_job(spark: SparkSession, tables_dir: str,
                       output_path: str | None = None) -> DataFrame:
    """Rank the dump, write the ranks as a CSV folder and read them back."""
    from linkrank.plans.graph_queries import pagerank
    from linkrank.session import scratch_path

    target = output_path or scratch_path(spark, "ranks-csv")
    sinks.sink_ranks_csv(pagerank(spark, tables_dir), target)
    return sinks.read_ranks_csv(spark, target)


def sink_single_csv_job(spark: SparkSession, tables_dir: str,
                        output_path: str | None = None) -> DataFrame:
    """Rank the dump, write the ranks as one CSV file and read it back."""
    from linkrank.plans.graph_queries import pagerank
    from linkrank.session import scratch_path

    target = output_path or scratch_path(spark, "ranks-single-csv")
    sinks.sink_single_csv(pagerank(spark, tables_dir), target)
    return sinks.read_ranks_csv(spark, target)


def sink_run_metadata_job(spark: SparkSession, tables_dir: str,
                          output_path: str | None = None) -> DataFrame:
    """Write a ranking run's record as JSON and read it back."""
    from linkrank.session import scratch_path
    from linkrank.sources.tables import dump_lines, table_path

    out = output_path or scratch_path(spark, "run-meta")
    rec = run_record(spark, dump_lines(spark, tables_dir)).first().asDict(recursive=True)
    rec["top_10"] = [(t["node"], t["rank"]) for t in rec["top_10"]]
    rec.update(input_path=table_path(tables_dir, "dump_lines"), output_path=out)
    sinks.sink_run_metadata(spark, rec, f"{out.rstrip('/')}/metadata.json")
    back = sinks.read_run_metadata(spark, f"{out.rstrip('/')}/metadata.json")
    return back.select("input_path", "output_path", "num_iterations", "total_lines",
                       "num_links", "num_nodes", "iteration_times", "total_time_seconds",
                       "top_10")


def main(argv: list[str] | None = None) -> None:
    from linkrank.session import build_session

    ap = argparse.ArgumentParser(description="Rank the pages of a link-triple dump.")
    ap.add_argument("--input", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--iterations", type=int, default=R.ITERATIONS)
    ap.add_argument("--anchored", action="store_true",
                    help="anchored parser, single-file CSVs, top 10 in the record")
    ap.add_argument("--run-name", default="metadata",
                    help="name of the run record written as OUTPUT/NAME.json")
    ap.add_argument("--predicate", default=LINK_PREDICATE,
                    help="IRI of the relation whose triples are links")
    args = ap.parse_args(argv)
    spark = build_session("linkrank-rank")
    run = rank_links(spark, args.input, args.output, args.iterations, anchored=args.anchored,
                     run_name=args.run_name, predicate=args.predicate)
    print(run.record)


if __name__ == "__main__":
    main()
