"""Line-level operators: parsing triples, filtering links, shortening names.

Inputs are line tables ``(file, line_no, value)``; (file, line_no) names a
line, so every per-line result keeps those two columns. Everything here is a
narrow projection or filter (no shuffle) except the aggregates at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions import text

LINE_KEYS = ["file", "line_no"]


def _carried(df: DataFrame, *drop: str) -> list[str]:
    """Columns passed through unchanged: the line keys and any extra keys (a shard)."""
    return [c for c in df.columns if c not in ("value", *drop)]


def drop_comment_lines(lines: DataFrame) -> DataFrame:
    """Drop lines starting with '#' and lines made only of Unicode white space."""
    v = F.col("value")
    return lines.where(~text.is_comment(v) & ~text.is_blank(v))


def parse_triples(lines: DataFrame, anchored: bool = False) -> DataFrame:
    """(file, line_no, subject, predicate, object) for lines holding a triple.

    By default the leftmost match anywhere in the line counts and terms are
    separated by ASCII white space, so indented and '#'-prefixed triples
    parse. ``anchored=True`` requires the triple at the first character and
    accepts any Unicode white space between terms.
    """
    keys = _carried(lines)
    return (text.with_triple(lines.select(*keys, "value"), anchored=anchored)
            .where(F.col("t").isNotNull())
            .select(*keys, "t.subject", "t.predicate", "t.object"))


def parse_token_edges(lines: DataFrame) -> DataFrame:
    """(file, line_no, src, dst): tokens 1 and 3 of a line, both starting with '<'.

    The line is split at runs of Unicode white space; the predicate token is
    ignored and brackets or trailing characters stay attached.
    """
    pairs = lines.select(*LINE_KEYS, text.token(F.col("value"), 1).alias("src"),
                         text.token(F.col("value"), 3).alias("dst"))
    # Tokens are never empty, so '' means fewer than three tokens.
    return pairs.where(F.col("src").startswith("<") & F.col("dst").startswith("<"))


def filter_predicate(triples: DataFrame, predicate: str = text.LINK_PREDICATE) -> DataFrame:
    """Keep triples whose predicate equals ``predicate`` exactly."""
    keys = _carried(triples, "subject", "predicate", "object")
    return (triples.where(F.col("predicate") == F.lit(predicate))
            .select(*keys, "subject", "object"))


def uri_local_name(links: DataFrame) -> DataFrame:
    """(file, line_no, src, dst): text after the last '/' of subject and object."""
    keys = _carried(links, "subject", "object")
    return links.select(*keys, text.local_name(F.col("subject")).alias("src"),
                        text.local_name(F.col("object")).alias("dst"))


def drop_empty_endpoints(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose source or target name is the empty string."""
    return pairs.where((F.col("src") != "") & (F.col("dst") != ""))


def link_pairs(lines: DataFrame, anchored: bool = False,
               predicate: str = text.LINK_PREDICATE) -> DataFrame:
    """Parse, keep link triples, shorten names, drop empty names; one row per line."""
    return drop_empty_endpoints(uri_local_name(filter_predicate(
        parse_triples(lines, anchored=anchored), predicate)))


FUNNEL = ("total_lines", "parsed_lines", "wikilink_lines")


def counted_link_pairs(lines: DataFrame, anchored: bool = False,
                       predicate: str = text.LINK_PREDICATE) -> DataFrame:
    """(src, dst, total_lines, parsed_lines, wikilink_lines): distinct pairs and their lines.

    Lines without a usable link are counted in one row without names, so the
    sums over all rows are the ingest funnel, found in the same scan as the
    pairs. Unlike counters kept beside a scan, they stay exact when a task
    runs twice.
    """
    found = text.with_triple(lines.select("value"), anchored=anchored).select(
        F.col("t").isNotNull().alias("_parsed"),
        F.coalesce(F.col("t.predicate") == F.lit(predicate), F.lit(False)).alias("_link"),
        text.local_name(F.col("t.subject")).alias("_src"),
        text.local_name(F.col("t.object")).alias("_dst"))
    usable = F.col("_link") & (F.col("_src") != "") & (F.col("_dst") != "")
    return found.groupBy(F.when(usable, F.col("_src")).alias("src"),
                         F.when(usable, F.col("_dst")).alias("dst")).agg(
        F.count(F.lit(1)).alias("total_lines"), F.count_if("_parsed").alias("parsed_lines"),
        F.count_if("_link").alias("wikilink_lines"))


def ingest_funnel(lines: DataFrame, predicate: str = text.LINK_PREDICATE,
                  anchored: bool = False) -> DataFrame:
    """One row: lines read, lines with a triple match, matches with the link predicate.

    A single aggregate over one scan, before any de-duplication.
    """
    return text.with_triple(lines.select("value"), anchored=anchored).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count("t").alias("parsed_lines"),
        F.count_if(F.col("t.predicate") == F.lit(predicate)).alias("wikilink_lines"),
    )


def distinct_predicates(triples: DataFrame, limit: int = 20) -> DataFrame:
    """The first ``limit`` distinct predicates in code-point order, numbered from 1.

    Strings compare by UTF-8 bytes, which orders them by code point.
    """
    top = triples.select("predicate").distinct().orderBy("predicate").limit(limit)
    return top.select(F.row_number().over(Window.orderBy("predicate")).alias("position"),
                      "predicate")


def predicate_counts(triples: DataFrame) -> DataFrame:
    """Per predicate: matching lines, and distinct subject IRIs.

    Subjects are de-duplicated per predicate first (a partial aggregate), so a
    subject with very many lines costs one row per map task in the shuffle.
    """
    per_subject = triples.groupBy("predicate", "subject").agg(
        F.count(F.lit(1)).alias("n"))
    return per_subject.groupBy("predicate").agg(
        F.sum("n").cast("long").alias("n_lines"),
        F.count(F.lit(1)).alias("n_subjects"))


def preview_rows(lines: DataFrame, n: int = 10, width: int = 100) -> DataFrame:
    """The first ``n`` lines by (file, line_no), cut to ``width`` characters."""
    return (lines.orderBy("file", "line_no").limit(n)
            .select(*LINE_KEYS, F.substring("value", 1, width).alias("preview")))


def classify_lines(lines: DataFrame, predicate: str = text.LINK_PREDICATE) -> DataFrame:
    """Label every line with the first kind that applies.

    Kinds, in order: blank, comment, link, empty_name, other_predicate,
    continuation, blank_node, unparsed.
    """
    v = F.col("value")
    src = text.local_name(F.col("t.subject"))
    dst = text.local_name(F.col("t.object"))
    kind = (F.when(text.is_blank(v), "blank")
            .when(text.is_comment(v), "comment")
            .when(F.col("t").isNotNull() & (F.col("t.predicate") == F.lit(predicate)),
                  F.when((src != "") & (dst != ""), "link").otherwise("empty_name"))
            .when(F.col("t").isNotNull(), "other_predicate")
            .when(text.starts_with_ws(v), "continuation")
            .when(v.startswith("_:"), "blank_node")
            .otherwise("unparsed"))
    return text.with_triple(lines.select(*LINE_KEYS, "value")).select(
        *LINE_KEYS, "value", kind.alias("kind"))


# Kinds a quarantine keeps: lines that are neither usable links nor harmless.
QUARANTINE_KINDS = ["empty_name", "other_predicate", "continuation", "blank_node", "unparsed"]


def parser_disagreements(lines: DataFrame) -> DataFrame:
    """Lines on which the searching and the anchored parsers disagree.

    Both parsers run on the same scan; no join is needed.
    """
    both = text.with_triple(text.with_triple(lines.select(*LINE_KEYS, "value"), "s"),
                            "a", anchored=True)
    differ = (F.col("s").isNull() != F.col("a").isNull()) | (
        F.col("s").isNotNull() & F.col("a").isNotNull() & (F.col("s") != F.col("a")))
    return both.where(differ).select(*LINE_KEYS, F.col("s").isNotNull().alias("searched"),
                                     F.col("a").isNotNull().alias("anchored"))


def local_name_collisions(links: DataFrame) -> DataFrame:
    """Last path segments reached by two or more distinct full IRIs.

    Distinct (name, IRI) pairs are found with a partial aggregate first, so
    repeated lines and hot IRIs shrink before the grouping shuffle.
    """
    iris = links.select(F.explode(F.array("subject", "object")).alias("iri"))
    named = (iris.select(text.local_name(F.col("iri")).alias("name"), "iri")
             .where(F.col("name") != "").distinct())
    return (named.groupBy("name")
            .agg(F.count(F.lit(1)).alias("iri_count"),
                 F.sort_array(F.collect_list("iri")).alias("iris"))
            .where(F.col("iri_count") >= 2))
