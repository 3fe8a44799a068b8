"""DuckDB SQL stating the results of the parsing, graph and ranking queries.

Each constant is a complete query over views named after the tables
(``dump_lines`` and so on). They restate each query's definition in plain
SQL, independently of the Spark plans, and the tests compare the two.
"""

from __future__ import annotations

LINK = "http://dbpedia.org/ontology/wikiPageWikiLink"
# ASCII white space (space, tab, LF, CR, FF, VT) and Unicode white space.
ASCII_WS = r" \t\n\r\f\x0B"
UNICODE_WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
SEARCH = f"<([^>]+)>[{ASCII_WS}]+<([^>]+)>[{ASCII_WS}]+<([^>]+)>"
ANCHORED = f"^<([^>]+)>[{UNICODE_WS}]+<([^>]+)>[{UNICODE_WS}]+<([^>]+)>"


def _triples(pattern: str, source: str = "dump_lines", keys: str = "file, line_no") -> str:
    return (f"SELECT {keys}, t.s AS subject, t.p AS predicate, t.o AS object FROM ("
            f"SELECT {keys}, regexp_extract(value, '{pattern}', ['s', 'p', 'o']) AS t "
            f"FROM {source}) WHERE t.s <> ''")


def _local(col: str) -> str:
    return f"regexp_extract({col}, '[^/]*$')"


TRIPLES = _triples(SEARCH)
PAIRS = (f"SELECT file, line_no, {_local('subject')} AS src, {_local('object')} AS dst "
         f"FROM ({TRIPLES}) WHERE predicate = '{LINK}'")
EDGES = f"SELECT DISTINCT src, dst FROM ({PAIRS}) WHERE src <> '' AND dst <> ''"
VERTICES = f"SELECT src AS node FROM ({EDGES}) UNION SELECT dst FROM ({EDGES})"


def pagerank_sql(edges: str = EDGES, rounds: int = 10, keys: tuple[str, ...] = ()) -> str:
    """Ranking unrolled into one CTE per round over the given edge query."""
    k = "".join(f"{c}, " for c in keys)
    on = "".join(f"e.{c} = r.{c} AND " for c in keys)
    von = "".join(f"v.{c} = s.{c} AND " for c in keys)
    ctes = [
        f"e0 AS ({edges})",
        f"deg AS (SELECT {k}src, count(*)::DOUBLE AS d FROM e0 GROUP BY ALL)",
        f"e AS (SELECT e0.*, deg.d FROM e0 JOIN deg USING ({k}src))",
        f"v AS (SELECT {k}src AS node FROM e0 UNION SELECT {k}dst FROM e0)",
        f"r0 AS (SELECT {k}node, 1.0::DOUBLE AS rank FROM v)",
    ]
    for i in range(1, rounds + 1):
        ctes.append(
            f"s{i} AS (SELECT {''.join(f'e.{c}, ' for c in keys)}e.dst AS node, "
            f"sum(r.rank / e.d) AS s FROM e JOIN r{i - 1} r ON {on}e.src = r.node GROUP BY ALL)")
        ctes.append(
            f"r{i} AS (SELECT {''.join(f'v.{c}, ' for c in keys)}v.node, "
            f"CASE WHEN s.s IS NULL THEN 0.15 ELSE 0.15 + 0.85 * s.s END AS rank "
            f"FROM v LEFT JOIN s{i} s ON {von}v.node = s.node)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT {k}node, rank FROM r{rounds}"


SCAN_TEXT_LINES = "SELECT file, line_no, value FROM dump_lines"
PARSE_TRIPLES = TRIPLES
PARSE_TRIPLES_ANCHORED = _triples(ANCHORED)
PARSE_TOKEN_EDGES = f"""
SELECT file, line_no, tok[1] AS src, tok[3] AS dst
FROM (SELECT file, line_no, regexp_extract_all(value, '[^{UNICODE_WS}]+') AS tok FROM dump_lines)
WHERE len(tok) >= 3 AND starts_with(tok[1], '<') AND starts_with(tok[3], '<')
"""
FILTER_PREDICATE = (f"SELECT file, line_no, subject, object FROM ({TRIPLES}) "
                    f"WHERE predicate = '{LINK}'")
URI_LOCAL_NAME = PAIRS
DROP_EMPTY_ENDPOINTS = f"SELECT * FROM ({PAIRS}) WHERE src <> '' AND dst <> ''"
DROP_COMMENT_LINES = (f"SELECT file, line_no, value FROM dump_lines WHERE NOT starts_with(value, '#') "
                      f"AND regexp_matches(value, '[^{UNICODE_WS}]')")
INGEST_FUNNEL = f"""
SELECT count(*)::BIGINT AS total_lines,
       count(*) FILTER (WHERE t.s <> '')::BIGINT AS parsed_lines,
       count(*) FILTER (WHERE t.s <> '' AND t.p = '{LINK}')::BIGINT AS wikilink_lines
FROM (SELECT regexp_extract(value, '{SEARCH}', ['s', 'p', 'o']) AS t FROM dump_lines)
"""
DISTINCT_PREDICATES = f"""
SELECT row_number() OVER (ORDER BY predicate)::INTEGER AS position, predicate
FROM (SELECT DISTINCT predicate FROM ({TRIPLES})) ORDER BY predicate LIMIT 20
"""
PREDICATE_COUNTS = (f"SELECT predicate, count(*)::BIGINT AS n_lines, "
                    f"count(DISTINCT subject)::BIGINT AS n_subjects FROM ({TRIPLES}) GROUP BY predicate")
PREVIEW_ROWS = ("SELECT file, line_no, substring(value, 1, 100) AS preview FROM dump_lines "
                "ORDER BY file, line_no LIMIT 10")
CLASSIFY_LINES = f"""
SELECT file, line_no,
  CASE WHEN NOT regexp_matches(value, '[^{UNICODE_WS}]') THEN 'blank'
       WHEN starts_with(value, '#') THEN 'comment'
       WHEN t.s <> '' AND t.p = '{LINK}' THEN
         CASE WHEN {_local('t.s')} <> '' AND {_local('t.o')} <> '' THEN 'link' ELSE 'empty_name' END
       WHEN t.s <> '' THEN 'other_predicate'
       WHEN regexp_matches(value, '^[{UNICODE_WS}]') THEN 'continuation'
       WHEN starts_with(value, '_:') THEN 'blank_node'
       ELSE 'unparsed' END AS kind
FROM (SELECT file, line_no, value, regexp_extract(value, '{SEARCH}', ['s', 'p', 'o']) AS t
      FROM dump_lines)
"""
PARSER_DISAGREEMENTS = f"""
SELECT file, line_no, s.s <> '' AS searched, a.s <> '' AS anchored
FROM (SELECT file, line_no, regexp_extract(value, '{SEARCH}', ['s', 'p', 'o']) AS s,
             regexp_extract(value, '{ANCHORED}', ['s', 'p', 'o']) AS a FROM dump_lines)
WHERE (s.s <> '') <> (a.s <> '') OR (s.s <> '' AND a.s <> '' AND s <> a)
"""
LOCAL_NAME_COLLISIONS = f"""
WITH l AS ({FILTER_PREDICATE}),
i AS (SELECT DISTINCT {_local('iri')} AS name, iri
      FROM (SELECT subject AS iri FROM l UNION ALL SELECT object FROM l))
SELECT name, count(*)::BIGINT AS iri_count, list_sort(list(iri)) AS iris
FROM i WHERE name <> '' GROUP BY name HAVING count(*) >= 2
"""
DISTINCT_EDGES = EDGES
VERTEX_SET = VERTICES
ADJACENCY_LIST = (f"SELECT src, list_sort(list(dst)) AS outlinks, count(*)::BIGINT AS out_degree "
                  f"FROM ({EDGES}) GROUP BY src")
DEGREE_TABLE = f"""
WITH e AS ({EDGES}),
o AS (SELECT src AS node, count(*) AS n FROM e GROUP BY src),
i AS (SELECT dst AS node, count(*) AS n FROM e GROUP BY dst)
SELECT v.node, coalesce(i.n, 0)::BIGINT AS in_degree, coalesce(o.n, 0)::BIGINT AS out_degree
FROM ({VERTICES}) v LEFT JOIN i USING (node) LEFT JOIN o USING (node)
"""
GRAPH_STATS = f"""
SELECT (SELECT count(*) FROM ({EDGES}))::BIGINT AS num_links,
       (SELECT count(*) FROM ({VERTICES}))::BIGINT AS num_nodes,
       (SELECT count(DISTINCT src) FROM ({EDGES}))::BIGINT AS nodes_with_outlinks
"""
GRAPH_PROFILE = f"""
WITH d AS ({DEGREE_TABLE})
SELECT (SELECT count(*) FROM ({EDGES}))::BIGINT AS edges,
       count(*)::BIGINT AS vertices,
       count(*) FILTER (WHERE out_degree = 0)::BIGINT AS no_out_links,
       count(*) FILTER (WHERE in_degree = 0)::BIGINT AS no_in_links,
       (SELECT count(*) FROM ({EDGES}) WHERE src = dst)::BIGINT AS self_loops,
       max(in_degree)::BIGINT AS max_in_degree,
       max(out_degree)::BIGINT AS max_out_degree
FROM d
"""
TOP_IN_DEGREE = f"""
SELECT row_number() OVER (ORDER BY in_degree DESC, node)::INTEGER AS position, node, in_degree
FROM ({DEGREE_TABLE}) ORDER BY in_degree DESC, node LIMIT 100
"""
INIT_RANKS = f"SELECT node, 1.0::DOUBLE AS rank FROM ({VERTICES})"
RANK_CONTRIBUTIONS = f"""
WITH e AS ({EDGES}), d AS (SELECT src, count(*) AS n FROM e GROUP BY src)
SELECT e.src, e.dst, 1.0::DOUBLE / d.n AS contrib FROM e JOIN d USING (src)
"""
SUM_CONTRIBUTIONS = (f"SELECT dst AS node, 0.15 + 0.85 * sum(contrib) AS rank "
                     f"FROM ({RANK_CONTRIBUTIONS}) GROUP BY dst")
FILL_MISSING_RANKS = (f"SELECT v.node, coalesce(s.rank, 0.15) AS rank FROM ({VERTICES}) v "
                      f"LEFT JOIN ({SUM_CONTRIBUTIONS}) s USING (node)")
PAGERANK = pagerank_sql()
SORT_RANKS = (f"SELECT row_number() OVER (ORDER BY rank DESC, node)::BIGINT AS position, node, rank "
              f"FROM ({PAGERANK})")
TOP_K_RANKS = f"SELECT * FROM ({SORT_RANKS}) WHERE position <= 100"
