from frames import lines_df
from linkrank.operators import triples as P
from linkrank.plans import graph_queries

NBSP = " "
# Made-up dump lines covering the parser cases: plain, indented, commented,
# no-break spaces, missing dot, graph term, trailing slash, literal object,
# blank node, no separators, empty.
CASES = [
    "<a/A> <p> <a/B> .",
    " <a/A> <p> <a/B> .",
    "# <a/A> <p> <a/B> .",
    f"<a/A>{NBSP}<p>{NBSP}<a/B>{NBSP}.",
    "<a/A> <p> <a/B>.",
    "<a/A> <p> <a/B> <g> .",
    "<a/A> <p> <a/B/> .",
    '<a/A> <p> "x"@en .',
    "_:b <p> <a/B> .",
    "<a/A><p><a/B> .",
    "",
]


def objects(df):
    return {r["line_no"]: r["object"] for r in df.collect()}


def test_search_parser(spark):
    got = objects(P.parse_triples(lines_df(spark, CASES)))
    assert got == {1: "a/B", 2: "a/B", 3: "a/B", 5: "a/B", 6: "a/B", 7: "a/B/"}


def test_anchored_parser(spark):
    got = objects(P.parse_triples(lines_df(spark, CASES), anchored=True))
    assert got == {1: "a/B", 4: "a/B", 5: "a/B", 6: "a/B", 7: "a/B/"}


def test_token_parser(spark):
    got = {r["line_no"]: r["dst"] for r in P.parse_token_edges(lines_df(spark, CASES)).collect()}
    assert got == {1: "<a/B>", 2: "<a/B>", 4: "<a/B>", 5: "<a/B>.", 6: "<a/B>", 7: "<a/B/>"}


def test_terms_are_exact(spark):
    row = P.parse_triples(lines_df(spark, ["x <s<1> \t<p>\x0b<o o> <g> ."])).first()
    assert (row["subject"], row["predicate"], row["object"]) == ("s<1", "p", "o o")


def test_link_pairs_shorten_and_drop_empty(spark):
    link = "<http://dbpedia.org/ontology/wikiPageWikiLink>"
    vals = [f"<http://x/r/Tor/Vel> {link} <http://x/r/Dáil> .",
            f"<http://x/r/A> {link} <http://x/r/B/> .",
            f"<http://x/r/A> <https://dbpedia.org/ontology/wikiPageWikiLink> <http://x/r/B> .",
            f"<http://x/r/A> <http://dbpedia.org/ontology/WikiPageWikiLink> <http://x/r/B> .",
            f"<noslash> {link} <http://x/r/ C> ."]
    got = [(r["src"], r["dst"]) for r in P.link_pairs(lines_df(spark, vals)).orderBy("line_no").collect()]
    assert got == [("Vel", "Dáil"), ("noslash", " C")]


def test_comment_and_blank_lines(spark):
    vals = ["# c", "  # not a comment", "\t", "", f"{NBSP} ", "<a> <b> <c> ."]
    kept = [r["line_no"] for r in P.drop_comment_lines(lines_df(spark, vals)).orderBy("line_no").collect()]
    assert kept == [2, 6]


def test_classify_lines(spark):
    link = "<http://dbpedia.org/ontology/wikiPageWikiLink>"
    vals = ["", "# x", f"<a/A> {link} <a/B> .", f"<a/A> {link} <a/B/> .", "<a/A> <p> <a/B> .",
            f"    {link} <a/B> .", "_:b <p> <a/B> .", '<a/A> <p> "lit" .']
    kinds = [r["kind"] for r in P.classify_lines(lines_df(spark, vals)).orderBy("line_no").collect()]
    assert kinds == ["blank", "comment", "link", "empty_name", "other_predicate", "continuation",
                     "blank_node", "unparsed"]


def test_parser_disagreements(spark):
    got = {r["line_no"]: (r["searched"], r["anchored"])
           for r in P.parser_disagreements(lines_df(spark, CASES)).collect()}
    assert got == {2: (True, False), 3: (True, False), 4: (False, True)}


def test_funnel_counts_repeats(spark):
    link = "<http://dbpedia.org/ontology/wikiPageWikiLink>"
    vals = [f"<a/A> {link} <a/B> ."] * 3 + ["<a/A> <p> <a/B> .", "junk"]
    row = P.ingest_funnel(lines_df(spark, vals)).first()
    assert (row["total_lines"], row["parsed_lines"], row["wikilink_lines"]) == (5, 4, 3)


def test_preview_cuts_by_code_point(spark):
    row = P.preview_rows(lines_df(spark, ["é" * 150]), n=1, width=100).first()
    assert row["preview"] == "é" * 100


def test_triples_are_restored_from_continuation_lines(spark, scratch):
    # made-up statements, some of them broken on purpose
    values = ["  <p0> <o0> .", "<s> <p> <o> ;", "\t<p2>\u00a0<o2> ;", "  <p3> <o3> . x", "# <a> <b> <c> .", "",
              " <x> <y> <z> more", "_:b <p> <o> .", "<s>x> <p> \"text\" ;", "  <p4> <o4> .", "<s> <p> <o> ."]
    got = graph_queries.repair_dump(lines_df(spark, values), scratch)
    assert sorted(map(tuple, got.collect())) == [("s", "p", "o"), ("s", "p2", "o2"), ("x", "y", "z")]
    lost = {r.line_no: r.problem for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert lost == {1: "no_subject", 4: "not_a_triple", 8: "not_a_triple", 9: "not_a_triple",
                    10: "no_subject"}
    clean = spark.read.text(f"{scratch}/triples")
    for anchored in (False, True):
        again = P.parse_triples(clean.selectExpr("'f' as file", "1L as line_no", "value"), anchored)
        assert sorted(map(tuple, again.select("subject", "predicate", "object").collect())) == sorted(
            map(tuple, got.collect()))
