"""Vector links and page texts on small tables. All pages are made up for the tests."""

import numpy as np

from linkrank.llm import page_text, vector_dedup


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(7)
    centres = random.standard_normal((40, 16))
    rows = np.concatenate([centres + random.standard_normal(centres.shape) * s
                           for s in (0, 0, 0.05, 0.2, 0.3)])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0]]
    df = spark.createDataFrame(
        [(i, v) for i, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(df).collect()}
    assert [got[i]["n_links"] for i in range(len(rows))] == near.sum(axis=1).tolist()
    root = np.arange(len(rows))
    for _ in rows:
        root = np.minimum(root, np.where(near, root, len(rows)).min(axis=1))
    assert [got[i]["component_id"] for i in range(len(rows))] == root.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(len(rows), len(got)))
    assert vector_dedup.near_duplicate_vectors(df.where("false")).count() == 0


def page(i, text):
    return (f"<html><head><title>T{i}</title></head><body><header>Site</header><nav><a>Home {i}</a></nav>"
            f"<div class='box'>Read our other papers</div><div class='story'><p>{text}<p>More  of "
            f"{text}</div><section id='comments'><p>First! {i}</p></section><footer>&copy;</footer>")


def test_site_tree_removes_what_all_pages_share(spark):
    rows = [(i, f"http://a.example/{i}", page(i, f"story {i} &amp; news")) for i in range(12)]
    rows += [(20, None, None), (21, "http://b.example/", ""), (22, "http://b.example/x", page(22, "y"))]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in page_text.page_texts(df).collect()}
    for i in range(12):
        assert got[i]["text"] == f"story {i} & news\nMore of story {i} & news"
        assert got[i]["n_chars"] == len(got[i]["text"])
    assert got[20]["text"] == got[21]["text"] == ""
    assert got[22]["text"] == "Read our other papers\ny\nMore of y"  # too few pages for a tree
    assert page_text.page_texts(df.where("false")).count() == 0


def test_copies_of_an_article_stay(spark):
    same = "<body><div class='story'><p>The same story</div>"
    df = spark.createDataFrame([(i, f"http://a.example/{i}", same) for i in range(20)],
                               "page_id long, url string, html string")
    assert {r["text"] for r in page_text.page_texts(df).collect()} == {"The same story"}


def test_article_markup_decides():
    html = ("<article><header><h1>Head &amp; x</h1></header><p>One  two<br>three<p>Four <b>bold</p>"
            "<aside>side</aside><ul><li>a<li>b</ul><script>var x='</p>'</script></article><p>after")
    assert page_text.main_text(page_text.parse(html)) == "Head & x\nOne two three\nFour bold\na\nb"


def test_class_words_leave_article_text_alone():
    page = "<article><h1>T</h1><div class='entry share-enabled'><p>body text</p></div></article>"
    assert page_text.main_text(page_text.parse(page)) == "T\nbody text"
    page = "<article><p>A long enough text</p><div class='share'><p>Post it</p></div></article>"
    assert page_text.main_text(page_text.parse(page)) == "A long enough text"


def test_rules_separate_blocks():
    assert page_text.main_text(page_text.parse("<p>one<hr>two<br>three</p>")) == "one\ntwo three"


def test_small_and_large_sites_follow_one_rule(spark):
    def page(site, i):  # made-up pages without an <article>, with a box that all of them share
        return (i, f"http://{site}/{i}", f"<div class=top><p>All pages say this</p></div>"
                                         f"<div class=entry><p>Text {i} of its own</p></div>")
    rows = [page("two.example", i) for i in range(2)] + [page("more.example", i) for i in range(2, 22)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {
        i: f"Text {i} of its own" for i in range(22)}
