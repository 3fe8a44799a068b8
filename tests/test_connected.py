"""Groups of connected pages against a direct search."""

import random
from collections import Counter

from frames import edges_df
from linkrank.operators import connected
from linkrank.operators.connected import connected_pages


def searched(pairs):
    """The smallest name reachable from each name, found by walking the links."""
    near = {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    component = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in component:
                component[node] = start
                todo += near[node]
    sizes = Counter(component.values())
    return {(node, c, sizes[c]) for node, c in component.items()}


def test_connected_pages_equal_a_search(spark):
    rng = random.Random(5)
    names = [f"p{i}" for i in range(150)]
    pairs = [(rng.choice(names), rng.choice(names)) for _ in range(70)]
    chain = [f"c{rng.random()}" for _ in range(60)]  # a long path through names in any order
    pairs += list(zip(chain, chain[1:])) + [("alone", "alone"), ("é", "Z"), ("😀", "é")]
    pairs = sorted(set(pairs))
    found = connected_pages(edges_df(spark, pairs)).collect()
    assert len(found) == len({n for p in pairs for n in p})
    assert {tuple(r) for r in found} == searched(pairs)


def test_a_graph_without_edges_has_no_pages(spark):
    assert connected_pages(edges_df(spark, [("a", "b")]).limit(0)).collect() == []


def test_links_shrink_each_round_on_a_long_path(spark, monkeypatch):
    left = []
    choose = connected._chosen

    def counted(links, turn):
        left.append(links.count())
        return choose(links, turn)

    monkeypatch.setattr(connected, "_chosen", counted)
    path = [(f"{i:04}", f"{i + 1:04}") for i in range(2000)]
    found = connected_pages(edges_df(spark, path)).collect()
    assert {(r["component"], r["pages"]) for r in found} == {("0000", 2001)}
    assert left[0] == 2000 and sum(left) < 4 * left[0]
