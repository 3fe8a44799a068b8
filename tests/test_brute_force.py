"""Operators against direct Python computations on random inputs."""

import random
import re

import numpy as np
import pytest

from frames import edges_df, lines_df
from linkrank.operators import ranking as R
from linkrank.operators import sampling as S
from linkrank.operators import triples as P

ASCII_WS = " \t\n\r\f\x0b"
UNICODE_WS = ASCII_WS + "\x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) \
    + "    　"
SEARCH = re.compile(r"<([^>]+)>[ \t\n\r\f\x0b]+<([^>]+)>[ \t\n\r\f\x0b]+<([^>]+)>")
ANCHORED = re.compile("<([^>]+)>[" + re.escape(UNICODE_WS) + "]+<([^>]+)>["
                      + re.escape(UNICODE_WS) + "]+<([^>]+)>")
PIECES = ["<", ">", " ", "\t", "\xa0", "a", "b/", "/c", "#", '"', "é", "<x>", "<p/q>", " . ", "　"]


def random_lines(seed, n=3000):
    """Triple-shaped lines with random separators, prefixes, suffixes and damage."""
    rng = random.Random(seed)
    terms = ["<a/b>", "<x>", "<p/q/>", "<a<b>", "<é/ü>", '"lit"', "_:b", "<>", "<a b>"]
    seps = [" ", "\t", "\xa0", "  ", "\x0b", "", " \xa0", "\u3000"]
    lines = []
    for _ in range(n):
        parts = [rng.choice(["", " ", "# ", "\t", "x"])]
        for _ in range(rng.randint(1, 4)):
            parts.append(rng.choice(terms))
            parts.append(rng.choice(seps))
        parts.append(rng.choice(["", ".", " .", " <g> ."]))
        line = "".join(parts)
        if rng.random() < 0.2:
            pos = rng.randint(0, len(line))
            line = line[:pos] + rng.choice(PIECES) + line[pos:]
        lines.append(line)
    return lines


@pytest.mark.parametrize("anchored", [False, True])
def test_parsers_match_python_re(spark, anchored):
    vals = random_lines(7 if anchored else 11)
    got = {r["line_no"]: (r["subject"], r["predicate"], r["object"])
           for r in P.parse_triples(lines_df(spark, vals), anchored=anchored).collect()}
    want = {}
    for i, v in enumerate(vals):
        m = ANCHORED.match(v) if anchored else SEARCH.search(v)
        if m:
            want[i + 1] = m.groups()
    assert got == want and len(want) > 20


def test_token_parser_matches_python_split(spark):
    vals = random_lines(13)
    got = {r["line_no"]: (r["src"], r["dst"]) for r in P.parse_token_edges(lines_df(spark, vals)).collect()}
    want = {}
    split = re.compile("[" + re.escape(UNICODE_WS) + "]+")
    for i, v in enumerate(vals):
        toks = [t for t in split.split(v) if t]
        if len(toks) >= 3 and toks[0].startswith("<") and toks[2].startswith("<"):
            want[i + 1] = (toks[0], toks[2])
    assert got == want and len(want) > 20


def python_subjects(files):
    out = {}
    for name, vals in files.items():
        current = None
        for i, v in enumerate(vals, start=1):
            if v.startswith("#") or not v.strip(UNICODE_WS):
                continue
            if v.startswith("<"):
                current = split_first(v).strip("<>")
            if current is not None:
                out[(name, i)] = current
    return out


def split_first(v):
    return re.split("[" + re.escape(UNICODE_WS) + "]+", v, maxsplit=1)[0]


def test_statement_subjects_match_python_loop(spark):
    rng = random.Random(3)
    kinds = ["<s{}> <p> <o> .", "   <p> <o> .", "# c", "", "\t", "_:b <p> <o> .", "<<s{}>> x"]
    files = {f"f{k}": [rng.choice(kinds).format(rng.randint(0, 30)) for _ in range(300)]
             for k in range(4)}
    df = None
    for name, vals in files.items():
        part = lines_df(spark, vals, name)
        df = part if df is None else df.union(part)
    want = python_subjects(files)
    for block in (1, 7, 64, 1 << 20):
        got = {(r["file"], r["line_no"]): r["subject"] for r in S.statement_subjects(df, block).collect()}
        assert got == want


def numpy_ranks(pairs, rounds=10, d=0.85):
    edges = sorted(set(pairs))
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    out = np.zeros(len(nodes))
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.ones(len(nodes))
    for _ in range(rounds):
        acc = np.zeros(len(nodes))
        for s, t in edges:
            acc[idx[t]] += r[idx[s]] / out[idx[s]]
        r = (1 - d) + d * acc
    return {n: r[idx[n]] for n in nodes}


@pytest.mark.parametrize("seed,strategy", [(1, "broadcast"), (2, "copartitioned"), (3, "auto")])
def test_ranks_match_numpy(spark, seed, strategy):
    rng = random.Random(seed)
    names = [f"p{i}" for i in range(60)] + ["Dáil", "a,b", 'q"r']
    pairs = [(rng.choice(names), rng.choice(names[:40])) for _ in range(400)]
    pairs += [("hub", n) for n in names[:50]] + [("self", "self")] + pairs[:50]
    want = numpy_ranks(pairs)
    e = edges_df(spark, pairs).distinct()
    graph = R.prepare_graph(e, strategy=strategy, split_edges=9)
    final, _ = R.run_rounds(graph, 10)
    got = {r["node"]: r["rank"] for r in final.collect()}
    graph.release()
    assert got.keys() == want.keys()
    for n in want:
        assert got[n] == pytest.approx(want[n], rel=1e-12, abs=1e-12)


def ranking_cells(spark, values_by_file):
    from linkrank.sources.tables import RANKING_LINES
    rows = []
    for name, values in values_by_file.items():
        rows.append((name, 1, "node", "rank"))
        rows.extend((name, i + 2, f"n{i}", repr(v)) for i, v in enumerate(values))
    return spark.createDataFrame(rows, RANKING_LINES)


def test_histogram_matches_numpy(spark):
    from linkrank.operators import rankings as K
    rng = np.random.default_rng(8)
    files = {"o/c/ranks_a1.csv": rng.lognormal(size=300).tolist(),
             "o/c/ranks_a2.csv": rng.lognormal(size=200).tolist(),
             "o/c/ranks_b1.csv": rng.uniform(0, 5, size=257).tolist()}
    hist = K.rank_histogram(K.scan_rank_csv(ranking_cells(spark, files))).collect()
    for config, names in (("ranks_a", ["o/c/ranks_a1.csv", "o/c/ranks_a2.csv"]),
                          ("ranks_b", ["o/c/ranks_b1.csv"])):
        vals = np.array([float(repr_v) for n in names for repr_v in map(repr, files[n])])
        counts, edges = np.histogram(vals, bins=50)
        got = sorted((r["bin"], r["n"], r["lo"], r["hi"]) for r in hist if r["config"] == config)
        assert [g[1] for g in got] == counts.tolist()
        assert [g[2] for g in got] == pytest.approx(edges[:-1].tolist(), rel=1e-12)


def test_box_figures_match_numpy(spark):
    from linkrank.operators import rankings as K
    rng = np.random.default_rng(9)
    values = np.concatenate([rng.normal(10, 1, 400), [30.0, 31.0, -5.0]]).tolist()
    box = K.rank_box_stats(K.scan_rank_csv(ranking_cells(spark, {"o/c/ranks_x1.csv": values}))).first()
    v = np.array(values)
    q1, med, q3 = np.percentile(v, [25, 50, 75])
    lo_fence, hi_fence = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = v[(v >= lo_fence) & (v <= hi_fence)]
    assert box["n"] == len(v) and box["mean"] == pytest.approx(v.mean(), rel=1e-12)
    assert (box["q1"], box["median"], box["q3"]) == pytest.approx((q1, med, q3), rel=1e-12)
    assert (box["whisker_lo"], box["whisker_hi"]) == (inside.min(), inside.max())
    assert box["n_outliers"] == int(((v < inside.min()) | (v > inside.max())).sum())


def test_rank_mass_matches_numpy_trace(spark):
    rng = random.Random(4)
    names = [f"p{i}" for i in range(40)]
    pairs = sorted({(rng.choice(names), rng.choice(names[:25])) for _ in range(150)})
    nodes = sorted({x for e in pairs for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    out = np.zeros(len(nodes))
    for s, _ in pairs:
        out[idx[s]] += 1
    r = np.ones(len(nodes))
    trace = [(r.sum(), r.max(), None)]
    for _ in range(10):
        acc = np.zeros(len(nodes))
        for s, t in pairs:
            acc[idx[t]] += r[idx[s]] / out[idx[s]]
        new = 0.15 + 0.85 * acc
        trace.append((new.sum(), new.max(), np.abs(new - r).max()))
        r = new
    graph = R.prepare_graph(edges_df(spark, pairs))
    _, state = R.run_rounds(graph, 10)
    graph.release()
    got = {row["iteration"]: row for row in R.rank_mass_by_iteration(state, 10).collect()}
    assert sorted(got) == list(range(11))
    for k, (total, top, change) in enumerate(trace):
        assert got[k]["total_rank"] == pytest.approx(total, rel=1e-12)
        assert got[k]["max_rank"] == pytest.approx(top, rel=1e-12)
        if change is None:
            assert got[k]["max_change"] is None
        else:
            assert got[k]["max_change"] == pytest.approx(change, rel=1e-9, abs=1e-12)
