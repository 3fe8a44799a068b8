"""Token counts, conversation repair and whitening on small tables, against direct computations.

All texts, chat turns and vectors are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from linkrank.llm import conversations, token_counts, whitening
from linkrank.llm.tokens import tokenizer_path

TEXTS = [None, "", "  \n", "one", "Two  words ", "a <s> b </s>", "one", "x " * 200_000, "é\U0001f600①\x00y"]


def expected_counts(texts):
    pieces = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model"))
    return [(i, len((t or "").encode()), len(pieces.encode(t or ""))) for i, t in enumerate(texts)]


def counted(spark, texts, cache):
    docs = spark.createDataFrame([(i, t, b"clash", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, digest binary, n_tokens long")
    return sorted(token_counts.count_tokens(docs, cache).collect())


def test_token_counts_are_those_of_the_library(spark, scratch):
    rows = counted(spark, TEXTS, f"{scratch}/cache")
    assert [tuple(r)[:3] for r in rows] == expected_counts(TEXTS)
    assert [r.over_limit for r in rows] == [r.n_tokens > 4096 for r in rows]
    assert rows[3].text_sha256 == hashlib.sha256(b"one").hexdigest()


def test_only_texts_that_the_cache_lacks_are_encoded(spark, scratch, monkeypatch):
    cache = f"{scratch}/cache"
    counted(spark, TEXTS, cache)
    stored = spark.read.parquet(cache)
    assert stored.count() == len({t or "" for t in TEXTS})
    more = [*TEXTS, "new text", "new text"]
    rows = counted(spark, more, cache)
    assert [tuple(r)[:3] for r in rows] == expected_counts(more)
    assert spark.read.parquet(cache).count() == stored.count() + 1
    monkeypatch.setattr(token_counts, "_encode", None)  # a third run has nothing to encode
    assert counted(spark, more, cache) == rows


def test_counts_of_another_tokenizer_are_kept_apart(spark, scratch):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    first = token_counts.count_tokens(docs, f"{scratch}/c").first()
    assert token_counts.count_tokens(docs, f"{scratch}/c", path).first().n_tokens == 2
    assert token_counts.count_tokens(docs, f"{scratch}/c").first() == first
    assert counted(spark, [], f"{scratch}/none") == []


def cheapest(turns):
    """Every way to edit a short conversation: the cheapest and first, with its repaired turns."""
    seen, best = set(), None
    for i, (role, text) in enumerate(turns):
        blank = not re.search(r"[^\x20\x09-\x0D]", text)
        again = (role, text) in seen
        cut = not blank and re.findall(r"[^\x20\x09-\x0D]", text)[-1] not in ".!?"
        seen.add((role, text))
        options = [("D", 2, None)]
        if not blank and not again:
            options += [("K", 5 * cut, (role, text))]
            options += [("R", 1 + 5 * cut, (r, text)) for r in ("user", "assistant")]
        turns[i] = options
    insert = [[], [("I", 5, ("user", ""))], [("I", 5, ("assistant", ""))]]
    insert += [[("I", 5, ("user", "")), ("I", 5, ("assistant", ""))],
               [("I", 5, ("assistant", "")), ("I", 5, ("user", ""))]]
    slots = [insert]
    for options in turns:
        slots += [[[o] for o in options], insert]
    for choice in itertools.product(*slots):
        edits = [e for part in choice for e in part]
        kept = [t for _, _, t in edits if t]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in kept)):
            found = (sum(c for _, c, _ in edits), "".join(e for e, _, _ in edits),
                     "\n".join(f"{r}:{t}" for r, t in kept))
            best = min(best or found, found)
    return best


def test_repairs_are_the_cheapest_of_all(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 2)
    pick = random.Random(5)
    roles, texts = ["system", "user", "assistant", "user", "tool", ""], ["Yes.", "no", " ", "Why? ", "Go!"]
    chats = [[(pick.choice(roles), pick.choice(texts)) for _ in range(n)] for n in (1, 2, 3, 3, 4, 4, 4)]
    rows = [(c, t, r, x, "extra") for c, turns in enumerate(chats) for t, (r, x) in enumerate(turns)]
    found = conversations.repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string"))
    for row in found.collect():
        cost, audit, text = cheapest(chats[row.conv_id])
        assert (row.cost, row.audit) == (cost, audit)
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_faults_are_counted(spark):
    rows = [(1, None, "system", "Be brief."), (1, 3, "user", "Hello"), (1, 3, "user", "Hello"),
            (1, 7, "assistant", None), (1, 8, None, "Fine!\n")]
    schema = "conv_id long, turn long, role string, text string"
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    one, two = sorted(conversations.repair_conversations(spark.createDataFrame(rows, schema), ids)
                      .collect())
    assert tuple(one)[:6] == (1, 3, 1, 1, 1, 2)
    assert tuple(two) == (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_long_conversations_are_repaired_alike_in_blocks_and_whole(spark, monkeypatch):
    pick = random.Random(2)
    rows = [(1, t, pick.choice(["user", "assistant", "system"]), f"{t}{pick.choice('.a')}")
            for t in range(700)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    in_blocks = conversations.repair_conversations(turns).collect()
    kinds = tuple((r[:1], "" if x.endswith(".") else "t") for _, _, r, x in rows)
    (cost, audit), = conversations.repairs(kinds, "", True).values()
    assert (in_blocks[0].cost, in_blocks[0].audit) == (cost, audit)


def test_damage_keeps_to_the_checksum(spark):
    rows = [(c, t, "assistant", "Yes. No!") for c in range(40) for t in (0, None)]
    found = conversations.damaged(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    from zlib import crc32
    expected = Counter()
    for c, t, role, text in rows:
        fate = crc32(f"{c}:{' ' if t is None else t}".encode()) % 20
        text = {1: "", 2: "Yes No"}.get(fate, text)
        expected[c, t, "user" if fate == 4 else role, text] += {0: 0, 3: 2}.get(fate, 1)
    assert Counter(map(tuple, found.collect())) == +expected


VECTORS = "vec_id long, embedding array<float>, component string, id int"


def whitened(spark, vectors, **more):
    rows = [(i, v, "extra", 1) for i, v in enumerate(vectors)]
    return whitening.whitened_vectors(spark.createDataFrame(rows, VECTORS), **more).collect()


def test_whitening_agrees_with_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    good[5] = good[6]
    good[7, 0] = 40_000.0  # 64 times as much no longer fits the quick products
    bad = [None, [], [1.0] * 5, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6]
    rows = whitened(spark, [*good.tolist(), *bad], components=4)
    whole = np.floor(64 * good.astype(np.float64))
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert len(rows) == 300 * 4 and {r.n for r in rows} == {300}
    assert all(r.identity_error < 1e-8 for r in rows)
    apart = 300 * whole - whole.sum(axis=0)
    for r in rows:
        assert r.deviation == sum(int(v) ** 2 for v in apart[r.vec_id])
    for k in range(1, 5):
        ours = np.array([r.whitened for r in sorted(rows) if r.component == k])
        direct = (whole - whole.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.abs(ours - direct * np.sign(ours @ direct)).max() < 1e-6
        assert {round(r.explained, 9) for r in rows if r.component == k} == {
            round(values[-k] / values.sum(), 9)}


def test_equal_and_zero_variances(spark):
    corners = [[float(a), float(b), 1.0] for a in (0, 1) for b in (0, 1)]
    rows = whitened(spark, corners)
    assert {r.component for r in rows} == {1, 2}  # the third number never varies
    assert all(abs(r.explained - 0.5) < 1e-12 and r.identity_error < 1e-12 for r in rows)
    assert whitened(spark, [[1.0, 2.0]] * 3) == whitened(spark, [None]) == whitened(spark, []) == []


@pytest.mark.parametrize("seed", range(3))
def test_polynomial_has_the_right_value_everywhere(seed):
    rng = np.random.default_rng(seed)
    half = rng.integers(-9, 10, (5, 5))
    half[:, 1] = 0  # a column to swap past
    matrix = [[int(v) for v in row] for row in half @ half.T]
    rests = {p: whitening.polynomial_modulo(matrix, p) for p in whitening.enough_primes(matrix)}
    poly = whitening.joined(rests)
    for x in (-3, 0, 2, 10):
        value = np.linalg.det(x * np.eye(5) - np.array(matrix))
        assert sum(c * x ** i for i, c in enumerate(poly)) == pytest.approx(value, rel=1e-8, abs=1e-3)
