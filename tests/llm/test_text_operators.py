"""Corpus operators on small tables, against direct computations.

All texts are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkrank.llm import exact_dedup, licences, mixing, near_dedup, packing, passages, token_files
from linkrank.llm import toxicity as tox
from linkrank.llm.tokens import Encoder, tokenizer_path

SCHEMA = "doc_id long, text string, source string, kept string, id string"
EDGES = [None, "", "   \n", "one", "Two words", "a b \x0b c", "x " * 3000]


def docs_df(spark, texts, sources=None):
    """Documents with extra columns whose names clash with results and internal names."""
    rows = [(i, t, (sources or ["s"])[i % len(sources or ["s"])], "extra", "other")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(5000)}" for _ in range(n))


def edited(text, every):
    words = text.split()
    return " ".join(w if i % every else f"edit{i}" for i, w in enumerate(words, 1))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return ({tuple(words[i: i + 5]) for i in range(len(words) - 4)} if len(words) >= 5
            else {tuple(words)} if words else set())


def brute_components(texts):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = parent[i], parent[j]
                parent = [min(x, y) if p in (x, y) else p for p in parent]
    return [(i, len(s), parent[i]) for i, s in enumerate(sets)]


def corpus():
    base = [prose(i, 60 + 15 * i) for i in range(12)]
    near = [edited(b, e) for b in base for e in (90, 45, 25, 12)]
    return EDGES + base + near + [base[0], base[0].upper(), base[1]]


def test_near_duplicates_equal_brute_force(spark):
    texts = corpus()
    got = near_dedup.near_duplicates(docs_df(spark, texts)).collect()
    assert sorted(map(tuple, ((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got))
                  ) == brute_components(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_operators_take_empty_tables_and_rows_without_ids(spark):
    none = docs_df(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for run in (near_dedup.near_duplicates, exact_dedup.exact_duplicates, packing.pack_documents,
                mixing.mix_sources, passages.repeated_passages, licences.licence_notices,
                lambda d: tox.toxicity(d, labels),
                lambda d: token_files.read_token_files(token_files.write_token_files(d))):
        assert run(none).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (3, "a b"), (4, None)],
                                "doc_id long, text string")
    assert near_dedup.near_duplicates(odd).count() == 5
    assert exact_dedup.without_copies(odd).count() == 2


def test_exact_duplicates(spark):
    texts = corpus() + [" " + corpus()[7]]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    want = sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t in enumerate(texts))
    got = exact_dedup.exact_duplicates(docs_df(spark, texts))
    assert sorted(map(tuple, got.collect())) == want
    left = exact_dedup.without_copies(docs_df(spark, texts))
    assert left.columns == ["doc_id", "text", "source", "kept", "id"]
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(max(g) for g in groups.values())


def test_encoder_gives_the_ids_of_the_tokenizer():
    texts = EDGES + ["a   b", "a \n b", "x\n  y", " lead", "tail ", "É Σ don't 123",
                     "Ab. cd,\nE!", "a\x00b c", "foo <|endoftext|> bar", "x\x1c \x1dy"] + corpus()[7:12]
    plain = ["word*** (x), fin%% l'eau's don't* 12ab", "ÉCOLE ǅ ª² ŉ ﬁn İx Ωmega 語 ß", "a.b,c;;d $&$ e$&$", ""]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder, fresh = Encoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
        for some in (texts, plain, ["<|ENDOFTEXT|> Words.", "x<|startoftext|>y"]):
            ids, begin = encoder.encode(pa.array(some, pa.string()))
            for i, text in enumerate(some):
                want = fresh.encode(text or "", add_special_tokens=False).ids
                assert ids[begin[i]: begin[i + 1]].tolist() == want, text


def test_packing_is_whole_and_tight(spark):
    texts = corpus()
    capacity = 200
    rows = packing.pack_documents(docs_df(spark, texts), capacity=capacity).collect()
    encode = Tokenizer.from_file(tokenizer_path(packing.TOKENIZER)).encode
    for i, text in enumerate(texts):
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == capacity for r in own[1:])
        for r in own:
            part = np.array(ids[r["start"]: r["start"] + r["length"]], "<u4")
            assert r["ids_crc32"] == zlib.crc32(part.tobytes())
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        parts.sort()
        assert parts[0][0] == 0 and sum(parts[-1]) <= capacity
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:]))


def test_best_fit_takes_the_tightest_sequence():
    def one_by_one(lengths, capacity):
        rooms = []
        for n in sorted(lengths, reverse=True):
            fits = [r for r in rooms if r >= n]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - n)
        return len(rooms)

    pick = random.Random(3)
    for _ in range(60):
        capacity = pick.randrange(3, 60)
        lengths = [pick.randrange(1, capacity + 1) for _ in range(pick.randrange(1, 200))]
        counts, used = Counter(lengths), set()
        runs = packing.best_fit(counts, capacity)
        for run in runs:
            end = min([r.rank for r in runs if r.length == run.length and r.rank > run.rank],
                      default=counts[run.length])
            used |= {run.sequence + k // run.each for k in range(end - run.rank)}
        assert len(used) == one_by_one(lengths, capacity)


def test_mix_meets_its_targets(spark):
    texts = [prose(i, 1 + i % 37) for i in range(400)] + [None, "  "]
    rows = mixing.mix_sources(docs_df(spark, texts, ["b", "a", None, "é", "b", "b"])).collect()
    assert len(rows) == len(texts)
    by_source = {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        by_source.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    total = sum(s for s, _ in by_source)
    assert sum(t for _, t in by_source) == pytest.approx(1.5 * total)
    assert all(abs(sum(taken) - target) <= 1 and target <= 2 * size
               for (size, target), taken in by_source.items())
    again = mixing.mix_sources(docs_df(spark, texts, ["b", "a", None, "é", "b", "b"])).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_long_documents_do_not_block_an_exact_fit():
    lengths, counts = np.array([40_000, 50_000, 90_000]), np.array([2, 2, 1])
    assert mixing.fit_lengths(lengths, counts, 100_000).tolist() == [0, 2, 0]
    # Made-up sizes so large that they are first combined in steps of several words.
    lengths, counts = np.array([3, 700_001, 900_007, 5_000_011]), np.array([50, 9, 9, 3])
    for budget in (2_300_018, 5_700_012, 9_000_000):
        taken = mixing.fit_lengths(lengths, counts, budget)
        assert (taken <= counts).all() and 0 <= budget - (taken * lengths).sum() < 700_001


def test_shared_passage_is_found_where_it_stands(spark):
    passage = prose(99, 60)
    texts = [*EDGES, prose(1, 300), f"{prose(2, 40)} {passage} {prose(3, 200)}",
             f"{prose(4, 500)} {edited(passage, 40)}", prose(5, 80), f"{prose(6, 9)} {passage}"]
    rows = passages.repeated_passages(docs_df(spark, texts)).collect()
    n = len(EDGES)
    assert {r["doc_id"] for r in rows} == {n + 2, n + 4} and {r["other_id"] for r in rows} == {n + 1}
    for r in rows:
        assert abs(r["other_begin"] - 40) <= 5 and abs(r["other_end"] - 100) <= 5


def test_passage_is_found_behind_documents_with_a_part_of_it(spark):
    for seed in range(4):
        words = prose(100 + seed, 60).split()
        parts = [" ".join(words[a: a + 45]) for a in (0, 8, 15)] + [" ".join(words[20:35])] * 3
        texts = [f"{prose(10 * seed + i, 80)} {part} {prose(500 + 10 * seed + i, 80)}"
                 for i, part in enumerate([*parts, " ".join(words), " ".join(words)])]
        rows = passages.repeated_passages(docs_df(spark, texts)).collect()
        assert {(r["doc_id"], r["other_id"]) for r in rows} == {(7, 6)}
        assert all((r["begin"], r["end"], r["other_begin"]) == (80, 140, 80) for r in rows)


def test_passage_is_found_behind_documents_with_nearly_all_of_it(spark):
    for seed in range(3):
        words = prose(300 + seed, 52).split()
        parts = [" ".join(words[a: a + 49]) for a in (0, 3)] * 3
        texts = [f"{prose(20 * seed + i, 60)} {part} {prose(700 + 20 * seed + i, 60)}"
                 for i, part in enumerate([*parts, " ".join(words), " ".join(words)])]
        rows = passages.repeated_passages(docs_df(spark, texts)).collect()
        assert (7, 6, 60, 112) in {(r["doc_id"], r["other_id"], r["begin"], r["end"]) for r in rows}


def test_windows_that_are_too_different_are_not_compared_in_full(monkeypatch):
    random_ = np.random.default_rng(5)
    common, rows = random_.integers(0, 1 << 32, 91, dtype=np.uint32), []
    for i in range(60):  # versions of one text, each with every third part rewritten
        own = common.copy()
        for at in range(i % 9, 91, 9):
            own[at: at + 3] = random_.integers(0, 1 << 32, len(own[at: at + 3]), dtype=np.uint32)
        rows.append((i % 2, i, own))
    rows += [(0, 70, rows[20][2]), (0, 71, np.roll(rows[30][2], 20)), (1, 72, rows[20][2])]
    table = pa.table({"block": [r[0] for r in rows], "id": [r[1] for r in rows], "side": [2] * len(rows),
                      "open": [True] * len(rows), "around": [r[2].tobytes() for r in rows]})
    full, compare = [], passages.shared_passages

    def counted(*args):
        full.append(args)
        return compare(*args)

    monkeypatch.setattr(passages, "shared_passages", counted)
    assert passages._compare(table, 5, 46, 75) == {(70, 20), (71, 30)}
    assert len(full) < 100  # of 900 pairs in each block


def test_compact_windows_equal_all_subsequences():
    random_ = np.random.default_rng(0)
    for turn in range(80):
        first = np.concatenate([[0], np.cumsum(random_.integers(0, 25, 3))])
        hashes = random_.integers(0, 9 if turn % 2 else 1 << 32, first[-1]).astype(np.uint32)
        span = int(random_.integers(1, 8))
        want = set()
        for a, b in zip(first, first[1:]):
            for i in range(a, b - span + 1):
                for j in range(i + span, b + 1):
                    at = i + int(np.argmin(hashes[i:j]))
                    left = max([a, *(k + 1 for k in range(a, at) if hashes[k] <= hashes[at])])
                    right = min([b, *(k for k in range(at + 1, b) if hashes[k] < hashes[at])])
                    want.add((int(at), int(left), int(right)))
        found = passages.compact_windows(hashes, first, span)
        assert set(zip(*(x.tolist() for x in found))) == want


def test_token_files_round_trip(spark):
    texts = corpus()
    files = token_files.write_token_files(docs_df(spark, texts), shard_tokens=500)
    assert files.count() > 1
    rows = sorted(map(tuple, token_files.read_token_files(files).collect()))
    encode = Tokenizer.from_file(tokenizer_path(token_files.TOKENIZER)).encode
    start = 0
    for i, text in enumerate(texts):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert rows[i] == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_shard_reads_any_range():
    random_ = np.random.default_rng(1)
    for n in (0, 1, 5, 4000):
        ids = np.minimum(random_.zipf(1.3, n), 40000).astype(np.uint32)
        shard = token_files.Shard(token_files.pack_shard([1], np.array([n]), ids))
        for a, b in random_.integers(0, n + 1, (30, 2)):
            assert (shard.read(min(a, b), max(a, b)) == ids[min(a, b): max(a, b)]).all()


def test_toxicity_on_held_out_documents(spark):
    pick = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        sentences = [f"{prose(i * 9 + k, 12)}." for k in range(8)]
        if i % 5 == 0:  # an invented insult with varying endings
            sentences.insert(pick.randrange(8), f"you grobbel{pick.choice('abcdefgh')} {prose(i, 3)}.")
        rows.append((i, " ".join(sentences)))
        labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] < 400], "doc_id long, toxic int")
    scored = {r["doc_id"]: r for r in tox.toxicity(docs, known).collect()}
    assert scored[1000]["score"] == scored[1001]["score"] == 0
    assert all(scored[i]["predicted"] == y for i, y in labels if i >= 400)
    text, [blamed] = rows[500][1], scored[500]["sentences"]
    assert "grobbel" in text[blamed["begin"]: blamed["end"]]


def test_long_clean_document_is_not_toxic():
    toxic = tox.features("grobbel")  # an invented insult
    labels = np.arange(40) % 2
    sentence = np.repeat(np.arange(0, 400, 10)[labels == 1], len(toxic))
    model = tox.fit(np.repeat(np.arange(40), 10), sentence, np.tile(toxic, 20), labels)
    scorer = tox.Scorer(model)
    assert scorer.score("A plain line.\n" * 50_000) == (0.0, [])
    score, blamed = scorer.score("A plain line.\n" * 50_000 + "You grobbel.")
    assert score > tox.THRESHOLD and len(blamed) == 1


def test_licence_rules():
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
             "software and associated documentation files, to deal in it.")
    for text, want in [("Released under the MIT License.", ["MIT"]), (grant, ["MIT"]),
                       ("text\nLicensed under CC BY-NC 4.0.\nmore", ["CC-BY-NC-4.0"]),
                       ("Licensed under the Apache License, Version 2.0. Fine.", ["Apache-2.0"]),
                       ("SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-CLAUSE"]),
                       ("A licence to print money.", []), ("", [])]:
        assert [x[0] for x in licences.match_rules(licences.known_sentences(text))] == want, text


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice"""
ENDORSE = """.

3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version"""
LGPL = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""


@pytest.mark.parametrize("notice, licence", [
    (APACHE, "Apache-2.0"), (" ".join(APACHE.split()), "Apache-2.0"), (MIT, "MIT"), (ISC, "ISC"),
    (BSD, "BSD-2-Clause"), (BSD + ENDORSE, "BSD-3-Clause"), (GPL, "GPL-3.0-or-later"),
    (LGPL, "LGPL"), (MPL, "MPL-2.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
     "International License.", "CC-BY-NC-SA-4.0")])
def test_published_notices_are_found_whole(notice, licence):
    for mark in ("", "# ", " * "):
        text = "".join(f"{mark}{line}\n" for line in notice.split("\n"))
        [(found, begin, end)] = licences.match_rules(licences.known_sentences(text))
        assert found == licence
        assert begin <= len(mark)
        if licence != "MPL-2.0":  # its second sentence is no part of the rule
            assert text[end:].strip(" .\n") == ""


def test_no_known_sentence_is_passed_over():
    shortest = {
        "spdx-tag": "SPDX-License-Identifier: MIT",
        "apache-2-short": "Licensed under Apache License version 2",
        "apache-2-compliance": "You may not use this file except in compliance with the License",
        "apache-2-copy": "You may obtain a copy of the License at",
        "apache-2-warranty": "Unless required by applicable law or agreed to in writing, software "
                             "distributed under the License is distributed on an AS IS basis",
        "mit-short": "Available under MIT licence",
        "mit-grant": MIT.split(", to deal")[0],
        "mit-notice": "The above copyright notice and this permission notice shall be included in "
                      "all copies or substantial portions of the software",
        "as-is": "The software is provided as is without warranty of any kind",
        "isc-grant": ISC.split(", provided")[0],
        "bsd-grant": BSD.split(":")[0],
        "bsd-source": "Redistributions of source code must retain the above copyright",
        "bsd-binary": "Redistributions in binary form must reproduce the above copyright",
        "bsd-endorse": "Neither the name of X may be used to endorse or promote products",
        "gpl-3-short": "Released under GNU General Public License version 3",
        "gpl-2-short": "Released under GNU General Public License version 2",
        "gpl-free": GPL.split(", or")[0] + ", or",
        "lgpl-free": LGPL.split(" as published")[0],
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License v2",
        "unlicense": "This is free and unencumbered software released into the public\ndomain",
        "cc": "Released under CC BY 4.0"}
    assert shortest.keys() == licences.SENTENCES.keys()
    for name, text in shortest.items():
        assert [x[2] for x in licences.known_sentences(text)] == [name], text
    for text in ("This work is available under Creative Commons BY-SA 4.0.", "Released under a CC0 1.0."):
        assert len(licences.known_sentences(text)) == 1


@pytest.mark.parametrize(("text", "found"), [
    ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    ("Released under the BSD License.", ["BSD"]),
    ("Released under the 3-clause BSD license.", ["BSD-3-Clause"]),
    ("Licensed under the GNU Affero General Public License v3.0.", ["AGPL-3.0"]),
    ("Licensed under the GPLv3.", ["GPL-3.0"]),
    ("Licensed under the Apache License 2.0.", ["Apache-2.0"]),
    ("Licensed under the Eclipse Public License 2.0.", ["EPL-2.0"]),
    ("The code is available under the MIT license and the docs under CC BY 4.0.",
     ["MIT", "CC-BY-4.0"]),
    ("Text is available under the Creative Commons Attribution-ShareAlike License.", ["CC-BY-SA"]),
    ("Content licensed under CC BY-SA.", ["CC-BY-SA"]),
    ("MIT License\n\nCopyright (c) 2020 A. Person", ["MIT"]),
    ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", ["GPL-3.0"]),
    ("Dual licensed under MIT and Apache-2.0.", ["MIT", "Apache-2.0"]),
    ("This is not licensed under the MIT License yet, but a license is planned.", []),
    ("A driving license is needed to pass under the bridge.", []),
])
def test_everyday_notices(text, found):
    assert [f[0] for f in licences.match_rules(licences.known_sentences(text))] == found
