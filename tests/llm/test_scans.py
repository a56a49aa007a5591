"""Secrets, toxicity, licences, the source mix, tokens and the pipeline. All credentials and insults are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
import tiktoken

import corpus_pipeline
from diamondlake.llm import byte_pairs, licences, mixing, secret_scan, toxicity
from tests.llm.rows import SCHEMA, documents, passage


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_trigram_queries():
    grams = secret_scan.trigram_query
    assert grams("AKIA[A-Z]+") == [[{"aki", "kia"}]]
    assert grams("(?:red|green)[0-9]cat") == [[{"gre", "ree", "een"}, {"red"}], [{"cat"}]]
    assert grams("[0-9a-f]{16,}") == grams("ab?") == grams("(?:yellow|no)") == []


def test_secrets(spark, none):
    pieces = ["password = ", "SECRET:'", "api_key=", "ApiKey: \"", "token: password: ", "AKIA", "abcdef0123456789", "Z" * 16, "é\U0001f600",
              " ", "0123456789abcde", "AKIAKIA", "x_/+=.-", "\n", "ABCDEFGHIJKLMN", "passwd", "=", ":"]
    draw = random.Random(4)
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 12))) for _ in range(400)] + [None, "", "f" * 50_000]
    rules = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
             ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]
    want = {i: sorted((m.start(), n, m.end(), kind) for n, (kind, pattern, group, least) in enumerate(rules)
                      for m in re.finditer(pattern, text or "") if len(m[group]) >= least) for i, text in enumerate(texts)}
    assert {s[3] for spans in want.values() for s in spans} == {"assign", "access", "hex"}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = secret_scan.find_secrets(table.union(table.limit(1))).collect()
    assert len(got) == len(texts) + 1 and {r.doc_id: [tuple(s) for s in r.spans] for r in got} == want
    assert secret_scan.find_secrets(none).count() == 0


def test_toxicity_on_held_out_rows(spark, none):
    draw = random.Random(8)
    insults, groups = ["zorkel", "blimfat", "grunk"], ["northfolk", "southfolk"]
    rows = []
    for i in range(900):
        words = passage(i, 60).split()
        toxic = i % 3 == 0
        if toxic:
            words[draw.randint(0, 59)] = draw.choice(insults)
        words[draw.randint(0, 59)] = draw.choice(groups)
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = table.selectExpr("doc_id", "label AS toxic", "'x' AS text")
    scored = toxicity.toxicity_scores(table, labels, learn_from=labels.doc_id % 5 > 0).where("doc_id % 5 = 0").collect()
    assert sum((r.score >= .5) == r.label for r in scored) >= .95 * len(scored)
    odd = toxicity.toxicity_scores(spark.createDataFrame(documents(), SCHEMA), labels)
    assert odd.columns == [name.split()[0] for name in SCHEMA.split(", ")]
    assert all(0 <= r.score <= 1 for r in odd.collect()) and odd.count() == len(documents())
    assert toxicity.toxicity_scores(none, labels.limit(0)).count() == 0


def test_pairs_of_terms_count_together():
    """A harmless word and a group's name are fine alone, toxic together: no sum of single weights tells them apart."""
    import numpy as np

    rows = [np.array(r) for r in ([1, 9], [2, 9], [1, 2], [9])] * 100
    labels = np.array([0, 0, 1, 1] * 100, float)
    machine = toxicity.fit(rows, labels)
    assert ((machine.score(rows[:3]) >= .5) == [False, False, True]).all()


def test_licences(spark, none):
    mit, apache = licences.TEMPLATES["MIT"], licences.TEMPLATES["Apache-2.0"]
    files = [(1, "a/LICENSE", mit[1] + "\nmore"), (2, "a/b/c/x.py", "code"), (3, "a/b/y.py", f"# {apache[0]}\ncode"), (4, "z.py", "code"),
             (5, "a/d/LICENSE.txt", apache[1]), (6, "a/d/e/q", None), (7, None, mit[0]), (8, None, None), (9, "ab/x", ""), (9, "ab/x", "")]
    got = Counter((r.doc_id, r.licence, r.declared_in) for r in
                  licences.file_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect())
    assert got == Counter([(1, "MIT", "a/LICENSE"), (2, "MIT", "a"), (3, "Apache-2.0", "a/b/y.py"), (4, None, None),
                           (5, "Apache-2.0", "a/d/LICENSE.txt"), (6, "Apache-2.0", "a/d"), (7, "MIT", None), (8, None, None),
                           (9, None, None), (9, None, None)])
    assert licences.file_licences(none.withColumnRenamed("key", "path")).count() == 0


def test_unknown_licence_file_ends_inheritance(spark):
    files = [(1, "LICENSE", licences.TEMPLATES["MIT"][1]), (2, "x", "code"), (3, "vendor/LICENSE", "Use it as you like."),
             (4, "vendor/src/x", "code"), (5, "lib/license.py", "code"), (6, "lib/x", "code"), (7, "two/LICENSE-A", "Use it as you like."),
             (8, "two/LICENSE-B", licences.TEMPLATES["Apache-2.0"][1]), (9, "two/x", "code")]
    got = {r.doc_id: (r.licence, r.declared_in) for r in
           licences.file_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", "LICENSE"), 2: ("MIT", ""), 3: (None, "vendor"), 4: (None, "vendor"), 5: ("MIT", ""), 6: ("MIT", ""),
                   7: ("Apache-2.0", "two"), 8: ("Apache-2.0", "two/LICENSE-B"), 9: ("Apache-2.0", "two")}


def test_one_line_notices_in_a_larger_corpus(spark):
    lines = {name: texts[0] for name, texts in licences.TEMPLATES.items()} | {"Proprietary": "All rights reserved."}
    files = [(i, f"d{i}/x", f"{passage(i, 30)}\n{line}\n{passage(i + 500, 30)}") for i, line in enumerate([*lines.values()] * 20)]
    files += [(1000 + i, f"e{i}/x", f"{passage(i, 9)} license {passage(i + 900, 9)}") for i in range(300)]
    files.append((2000, "f/x", f"Copyright\nAll rights reserved.\n{licences.TEMPLATES['BSD-3-Clause'][1][:80]}"))
    got = {r.doc_id: r.licence for r in licences.file_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert got == {i: name for i, name in enumerate([*lines] * 20)} | {1000 + i: None for i in range(300)} | {2000: "BSD-3-Clause"}


def test_related_licences_are_told_apart(spark):
    free = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = [("GPL-2.0-only", free.format("General Public", 2)), ("GPL-3.0-only", free.format("General Public", 3)),
             ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."), ("LGPL-2.1-only", free.format("Lesser General Public", 2.1)),
             ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3."),
             ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0."), ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
             ("Apache-1.1", "Licensed under the Apache License, Version 1.1"), ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
             ("MIT", "// SPDX-License-Identifier: MIT"), ("GPL-2.0-only", "# SPDX-License-Identifier: GPL-2.0-only"),
             ("BSD-3-Clause", "# SPDX-License-Identifier: BSD-3-Clause"), ("BSD-2-Clause", "Released under the BSD 2-Clause license")]
    files = [(i, f"d{i}/x", f"{text}\ncode") for i, (_, text) in enumerate(texts)]
    plain = [(100 + i, f"e{i}/x", f"{passage(i, 9)} license {passage(i + 900, 9)}") for i in range(300)]
    for others in ([], plain):  # weights come from the corpus, the answers should not
        got = licences.file_licences(spark.createDataFrame(files + others, "doc_id long, path string, text string")).where("doc_id < 100").collect()
        assert {r.doc_id: r.licence for r in got} == {i: name for i, (name, _) in enumerate(texts)}


def test_source_targets(spark):
    sizes = {"a": 1000, "b": 10, "c": 500, "d": 0, "é": 40, None: 300}
    table = spark.createDataFrame([(s, n, 1) for s, n in sizes.items()], "source string, source_size long, units long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    weights, full, want = dict(zip(sizes, [5, 2, 1] * 2)), set(), {}
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        want = {s: 3 * sizes[s] if s in full else rest * w / sum(weights[x] for x in sizes if x not in full) for s, w in weights.items()}
        above = {s for s in sizes if want[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    assert got == pytest.approx(want)


def test_mix_comes_near_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 20)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    rows = [(i, "w " * (i % 37), f"s{i % 3}") for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = ({r.id: r for r in mixing.mix(table.repartition(n, "doc_id")).collect()} for n in (2, 7))
    assert {i: r.copies for i, r in first.items()} == {i: r.copies for i, r in again.items()} and len(first) == 1500
    taken, target = Counter(), {}
    for r in first.values():
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 37 for s in target)


def test_mixed_documents(docs, none):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = defaultdict(int, {(r.id, r.source, r.size): r.copies * r.rows for r in mixing.mix(docs).collect()})
    got = Counter((r.doc_id, r.source, len((r.text or "").encode().split())) for r in mixed.collect())
    assert got == Counter({k: n for k, n in copies.items() if n})
    assert mixing.mix(none).count() == mixing.mixed_documents(none).count() == 0


def test_tokens_equal_merging_by_rank(docs, none):
    codec = byte_pairs.codec(byte_pairs.read_ranks())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=codec.ids, special_tokens={})
    draw = random.Random(1)
    letters = [chr(n) for n in [*range(1, 0x250), 0x2003, 0x3000, 0x200B, 0x1F600, 0x4E00, 0x0660, 0x2028]]
    texts = ["".join(draw.choice(letters if draw.random() < .5 else "the and ing  \n aaaa") for _ in range(draw.randint(0, 40)))
             for _ in range(3000)] + ["<|endoftext|>", "a" * 3000]
    assert [codec.encode(t) for t in texts] == [other.encode_ordinary(t) for t in texts]
    got = Counter((r.doc_id, tuple(r.token_ids), bytes(r.decoded)) for r in byte_pairs.encode_documents(docs).collect())
    assert got == Counter((r[0], tuple(other.encode_ordinary(r[1] or "")), (r[1] or "").encode()) for r in documents())
    assert byte_pairs.encode_documents(none).count() == 0


def test_pipeline(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    tokens = corpus_pipeline.run(spark, odd_dir)
    sizes = Counter(r.doc_id for r in tokens.collect())
    assert .5 * docs.count() < len(sizes) and max(sizes.values()) <= 3
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd_dir).count() == 0, name
