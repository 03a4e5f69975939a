"""Language model, quality, mixing and segmentation on small made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starlens.llm.chat import final_messages, format_conversations, read_loss, read_turns
from starlens.llm.licences import scan_licences
from starlens.llm.markov import Model, find_symbols, forward, score_documents, train
from starlens.llm.mixing import mix
from starlens.llm.outliers import judge, with_statistics
from starlens.llm.quality_ranking import features, fit
from starlens.llm.sampled_pieces import Lattice, _sample, decoder, sample_segmentations


def test_forward_equals_the_sum_over_all_state_paths():
    pick = np.random.default_rng(0)
    start, move, emit = pick.dirichlet([1, 1]), pick.dirichlet([1, 1], 2), pick.dirichlet([1] * 3, 2).T
    sequence = [0, 2, 1, 1]
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        chance = start[path[0]] * emit[0, path[0]]
        for t in range(1, 4):
            chance *= move[path[t - 1], path[t]] * emit[sequence[t], path[t]]
        total += chance
    got = forward(Model(start, move, emit), np.array([1, *sequence]), np.array([1, 0]), np.array([4, 1]))
    assert math.isclose(got[0], math.log(total)) and math.isclose(got[1], math.log((start * emit[1]).sum()))


def test_counts_of_tokens_and_a_better_score_than_single_words(spark):
    pick = random.Random(2)
    kinds = [[f"{k}{i}" for i in range(40)] for k in "ab"]
    rows = [(i, " ".join(pick.choice(kinds[i % 2]) for _ in range(50)), 7) for i in range(300)] + [(900, None, 7), (901, "A0 new", 7), (902, "", 7)]
    held_out = F.col("doc_id") % 5 == 1
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string, score int"), held_out, states=2).collect()
    counts = Counter(w for i, t, _ in rows if i % 5 != 1 for w in [*(t or "").lower().split(), "\n"])
    n, v = sum(counts.values()), len(counts)
    for row in got:
        words = [*(rows[row.doc_id][1] if row.doc_id < 900 else dict(r[:2] for r in rows)[row.doc_id] or "").lower().split(), "\n"]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), abs_tol=1e-6)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_training_reads_all_texts_of_a_large_corpus_too(spark):
    pick = random.Random(9)
    texts = spark.createDataFrame([(" ".join(pick.choice("abcdefgh") for _ in range(30)),) for _ in range(60)], "text string").coalesce(1)
    symbols = find_symbols(texts)
    small, large = (train(texts, s, states=2) for s in (symbols, replace(symbols, n_tokens=10**9)))
    assert np.allclose(small.emit, large.emit) and np.allclose(small.move, large.move)


def _statistics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_rules_count_exactly_and_reject_outliers_only(spark):
    pick = random.Random(4)
    prose = lambda n: " ".join(pick.choice(["tree", "house", "a", "river", "of", "stone", "wind"]) + str(pick.randrange(60)) for _ in range(n))
    rows = [(i, prose(pick.randrange(60, 300)), "en", "s1") for i in range(200)]
    rows += [(500, prose(100).replace(" ", "$$$ "), "en", "s1"), (501, "a b c " * 40, "en", "s1"), (502, None, None, None),
             (503, "", "en", "s1"), (504, "a\nb\n\na\n a b a b a b", "en", None), (505, prose(80), None, None)]
    table = with_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).checkpoint()
    got = {r.doc_id: r for r in judge(table).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        s = got[doc_id].stats
        assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == _statistics(text)
        assert got[doc_id].kept == (doc_id < 500 or doc_id == 505)


def test_rules_reject_many_copies_and_outliers_of_small_groups(spark):
    pick = random.Random(8)
    prose = lambda: " ".join(pick.choice(["tree", "house", "a", "river", "of"]) + str(pick.randrange(60)) for _ in range(100))
    junk = prose().replace(" ", "$$$ ")
    rows = [(i, prose(), "en", "s1") for i in range(60)] + [(100 + i, junk, "en", "s1") for i in range(40)]
    rows += [(200, prose(), "en", "s2"), (201, junk, "en", "s2"), (202, junk.replace("$", "#"), "en", "s2"), (203, junk, None, None)]
    table = with_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).checkpoint()
    assert {r.doc_id for r in judge(table).where("kept").collect()} == {*range(60), 200}


def test_ranking_tells_held_out_texts_apart(spark):
    pick = random.Random(5)
    rows = [(i, int(i % 3 > 0), " ".join(f"w{pick.randrange(500)}" + ("" if i % 3 else pick.choice(["!!", "###"])) for _ in range(80))) for i in range(300)]
    table = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, label int, text string").withColumn("values", features("text")).checkpoint()
    ranking = fit(table.where("doc_id < 150"))
    got = table.where("doc_id >= 150").select("label", ranking.score(F.col("values")).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in got) and all((r.s >= 0.5) == (r.label == 1) for r in got if r.label is not None)
    assert fit(table.where("label = 1")).weights == [0.0] * len(ranking.weights)


def test_mixture_meets_its_targets(spark):
    pick = random.Random(6)
    text = lambda k: " ".join(pick.choice([f"{k}{i}" for i in range(20)]) for _ in range(50))
    rows = [(i, text("x" if i % 4 else "y"), "x" if i % 4 else "y") for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None)], "key long, text string, domain string")
    got = mix(table.select("key", "text"), table.where("key < 200").select("text", "domain"), {"x": 0.5, "y": 0.5}).collect()
    share = [sum(r.chances[k] * r.tokens * r.rate for r in got) for k in range(2)]
    assert len(got) == 401 and abs(share[0] / sum(share) - 0.5) < 0.01 and all(r.copies >= 1 for r in got if r.tokens)


def test_samples_follow_the_lattice_and_decode_to_the_text(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    first, second, chance, n = Counter(), Counter(), {}, 20_000
    for paths, _, _ in _sample(Lattice(model), pa.array(["that"] * n), np.arange(n), 2):
        one, two = (tuple(p[0].tolist()) for p in paths)
        first[one] += 1
        second[two] += 1
        chance |= {one: math.exp(paths[0][3]), two: math.exp(paths[1][3])}
    for path, p in chance.items():
        assert abs(first[path] / n - p) < 0.01
        assert abs(second[path] / n - sum(q * p / (1 - q) for o, q in chance.items() if o != path)) < 0.015
    texts = ["  Hello  wörld\n\t end 日本語 \U0001f600 é", None, "", " a ", "x" * 500, "the cat sat"]
    got = sample_segmentations(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model, k=3)
    rows = got.withColumn("text", decoder(model)("ids")).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in rows) and {r.doc_id for r in rows} == set(range(6))
    assert len({(r.doc_id, tuple(r.ids)) for r in rows}) == len(rows)


def test_event_log_folds_into_formatted_turns(spark):
    marks = "\\ &lt; <turn user> </turn>\n ok"
    events = [(1, 1, 1, "start", "user", None), (1, 1, 2, "delta", None, "helo"), (1, 1, 3, "edit", None, "hello"), (1, 1, 4, "delta", None, " you"),
              (1, 2, 5, "start", "assistant", None), (1, 2, 6, "delta", None, "draft"), (1, 2, 7, "regenerate", None, None), (1, 2, 8, "delta", None, marks),
              (2, 1, 1, "start", "assistant", None)]
    log = spark.createDataFrame(events[::-1], "conv_id long, message int, seq int, kind string, role string, text string")
    out = format_conversations(final_messages(log)).select("conv_id", read_turns(F.col("formatted")), read_loss(F.col("formatted"), F.col("loss")))
    got = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in out.collect()}
    assert got == {1: ([("user", "hello you"), ("assistant", marks)], marks), 2: ([("assistant", "")], "")}


def test_events_of_one_moment_and_repeated_events(spark):
    """Made-up logs: ``seq`` ties between streamed text and what replaces it, and events delivered twice."""
    schema = "conv_id long, message int, seq int, kind string, role string, text string"
    logs = {
        1: ([(1, "delta", "old"), (1, "edit", "new")], "new"),
        2: ([(1, "delta", "draft"), (1, "regenerate", None), (2, "delta", "answer")], "answer"),
        3: ([(1, "delta", "ha"), (1, "delta", "ha"), (2, "delta", "ha")], "haha"),
        4: ([(2, "edit", "b"), (2, "edit", "a"), (3, "delta", "!")], "b!"),
        5: ([(None, "delta", "first "), (1, "delta", "then")], "first then"),
        6: ([(1, "edit", None), (2, "delta", None)], ""),
        7: ([(1, "edit", "kept"), (1, "regenerate", None)], ""),
    }
    events = [(conv, 1, seq, kind, None, text) for conv, (log, _) in logs.items() for seq, kind, text in log]
    got = final_messages(spark.createDataFrame(events[::-1], schema).repartition(5)).collect()
    assert {r.conv_id: r.text for r in got} == {conv: text for conv, (_, text) in logs.items()}
    assert final_messages(spark.createDataFrame([], schema)).count() == 0


def test_licences_of_wrapped_headers_and_whole_licence_files(spark):
    gpl = """#!/usr/bin/env python
# Copyright (C) 2020  A. Writer
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.

print(1)"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */

int main() {}"""
    apache = """
                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

   1. Definitions.

      "License" shall mean the terms and conditions for use, reproduction,
      and distribution as defined by Sections 1 through 9 of this document."""
    lesser = "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Everyone is permitted to copy."
    files = {"x/gpl.py": (gpl, "GPL-3.0"), "x/gpl2.py": (gpl.replace("version 3", "version 2"), "GPL-2.0"), "x/mpl.c": (mpl, "MPL-2.0"),
             "ap/LICENSE": (apache, "Apache-2.0"), "ap/src/a.py": ("code", "Apache-2.0"), "le/COPYING": (lesser, "LGPL-3.0"), "le/b.py": (None, "LGPL-3.0"),
             "s/a.py": ("# SPDX-License-Identifier: MIT\ncode", "MIT"), "s/b.py": ("// SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"),
             "s/c.py": ("# SPDX-License-Identifier: Unheard-Of-1.0", None), "s/d.py": ("Copyright 2020 A. Writer. All rights reserved.", None)}
    rows = [(path, text) for path, (text, _) in files.items()]
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {path: licence for path, (_, licence) in files.items()}
    twice = spark.createDataFrame([("p/a", "Released under the MIT License."), ("p/a", "code"), (None, "Released under the MIT License.")], "path string, text string")
    assert sorted((str(r.path), str(r.licence)) for r in scan_licences(twice).collect()) == [("None", "MIT"), ("p/a", "MIT"), ("p/a", "None")]


def test_licences_come_from_notices_and_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/LICENSE", "Licensed under the Apache License, Version 2.0."),
             ("a/y.py", "text\nLicensed under CC BY-NC 4.0.\nmore"), ("z.py", None), (None, "code"), ("a/d/q.py", "a driving licence is no notice")]
    got = {r.path: (r.licence, r.found) for r in scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "notice"), "a/b/c/x.py": ("Apache-2.0", "folder"), "a/b/LICENSE": ("Apache-2.0", "notice"),
                   "a/y.py": ("CC-BY-NC-4.0", "notice"), "z.py": (None, None), None: (None, None), "a/d/q.py": ("MIT", "folder")}
