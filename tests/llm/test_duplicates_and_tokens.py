"""Similarity groups, fingerprints and token files against brute force. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest

from starlens.llm import frames, graph
from starlens.llm.graph import components
from starlens.llm.jaccard_join import one_of_each_group, similar_groups
from starlens.llm.spot_signatures import fingerprint, likeness
from starlens.llm.token_files import read_token_files, write_token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple]:
    """Near copies of a few base texts, exact copies, and odd rows."""
    pick, rows = random.Random(3), []
    words = [f"w{i}" for i in range(300)]
    for base in range(6):
        text = [pick.choice(words) for _ in range(60)]
        for _ in range(12):
            copy = list(text)
            for _ in range(pick.randrange(5)):
                copy[pick.randrange(60)] = pick.choice(words)
            rows.append((len(rows) * 3 % 997, " ".join(copy)))
    odd = [None, "", " \n\t", "two words", "Two  WORDS", "x" * 30000, "é ß 日本 a b c", "é ß 日本 A b c"]
    return rows + [(2000 + i, t) for i, t in enumerate(odd)] + [rows[5], (None, rows[5][1]), (rows[5][0], "another text of this id")]


def _brute(rows: list[tuple]) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((str(d), len(sets[i]), str(least.get(find(i)) if sets[i] else d)) for i, (d, _) in enumerate(rows))


def test_groups_equal_those_of_all_pairs(spark):
    rows = _texts()
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    got = sorted((str(r[0]), r[1], str(r[2])) for r in similar_groups(documents).collect())
    assert got == _brute(rows)


def test_one_row_of_each_group_stays(spark):
    rows = _texts()[:-1]  # the last row repeats a doc_id
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = {c for d, n, c in _brute(rows) if n}
    assert len(kept) == len(groups) + 3  # and the rows without words


def test_empty_table_has_no_groups(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 0 if i < 50 else 100 for e in edges for i in e}


def test_components_take_few_jobs(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "u long, v long")
    spark.sparkContext.setJobGroup("components", "")
    try:
        assert {r.root for r in components(edges).collect()} == {0}
    finally:
        spark.sparkContext.setJobGroup("others", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("components")) <= 25


def test_components_of_a_list_longer_than_a_task_takes(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", 50)
    pick = random.Random(5)
    edges = [(pick.randrange(900), pick.randrange(900)) for _ in range(500)] + [(1000, i) for i in range(1001, 1300)]
    root = list(range(1300))
    for _ in edges:
        before = list(root)
        for u, v in edges:
            root[u] = root[v] = min(root[u], root[v])
        if root == before:
            break
    got = components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert sorted(tuple(r) for r in got) == sorted((n, root[n]) for n in {n for u, v in edges if u != v for n in (u, v)})


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 3000])
@pytest.mark.parametrize("high", [1, 2, 50_000, 2**32 - 1])
def test_packed_integers_come_back(size, high):
    values = np.random.default_rng(size).integers(0, high, size, dtype=np.uint32)
    values[::50] = high
    data = frames.encode(values)
    assert (frames.decode(data) == values).all()
    assert (frames.decode(data, 1, 3) == values[256:768]).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a  b   c é é　 x  \n\n y <|endoftext|> z's it's 12 3", None, "", " ", "x" * 3000 + " " * 90 + "\t y", "Don't!!Stop", "a  b  c",
             "a\n\nb", "end.\n\nNext", "a\r\nb", "a \nb", "\nb", "a\nb\n"]
    write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "ids"), path)
    got, start = sorted(read_token_files(spark.read.parquet(str(tmp_path / "ids"))).collect()), 0
    for row, text in zip(got, texts, strict=True):
        ids = np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32, row.ids) == (start, len(ids), zlib.crc32(ids.tobytes()), ids.tolist())
        start += len(ids)


def test_fingerprints_tell_likeness(spark):
    pick = random.Random(1)
    text = " ".join(pick.choice([*["the", "of"] * 40, *(f"word{i}" for i in range(200))]) for _ in range(400))
    rows = [(text, text), (text, text[:len(text) // 2]), (text, "nothing like it at all"), (None, ""), ("short", "Short!"), ("a", "b")]
    pairs = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    got = [r[0] for r in pairs.select(likeness(fingerprint("a"), fingerprint("b"))).collect()]
    assert got[0] == got[3] == got[4] == 1 and 0.2 < got[1] < 0.8 and got[2] == got[5] == 0
