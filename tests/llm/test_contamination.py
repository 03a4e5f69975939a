"""Search for test strings against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from starlens.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def _plain(text: str | None, tests: list[tuple]) -> tuple:
    words, hit, items = _words(text), set(), set()
    for item, test in tests:
        test = _words(test)
        for k in range(max(1, len(test) - 9) if test else 0):
            window = test[k:k + 10]
            for i in range(len(words) - len(window) + 1):
                if words[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    items.add("" if item is None else str(item))
    return len(words), sorted(hit), sorted(items)


def _tables() -> tuple[list[tuple], list[tuple]]:
    pick = random.Random(5)
    speak = lambda n: " ".join(pick.choice(["a", "b", "of", "The", "é", "x1"]) for _ in range(n))
    tests = [(i, speak(n)) for i, n in enumerate([1, 2, 3, 5, 9, 10, 11, 40, 40, 60])]
    tests = [t for t in tests if len(set(_words(t[1]))) > 1]
    tests += [(7, "another text of item seven"), (50, None), (51, ""), (52, "..!"), (None, "no id at all"), (60, tests[-1][1])]
    texts = [None, "", " . ", "NO id, at-all", speak(30), speak(400), "of " * 500, *(f"{speak(8)}. {t or ''}!\n{speak(8)}" for _, t in tests)]
    texts += [tests[-1][1][:60], "日本 " * 9 + speak(2000), "x" * 50_000, texts[-1]]
    return [(i % 19, t) for i, t in enumerate(texts)], tests


@pytest.mark.parametrize("block_bytes", [8 << 20, 100])
def test_finds_equal_those_of_a_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(contamination, "SECTION", 7)
    rows, tests = _tables()
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, items string")
    got = contamination.find_tests(documents, spark.createDataFrame(tests, "item_id long, text string")).collect()
    key = lambda r: (r[0], r[1], str(r[2]), str(r[3]))
    assert sorted(map(tuple, got), key=key) == sorted(((d, *_plain(t, tests)) for d, t in rows), key=key)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert contamination.find_tests(documents, tests.limit(0)).collect() == [(1, 2, [], [])]
    assert contamination.find_tests(documents.limit(0), tests).count() == 0
    row = contamination.digest(contamination.find_tests(documents, tests)).first()
    assert (row.n_hit, row.n_items, row.contaminated) == (2, 1, True)
