"""Repeating stretches of words against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from starlens.llm.repetitions import collapse_runs, digest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text: str | None) -> tuple[list, str]:
    words = WORD.findall(text or "")
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period):
                    found.setdefault((start, i), period)  # the smallest comes first
                start = i - period + 1
    runs = sorted((a, p, b - a) for (a, b), p in found.items())
    dropped = {i for a, p, n in runs for i in range(a + p, a + n)}
    return [(a, n, p) for a, p, n in runs], " ".join(w for i, w in enumerate(words) if i not in dropped)


def _texts() -> list[str | None]:
    pick = random.Random(11)
    texts: list[str | None] = [None, "", " \n", "one", "a " * 23, "a " * 24, "a  a\ta " * 300, "A a " * 40, "é x b " * 30, "x" * 100_000 + " b" * 30]
    for period in [1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 32, 33, 64, 65, 100]:
        for times in (2.9, 3, 3.2, 6):
            block = [pick.choice("abcdefgh") for _ in range(period)]
            words = (block * 7)[:int(times * period)]
            texts.append(" ".join([*pick.choices("abcdefgh", k=pick.randrange(20)), *words, *pick.choices("abcdefgh", k=pick.randrange(20))]))
    for _ in range(60):  # runs in runs, and runs that touch or overlap
        inner = pick.choices("abc", k=pick.randrange(1, 5)) * pick.randrange(6, 12)
        outer = (inner + pick.choices("abc", k=pick.randrange(3))) * pick.randrange(2, 6)
        texts.append(" ".join(outer + outer[:pick.randrange(30)] + pick.choices("ab", k=60)))
    return texts


def test_runs_equal_those_of_a_plain_search(spark):
    texts = _texts()
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[6]], "doc_id long, text string, runs int").coalesce(2)
    got = sorted(collapse_runs(documents).collect(), key=lambda r: r.doc_id)
    assert len(got) == len(texts) + 1
    for row in got:
        runs, collapsed = _plain(texts[row.doc_id])
        assert ([tuple(r) for r in row.runs], row.collapsed) == (runs, collapsed), texts[row.doc_id]
    assert collapse_runs(documents.limit(0)).count() == 0

    for row in digest(documents).collect():
        runs, collapsed = _plain(texts[row.doc_id])
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert row[1:6] == ((len(runs), *top, 1000 * top[1] // top[2]) if top else (0, None, None, None, None))
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{p}\n" for a, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()
