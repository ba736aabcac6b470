"""Periodic runs against a search that tries every period, on made-up texts."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np

from equiscope.llm import runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all maximal runs, by comparing words one by one."""
    shortest: dict[tuple[int, int], int] = {}
    for period in range(len(words) // 3, 0, -1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                shortest[start, i + period] = period
                start = None
    return sorted((s, e - s, p) for (s, e), p in shortest.items() if e - s >= max(24, 3 * p))


def made_up_texts(draw: random.Random, count: int) -> list[list[str]]:
    texts = []
    for _ in range(count):
        words = [draw.choice("abcdefghij"[: draw.choice([1, 2, 3, 10])]) for _ in range(draw.randint(0, 150))]
        if words and draw.random() < 0.7:
            start = draw.randrange(len(words))
            period = draw.randint(1, max(1, (len(words) - start) // 3))
            for i in range(start + period, min(len(words), start + period * draw.randint(2, 9))):
                words[i] = words[i - period]
        texts.append(words)
    return texts


def test_all_runs_are_found():
    for words in made_up_texts(random.Random(4), 400):
        codes = np.array([ord(w) - 96 for w in words], np.int64)
        assert [tuple(r) for r in runs.runs_of(codes).tolist()] == every_run(words)


def test_small_blocks_of_the_grid(monkeypatch):
    monkeypatch.setattr(runs, "PAIRS", 50)
    for words in made_up_texts(random.Random(6), 40):
        codes = np.array([ord(w) - 96 for w in words], np.int64)
        assert [tuple(r) for r in runs.runs_of(codes).tolist()] == every_run(words)


def test_common_lengths():
    draw = np.random.default_rng(2)
    words = np.concatenate([draw.integers(1, 4, 90), np.tile(draw.integers(1, 3, 11), 20)])
    a, b = np.triu_indices(len(words), 1)
    expected = []
    for i, j in zip(a.tolist(), b.tolist()):
        differ = np.flatnonzero(words[i : i + len(words) - j] != words[j:])
        expected.append(differ[0] if len(differ) else len(words) - j)
    assert runs.CommonLengths(words)(a, b).tolist() == expected


def test_report(spark):
    """Clashing columns, odd and very long texts, a repeated row and runs with equally many repeats."""
    tied = " ".join(["a b c"] * 9 + ["x"] + ["d e f"] * 9)
    texts = [None, "", " \n\t", "one", tied, "é è " * 40, "no " * 60_000, tied.upper() + " end"]
    texts += [" ".join(words) for words in made_up_texts(random.Random(8), 40)]
    rows = [(i, t, i, "r") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, start int, runs string")
    found = runs.run_report(docs).collect()
    assert len(found) == len(texts) + 1 and found.count(next(r for r in found if r["doc_id"] == 4)) == 2
    spans = {r["doc_id"]: r["f"] for r in docs.select("doc_id", runs.periodic_runs().alias("f")).collect()}
    for row in found:
        words = (texts[row["doc_id"]] or "").encode().split()
        own = [(0, len(words), 1)] if len(words) == 60_000 else every_run(words)
        assert row["n_runs"] == len(own) and [tuple(r) for r in spans[row["doc_id"]]["runs"]] == own
        dropped = {i for start, length, period in own for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        assert spans[row["doc_id"]]["collapsed"] == kept
        best = max(own, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        assert (row["start"], row["length"], row["period"]) == best
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if own else None)
    assert runs.run_report(docs.limit(0)).count() == 0
