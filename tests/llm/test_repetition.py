"""Periodic runs against a search of every period."""

from __future__ import annotations

import random

import numpy as np

from eventide.llm.repetition import collapse_runs, find_runs


def all_runs(words: list, least_words: int) -> list[tuple[int, int, int]]:
    """Stretches in which words ``period`` apart are equal, unless a smaller period does."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if end > start and length >= max(least_words, 3 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(rng.randrange(8)):
        block = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 14))]
        words += block * rng.choice([1, 1, 2, 3, 4, 9])
        words = words[:len(words) - rng.randrange(3)]
    return words


def test_runs_equal_those_of_every_period():
    rng = random.Random(5)
    seen = 0
    for _ in range(150):
        words = repetitive(rng)
        for least in (3, 24):
            expected = all_runs(words, least)
            assert [tuple(run) for run in find_runs(np.array(words, np.int64), least).tolist()] == expected
            seen += len(expected)
    assert seen > 150


def test_one_word_a_million_times_is_one_run():
    assert find_runs(np.zeros(1_000_000, np.int64)).tolist() == [[0, 1_000_000, 1]]


def test_documents_are_collapsed(spark):
    rng = random.Random(6)
    texts = [" ".join(f"w{word}" for word in repetitive(rng)) for _ in range(60)]
    texts += [None, "", " \n\t", "one", "Été été " * 30, "a b\n" * 20_000, "no\xa0break " * 30, texts[0]]
    rows = [(i if i % 9 else None, text, "r", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, runs string, collapsed int")
    result = collapse_runs(docs)
    assert result.columns == ["doc_id", "runs", "collapsed"]
    expected = []
    for doc_id, text, *_ in [*rows, rows[1]]:
        words = (text or "").encode().split()
        runs = all_runs(words, 24) if len(words) < 1000 else [(0, 40_000, 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((str(doc_id), runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()))
    assert sorted((str(r["doc_id"]), [tuple(run) for run in r["runs"]], r["collapsed"])
                  for r in result.collect()) == sorted(expected)
    assert collapse_runs(docs.limit(0)).collect() == []
