"""Find stretches of a text that repeat with a period, such as a line pasted again and again.

A run is a stretch of words that repeats a block of ``period`` words at least three times and
that no neighbouring word continues.  Collapsing a text keeps the first block of every run.

Runs come from a dictionary of basic factors: every sequence of 1, 2, 4, 8, ... words gets a
number, equal sequences the same one, made from the numbers of its two halves.  Where a factor
occurs again within twice its length, its occurrences form an arithmetic progression, whose step
is a period.  Neighbouring progressions with the same step are the same run, so joining them
extends it to its ends and yields it once.  Each period is looked for at the shortest factor that
is at least as long: such a factor can't recur sooner inside a run, so periods are the smallest.
Factors that occur once are dropped, as no longer one that holds them can recur.

Work and memory grow with a text's words times the logarithm of their number, whatever repeats.
A missing text counts as empty; texts without words have no runs.  Each row is handled alone,
so repeated rows give equal results.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.text import WordNumbers, utf8

_REPEATS = 3  # with fewer, a run could be too short to hold two factors as long as its period


def _joined(first: np.ndarray, step: np.ndarray, size: int) -> np.ndarray:
    """Runs (start, length, period) of factors that recur after ``step`` words."""
    order = np.argsort(first)
    first, step = first[order], step[order]
    new = np.flatnonzero(np.r_[True, (np.diff(first) != 1) | (np.diff(step) != 0)])
    last = np.r_[new[1:], len(first)] - 1
    return np.stack([first[new], first[last] - first[new] + step[new] + size, step[new]], axis=1)


def find_runs(words: np.ndarray, least_words: int = 24) -> np.ndarray:
    """All runs of a sequence of word numbers as rows (start, length, period), in that order."""
    count, size = len(words), 1
    place, name = np.arange(count), words
    found = [np.empty((0, 3), np.int64)]
    while len(place) and _REPEATS * (size // 2 + 1) <= count:
        order = np.argsort(name, kind="stable")
        place, name = place[order], name[order]
        again = name[1:] == name[:-1]
        first, step = place[:-1][again], np.diff(place)[again]
        near = (step > size // 2) & (step <= size)
        if near.any():
            found.append(_joined(first[near], step[near], size))
        recurs = np.r_[again, False] | np.r_[False, again]
        number = np.full(count + size, -1)
        number[place[recurs]] = np.cumsum(np.r_[False, ~again])[recurs]
        place = np.flatnonzero((number[:count] >= 0) & (number[size:] >= 0))
        name = number[place] * count + number[place + size]
        size *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least_words, _REPEATS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeated(runs: np.ndarray, count: int) -> np.ndarray:
    """Which words lie in a run after its first block."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:count] > 0


def _collapse(text: bytes, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    words = text.split()
    runs = find_runs(np.fromiter(map(WordNumbers().__getitem__, words), np.int64, len(words)), least_words)
    if len(runs):
        words = [words[i] for i in np.flatnonzero(~_repeated(runs, len(words)))]
    return *runs.T, b" ".join(words)


def collapse_runs(docs: DataFrame, least_words: int = 24) -> DataFrame:
    """``(doc_id, runs, collapsed)``: the runs of each text, and its words without repeated blocks.

    ``runs`` is an array of (start, length, period), counted in words, by start, then period.
    ``collapsed`` has single spaces between words.  Other columns of ``docs`` are ignored.
    """
    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed binary")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_collapse(text, least_words) for text in texts],
                            columns=["start", "length", "period", "collapsed"])

    found = docs.select("doc_id", collapse(utf8("text")).alias("found"))
    return found.select("doc_id", F.arrays_zip("found.start", "found.length", "found.period").alias("runs"),
                        F.col("found.collapsed").cast("string").alias("collapsed"))
