"""Group the spelling variants of a corpus's words under their most common form.

Two words are near when one letter more, less or replaced turns one into the other.  A word's
form is its most common near word, if that is at least twice as common as itself; following
forms to the last gives the word's root.

One error leaves one half of the shorter word as it is.  So words are sent to buckets by their
halves, where near words meet, and each bucket searches a bidirectional FM-index of its words:
a half is matched exactly, then the other half with one error.  A word goes to at most four
buckets, and a bucket holds only words with halves in common, of which long ones have few; one
that still outgrows ``_WORDS`` is indexed in blocks, each searched for all its words.

Words are runs of Latin letters, with A-Z lower-cased.  Texts are only counted, in the tasks that
read them.  Missing and empty texts have no words.  Of equally common near words the first in
code-point order is the form.  Every row counts, so repeated rows count as often as they occur.
An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.fmindex import LEFT, RIGHT, FmIndex, Words
from eventide.llm.text import saved, utf8

LETTERS = "A-Za-zÀ-ÿ"
_HELD_WORDS = 500_000  # distinct words that a task counts before it passes them on
_WORDS = 50_000  # words indexed together


def word_counts(docs: DataFrame, least_letters: int = 5) -> DataFrame:
    """``(word, n)``: how often each word occurs in column ``text``."""
    pattern = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(pattern.findall(text.lower().decode(errors="replace")))
                if len(counts) >= _HELD_WORDS:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"]).astype({"word": object, "n": "int64"})

    return docs.select(utf8("text").alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def _halves(words: DataFrame, buckets: int) -> DataFrame:
    """Words by the half they share with near ones: a word seeks others of its own length or one more."""
    def half(side: int, shorter: int):
        letters = F.length("word") - shorter
        first = F.floor(letters / 2).cast("int")
        part = F.substring("word", F.lit(1), first) if side == RIGHT else F.right("word", letters - first)
        return F.struct(F.lit(side).alias("side"), F.lit(shorter == 0).alias("seeks"),
                        F.pmod(F.xxhash64(letters, part), F.lit(buckets)).alias("bucket"))

    places = F.array(*(half(side, shorter) for side in (RIGHT, LEFT) for shorter in (0, 1)))
    return words.select("word", "n", F.explode(places).alias("place")).select("word", "n", "place.*")


def _search(bucket: pd.DataFrame) -> pd.DataFrame:
    """Near words of one bucket, each pair both ways."""
    side = int(bucket["side"].iloc[0])
    bucket = bucket.sort_values("seeks", ascending=False).drop_duplicates("word")
    word, n = bucket["word"].to_numpy(), bucket["n"].to_numpy()
    words, queries = Words(word.tolist()), np.flatnonzero(bucket["seeks"])
    pairs = [FmIndex(words, first, min(first + _WORDS, len(word))).one_error(queries, side)
             for first in range(0, len(word), _WORDS)]
    a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
    a, b = np.r_[a, b], np.r_[b, a]
    return pd.DataFrame({"word": word[a], "near": word[b], "near_n": n[b]})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all near pairs of distinct words ``(word, n)``; pairs may repeat."""
    buckets = 1 + 2 * words.count() // _WORDS
    halves = _halves(words, buckets).repartition(2 * buckets, "side", "bucket")
    return halves.groupBy("side", "bucket").applyInPandas(
        _search, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: forms followed to the last; each pass doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def group_spellings(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of at least that many letters and occurrences."""
    words = saved(word_counts(docs, least_letters).where(F.col("n") >= least_count), "word-counts")
    best = near_words(words).groupBy("word").agg(
        F.count_distinct("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    common = -F.col("best.order") >= 2 * F.col("n")
    found = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.order")).alias("form_n")), "word-forms")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
