"""Reject low-quality documents: fixed rules, then robust multivariate outliers.

Fixed rules reject documents with fewer than 50 words and those that mostly repeat
themselves.  For the others, four statistics say how a text is written, whatever its length:
mean word length, share of symbols, share of repeated lines and share of repeated word
windows.  For every language and source the minimum-covariance-determinant method finds the
centre and covariance of the most ordinary half of the distinct texts, so junk below half of
them does not shift what counts as ordinary, nor do copies, however many.  A document is rejected when its Mahalanobis distance from that
centre is beyond ``limit``.

The estimate concentrates step by step: it starts from the shortest interval of each statistic
that holds half of a group, takes the half of the group with the least distances, computes its
mean and covariance, and repeats.  All
steps are aggregations over groups, so a group of any size is summed before it is shuffled.
Small groups lean on the figures of all documents.

A missing text has no words and is rejected.  Missing languages and sources are values of
their own.  Each row is judged alone, so repeated rows get the same verdict.  An empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text import carried, delivered, read_table, saved, utf8

_SYMBOLS = b"#*$%&|<>"
_FOLLOWING = bytes(range(0x80, 0xC0))  # all bytes of a UTF-8 character but its first
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
_GROUP = ["lang", "source"]

_KEPT_SHARE = 0.5
_CUTS = 20  # equal parts of a group between which the shortest half is sought
_STEPS = 3
_LEAN = 50  # documents that the figures of all documents count for in each group
# Spreads too small to matter, for word length (log), symbols, repeated lines, repeated words.
_LEAST_SPREAD = [0.05, 0.01, 0.15, 0.15]
_LIMIT = 6.0


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    if len(words) < 4:
        return 0
    word = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.sort((word[:-2] * np.uint64(0x9E3779B97F4A7C15) + word[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F)
                    + word[2:])
    if not (mixed[1:] == mixed[:-1]).any():  # equal windows have equal hashes
        return 0
    windows = list(zip(words, words[1:], words[2:], strict=False))
    times = Counter(windows)
    inside = np.zeros(len(words), bool)
    again = np.fromiter((times[window] > 1 for window in windows), bool, len(windows))
    for shift in range(3):
        inside[shift:shift + len(again)] |= again
    return int(inside.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """Words, characters in words, symbols, lines with a word, repeated ones, repeated words."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(b"".join(words).translate(None, _FOLLOWING)),
            len(text) - len(text.translate(None, _SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            _repeated_words(words))


def _count_batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for text in texts:
        yield pd.DataFrame([text_counts(t) for t in text], columns=_COUNTS, dtype="int64")


def _statistics() -> list[Column]:
    """The transformed statistics of a document with words."""
    words = F.greatest(F.col("counts.n_words"), F.lit(1))
    return [F.log((F.col("counts.word_chars") + 1) / words),
            F.col("counts.n_symbols") / (F.col("counts.word_chars") + 1),
            F.col("counts.n_dup_lines") / (F.col("counts.n_lines") + 1),
            F.col("counts.n_repeat_words") / words]


def _base_failed() -> Column:
    return (F.col("counts.n_words") < 50) | (100 * F.col("counts.n_repeat_words") > 50 * F.col("counts.n_words"))


def _squared_distance() -> Column:
    size = len(_LEAST_SPREAD)
    off = [x - F.col("centre")[i] for i, x in enumerate(_statistics())]
    return sum(off[i] * off[j] * F.col("precision")[i * size + j] for i in range(size) for j in range(size))


def _with_model(counted: DataFrame, model: DataFrame) -> DataFrame:
    named = model.select(*(F.col(c).alias(f"model_{c}") for c in _GROUP), "centre", "precision")
    same = [counted[c].eqNullSafe(named[f"model_{c}"]) for c in _GROUP]
    return counted.join(named, same, "left").drop(*(f"model_{c}" for c in _GROUP))


def _consistency(share: float, size: int) -> float:
    """What the covariance of the innermost ``share`` of normal data must be multiplied by."""
    def below(x: float, terms: int) -> float:  # chi-square distribution with 2 * terms degrees
        return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(terms))

    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle, size // 2) < share else (low, middle)
    return share / below(low, size // 2 + 1)


def _invert(scale: float):
    """Rows of moments, each with those of all documents, to centres and inverse covariances."""
    size = len(_LEAST_SPREAD)

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            if len(part):
                n = part["n"].to_numpy(float)[:, None]
                mix = lambda name: ((np.stack(part[name]) * n + np.stack(part[f"all_{name}"]) * _LEAN)
                                    / (n + _LEAN))
                mean, square = mix("mean"), mix("square").reshape(-1, size, size)
                spread = (square - mean[:, :, None] * mean[:, None, :]) * scale + np.diag(np.square(_LEAST_SPREAD))
                yield part[_GROUP].assign(centre=list(mean),
                                          precision=list(np.linalg.inv(spread).reshape(-1, size * size)))

    return invert


def _model_of(rows: DataFrame, scale: float) -> DataFrame:
    """Centre and inverse covariance of each group's rows."""
    stats = _statistics()
    moments = rows.groupBy(*_GROUP).agg(
        F.count("*").alias("n"), F.array(*(F.avg(x) for x in stats)).alias("mean"),
        F.array(*(F.avg(x * y) for x in stats for y in stats)).alias("square"))
    overall = rows.agg(F.array(*(F.avg(x) for x in stats)).alias("mean"),
                       F.array(*(F.avg(x * y) for x in stats for y in stats)).alias("square")).first()
    for name in ("mean", "square"):
        moments = moments.withColumn(f"all_{name}", F.array(*(F.lit(v or 0.0) for v in overall[name])))
    return moments.mapInPandas(
        _invert(scale), "lang string, source string, centre array<double>, precision array<double>")


def _shortest_half(quantiles: Column) -> Column:
    """Width and start of the shortest interval between quantiles that holds half of the values."""
    half = _CUTS // 2
    return F.array_min(F.array(*(F.struct((quantiles[i + half] - quantiles[i]).alias("width"),
                                          quantiles[i].alias("start")) for i in range(half + 1))))


def fit_model(counted: DataFrame) -> DataFrame:
    """``(lang, source, centre, precision)`` estimated from the distinct texts that pass the fixed rules."""
    size = len(_LEAST_SPREAD)
    rows = saved(counted.where(~_base_failed()).select(*_GROUP, "text_hash", "counts").distinct(), "quality-texts")
    cuts = [i / _CUTS for i in range(_CUTS + 1)]
    halves = rows.groupBy(*_GROUP).agg(
        F.array(*(_shortest_half(F.percentile_approx(x, cuts, 1000)) for x in _statistics())).alias("half"))
    spread = [F.pow(F.col("half")[i]["width"] / 1.349, 2) + _LEAST_SPREAD[i] ** 2 for i in range(size)]
    model = halves.select(
        *_GROUP, F.array(*(F.col("half")[i]["start"] + F.col("half")[i]["width"] / 2 for i in range(size))).alias("centre"),
        F.array(*(1 / spread[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size))).alias("precision"))
    for _ in range(_STEPS):
        far = saved(_with_model(rows, saved(model, "quality-model")).select(
            *_GROUP, "counts", _squared_distance().alias("distance")), "quality-distances")
        cut = far.groupBy(*(F.col(c).alias(f"cut_{c}") for c in _GROUP)).agg(
            F.percentile_approx("distance", _KEPT_SHARE, 1000).alias("cut"))
        inner = far.join(cut, [far[c].eqNullSafe(cut[f"cut_{c}"]) for c in _GROUP]).where("distance <= cut")
        model = _model_of(inner, _consistency(_KEPT_SHARE, size))
    return saved(model, "quality-model")


def count_texts(docs: DataFrame) -> DataFrame:
    """The documents with a struct column ``counts`` and a hash of the text."""
    counts = F.pandas_udf(_count_batches, ", ".join(f"{name} long" for name in _COUNTS))
    return docs.withColumn("counts", counts(utf8("text"))).withColumn("text_hash", F.xxhash64(utf8("text")))


def judge(counted: DataFrame, model: DataFrame, limit: float = _LIMIT) -> DataFrame:
    """Add base_failed, the distance from the group's centre, and kept."""
    return (_with_model(counted, model).withColumn("base_failed", _base_failed())
            .withColumn("distance", F.sqrt(_squared_distance()))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit))
            .drop("centre", "precision"))


def drop_low_quality(docs: DataFrame, limit: float = _LIMIT) -> DataFrame:
    """The documents that pass; their texts are read twice and never shuffled."""
    counts = saved(count_texts(docs.select(*_GROUP, "text")).select(*_GROUP, "text_hash", "counts"), "quality-counts")
    judged = judge(count_texts(carried(docs, *_GROUP, "text")), fit_model(counts), limit)
    return delivered(judged.where("kept"), docs.columns)


def document_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, fixed rules and verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    counted = saved(count_texts(docs).select("doc_id", *_GROUP, "text_hash", "counts"), "quality-counts")
    return judge(counted, fit_model(counted)).select(
        "doc_id", *(f"counts.{name}" for name in _COUNTS if name != "n_lines"), "base_failed", "kept", "distance")
