"""Score documents for toxicity with a linear classifier over character n-grams.

A document's features are the sequences of four, six and nine bytes that occur in it, lower-cased
and hashed into a fixed table: parts of words, and whole stems with the space before them.  For every feature the naive Bayes log-count ratio says how much more
often it occurs in toxic than in other labelled documents.  Every feature weighs its ratio times a
factor for how significant the ratio is, so chance finds count for little and no feature
competes with others for a place.  A logistic regression sets the factors.

Ratios count every distinct labelled text once for each label, so copies of a text do not
outweigh others.  They learn from at most about ``label_limit`` labels, chosen by a hash: these
are few enough to go to every task, so texts are never shuffled.  The regression has a few dozen factors to find and is fitted on about
``fit_rows`` of these texts, chosen by a hash, which bounds what the driver holds.  It sees each
text by the ratios that the other texts give.  Labels are used nowhere else.

Missing and empty texts have no features and get the score of the intercept.  Repeated rows get
the same score.  Without labels of both kinds every score is the share of toxic labels, or 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text import read_table, saved, utf8

_BITS = 20
_SIZES = (4, 6, 9)
_FACTORS = np.cumprod(np.full(max(_SIZES), 0x9E3779B1, np.uint32), dtype=np.uint32)  # powers of an odd number
_PART = 1 << 20  # bytes of a text handled together
_SMOOTHING = 1.0
_LEVELS = np.array([0.5, 1, 1.5, 2, 3, 4, 5, 6, 8, 10, 14, 20])  # ratios over their standard errors
_FACTOR_COUNT = 2 * (len(_LEVELS) + 1)  # levels of negative ratios, then of positive ones


def _codes(text: bytes) -> Iterator[np.ndarray]:
    """Feature numbers of all n-grams of a text, part by part; the text is framed by spaces."""
    framed = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    longest = max(_SIZES)
    for start in range(0, len(framed), _PART):
        part = framed[start:start + _PART + longest - 1].astype(np.uint32)
        mixed = np.zeros(len(part), np.uint32)
        for i in range(min(longest, len(part))):
            mixed = mixed[:len(part) - i] + part[i:] * _FACTORS[i]
            if i + 1 in _SIZES:
                yield ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - _BITS)


def _distinct(codes: np.ndarray) -> np.ndarray:
    codes = np.sort(codes)
    return codes[np.r_[True, codes[1:] != codes[:-1]]] if len(codes) else codes


def features_of(text: bytes) -> np.ndarray:
    """The distinct features of a text."""
    return _distinct(np.concatenate([_distinct(codes) for codes in _codes(text)])) if text else np.empty(0, np.uint32)


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with each feature, by label, summed over the partition."""
    counts = np.zeros((2, 1 << _BITS), np.int64)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            counts[int(toxic), features_of(text)] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"feature": seen, "toxic": counts[1, seen], "other": counts[0, seen]})


def _ratios(counts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-count ratio of features and the number of its level, from texts with them and all texts by label."""
    smooth = counts + _SMOOTHING
    share = np.log(smooth / (sizes[:, None] + 2 * _SMOOTHING))
    ratio = np.where(counts.any(axis=0), share[1] - share[0], 0.0)  # a feature never seen says nothing
    level = np.searchsorted(_LEVELS, np.abs(ratio) / np.sqrt((1 / smooth).sum(axis=0)))
    return ratio, level + (ratio > 0) * (len(_LEVELS) + 1)


def _evidence(text: bytes, toxic: int, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of a counted text's ratios at each level, as the other texts give them."""
    features = features_of(text)
    own = np.array([1 - toxic, toxic])
    ratio, level = _ratios(counts[:, features] - own[:, None], sizes - own)
    return np.bincount(level, ratio, _FACTOR_COUNT)


class Classifier:
    """An intercept and a weight for each feature."""

    def __init__(self, weights: np.ndarray, intercept: float) -> None:
        self.weights, self.intercept = weights, intercept

    def score(self, text: bytes) -> float:
        total = self.intercept + self.weights[features_of(text)].sum(dtype=float)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _fit_weights(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Newton steps of a ridge-penalised logistic regression; the last column is the intercept."""
    weight = np.zeros(x.shape[1])
    penalty = np.r_[np.full(x.shape[1] - 1, ridge), 1e-3]
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, x.T @ (y - p) - penalty * weight)
        weight = weight + step
        if np.abs(step).max() < 1e-4:
            break
    return weight


def _drawn(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """All rows, or about ``limit`` of them, chosen by a hash of the key, if there are more."""
    draws = 1 << 40
    share = limit / max(limit, rows.count())
    return rows.where(F.pmod(F.xxhash64(F.lit("drawn"), key), F.lit(draws)) < F.lit(int(share * draws)))


def _distinct_texts(labelled: DataFrame, limit: int) -> DataFrame:
    """One row for each text and label; the texts stay in their partitions."""
    rows = saved(labelled.where(F.col("toxic").isin(0, 1)).select(utf8("text").alias("text"), "toxic").select(
        "*", F.xxhash64("text").alias("draw"), F.monotonically_increasing_id().alias("place")), "toxicity")
    first = saved(rows.groupBy("draw", "toxic").agg(F.min("place").alias("place")), "toxicity-texts")
    return rows.join(F.broadcast(_drawn(first, "draw", limit).select("place")), "place", "left_semi")


def fit(labelled: DataFrame, fit_rows: int = 20_000, ridge: float = 1.0, label_limit: int = 1_000_000) -> Classifier:
    """Train on documents with columns ``text`` and ``toxic`` (0 or 1), at most about ``label_limit`` distinct ones."""
    rows = _distinct_texts(labelled, label_limit)
    found = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    sizes = np.array([found.get(0, 0), found.get(1, 0)])
    if not sizes.all():
        share = sizes[1] / max(1, sizes.sum())
        return Classifier(np.zeros(1 << _BITS, np.float32), float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    table = rows.select("text", "toxic").mapInPandas(
        _count_features, "feature int, toxic long, other long").groupBy("feature").agg(
            F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toArrow()
    counts = np.zeros((2, 1 << _BITS), np.int64)
    counts[:, table["feature"].to_numpy()] = table["other"].to_numpy(), table["toxic"].to_numpy()

    def evidence(texts: pd.Series, toxic: pd.Series) -> pd.Series:
        return pd.Series([_evidence(*row, counts, sizes) for row in zip(texts, toxic, strict=True)])

    drawn = F.pmod("draw", F.lit(1 << 20)) < int((1 << 20) * fit_rows / sizes.sum())
    sample = rows.where(drawn).select(
        "toxic", F.pandas_udf(evidence, "array<double>")("text", "toxic").alias("evidence")).limit(2 * fit_rows).collect()
    x = np.array([[*row["evidence"], 1.0] for row in sample])
    scale = np.sqrt(np.square(x).mean(axis=0)) + 1e-9
    weight = _fit_weights(x / scale, np.array([row["toxic"] for row in sample], float), ridge) / scale
    ratio, level = _ratios(counts, sizes)
    return Classifier((weight[level] * ratio).astype(np.float32), float(weight[-1]))


def score_documents(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with a column ``score``: the probability that a document is toxic."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([classifier.score(text) for text in texts], dtype=float)

    return docs.withColumn("score", F.pandas_udf(score, "double")(utf8("text")))


def toxicity_query(spark: SparkSession, data_dir: str, threshold: float = 0.7, label_limit: int = 1_000_000) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(
        ~held_out & F.col("toxic").isin(0, 1)).distinct()
    classifier = fit(docs.join(F.broadcast(_drawn(labels, "doc_id", label_limit)), "doc_id"), label_limit=label_limit)
    return score_documents(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
