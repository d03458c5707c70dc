"""Score documents for quality by their passages, weighed by learned attention.

A text is cut into passages of a few dozen words.  Each is described by how often it uses each
character and how it repeats words, and encoded by one layer.  Gated attention then gives every
passage a weight, and the weighted mean of the encodings is scored.  Only whole documents have
labels: training finds out which passages matter, so a page of junk within good prose shows.

The model is fitted on about ``fit_rows`` labelled documents, chosen by a hash of their ids, each
distinct text once; of a text with more than ``_FIT_PASSAGES`` passages it sees that many, evenly
spread.  Both bound what is collected.  Scoring reads every passage of every text.

Missing and empty texts count as one empty passage.  Repeated rows get the same score.  Without
labels of both kinds every score is the share of good labels, or one half without any.  An empty
table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text import read_table, utf8

_WORDS = 40  # in a passage
_FIT_PASSAGES = 100
_CHARACTERS = 129  # the ASCII characters, and one for all bytes of others
_FEATURES = _CHARACTERS + 4
_OTHERS = bytes(min(byte, _CHARACTERS - 1) for byte in range(256))
_HIDDEN = 16
_GATES = 8
_EPOCHS = 30
_BATCH = 64  # documents
_RATE = 0.01
_DECAY = 1e-4


def _describe(words: list[bytes]) -> np.ndarray:
    """Shares of characters and words, as square roots, which spread small ones out."""
    joined = b" ".join(words)
    found = np.zeros(_FEATURES)
    found[:_CHARACTERS] = np.bincount(np.frombuffer(joined.translate(_OTHERS), np.uint8), minlength=_CHARACTERS)
    found[:_CHARACTERS] /= len(joined)
    again = sum(map(bytes.__eq__, words, words[1:]))
    found[_CHARACTERS:] = len(set(words)) / len(words), again / len(words), len(words) / _WORDS, len(words) / len(joined)
    return np.sqrt(found)


def describe_passages(text: bytes) -> np.ndarray:
    """One row of features for each passage of a text."""
    words = text.split()
    if not words:
        return np.zeros((1, _FEATURES))
    return np.stack([_describe(words[i:i + _WORDS]) for i in range(0, len(words), _WORDS)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class AttentionModel:
    """Passage encoder, gated attention and the score of the weighted encoding."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, share: float) -> None:
        rng = np.random.default_rng(0)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.mean, self.spread = mean, spread
        self.encode, self.encode_bias = draw(len(mean), _HIDDEN), np.zeros(_HIDDEN)
        self.content, self.gate, self.attend = draw(_HIDDEN, _GATES), draw(_HIDDEN, _GATES), draw(_GATES)
        self.weigh, self.bias = np.zeros(_HIDDEN), np.array([np.log(share / (1 - share))])

    def weights(self) -> list[np.ndarray]:
        return [self.encode, self.encode_bias, self.content, self.gate, self.attend, self.weigh, self.bias]

    def _forward(self, passages: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
        """Everything up to the score, for documents whose passages begin at ``start``."""
        x = (passages - self.mean) / self.spread
        encoded = np.tanh(x @ self.encode + self.encode_bias)
        content, gate = np.tanh(encoded @ self.content), _sigmoid(encoded @ self.gate)
        size = np.diff(np.r_[start, len(x)])
        logit = (content * gate) @ self.attend
        share = np.exp(logit - np.repeat(np.maximum.reduceat(logit, start), size))
        share /= np.repeat(np.add.reduceat(share, start), size)
        pooled = np.add.reduceat(share[:, None] * encoded, start)
        return x, encoded, content, gate, share, pooled, size, _sigmoid(pooled @ self.weigh + self.bias)

    def score(self, passages: np.ndarray) -> float:
        return float(self._forward(passages, np.array([0]))[-1][0])

    def gradients(self, passages: np.ndarray, start: np.ndarray, good: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log loss, in the order of ``weights``."""
        x, encoded, content, gate, share, pooled, size, score = self._forward(passages, start)
        off = (score - good) / len(good)
        to_pooled = np.repeat(off[:, None] * self.weigh, size, axis=0)
        to_share = (to_pooled * encoded).sum(axis=1)
        to_logit = share * (to_share - np.repeat(np.add.reduceat(share * to_share, start), size))
        to_content = to_logit[:, None] * self.attend * gate * (1 - content ** 2)
        to_gate = to_logit[:, None] * self.attend * content * gate * (1 - gate)
        to_encoded = share[:, None] * to_pooled + to_content @ self.content.T + to_gate @ self.gate.T
        to_sum = to_encoded * (1 - encoded ** 2)
        return [x.T @ to_sum, to_sum.sum(axis=0), encoded.T @ to_content, encoded.T @ to_gate,
                (content * gate).T @ to_logit, pooled.T @ off, off.sum(keepdims=True)]

    def train(self, documents: list[np.ndarray], good: np.ndarray) -> None:
        """Adam over shuffled batches of documents, with a falling rate."""
        rng, weights = np.random.default_rng(1), self.weights()
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step, steps = 0, _EPOCHS * -(-len(documents) // _BATCH)
        for _ in range(_EPOCHS):
            for rows in np.array_split(rng.permutation(len(documents)), steps // _EPOCHS):
                part = [documents[i] for i in rows]
                start = np.cumsum([0, *map(len, part)])[:-1]
                step += 1
                for w, mean, square, slope in zip(weights, means, squares, self.gradients(
                        np.concatenate(part), start, good[rows]), strict=True):
                    slope = slope + _DECAY * w
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope ** 2 - square)
                    fair = np.sqrt(square / (1 - 0.999 ** step)) + 1e-8
                    w -= _RATE * (1 - step / (steps + 1)) * mean / (1 - 0.9 ** step) / fair


def _sample(docs: DataFrame, labels: DataFrame, fit_rows: int) -> pd.DataFrame:
    """Labelled texts as passages; few labels are sent to where the texts lie."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    share = fit_rows / max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))).limit(2 * fit_rows)

    def describe(texts: pd.Series) -> pd.Series:
        found = map(describe_passages, texts)
        spread = (rows[np.unique(np.linspace(0, len(rows) - 1, _FIT_PASSAGES).astype(int))] for rows in found)
        return pd.Series([rows.astype(np.float32).tobytes() for rows in spread], dtype=object)

    text = utf8("text")
    found = docs.join(F.broadcast(drawn), "doc_id").select(
        "quality", F.xxhash64(text).alias("text_hash"), F.pandas_udf(describe, "binary")(text).alias("passages"))
    return found.toPandas().drop_duplicates(["text_hash", "quality"]).sort_values(["text_hash", "quality"])


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = 6_000) -> AttentionModel:
    """Train on documents ``(doc_id, text)`` with labels ``(doc_id, quality)``, 1 for good and 0 for bad."""
    sample = _sample(docs.select("doc_id", "text"), labels, fit_rows)
    documents = [np.frombuffer(rows, np.float32).reshape(-1, _FEATURES) for rows in sample["passages"]]
    good = sample["quality"].to_numpy(float)
    every = np.concatenate([np.zeros((1, _FEATURES)), *documents])
    share = (good.sum() + 1e-6) / (len(good) + 2e-6)
    model = AttentionModel(every.mean(axis=0), every.std(axis=0) + 0.02, share)
    if 0 < good.sum() < len(good):
        model.train(documents, good)
    return model


def score_documents(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``(doc_id, score)``: the probability that a document is good."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(describe_passages(text)) for text in texts], dtype=float)

    return docs.select("doc_id", F.pandas_udf(score, "double")(utf8("text")).alias("score"))


def passage_quality_query(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Quality of every document; a third of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
