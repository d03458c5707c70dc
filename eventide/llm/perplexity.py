"""Log-likelihood of whole documents under a recurrent language model trained on the corpus.

The model is a gated recurrent network over symbols.  A symbol is the end of a text, one of the
most common words, or a tail group: all rarer words whose last two bytes fall together.  Within its
group a rare word has its add-one frequency, with one share for words never seen in training.
So the probabilities of all words sum to one, whatever the vocabulary.

Every training document takes part in training once.  The corpus is gone through in ``rounds``
slices; in each, every partition trains a copy of the model on its documents, and the copies are
averaged.  Scoring carries the hidden state from a text's first word to its end.

Rare words are too many to send to every task.  Scoring tasks pack the hashes of their rare words
into blobs by hash; each group of equal hashes is counted over the training documents, and the
log-counts go back to the documents, summed, in blobs again.

The same pass gives the score of a plain word-frequency model as a base line.

A missing text counts as empty and is scored for its end alone.  Repeated rows are each scored.
Without training documents all words are unseen.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.gru import END, Gru
from eventide.llm.text import WordNumbers, lower_words, read_table, saved, utf8

_CLASSES = 32  # of 32 symbols each
_GROUPS = 32
_COMMON = _CLASSES * _CLASSES - _GROUPS - 1
_HIDDEN = 16
_ROUNDS = 3
_HELD_WORDS = 250_000  # most distinct words a task remembers
_CHUNK = 4 << 20  # bytes of text handled together
_LONG_TEXT = 20_000  # bytes
_BUCKET_WORDS = 2_000_000  # training words whose rare ones are counted together
_BLOCKS = 32  # parts of a model that are averaged on their own
_STOP = np.array([END])
_TOTALS = -1  # stands for a chunk where distinct words are summed
_FAN_IN = 256  # models averaged in one step


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows with their words instead of texts, regrouped to about ``_CHUNK`` bytes of text.

    Long texts go together: the texts of a chunk are scored side by side, which takes as many steps
    as the longest has words.
    """
    def with_words(rows: list[pd.DataFrame]) -> pd.DataFrame:
        part = pd.concat(rows, ignore_index=True)
        return part.drop(columns="text").assign(words=[lower_words(text) for text in part["text"]])

    held, size = defaultdict(list), Counter()
    for batch in batches:
        lengths = batch["text"].map(len)
        for long, rows in batch.groupby(lengths >= _LONG_TEXT):
            for _, part in rows.groupby((size[long] + lengths[rows.index].cumsum()) // _CHUNK):
                held[long].append(part)
                size[long] += int(lengths[part.index].sum())
                if size[long] >= _CHUNK:
                    yield with_words(held.pop(long))
                    del size[long]
    for rows in held.values():
        yield with_words(rows)


class Symbols(dict):
    """Numbers of words: common words in order, then tail groups."""

    def __init__(self, common: list[bytes]) -> None:
        super().__init__({word: i + 1 for i, word in enumerate(common)})
        self.common = len(common)

    def __missing__(self, word: bytes) -> int:
        symbol = 1 + _COMMON + zlib.crc32(word[-2:]) % _GROUPS
        if len(self) < _HELD_WORDS:
            self[word] = symbol
        return symbol

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def common_words(training: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """The most common words, and a first estimate of all symbols' frequencies."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        words = texts = 0
        for batch in batches:
            for text in batch["text"]:
                found = lower_words(text)
                counts.update(found)
                words, texts = words + len(found), texts + 1
                if len(counts) > 2 * _HELD_WORDS:  # what is rare here can't be among the most common
                    counts = Counter(dict(counts.most_common(_HELD_WORDS)))
        best = counts.most_common(8 * _COMMON)
        yield pd.DataFrame({"word": [b"", None] + [w for w, _ in best], "n": [texts, words] + [n for _, n in best]})

    counts = saved(training.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "word-counts")
    words = counts.where("length(word) > 0").orderBy(F.desc("n"), "word").limit(_COMMON).collect()
    texts, total = (counts.where(which).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
                    for which in ("length(word) = 0", "word is null"))
    rest = max(0, total - sum(row["n"] for row in words)) / _GROUPS
    known = [texts, *(row["n"] for row in words)]
    frequency = np.r_[known, np.zeros(1 + _COMMON - len(known)), np.full(_GROUPS, rest)] + 1.0
    return [bytes(row["word"]) for row in words], frequency


def _mean_models(parts: pd.DataFrame) -> pd.DataFrame:
    """The mean of a block's values, weighted by training words."""
    weight = parts["weight"].to_numpy(float)
    values = np.stack([np.frombuffer(v, np.float32) for v in parts["values"]])
    counts = np.sum([np.frombuffer(c, np.int64) for c in parts["counts"]], axis=0)
    mean = (weight @ values / max(weight.sum(), 1)).astype(np.float32)
    return pd.DataFrame({"block": parts["block"].iloc[:1], "copy": parts["copy"].iloc[:1] // _FAN_IN,
                         "weight": weight.sum(), "values": [mean.tobytes()], "counts": [counts.tobytes()]})


def train(training: DataFrame, common: list[bytes], frequency: np.ndarray,
          rounds: int = _ROUNDS) -> tuple[Gru, np.ndarray]:
    """The trained model, and how often each symbol occurs in the training documents."""
    spark = training.sparkSession
    model, counts = Gru.start(frequency, _CLASSES, _HIDDEN), np.zeros(len(frequency), np.int64)
    schema = "block int, copy int, weight double, values binary, counts binary"
    for number in range(rounds):
        shared = spark.sparkContext.broadcast((common, model))

        def learn(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            words, start = shared.value
            symbols, own = Symbols(words), start.unpacked(start.packed())
            seen = np.zeros(len(frequency), np.int64)
            for texts in _chunks(batches):
                stream = np.concatenate([part for words in texts["words"] for part in (symbols.of(words), _STOP)])
                own.train(stream)
                seen += np.bincount(stream, minlength=len(seen))
            if seen.any():
                values = np.array_split(own.packed(), _BLOCKS)
                nothing = np.zeros(0, np.int64).tobytes()
                yield pd.DataFrame({"block": range(_BLOCKS), "copy": TaskContext.get().partitionId(),
                                    "weight": float(seen.sum()), "values": [v.tobytes() for v in values],
                                    "counts": [seen.tobytes()] + [nothing] * (_BLOCKS - 1)})

        part = training.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number).select("text")
        copies = part.mapInPandas(learn, schema)
        copies = copies.groupBy("block", F.floor(F.col("copy") / _FAN_IN)).applyInPandas(_mean_models, schema)
        blocks = sorted(copies.groupBy("block").applyInPandas(_mean_models, schema).collect())
        if blocks:
            model = model.unpacked(np.concatenate([np.frombuffer(b["values"], np.float32) for b in blocks]))
            counts += np.frombuffer(blocks[0]["counts"], np.int64)
    return model, counts


def _score_chunks(common: list[bytes], model: Gru, counts: np.ndarray, buckets: int, columns: list[str]):
    """Score chunks of documents but for their rare words, which go into blobs by hash."""
    log_counts = np.log10(counts + 1.0)
    log_counts[1 + _COMMON:] = 0
    common_known = (counts > 0) & (np.arange(len(counts)) <= _COMMON)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols = Symbols(common)
        for number, texts in enumerate(_chunks(batches)):
            chunk = (TaskContext.get().partitionId() << 24) + number
            distinct = WordNumbers()  # each word of the chunk is looked at once
            lengths = texts["words"].map(len).to_numpy() + 1
            number = np.fromiter(map(distinct.__getitem__, chain.from_iterable(texts["words"])), np.int64,
                                 int(lengths.sum()) - len(texts))
            words = list(distinct)
            symbol = symbols.of(words)
            inside = np.ones(int(lengths.sum()), bool)
            inside[np.cumsum(lengths) - 1] = False
            stream = np.full(len(inside), END)
            stream[inside] = symbol[number]
            row = np.repeat(np.arange(len(texts)), lengths)
            rare = stream > _COMMON
            group = stream[rare] - 1 - _COMMON
            per_group = np.bincount(row[rare] * _GROUPS + group, minlength=len(texts) * _GROUPS)
            yield texts.drop(columns="words").assign(
                chunk=chunk, row=np.arange(len(texts)), n_tokens=lengths,
                n_known=np.bincount(row, common_known[stream], len(texts)).astype(np.int64),
                base=np.bincount(row, log_counts[stream], len(texts)),
                model=model.log_likelihood(stream, lengths) / math.log(10),
                groups=list(per_group.reshape(-1, _GROUPS))).reindex(columns=columns)
            digests = np.zeros(len(words), np.uint64)
            uncommon = symbol > _COMMON
            digests[uncommon] = list(map(xxhash.xxh64_intdigest, compress(words, uncommon)))
            hashes = digests[number[symbol[number] > _COMMON]]
            yield _blobs(chunk, hashes // _GROUPS * _GROUPS + group.astype(np.uint64), row[rare],
                         texts["training"].to_numpy(bool), buckets).assign(groups=None).reindex(columns=columns)

    return score


def _blobs(chunk: int, codes: np.ndarray, row: np.ndarray, training: np.ndarray, buckets: int) -> pd.DataFrame:
    """One row for each bucket: its codes, and to which documents they belong."""
    bucket = (codes >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    codes, row, bucket = codes[order], row[order], bucket[order]
    found, first = np.unique(bucket, return_index=True)
    blobs = []
    for number, low, high in zip(found.tolist(), first, np.r_[first, len(codes)][1:], strict=True):
        rows, sizes = np.unique(row[low:high], return_counts=True)  # rows are in order within a bucket
        blobs.append((chunk, number, rows.astype(np.int32).tobytes(), sizes.astype(np.int32).tobytes(),
                      training[rows].tobytes(), codes[low:high].tobytes()))
    return pd.DataFrame(blobs, columns=["chunk", "bucket", "rows", "sizes", "flags", "codes"])


def _count_rare(blobs: pd.DataFrame) -> pd.DataFrame:
    """Sum the log-counts of each document's rare words in one bucket."""
    read = lambda name, kind: [np.frombuffer(value, kind) for value in blobs[name]]
    codes, sizes = np.concatenate(read("codes", np.uint64)), np.concatenate(read("sizes", np.int32))
    words, times = np.unique(codes[np.repeat(np.concatenate(read("flags", bool)), sizes)], return_counts=True)
    counts = np.zeros(len(codes))
    if len(words):
        place = np.minimum(np.searchsorted(words, codes), len(words) - 1)
        counts = np.where(words[place] == codes, times[place], 0)
    first = np.cumsum(sizes) - sizes
    logs, known = np.add.reduceat(np.log10(counts + 1.0), first), np.add.reduceat((counts > 0).astype(np.int32), first)
    ends = np.cumsum([len(rows) for rows in read("rows", np.int32)])[:-1]
    distinct = np.bincount((words % np.uint64(_GROUPS)).astype(np.int64), minlength=_GROUPS)
    everything = [*zip(blobs["chunk"], blobs["rows"], np.split(logs, ends), np.split(known, ends), strict=True),
                  (_TOTALS, np.arange(_GROUPS, dtype=np.int32), distinct.astype(float), distinct)]
    return pd.DataFrame([(chunk, bytes(rows), log.tobytes(), n.astype(np.int32).tobytes())
                         for chunk, rows, log, n in everything], columns=["chunk", "rows", "logs", "known"])


def _sum_rows(parts: pd.DataFrame) -> pd.DataFrame:
    """Sum what the buckets found for the documents of one chunk."""
    row, logs, known = (np.concatenate([np.frombuffer(value, kind) for value in parts[name]])
                        for name, kind in (("rows", np.int32), ("logs", float), ("known", np.int32)))
    found = np.flatnonzero(np.bincount(row))
    return pd.DataFrame({"chunk": parts["chunk"].iloc[0], "row": found, "rare_logs": np.bincount(row, logs)[found],
                         "rare_known": np.bincount(row, known)[found].astype(np.int64)})


def score_documents(docs: DataFrame) -> DataFrame:
    """Add token counts, the base score and the model's score to documents.

    ``docs`` has ``doc_id``, ``text`` and a boolean ``training``; the model learns only from
    documents where it is true.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", utf8("text").alias("text"), F.coalesce("training", F.lit(False)).alias("training"))
    training = texts.where("training")
    common, frequency = common_words(training)
    model, counts = train(training, common, frequency)
    buckets = 1 + int(counts.sum()) // _BUCKET_WORDS
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, training boolean, chunk long, row long, n_tokens long, n_known long, base double, "
              "model double, groups array<int>, bucket long, rows binary, sizes binary, flags binary, codes binary")
    columns = [column.split()[0] for column in schema.split(", ")]
    packed = saved(texts.mapInPandas(_score_chunks(common, model, counts, buckets, columns), schema), "scores")
    rare = packed.where("bucket is not null").repartition(buckets, "bucket").groupBy("bucket").applyInPandas(
        _count_rare, "chunk long, rows binary, logs binary, known binary")
    sums = saved(rare.groupBy("chunk").applyInPandas(
        _sum_rows, "chunk long, row long, rare_logs double, rare_known long"), "rare-words")
    distinct = np.zeros(_GROUPS)
    for total in sums.where(F.col("chunk") == _TOTALS).collect():
        distinct[total["row"]] = total["rare_known"]
    words = int(counts.sum())
    unseen = math.log10(words + distinct.sum() + np.count_nonzero(counts[:1 + _COMMON]) + 1)
    in_group = np.log10(counts[1 + _COMMON:] + distinct + 1).tolist()
    shares = F.aggregate(F.zip_with("groups", F.array(*map(F.lit, in_group)), lambda n, log: n * log),
                         F.lit(0.0), lambda total, x: total + x)
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return packed.where("bucket is null").join(sums, ["chunk", "row"], "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(words).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * unseen).alias("base_score"),
        (F.col("model") + logs - shares).alias("score"))


def document_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document; a seventh of the ids is held out from training."""
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    scored = score_documents(read_table(spark, data_dir, "documents").withColumn("training", training))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
