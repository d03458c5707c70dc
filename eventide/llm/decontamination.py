"""Benchmark items contained in training documents, by size-partitioned MinHash sketches.

An item is contained in a document if the document has at least ``threshold`` of the item's
distinct word shingles, wherever in the document they stand.  Long documents have far more
shingles than an item, so comparing whole signatures would miss short items.  Instead the
items are partitioned by size, and each partition has its own sketch length: the item's
shingles with the least hashes, one more than may be missing at the threshold.  A document
that contains an item therefore has at least one of its sketched shingles.  Every shingle of
every document is looked up among the sketches, and the items found are then checked by
exact shingle containment, so the result is exact.

Items go to the executors in blocks of at most ``block_bytes`` of text; each block is one
more search over the documents, whose texts never leave their partitions.

Words are compared in lower case, accented letters included.  An item with fewer words than a
shingle is one shingle of its own length, and is looked up among the document's sequences of that
length.  Such items are found everywhere, but only a document that consists of one is dropped for
it: a few words say little about where a text comes from.  Missing or empty texts and items contain nothing and are contained in nothing.
Repeated rows are each searched; items with the same id and text count once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text import read_table, utf8

_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that keeps the word order in a shingle's hash
_CACHED_WORDS = 1_000_000


class _WordHashes(dict):
    """64-bit hashes of words, remembered; emptied when too many are held."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _folded_words(text: bytes) -> list[bytes]:
    return text.lower().split() if text.isascii() else text.decode("utf-8", "replace").lower().encode().split()


def _shingles(words: list[bytes], size: int) -> list[bytes]:
    if len(words) < size:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False)))


def _shingle_hashes(words: list[bytes], size: int, known: _WordHashes) -> np.ndarray:
    """One hash for each shingle, in text order."""
    word = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.zeros(len(words) - size + 1 if words else 0, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX + word[i:i + len(mixed)]
    return mixed


class _Items:
    """A block of benchmark items with their sketches, sorted for lookup, by length of their shingles."""

    def __init__(self, items: list[tuple[object, bytes]], size: int, threshold: float, short_inside: bool) -> None:
        self.size, self.threshold, self.short_inside = size, threshold, short_inside
        self.ids = [item_id for item_id, _ in items]
        self.shingles: list[set[bytes]] = []
        owners = defaultdict(lambda: defaultdict(list))
        known = _WordHashes()
        for row, (_, text) in enumerate(items):
            words = _folded_words(text)
            self.shingles.append(set(_shingles(words, size)))
            hashes = np.unique(_shingle_hashes(words, size, known))
            missing = int((1 - threshold) * len(hashes) + 1e-9)
            for value in hashes[:missing + 1].tolist():
                owners[min(size, len(words))][value].append(row)
        self.sketches = {length: (np.array(sorted(rows), np.uint64), [rows[value] for value in sorted(rows)])
                         for length, rows in owners.items()}

    def inside(self, text: bytes, known: _WordHashes) -> list[tuple[object, float]]:
        """The items that a document contains, with the share of their shingles in it."""
        words = _folded_words(text)
        found = []
        for length, (sketched, owners) in self.sketches.items():
            if length > len(words) or length < self.size and not self.short_inside and length < len(words):
                continue
            hashes = _shingle_hashes(words, length, known)
            place = np.searchsorted(sketched, hashes)
            place[place == len(sketched)] = 0
            hits = np.unique(place[sketched[place] == hashes])
            rows = sorted({row for i in hits.tolist() for row in owners[i]})
            there = set(_shingles(words, length)) if rows else set()
            shares = [(row, len(self.shingles[row] & there) / len(self.shingles[row])) for row in rows]
            found += [(self.ids[row], share) for row, share in shares if share >= self.threshold - 1e-12]
        return found


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[object, bytes]]]:
    """The items in blocks of bounded size; the driver holds one block at a time."""
    block, held = [], 0
    for row in items.toLocalIterator():
        if block and held + len(row["text"]) > block_bytes:
            yield block
            block, held = [], 0
        block.append((row["item_id"], bytes(row["text"])))
        held += len(row["text"])
    if block:
        yield block


def _search(shared: Broadcast, kind: str) -> Callable[[Column], Column]:
    """A function of a text column that gives the contained items of one block."""
    def inside(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _WordHashes()
        for batch in texts:
            yield pd.Series([[{"item_id": i, "containment": c} for i, c in shared.value.inside(text, known)]
                             for text in batch], dtype=object)

    return F.pandas_udf(inside, f"array<struct<item_id:{kind},containment:double>>")


def _searches(items: DataFrame, shingle_words: int, threshold: float, block_bytes: int,
              short_inside: bool) -> Iterator:
    """A search for each block of items."""
    kind = items.schema["item_id"].dataType.simpleString()
    texts = items.select("item_id", utf8("text").alias("text")).where("length(text) > 0").distinct()
    for block in _blocks(texts, block_bytes):
        prepared = _Items(block, shingle_words, threshold, short_inside)
        yield _search(items.sparkSession.sparkContext.broadcast(prepared), kind)


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8,
                    block_bytes: int = 4 << 20) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every item that a document contains."""
    kinds = [f"{name} {df.schema[name].dataType.simpleString()}" for df, name in ((docs, "doc_id"), (items, "item_id"))]
    found = docs.sparkSession.createDataFrame([], f"{', '.join(kinds)}, containment double")
    for inside in _searches(items, shingle_words, threshold, block_bytes, short_inside=True):
        found = found.unionByName(docs.select("doc_id", F.inline(inside(utf8("text")))))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8,
                      block_bytes: int = 4 << 20) -> DataFrame:
    """The documents that contain none of the items."""
    for inside in _searches(items, shingle_words, threshold, block_bytes, short_inside=False):
        docs = docs.where(F.size(inside(utf8("text"))) == 0)
    return docs


def contaminated_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
