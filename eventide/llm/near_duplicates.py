"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Each document becomes one 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in few bits are linked, and linked documents form a component.

The search is spread by shards.  A fingerprint is cut into eight pieces; two fingerprints
that differ in at most ``radius`` bits agree in at least ``8 - radius`` pieces, so each
choice of that many pieces, with their bits, names a shard, and every near pair meets in
one.  A shard's distinct fingerprints differ only in the left-out bits, which bounds its
size whatever the data.  Each shard gets a BK-tree, and each fingerprint is searched in the
trees of its own shards.  Equal fingerprints are collapsed first, so thousands of copies
cost as much as one.

Missing and empty texts have fingerprint zero and are linked like any other.  Rows with the
same id are one document in the result.  Rows without an id are linked too; a component of
only such rows has no id.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bktree import Forest
from eventide.llm.components import connected_components
from eventide.llm.text import lower_words, read_table, saved, utf8

_SEED = 42
_PIECES = 8
_BLOCK = 65_536  # shingles whose bits are counted together
_ROWS = 200_000  # fingerprints whose trees are built together


def simhash(words: list[bytes], shingle_words: int) -> int:
    """The bits set in more than half of the hashes of the word shingles, repeats included."""
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, _BLOCK):
        part = hashes[i:i + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, code)``: each document's fingerprint as a signed 64-bit number."""
    @F.pandas_udf("long")
    def code(text: pd.Series) -> pd.Series:
        return pd.Series([simhash(lower_words(t), shingle_words) for t in text],
                         dtype="uint64").astype("int64")

    return docs.select("doc_id", code(utf8("text")).alias("code"))


def _shards(codes: DataFrame, radius: int) -> DataFrame:
    """``(shard, kept, code)``: every code in each shard it belongs to."""
    width = 64 // _PIECES
    masks = []
    for left_out in combinations(range(_PIECES), radius):
        mask = (1 << 64) - 1 - sum(((1 << width) - 1) << (width * i) for i in left_out)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return codes.select("code", F.posexplode(F.array(*map(F.lit, masks))).alias("shard", "mask")).select(
        "shard", F.col("code").bitwiseAND(F.col("mask")).alias("kept"), "code")


def _near_links(radius: int):
    def whole_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Batches regrouped so that none cuts a shard; the rows come sorted by shard."""
        held: list[pd.DataFrame] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= _ROWS:
                part = pd.concat(held, ignore_index=True)
                last = part.iloc[-1]
                open_rows = ((part["shard"] == last["shard"]) & (part["kept"] == last["kept"])).to_numpy()
                yield part[~open_rows]
                held, rows = [part[open_rows]], int(open_rows.sum())
        if held:
            yield pd.concat(held, ignore_index=True)

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in whole_shards(batches):
            if len(part):
                code = part["code"].to_numpy(np.int64)
                shard, kept = part["shard"].to_numpy(), part["kept"].to_numpy()
                new = np.r_[True, (shard[1:] != shard[:-1]) | (kept[1:] != kept[:-1])]
                group = Forest(code.view(np.uint64), np.cumsum(new)).groups(radius)
                moved = group != np.arange(len(group))
                yield pd.DataFrame({"a": code[moved], "b": code[group[moved]]})

    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, code, component_id)``: each document with the least id it is linked to."""
    if not 0 <= radius < _PIECES:
        raise ValueError(f"radius must be 0 to {_PIECES - 1}")
    codes = saved(fingerprints(docs, shingle_words), "fingerprints")
    classes = codes.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    shards = _shards(classes.select("code"), radius).repartition("shard", "kept")
    links = shards.sortWithinPartitions("shard", "kept").mapInPandas(_near_links(radius), "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "code")
    rooted = classes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(least, "root").select("code", "component_id")
    return codes.join(members, "code").select("doc_id", "code", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One document of each component: the one with the least id.

    Of rows that repeat an id one stays.  Rows without an id can't be told apart and all stay.
    """
    found = near_duplicates(docs, shingle_words, radius)
    first = found.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
