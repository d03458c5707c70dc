"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Each source is dealt into cells by a seeded hash, of about ``cell_tokens`` words or, where texts
are short, ``cell_rows`` texts, so a cell always fits one task.  The mix is a number of blocks of ``block_tokens`` words.  Blocks go to sources, and then to the cells of
each source, by highest quotients: the next block goes where target / (2 * blocks + 1) is
largest.  That gives integer quotas whose sums are exact at both levels.

A cell's documents, in a seeded order, form one stream of words that can be read twice; the
mix takes the quota's blocks from its start.  So every document of a source is read about
equally often, no document more than twice, and reruns agree.

A source's target is its weight's share of the mix, at most ``repeats`` times its words; what
is cut off is shared again by weight.  Missing and empty texts have no words and are never
taken.  A missing source is a source of its own.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.text import read_table, saved, word_count

_SEED = 20


def capped_targets(sizes: np.ndarray, weights: np.ndarray, total: float, repeats: float) -> np.ndarray:
    """Share ``total`` by weight, none above ``repeats`` times its size, the excess shared again."""
    caps = repeats * sizes
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        left = total - caps[~open_].sum()
        targets[open_] = left * weights[open_] / weights[open_].sum()
        over = open_ & (targets > caps)
        if not over.any():
            break
        targets[over] = caps[over]
        open_ &= ~over
    return targets


def sainte_lague(targets: np.ndarray, caps: np.ndarray, blocks: int) -> np.ndarray:
    """Seats by highest quotients target / (2 * seats + 1), no more than ``caps`` each.

    The seats at a price are round(target / price); the price is narrowed down to where they
    sum to just below ``blocks``, and the last few seats go one by one.
    """
    blocks = min(blocks, int(caps[targets > 0].sum()))
    seats_at = lambda price: np.minimum(np.floor(targets / price + 0.5), caps).astype(np.int64)
    if blocks <= 0 or not len(targets):
        return np.zeros(len(targets), np.int64)
    low, high = 1e-12, 4 * float(targets.max())
    for _ in range(200):
        price = math.sqrt(low * high)
        if seats_at(price).sum() > blocks:
            low = price
        else:
            high = price
    seats = seats_at(high)
    while seats.sum() < blocks:
        quotient = np.where(seats < caps, targets / (2 * seats + 1), -1.0)
        seats[int(np.argmax(quotient))] += 1
    return seats


def _cell_quotas(cells: DataFrame, block_tokens: int, repeats: int) -> DataFrame:
    """Apportion each source's blocks among its cells by their words."""
    def share_out(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("cell", ignore_index=True)
        words = part["cell_size"].to_numpy(float)
        part["quota"] = sainte_lague(words, np.ceil(repeats * words / block_tokens), int(part["quota"].iloc[0]))
        return part

    return cells.groupBy("source_number").applyInPandas(
        share_out, "source_number long, cell long, quota long, cell_size long")


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, repeats: int = 2,
        block_tokens: int = 64, cell_tokens: int = 4_000_000, cell_rows: int = 100_000, seed: int = _SEED) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: how many words the mix takes of each document.

    ``weights`` go to the sources in the order of their names, a missing name last, and
    repeat.  The mix has ``share`` times the words of all documents.  The driver holds one
    row for each source, as a mixing recipe does.
    """
    sized = saved(docs.select("doc_id", "source", word_count("text").alias("size"),
                              F.xxhash64(F.lit(seed), "doc_id").alias("draw")), "sizes")
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("words"), F.count_if(F.col("size") > 0).alias("texts")).collect()
    sources.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    words = np.array([row["words"] for row in sources], float)
    weight = np.array([weights[i % len(weights)] for i in range(len(sources))], float)
    targets = capped_targets(words, weight, share * words.sum(), repeats)
    quotas = sainte_lague(targets, np.ceil(repeats * words / block_tokens), round(targets.sum() / block_tokens))
    recipe = docs.sparkSession.createDataFrame(
        [(i, row["source"], int(row["words"]), float(targets[i]), int(quotas[i]),
          max(1, math.ceil(row["words"] / cell_tokens), math.ceil(row["texts"] / cell_rows))) for i, row in enumerate(sources)],
        "source_number long, name string, source_size long, target double, quota long, cells long")

    known = sized.join(recipe, F.col("source").eqNullSafe(F.col("name")))
    dealt = known.where("size > 0").withColumn("cell", F.pmod("draw", "cells"))
    cells = dealt.groupBy("source_number", "cell", "quota").agg(F.sum("size").alias("cell_size"))
    stream = Window.partitionBy("source_number", "cell").orderBy("draw", "doc_id", "size")
    before = F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = dealt.drop("quota").withColumn("before", before).join(
        _cell_quotas(cells, block_tokens, repeats), ["source_number", "cell"])
    readings = [F.greatest(F.lit(0), F.least("size", F.col("quota") * block_tokens - F.col("before")
                                             - F.col("cell_size") * reading)) for reading in range(repeats)]
    columns = ["doc_id", "size", "source_size", "target"]
    return placed.select(*columns, sum(readings[1:], readings[0]).cast("long").alias("taken")).union(
        known.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float], **options) -> DataFrame:
    """The mix as whole documents: each as many times as its words are taken, rounded.

    Rows with the same id are taken alike.
    """
    copies = (mix(docs, weights, **options).where("size > 0")
              .groupBy(F.col("doc_id").alias("taken_id"))
              .agg(F.max(F.round(F.col("taken") / F.col("size")).cast("int")).alias("taken_copies"))
              .where("taken_copies > 0"))
    joined = docs.join(copies, docs["doc_id"].eqNullSafe(copies["taken_id"]))
    times = F.explode(F.array_repeat(F.lit(0), F.col("taken_copies"))).alias("taken_time")
    return joined.select(*(docs[c] for c in docs.columns), times).select(docs.columns)


def mix_sources_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when sources weigh 5, 2, 1, 5, ... in a mix of 150 %."""
    return mix(read_table(spark, data_dir, "documents"), weights=(5, 2, 1))
