"""Assign documents to shards by a hierarchical weighted hash tree.

The tree has regions, racks in regions, and shards in racks, each shard with a weight.  A
document makes an exponential draw for every shard from a hash of its id and the shard's
number, divided by the weight.  A rack's draw is the least of its shards', a region's the
least of its racks', so each node is drawn with the probability of its total weight.  The
document goes to the region with the least draw, then to that region's best rack, then to
that rack's best shard.

Draws of other shards never change, so raising a weight moves documents only into the shard
concerned, lowering it only out of it, and a new shard only takes documents into itself: all
other subtrees keep theirs among themselves.

Rows with the same id go to the same shard; rows without an id share one.  An empty table
gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.text import read_table, saved

_OVERHEAD = 16  # bytes a stored document takes besides its text
_SLOT_BLOCKS = 1024


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    number: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 5, racks_per_region: int = 2) -> list[Shard]:
    """Shards of equal weight; a new rack or region opens when the last one is full."""
    return [Shard(n // (per_rack * racks_per_region), n // per_rack, n) for n in range(shards)]


def _spans(parents: list) -> list[tuple[int, int]]:
    """First position (from 1) and number of the children of each parent, in order."""
    return [(parents.index(parent) + 1, parents.count(parent)) for parent in dict.fromkeys(parents)]


def _table(spans: list[tuple[int, int]]) -> Column:
    return F.array(*(F.array(F.lit(first), F.lit(count)) for first, count in spans))


def _least_of_children(draws: Column, spans: Column) -> Column:
    return F.transform(spans, lambda span: F.array_min(F.slice(draws, span[0], span[1])))


def _best_child(draws: Column, span: Column) -> Column:
    """Position of the least draw among a node's children."""
    children = F.slice(draws, span[0], span[1])
    return (span[0] + F.array_position(children, F.array_min(children)) - 1).cast("int")


def shard_of(docs: DataFrame, tree: list[Shard], column: str = "shard", key: str = "doc_id") -> DataFrame:
    """The documents with the number of their shard as a further column."""
    leaves = sorted((s for s in tree if s.weight > 0), key=lambda s: (s.region, s.rack, s.number))
    if not leaves:
        raise ValueError("no shard has a weight above zero")
    racks = _table(_spans([(s.region, s.rack) for s in leaves]))
    regions = _table(_spans([r for r, _ in dict.fromkeys((s.region, s.rack) for s in leaves)]))
    shards = F.array(*(F.struct(F.lit(s.number).alias("number"), F.lit(float(s.weight)).alias("weight"))
                       for s in leaves))

    def draw(shard: Column) -> Column:  # exponential, with the shard's weight as its rate
        bits = F.shiftrightunsigned(F.xxhash64(F.col(key), shard["number"]), 11).cast("double")
        return -F.log((bits + 0.5) / float(1 << 53)) / shard["weight"]

    names = [f"{column}_{part}" for part in ("draws", "rack_draws", "region_draws", "region", "rack", "leaf")]
    names = [name + "_" * max(map(len, docs.columns)) for name in names]  # longer than any other name
    draws, rack_draws, region_draws, region, rack, leaf = names
    everywhere = F.array(F.lit(1), F.size(region_draws))
    return (docs.withColumn(draws, F.transform(shards, draw))
            .withColumn(rack_draws, _least_of_children(F.col(draws), racks))
            .withColumn(region_draws, _least_of_children(F.col(rack_draws), regions))
            .withColumn(region, _best_child(F.col(region_draws), everywhere))
            .withColumn(rack, _best_child(F.col(rack_draws), F.element_at(regions, F.col(region))))
            .withColumn(leaf, _best_child(F.col(draws), F.element_at(racks, F.col(rack))))
            .withColumn(column, F.element_at(shards, F.col(leaf))["number"]).drop(*names))


def number_slots(placed: DataFrame, order: list[str], blocks: int = _SLOT_BLOCKS) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as column ``slot``.

    Each shard is cut into blocks by a hash of the order columns, blocks are numbered on
    their own and start after the rows of the blocks before, so no task holds a whole shard.
    """
    rows = saved(placed.withColumn("block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int")), "slots")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "block").orderBy(*order)
    return (rows.withColumn("slot", F.row_number().over(within).cast("long") - 1)
            .join(starts, ["shard", "block"])
            .withColumn("slot", F.col("slot") + F.col("start")).drop("start", "block"))


def shard_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 40 shards, and its shard among 41."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + _OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = shard_of(shard_of(docs, even_tree(40)), even_tree(41), "grown_shard")
    return number_slots(placed, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
