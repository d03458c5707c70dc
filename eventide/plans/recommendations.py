"""Items that each shopper is likely to want next, learned from what all shoppers did.

Two items are linked when shoppers went from one to the other within half an hour.  Each of them
adds the interest they then showed in the second item, where a purchase tells more than a view.
A shopper's candidates are the items linked to those they know, and the items most wanted overall.
An item scores its share of all interest, and for each link how far the chance of moving on to it
exceeds that share, so links to what everyone wants anyway add nothing.  Items a shopper has
already viewed, put in the cart, marked or bought are not recommended.

Links hold at most ``links`` items each, so candidates grow with the clickstream and not with its
square.  Where few bytes become many rows, rows are dealt over all shuffle partitions: Spark joins
partitions by their bytes, and one task would hold most shoppers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.plans.shoppers import item_steps
from eventide.session import shuffle_partitions, stored
from eventide.sources.ingest import behavior_events
from eventide.sources.tables import read_raw

INTEREST = {"pv": 1, "fav": 2, "cart": 3, "buy": 5}
_UNIT = 1_000_000_000  # scores are summed as whole billionths, so their order never depends on the tasks
_PARTS = 64


def shopper_interest(events: DataFrame) -> DataFrame:
    """``user_id, item_id, interest``: the strongest interest a shopper showed in an item."""
    shown = F.coalesce(*(F.when(F.col("behavior") == F.lit(kind), F.lit(weight)) for kind, weight in INTEREST.items()))
    return (events.select("user_id", "item_id", shown.alias("interest")).dropna()
            .groupBy("user_id", "item_id").agg(F.max("interest").alias("interest")))


def item_links(events: DataFrame, interest: DataFrame, gap: str = "30 minutes", n: int = 10,
               min_shoppers: int = 2, doubt: float = 20.0) -> DataFrame:
    """``item_id, next_item_id, chance``: the ``n`` items that shoppers most want after an item.

    The chance is the interest that went to the next item, as a share of all that followed the
    item.  ``doubt`` is added to the latter, so items seen a few times promise little.
    """
    steps = item_steps(events.where(F.col("behavior").isin(*INTEREST)), gap)
    wanted = interest.select("user_id", F.col("item_id").alias("next_item_id"), "interest").repartition(
        shuffle_partitions(events.sparkSession), "user_id", "next_item_id")
    pairs = stored(steps.join(wanted, ["user_id", "next_item_id"]).groupBy("item_id", "next_item_id").agg(
        F.sum("interest").alias("followed"), F.count(F.lit(1)).alias("shoppers")), "item-steps")
    everything = pairs.groupBy("item_id").agg(F.sum("followed").alias("all_followed"))
    best = top_n(pairs.where(F.col("shoppers") >= min_shoppers), ["item_id"],
                 [F.col("followed").desc(), F.col("next_item_id").asc()], n)
    return best.join(everything, "item_id").select(
        "item_id", "next_item_id", (F.col("followed") / (F.col("all_followed") + doubt)).alias("chance"))


def item_recommendations(events: DataFrame, n: int = 10, links: int = 10, popular: int = 100) -> DataFrame:
    """``user_id, item_id, score, rnk``: the ``n`` items each shopper most likely wants next.

    A shopper who knows nearly all of the ``popular`` most wanted items may get fewer than ``n``.
    """
    interest = stored(shopper_interest(events), "shopper-interest")
    wanted = interest.groupBy("item_id").agg(F.sum("interest").alias("wanted"))
    total = wanted.agg(F.sum("wanted")).first()[0] or 1
    favourites = wanted.orderBy(F.col("wanted").desc(), "item_id").limit(popular).collect()
    shares = events.sparkSession.createDataFrame(
        [(row["item_id"], row["wanted"] * _UNIT // total) for row in favourites], "item_id long, share long")
    order = F.array(*(F.lit(row["item_id"]) for row in favourites)).cast("array<bigint>")

    known = F.collect_set(F.when(F.array_contains(order, F.col("item_id")), F.col("item_id")))
    tasks = shuffle_partitions(events.sparkSession)
    unknown = interest.repartition(tasks, "user_id").groupBy("user_id").agg(known.alias("known")).select(
        "user_id", F.explode(F.slice(F.array_except(order, "known"), 1, n)).alias("item_id"))
    share = F.coalesce("share", F.lit(0))
    pulls = item_links(events, interest, n=links).join(
        F.broadcast(shares.withColumnRenamed("item_id", "next_item_id")), "next_item_id", "left").select(
            "item_id", "next_item_id", (F.floor(F.col("chance") * _UNIT) - share).alias("pull")).where("pull > 0")
    # Shoppers of the most wanted items are dealt over many tasks, each with a copy of the few links.
    hot = F.array_contains(order, F.col("item_id"))
    dealt = interest.withColumn("part", F.when(hot, F.pmod(F.xxhash64("user_id"), F.lit(_PARTS))).otherwise(0).cast("int"))
    copied = pulls.withColumn("part", F.explode(
        F.when(hot, F.sequence(F.lit(0), F.lit(_PARTS - 1))).otherwise(F.array(F.lit(0)))))
    linked = dealt.join(copied, ["item_id", "part"]).select(
        "user_id", F.col("next_item_id").alias("item_id"), (F.col("interest") * F.col("pull")).alias("pull"))
    nothing, new = F.lit(0).cast("long").alias("pull"), F.lit(False).alias("known")
    candidates = (linked.select("*", new)
                  .unionByName(unknown.select("*", nothing, new))
                  .unionByName(interest.select("user_id", "item_id", nothing, F.lit(True).alias("known")))
                  .repartition(tasks, "user_id", "item_id")
                  .groupBy("user_id", "item_id").agg(F.sum("pull").alias("pull"), F.bool_or("known").alias("known")))
    scored = candidates.where(~F.col("known")).join(F.broadcast(shares), "item_id", "left").select(
        "user_id", "item_id", ((F.col("pull") + share) / _UNIT).alias("score"))
    return top_n(scored, ["user_id"], [F.col("score").desc(), F.col("item_id").asc()], n)


def item_recommendations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_recommendations(behavior_events(read_raw(spark, data_dir, "behavior_log")))
