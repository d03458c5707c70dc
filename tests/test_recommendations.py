"""Recommended items against plain Python, on rows made up here."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

from eventide.plans.recommendations import INTEREST, item_recommendations
from eventide.plans.shoppers import item_steps

START = dt.datetime(2024, 3, 8)
EVENT = "user_id long, item_id long, category_id int, behavior string, ts timestamp"
UNIT = 1_000_000_000


def expected(rows: list[tuple], n: int, links: int, popular: int) -> list[tuple]:
    rows = [r for r in rows if r[3] in INTEREST]
    interest, seen = defaultdict(int), defaultdict(set)
    for user, item, _, behavior, ts in rows:
        seen[user].add((ts, -1 if item is None else item))
        if user is not None and item is not None:
            interest[user, item] = max(interest[user, item], INTEREST[behavior])
    steps = {(user, a, b) for user, acts in seen.items() if user is not None
             for (before, a), (after, b) in zip(sorted(acts), sorted(acts)[1:], strict=False)
             if after - before < dt.timedelta(minutes=30) and a != b and -1 not in (a, b)}
    followed, shoppers, after_item, wanted = Counter(), Counter(), Counter(), Counter()
    for user, a, b in steps:
        followed[a, b] += interest[user, b]
        shoppers[a, b] += 1
        after_item[a] += interest[user, b]
    for (_, item), weight in interest.items():
        wanted[item] += weight
    top = sorted(wanted, key=lambda i: (-wanted[i], i))[:popular]
    share = {i: wanted[i] * UNIT // sum(wanted.values()) for i in top}
    pulls = defaultdict(dict)
    for a in after_item:
        best = sorted((-followed[p], p[1]) for p in followed if p[0] == a and shoppers[p] >= 2)[:links]
        pulls[a] = {b: int(-f / (after_item[a] + 20.0) * UNIT) - share.get(b, 0) for f, b in best}
    found = []
    for user in {u for u, _ in interest}:
        known = {i for u, i in interest if u == user}
        score = Counter({i: share[i] for i in [i for i in top if i not in known][:n]})
        for item in known:
            for b, pull in pulls[item].items():
                if pull > 0 and b not in known:
                    score[b] = score[b] or share.get(b, 0)
                    score[b] += interest[user, item] * pull
        ranked = sorted(score, key=lambda i: (-score[i], i))[:n]
        found += [(user, item, score[item] / UNIT, rank) for rank, item in enumerate(ranked, 1)]
    return sorted(found)


def test_recommendations_match_plain_python(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(900):  # items follow each other in circles of four
        user, item, ts = rng.randrange(40), rng.randrange(30), START + dt.timedelta(minutes=rng.randrange(4000))
        for step in range(rng.randrange(1, 4)):
            behavior = rng.choice(["pv", "pv", "pv", "fav", "cart", "buy", "PV", None])
            rows.append((user, item // 4 * 4 + (item + step) % 4, 1, behavior, ts + dt.timedelta(minutes=step)))
    rows += rows[:20] + [(None, 3, 1, "pv", START), (1, None, 1, "pv", START), (77, 1, None, "buy", START)]
    events = spark.createDataFrame(rows, EVENT)
    for n, links, popular in ((10, 10, 100), (3, 1, 8)):
        got = item_recommendations(events, n, links, popular).select("user_id", "item_id", "score", "rnk")
        assert sorted(tuple(r) for r in got.collect()) == expected(rows, n, links, popular)


def test_a_new_shopper_is_offered_what_others_bought_next(spark):
    rows = [(user, item, 1, behavior, START + dt.timedelta(minutes=minute)) for user in range(8)
            for item, behavior, minute in ((1, "pv", 0), (2, "buy", 5), (3, "pv", 200))]
    rows += [(user, 9, 1, "buy", START) for user in range(20, 40)] + [(50, 1, 1, "cart", START)]
    got = item_recommendations(spark.createDataFrame(rows, EVENT)).where("user_id = 50").orderBy("rnk").collect()
    assert [r["item_id"] for r in got] == [2, 9, 3]
    assert item_recommendations(spark.createDataFrame([], EVENT)).count() == 0


def test_shoppers_are_dealt_over_all_tasks_however_few_bytes_they_take(spark):
    events = spark.createDataFrame([(1, 2, 1, "pv", START), (1, 3, 1, "buy", START)], EVENT)
    for result, dealt in ((item_recommendations(events), ["user_id", "user_id, item_id"]),
                          (item_steps(events, "30 minutes"), ["user_id, block"])):
        plan = re.sub(r"#\d+L?", "", result._jdf.queryExecution().executedPlan().toString())
        for keys in dealt:
            assert re.search(rf"hashpartitioning\({keys}, \d+\), REPARTITION_BY_NUM", plan)
