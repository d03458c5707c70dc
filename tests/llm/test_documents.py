"""Operations on whole documents, against plain Python over small tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import xxhash

from eventide.llm import decontamination, mixing, near_duplicates, perplexity, quality, sharding, toxicity
from eventide.llm.bktree import Forest
from eventide.llm.components import connected_components
from eventide.llm.gru import Gru

SCHEMA = "doc_id long, text string, lang string, source string, score double, size string, shard string"


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("ab cd efg hij klmn opq rst uvw xyz lorem ipsum dolor sit amet".split())
                    + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, copies, near copies, missing and empty texts, a repeated row; columns that could clash."""
    texts = [prose(i) for i in range(30)]
    texts += [texts[0], texts[0], texts[1] + " end", None, "", " \n", "one", "one two", "Été " * 3]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 1.0, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {row["doc_id"]: row["text"] or "" for row in docs.collect()}


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def test_near_duplicates_equal_all_pairs(docs, texts):
    def code(text: str) -> int:
        words = words_of(text)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    codes = {i: code(t) for i, t in texts.items()}
    root = {i: i for i in codes}
    for _ in codes:
        for a in codes:
            root[a] = min(root[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 2)
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert {r["doc_id"]: r["component_id"] for r in found} == root
    assert {r["doc_id"]: r["code"] % (1 << 64) for r in found} == codes
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))


def test_trees_find_every_near_code():
    rng = np.random.default_rng(3)
    codes = np.unique(np.r_[rng.integers(0, 1 << 12, 300), rng.integers(0, 1 << 63, 200)].astype(np.uint64))
    rng.shuffle(codes)
    shard = np.sort(rng.integers(0, 4, len(codes)))
    left, right = Forest(codes, shard).within(np.arange(len(codes)), 2)
    near = (np.bitwise_count(codes[:, None] ^ codes[None]) <= 2) & (shard[:, None] == shard[None])
    np.fill_diagonal(near, False)
    assert sorted(zip(left.tolist(), right.tolist(), strict=True)) == sorted(
        zip(*(x.tolist() for x in np.nonzero(near)), strict=True))


def test_components_of_long_chains_and_no_links(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (200, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {i: 0 for i in range(61)} | {100: 100, 101: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_contained_items_wherever_they_stand(spark, docs):
    item = prose(77, 40)
    half = item.split()
    broken = " ".join(half[:20]) + " x " + prose(5, 30) + " " + " ".join(half[16:])
    rows = [(900, prose(8, 500) + " " + item.upper() + " " + prose(9, 500)), (901, " ".join(half[:20])), (902, broken)]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "one two"), (1, item)], "item_id long, text string")
    for block in (4 << 20, 10):
        found = decontamination.contained_items(texts, items, block_bytes=block)
        assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(900, 1), (902, 1), (37, 4)}
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 1
    assert decontamination.contained_items(texts, items.where("false")).count() == 0


def test_shards_only_give_rows_to_a_new_shard(spark):
    ids = spark.range(4000).withColumnRenamed("id", "doc_id")
    for shards in (1, 10, 41):
        placed = sharding.shard_of(sharding.shard_of(ids, sharding.even_tree(shards)),
                                   sharding.even_tree(shards + 1), "grown").collect()
        moved = [r for r in placed if r["shard"] != r["grown"]]
        assert {r["grown"] for r in moved} == {shards}
        assert abs(len(moved) - 4000 / (shards + 1)) < 5 * math.sqrt(4000 / (shards + 1))


def test_a_changed_weight_moves_documents_only_into_or_out_of_its_shard(spark):
    ids = spark.range(6000).withColumnRenamed("id", "doc_id")
    tree = [sharding.Shard(n // 6, n // 3, n, 1.0 + n % 3) for n in range(12)]
    before = {r["doc_id"]: r["shard"] for r in sharding.shard_of(ids, tree).collect()}
    for n, weight in ((4, 8.0), (8, 0.5), (11, 0.0)):
        changed = [replace(shard, weight=weight) if shard.number == n else shard for shard in tree]
        after = {r["doc_id"]: r["shard"] for r in sharding.shard_of(ids, changed).collect()}
        moved = [(before[i], after[i]) for i in before if before[i] != after[i]]
        assert moved and all((new if weight > tree[n].weight else old) == n for old, new in moved)
        total = sum(shard.weight for shard in changed)
        for shard in changed:
            share = shard.weight / total
            found = sum(number == shard.number for number in after.values())
            assert abs(found - 6000 * share) <= 5 * math.sqrt(6000 * share)


def test_slots_have_no_gaps(docs):
    placed = sharding.shard_of(docs.select("doc_id"), sharding.even_tree(3))
    slots = sharding.number_slots(placed, ["doc_id"], blocks=4).collect()
    for shard in range(3):
        own = sorted(r["slot"] for r in slots if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert len(slots) == docs.count()


def test_sainte_lague_gives_highest_quotients():
    targets = np.array([53.0, 24.0, 23.0, 5.5])
    for seats in range(30):
        given = np.zeros(4, np.int64)
        for _ in range(seats):
            given[np.argmax(targets / (2 * given + 1))] += 1
        assert mixing.sainte_lague(targets, np.full(4, 1e9), seats).tolist() == given.tolist()


def test_mix_comes_near_its_targets(docs):
    found = mixing.mix(docs, (5, 2, 1), block_tokens=4, cell_tokens=150).collect()
    assert len(found) == docs.count()
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    targets = {source[r["doc_id"]]: r["target"] for r in found}
    for name, target in targets.items():
        assert abs(sum(r["taken"] for r in found if source[r["doc_id"]] == name) - target) <= 4
    assert math.isclose(sum(targets.values()), 1.5 * sum(r["size"] for r in found))
    assert mixing.mixed_documents(docs, (5, 2, 1)).columns == docs.columns


def test_mix_deals_short_texts_into_cells(spark, monkeypatch):
    cells, share_out = [], mixing._cell_quotas
    monkeypatch.setattr(mixing, "_cell_quotas", lambda found, *rest: cells.append(found) or share_out(found, *rest))
    docs = spark.range(3000).selectExpr("id AS doc_id", "'a' AS source", "if(id < 1000, 'word', '') AS text")
    found = mixing.mix(docs, (1,), block_tokens=4, cell_rows=100).collect()
    assert cells[0].count() == 10
    assert len(found) == 3000 and sum(r["taken"] for r in found) == 1500
    assert all(r["taken"] == 0 for r in found if r["doc_id"] >= 1000)


def test_quality_counts_and_outliers(spark, docs):
    good = [(i, prose(i, 120), "en", "a", 0.0, "", "") for i in range(200)]
    junk = [(500 + i, " ".join(w + "###" for w in prose(i, 100).split()), "en", "a", 0.0, "", "") for i in range(20)]
    loops = [(600, "to be or not\nto be or not\n" * 30, "en", "a", 0.0, "", "")]
    every = docs.union(spark.createDataFrame(good + junk + loops, SCHEMA))
    kept = quality.drop_low_quality(every)
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns
    assert ids == set(range(200))
    assert quality.text_counts("a b c a b c\n\na b c a b c\n é#".encode()) == (13, 14, 1, 3, 1, 12)


def test_quality_rejects_junk_that_fills_much_of_a_group(spark):
    def junk(i: int) -> str:  # text made up to look broken
        return " ".join(w + "###" for w in prose(i, 100).split())

    rows = [(i, prose(i, 120)) for i in range(200)] + [(500 + i, junk(i)) for i in range(120)] + [(900, junk(900))] * 300
    docs = spark.createDataFrame([(i, t, "en", "a", 0.0, "", "") for i, t in rows], SCHEMA)
    assert {r["doc_id"] for r in quality.drop_low_quality(docs).collect()} == set(range(200))


def test_toxicity_on_held_out_documents(spark):
    def row(i: int) -> tuple:
        toxic = i % 4 == 0
        return i, prose(i, 60) + (f" you {random.Random(i).choice(['blorgish', 'snarvoid'])} thing" if toxic else ""), int(toxic)

    labelled = spark.createDataFrame([row(i) for i in range(400)] + [(-1, None, 0), (-2, "", None)],
                                     "doc_id long, text string, toxic int")
    classifier = toxicity.fit(labelled)
    new = spark.createDataFrame([row(i) for i in range(1000, 1100)] + [(-1, None, 0)], "doc_id long, text string, toxic int")
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in toxicity.score_documents(new, classifier).collect())
    nobody = toxicity.fit(labelled.where("toxic = 0"))
    assert all(r["score"] < 0.01 for r in toxicity.score_documents(new, nobody).collect())


def test_toxicity_learns_from_a_bounded_number_of_labels(spark):
    texts = [(prose(i, 60) + (" you blorgish thing" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(1200)]
    labelled = spark.createDataFrame(texts + texts[:50], "text string, toxic int")
    assert toxicity._distinct_texts(labelled, 1200).count() == 1200
    assert 300 < toxicity._distinct_texts(labelled, 400).count() < 500
    scored = toxicity.score_documents(labelled, toxicity.fit(labelled, label_limit=400)).collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored)


def test_toxic_words_count_beside_many_copies_of_one_text(spark):
    # all texts and words are made up
    def row(i: int) -> tuple:
        toxic = i % 4 == 0
        return prose(i, 60) + (f" you {random.Random(i).choice(['blorgish', 'snarvoid'])} thing" if toxic else ""), int(toxic)

    unlike = random.Random(1)
    copied = " ".join("".join(unlike.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(300))
    labelled = spark.createDataFrame([row(i) for i in range(400)] + [(copied, 1)] * 150, "text string, toxic int")
    new = spark.createDataFrame([row(i) for i in range(1000, 1100)], "text string, toxic int")
    scored = toxicity.score_documents(new, toxicity.fit(labelled)).collect()
    assert all((r["score"] >= 0.5) == bool(r["toxic"]) for r in scored)


def test_scores_of_whole_documents(docs, texts):
    training = docs.withColumn("training", docs["doc_id"] % 7 != 2)
    found = perplexity.score_documents(training).collect()
    rows = [(r["doc_id"], words_of(r["text"] or "") + [None]) for r in docs.collect()]
    counts = Counter(w for i, words in rows if i % 7 != 2 for w in words)
    total = counts.total() + len(counts) + 1
    expected = sorted((i, len(w), sum(x in counts for x in w), round(sum(math.log10((counts[x] + 1) / total) for x in w), 6))
                      for i, w in rows)
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in found) == expected
    assert all(r["score"] < 0 for r in found)


def test_short_items_are_found_inside_long_documents(spark):
    docs = spark.createDataFrame([(1, "a b C d e f g h"), (2, "c d e"), (3, "d e c"), (4, None), (5, "x h")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(10, "c d e"), (11, "h"), (12, "b c d e f g"), (13, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(docs, items).collect()}
    assert found == {(1, 10), (1, 11), (1, 12), (2, 10), (5, 11)}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, items).collect()} == {3, 4, 5}


@pytest.mark.parametrize("count", [1, 15, 511, 512, 1000, 1023, 5000, 20_001])
def test_every_symbol_trains(monkeypatch, count):
    trained = []
    step = Gru._train_window
    monkeypatch.setattr(Gru, "_train_window", lambda self, before, targets, h: trained.append(targets.ravel()) or step(
        self, before, targets, h))
    symbols = np.arange(count) % 16
    Gru.start(np.ones(16), 4, 3).train(symbols)
    assert np.array_equal(np.bincount(np.concatenate(trained)), np.bincount(symbols))


def test_likelihood_equals_a_step_by_step_computation():
    rng = np.random.default_rng(4)
    model = Gru.start(rng.random(16) + 0.1, 4, 3)
    model.train(rng.integers(0, 16, 3000))
    a = {name: value.astype(float) for name, value in model.arrays.items()}
    sigmoid, softmax = lambda x: 1 / (1 + np.exp(-x)), lambda x: np.exp(x) / np.exp(x).sum()
    texts = [np.append(rng.integers(1, 16, n), 0) for n in (0, 1, 7, 200)]
    expected = []
    for text in texts:
        h, before, total = np.zeros(3), 0, 0.0
        for symbol in text:
            x, s = a["input"][before], a["state"] @ h
            reset, keep = sigmoid(x[:3] + s[:3]), sigmoid(x[3:6] + s[3:6])
            new = np.tanh(x[6:] + reset * s[6:])
            h = keep * h + (1 - keep) * new
            outer = softmax(a["outer"] @ h + a["outer_bias"])
            share = np.concatenate([outer[c] * softmax(a["inner"][c] @ h + a["inner_bias"][c]) for c in range(4)])
            assert abs(share.sum() - 1) < 1e-9
            total, before = total + np.log(share[symbol]), symbol
        expected.append(total)
    found = model.log_likelihood(np.concatenate(texts), np.array([len(text) for text in texts]))
    assert np.allclose(found, expected, rtol=1e-4)
