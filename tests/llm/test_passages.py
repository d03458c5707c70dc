"""The passage model: slopes against differences, held-out documents, odd rows and labels."""

from __future__ import annotations

import random

import numpy as np

from eventide.llm import passages

SYLLABLES = "an ber co dul et fra gin ho il jun ka lo mer nos op".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(words))


def labelled_texts(count: int) -> list[tuple[int, str, int]]:
    """Made-up prose, a third of it with forty words of junk inside."""
    rng = random.Random(3)
    rows = []
    for i in range(count):
        text = prose(rng, rng.randrange(60, 400))
        if i % 3 == 0:
            junk = rng.choice([lambda: f"{prose(rng, 1).upper()}!!", lambda: f"{prose(rng, 1)}###", lambda: "again"])
            text = f"{text}\n{' '.join(junk() for _ in range(40))}\n{prose(rng, 100)}"
        rows.append((i, text, int(i % 3 > 0)))
    return rows


def test_slopes_equal_differences():
    rng = np.random.default_rng(3)
    rows = rng.random((9, passages._FEATURES))
    model = passages.AttentionModel(rows.mean(axis=0), rows.std(axis=0) + 0.1, 0.7)
    model.weigh[:] = rng.normal(size=len(model.weigh))
    start, good = np.array([0, 4, 5]), np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        score = model._forward(rows, start)[-1]
        return -np.log(np.where(good > 0, score, 1 - score)).mean()

    for weight, slope in zip(model.weights(), model.gradients(rows, start, good), strict=True):
        for place in np.ndindex(weight.shape) if weight.size < 50 else [(0,) * weight.ndim, (3,) * weight.ndim]:
            held = weight[place]
            weight[place] = held + 1e-5
            above = loss()
            weight[place] = held - 1e-5
            assert abs((above - loss()) / 2e-5 - slope[place]) < 1e-7
            weight[place] = held


def test_finds_junk_inside_unseen_documents(spark):
    rows = labelled_texts(600)
    docs = spark.createDataFrame([(i, text, 9.0, "x") for i, text, _ in rows],
                                 "doc_id long, text string, quality double, passages string")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows if i < 400], "doc_id long, quality int")
    found = {row["doc_id"]: row["score"] for row in passages.score_documents(docs, passages.fit(docs, labels)).collect()}
    right = [(found[i] >= 0.5) == good for i, _, good in rows[400:]]
    assert np.mean(right) > 0.95


def test_odd_rows_and_labels(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "word"), (4, "word"), (None, "é" * 50_000), (5, "a b " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for labels, expected in ([(4, 1), (5, None), (9, 0)], 1.0), ([(None, 1)], 0.5), ([], 0.5):
        model = passages.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = [row["score"] for row in passages.score_documents(docs, model).collect()]
        assert len(scores) == len(rows)
        assert np.allclose(scores, expected, atol=1e-3)
    model = passages.fit(docs, spark.createDataFrame([(1, 0), (4, 1), (5, 1)], "doc_id long, quality int"))
    scores = {row["doc_id"]: row["score"] for row in passages.score_documents(docs, model).collect()}
    assert scores[1] == scores[2] == scores[3] < scores[4] <= 1
    assert passages.score_documents(docs.limit(0), passages.fit(docs.limit(0), docs.selectExpr("doc_id", "1 quality"))).collect() == []
