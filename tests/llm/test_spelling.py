"""Near words and spelling groups against all pairs of small vocabularies."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from eventide.llm import spelling
from eventide.llm.fmindex import LEFT, RIGHT, FmIndex, Words


def one_more_or_replaced(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def random_words(rng: random.Random, most: int) -> list[str]:
    letters = "abcdeé"[:rng.randrange(1, 7)]
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(1, 9))) for _ in range(rng.randrange(1, most))}
    return sorted(words, key=lambda _: rng.random())


def test_index_finds_every_word_one_error_away():
    rng = random.Random(7)
    for _ in range(150):
        listed = random_words(rng, 80)
        words, cut = Words(listed), rng.randrange(len(listed))
        found = set()
        for first, last in ((0, cut), (cut, len(listed))):
            for side in (LEFT, RIGHT) if last > first else ():
                pairs = FmIndex(words, first, last).one_error(np.arange(len(listed)), side)
                found |= set(zip(*(x.tolist() for x in pairs), strict=True))
        assert found == {(i, j) for i, a in enumerate(listed) for j, b in enumerate(listed) if one_more_or_replaced(a, b)}


def grouped(texts: list[str | None]) -> dict[str, tuple]:
    counts: Counter[str] = Counter()
    for text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {a: [b for b in words if one_more_or_replaced(a, b) or one_more_or_replaced(b, a)] for a in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        if best and words[best] >= 2 * words[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_groups_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(8)
    stems = ["".join(rng.choice("abcé") for _ in range(rng.randrange(5, 9))) for _ in range(60)]
    texts: list[str | None] = [" ".join(rng.choices(stems, [1 / (i + 1) for i in range(60)], k=400)) for _ in range(20)]
    texts += [None, "", "1234 -- \n", "Chain " * 3, "chains " * 6, "chainse " * 12, "chainsed, " * 24, "CHAÎN " * 3,
              "É" * 5000 + " ", " ".join(["long" * 500] * 3), " ".join(["long" * 500 + "s"] * 9), texts[0]]
    docs = spark.createDataFrame([(text, 1, "x") for text in texts], "text string, n int, word string")
    for size in (50_000, 7):  # few buckets, and many
        monkeypatch.setattr(spelling, "_WORDS", size)
        found = spelling.group_spellings(docs).collect()
        assert {row["word"]: tuple(row[c] for c in ("form", "root", "n", "n_near", "form_n")) for row in found} == grouped(texts)
        assert len(found) == len({row["word"] for row in found})
    assert spelling.group_spellings(docs.limit(0)).collect() == []
