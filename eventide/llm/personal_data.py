"""Find personal data by weak supervision: e-mail and IP addresses, card and phone numbers.

Strict patterns with their checks (the basic spans) are always reported.  Looser patterns
propose further candidates, such as addresses written with ``(at)``, numbers without a country
code or with a wrong check digit.  No labels exist for these, so several labelers vote on every
candidate, for, against or not at all: format, check digits and ranges, gazetteers of domains,
issuers and calling codes, words before the span, and characters next to it.

Expectation-maximisation estimates how reliable each labeler is and how likely each combination
of votes is to be personal data.  These probabilities train the span classifier, a logistic
regression on what a span looks like, and candidates it accepts are reported too.

Extraction, votes and classification are column expressions.  The driver only sees counts by
combination of votes and features, a few hundred rows however many documents there are.

A missing text counts as empty.  Repeated rows get the same spans.  An empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventide.llm.spans import Pattern, cut, listed, markable, matches, offsets
from eventide.llm.text import carried, delivered, read_table, saved

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_PATTERNS = {
    "email": Pattern("email", _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": Pattern("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": Pattern("card", r"[0-9](?:[\x20-]?[0-9]){12,}+"),
    "phone": Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
_LOOSER = {
    "email": Pattern("email", _LOCAL + r"\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?"
                                       r"[A-Za-z0-9-]++)++", "at"),
    "phone": Pattern("phone", r"(?<![0-9])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"),
}

_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
_DOMAINS = r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at|nl|us|ca|au)$"
_ISSUERS = r"^(?:3[47]|4|5[1-5]|2[2-7]|6)"
_CALLING_CODES = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
_WORDS_FOR = {"email": "e-?mail|contact|write|kontakt|correo|courriel", "ip": "ip|address|host|server|client",
              "card": "card|visa|credit|karte|carte|tarjeta", "phone": "phone|call|tel|mobile|fax|cell"}
_WORDS_AGAINST = "version|release|isbn|order|invoice|hash|serial|build|section"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["text"], "[^0-9]", "")


def _is_basic(span: Column) -> Column:
    """Whether a span is one of a strict pattern and passes its check."""
    digits = F.length(_digits(span))
    return (F.when(span["kind"] == "ip", _valid(span))
            .when(span["kind"] == "card", digits.between(16, 19) & _valid(span))
            .when(span["kind"] == "phone", span["text"].startswith("+") & _valid(span))
            .otherwise(F.contains(span["text"], F.lit("@"))))


def _by_kind(span: Column, votes: dict[str, Column]) -> Column:
    vote = F.when(F.lit(False), F.lit(0))
    for kind, value in votes.items():
        vote = vote.when(span["kind"] == kind, value)
    return F.coalesce(vote, F.lit(0))


def _valid(span: Column) -> Column:
    """Whether check digits, ranges and lengths are right."""
    text, digits = span["text"], _digits(span)
    return (F.when(span["kind"] == "ip", text.rlike(_IP_PARTS))
            .when(span["kind"] == "card", F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", F.length(digits).between(8, 15))
            .otherwise(text.rlike(r"[A-Za-z]{2,}$")))


def _votes(span: Column) -> Column:
    """The labelers' votes: 1 personal data, -1 not, 0 no opinion."""
    yes_no = lambda test: F.when(test, 1).otherwise(-1)
    yes = lambda test: F.when(test, 1).otherwise(0)
    text, digits = span["text"], _digits(span)
    form = _by_kind(span, {kind: yes(text.rlike(f"^(?:{pattern.regex})$")) for kind, pattern in _PATTERNS.items()})
    check = F.when(_valid(span), 1).otherwise(-1)
    gazetteer = _by_kind(span, {"email": yes(text.rlike(_DOMAINS)), "ip": yes_no(~text.rlike(r"^(?:0|22[4-9]|2[3-5].)\.")),
                                "card": yes_no(digits.rlike(_ISSUERS)), "phone": yes(text.rlike(_CALLING_CODES))})
    near = lambda words: span["before"].rlike(rf"(?i)\b(?:{words})\b")
    context = F.when(near(_WORDS_AGAINST), -1).otherwise(
        _by_kind(span, {kind: yes(near(words)) for kind, words in _WORDS_FOR.items()}))
    edges = F.when(span["before"].rlike(r"[A-Za-z0-9_]$") | span["after"].rlike("[A-Za-z0-9_]"), -1).otherwise(0)
    return F.array(form, check, gazetteer, context, edges)


def _features(span: Column) -> Column:
    """What the classifier sees of a span, each with its kind."""
    text = span["text"]
    parts = {"digits": F.least(F.length(_digits(span)), F.lit(20)),
             "gaps": F.least(F.length(F.regexp_replace(text, r"[^\x20-]", "")), F.lit(6)),
             "first": F.translate(F.left(text, F.lit(1)), "bcdefghijklmnopqrstuvwxyz", "a" * 25).rlike("[0-9]"),
             "valid": _valid(span),
             "joined": span["before"].rlike(r"[A-Za-z0-9_]$") | span["after"].rlike("[A-Za-z0-9_]")}
    return F.array(span["kind"], *(F.concat_ws(" ", span["kind"], F.lit(name), value.cast("string"))
                                   for name, value in parts.items()))


def vote_probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each vote combination to be positive, and the labelers' reliabilities.

    ``reliability[c, l, v + 1]`` is how often labeler ``l`` votes ``v`` on class ``c``.  The
    labelers are taken as independent given the class.
    """
    positive = 1 / (1 + np.exp(-votes.sum(axis=1, dtype=float)))
    seen = votes[:, :, None] == np.array([-1, 0, 1])
    for _ in range(rounds):
        weight = np.stack([1 - positive, positive]) * counts
        reliability = np.einsum("cr,rlv->clv", weight, seen) + 0.5
        reliability /= reliability.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        log = np.log(prior)[:, None] + np.einsum("rlv,clv->cr", seen, np.log(reliability))
        positive = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    return positive, reliability


def fit_classifier(rows: list[Row]) -> dict[str, float]:
    """A weight for each feature, from counted combinations of ``votes`` and ``features``."""
    if not rows:
        return {}
    counts = np.array([row["count"] for row in rows], float)
    target, _ = vote_probabilities(np.array([row["votes"] for row in rows]), counts)
    names = sorted({name for row in rows for name in row["features"]})
    x = np.array([[name in row["features"] for name in names] for row in rows], float)
    weight = np.zeros(len(names))
    for _ in range(25):  # Newton steps of the ridge-penalised likelihood
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        slope = x.T @ (counts * (target - p)) - weight
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(names))
        weight += np.clip(np.linalg.solve(curve, slope), -5, 5)
    return dict(zip(names, weight.tolist(), strict=True))


def candidates(docs: DataFrame) -> DataFrame:
    """``docs`` without text, with the spans of all patterns in array column ``spans``."""
    found = docs.withColumn("text", markable("text"))
    for kind, pattern in _PATTERNS.items():
        found = found.withColumn(kind, cut(F.col("text"), pattern))
    for kind, pattern in _LOOSER.items():  # searched where the strict pattern has no match
        hidden = F.transform(F.col(kind), lambda piece, i: F.when(
            i % 2 == 1, F.repeat(F.lit("\x03"), F.length(piece))).otherwise(piece))
        rest = F.coalesce(F.array_join(hidden, ""), "text")
        found = found.withColumn("rest", rest).withColumn(f"looser_{kind}", cut(F.col("rest"), pattern))
    pieces = [*_PATTERNS, *(f"looser_{kind}" for kind in _LOOSER)]
    found = found.drop("text", "rest").withColumns({f"{name}_at": offsets(F.col(name)) for name in pieces})
    spans = F.concat(*(matches(F.col(name), F.col(f"{name}_at"), name.removeprefix("looser_")) for name in pieces))
    return found.withColumn("spans", spans).drop(*pieces, *(f"{name}_at" for name in pieces))


def _accepted(weights: dict[str, float]):
    if not weights:
        return lambda span: F.lit(False)
    table = F.create_map(*(F.lit(x) for item in weights.items() for x in item))
    return lambda span: F.aggregate(_features(span), F.lit(0.0), lambda total, name: total + F.coalesce(
        table[name], F.lit(0.0))) > 0


def _in_order(spans: Column) -> Column:
    place = lambda span: F.array_position(F.array(*map(F.lit, KINDS)), span["kind"])
    keyed = F.transform(spans, lambda s: F.struct(place(s).alias("place"), s["start"].alias("start"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without text, with arrays ``basic`` and ``found``: the basic and all reported spans.

    All other columns stay as they are; where one has the name of a result, the result gets a "_".
    """
    others = docs.drop("text").columns
    proposed = saved(candidates(carried(docs, "text")), "personal-data")
    span = F.col("span")
    rows = (proposed.select(F.explode("spans").alias("span"))
            .groupBy(_votes(span).alias("votes"), _features(span).alias("features")).count().collect())
    accepted = _accepted(fit_classifier(rows))
    found = (proposed.withColumn("basic", _in_order(F.filter("spans", _is_basic)))
             .withColumn("found", _in_order(F.filter("spans", lambda s: _is_basic(s) | accepted(s)))))
    return delivered(found, others, "basic", "found")


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the basic spans, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("basic", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed(F.col("basic")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
