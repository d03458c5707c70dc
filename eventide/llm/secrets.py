"""Find secrets in every version of every text, scanning each content only once.

A text's content is addressed by its SHA-256, its blob.  A ledger records which blobs were
scanned with which version of the rules, and what was found.  A run hashes all texts, scans only
blobs that the ledger lacks for the current rules, adds them to the ledger, and joins the findings
back to every path that has the blob.  Thousands of copies are scanned once, and a later run
scans only what is new.

Raise ``RULES_VERSION`` when a rule changes: all blobs are then scanned again.

A missing text counts as empty.  Repeated rows each get the findings.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.spans import Pattern, cut, listed, markable, matches, offsets
from eventide.llm.text import carried, delivered, read_table, saved

RULES_VERSION = 1

_ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
           r"([A-Za-z0-9+/_.=-]+)")

RULES = [
    Pattern("assign", _ASSIGN),
    Pattern("access", r"AKIA[A-Z0-9]+", "AKIA"),
    Pattern("hex", r"[0-9a-f]{32,}+"),
    Pattern("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}", "eyJ"),
    Pattern("login", r"://[^\x00-\x20/?#:@]+:[^\x00-\x20/?#:@]+@", "://"),
    Pattern("pem", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", "PRIVATE KEY"),
]
_BASE = ["assign", "access", "hex"]
_KINDS = [rule.kind for rule in RULES]
_PLACE = "struct<kind:string,start:long,end:long>"
_LEDGER = f"blob string, rules_version int, found array<{_PLACE}>"


def _long_enough(span: Column) -> Column:
    return (F.when(span["kind"] == "assign", F.length(F.regexp_extract(span["text"], _ASSIGN, 2)) >= 8)
            .when(span["kind"] == "access", F.length(span["text"]) >= 16).otherwise(True))


def scan(texts: DataFrame) -> DataFrame:
    """``texts`` with the places of their secrets as array column ``found``, by start, then by rule.

    Matched text is not kept, so no table of findings discloses a secret.
    """
    scanned = texts.withColumn("text", markable("text"))
    for rule in RULES:
        scanned = scanned.withColumn(rule.kind, cut(F.col("text"), rule))
    scanned = scanned.drop("text")
    for kind in _KINDS:
        scanned = scanned.withColumn(f"{kind}_at", offsets(F.col(kind)))
    every = F.filter(F.concat(*(matches(F.col(kind), F.col(f"{kind}_at"), kind) for kind in _KINDS)), _long_enough)
    place = lambda span: F.array_position(F.array(*map(F.lit, _KINDS)), span["kind"])
    in_order = F.transform(F.array_sort(F.transform(every, lambda s: F.struct(
        s["start"].alias("start"), place(s).alias("place"), s["kind"].alias("kind"), s["end"].alias("end")))), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return scanned.withColumn("found", in_order).drop(*_KINDS, *(f"{kind}_at" for kind in _KINDS))


def scan_history(versions: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Findings of every version, and the ledger entries this run adds.

    ``versions`` has a column ``text`` and any others, such as path and commit; these come back
    as they are, with ``blob`` and ``found`` (with a "_" where a column has that name).  ``ledger`` has the entries of earlier runs.
    """
    hashed = carried(versions, "text").withColumn("blob", F.sha2(F.coalesce("text", F.lit("")), 256))
    others = versions.drop("text").columns
    ledger = versions.sparkSession.createDataFrame([], _LEDGER) if ledger is None else ledger
    known = ledger.where(F.col("rules_version") == RULES_VERSION)
    unseen = hashed.select("blob", "text").join(known.select("blob"), "blob", "left_anti").dropDuplicates(["blob"])
    new = saved(scan(unseen).select("blob", F.lit(RULES_VERSION).alias("rules_version"), "found"), "secret-ledger")
    found = known.unionByName(new).where(F.size("found") > 0).select("blob", "found")
    nothing = F.array().cast(f"array<{_PLACE}>")
    judged = hashed.drop("text").join(found, "blob", "left")
    return delivered(judged.withColumn("found", F.coalesce("found", nothing)), others, "blob", "found"), new


def secrets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the basic rules, and all spans."""
    found, _ = scan_history(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(_BASE))
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in _BASE),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
