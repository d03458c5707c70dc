"""Judge web addresses by host and path rules and by pattern rules.

Host rules say which hosts, subdomains included, are blocked or allowed below a path; of
those that fit, the longest decides.  Addresses that no host rule fits are judged by pattern
rules, regular expressions for advertising, gambling and the like.

Both kinds of rules are found through an index.  Each rule is filed under one of its literal
tokens: the one that is rarest among the addresses to be judged.  The tokens of an address
fetch the rules filed under them, and only those are tried.  Common tokens such as ``www``
thus fetch nothing, and each address meets few rules however long the list is.

An address without ``://`` and a missing one have an empty host and path and are allowed.
Equal addresses are judged once.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.text import carried, delivered, read_table

# Host, start of the path, verdict.
HOST_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Blocked patterns over lower-cased host and path, each with the words every match contains.
# The words stand whole in the address: a word with another ending needs a rule of its own.
PATTERN_RULES = [
    (r"(^|[.-])ads?-track[.-]", ["track"]),
    (r"(^|[.-])ads?-tracker[.-]", ["tracker"]),
    (r"(^|[.-])ads?-tracking[.-]", ["tracking"]),
    (r"(^|[.-])adult-[a-z]+[.-]", ["adult"]),
    (r"(^|[.-])casino-[a-z]+[.-]", ["casino"]),
    (r"(^|[.-])cheap-(meds|pills)[.-]", ["cheap"]),
    (r"(^|[.-])free-bets[.-]", ["free", "bets"]),
    (r"(^|[.-])spam-farm[.-]", ["spam", "farm"]),
]

# Words that are blocked wherever they stand whole in a host or path.
BLOCKED_WORDS = """
ads adserver adservice adserving advert adverts banners popads popunder
casino casinos onlinecasino casinoonline poker onlinepoker blackjack roulette jackpot gambling betting sportsbet
porn porno xxx sexcam camgirls escorts hentai
viagra cialis levitra tramadol payday paydayloans warez keygen torrents
""".split()
PATTERN_RULES += [(rf"(^|[./_-]){word}([./_-]|$)", [word]) for word in BLOCKED_WORDS]

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(_ascii_lower(text), F.lit("([a-z0-9]+)")))


def rule_table(spark: SparkSession, host_rules: list[tuple] = HOST_RULES,
               pattern_rules: list[tuple] = PATTERN_RULES) -> DataFrame:
    """The rules as a table; a host rule has a host and path, a pattern rule a pattern."""
    hosts = spark.createDataFrame(host_rules, "rule_host string, rule_path string, rule_verdict string")
    patterns = spark.createDataFrame(pattern_rules, "pattern string, literals array<string>")
    # the last token of a path may go on in the address: /en also fits /english
    whole = F.regexp_replace("rule_path", "[A-Za-z0-9]+$", "")
    return hosts.withColumn("literals", _tokens(F.concat_ws("/", "rule_host", whole))).unionByName(
        patterns.withColumn("rule_verdict", F.lit("block")), allowMissingColumns=True)


def _filed(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """The rules, each under its literal token that is rarest among the addresses."""
    named = rules.withColumn("literal", F.explode("literals"))
    counts = tokens.join(named.select(F.col("literal").alias("token")).distinct(), "token").groupBy("token").count()
    rarest = Window.partitionBy("rule_host", "rule_path", "pattern").orderBy(F.coalesce("count", F.lit(0)), "literal")
    return (named.join(counts, named["literal"] == counts["token"], "left").drop("token")
            .withColumn("place", F.row_number().over(rarest)).where("place = 1")
            .select(F.col("literal").alias("token"), "rule_host", "rule_path", "rule_verdict", "pattern"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with host, path, the host rule that decides (or null) and the verdict.

    All columns of ``pages`` stay; where one has the name of a result, the result gets a "_".
    """
    urls = (pages.select(F.col("url").alias("judged_url")).where("url is not null").distinct()
            .withColumn("host", _ascii_lower(F.regexp_extract("judged_url", _ADDRESS, 1)))
            .withColumn("path", F.regexp_extract("judged_url", _ADDRESS, 2)))
    tokens = urls.withColumn("token", F.explode(_tokens(F.concat("host", "path"))))
    fits_host = ((F.col("host") == F.col("rule_host"))
                 | F.col("host").endswith(F.concat(F.lit("."), "rule_host"))) & F.col("path").startswith(
                     F.col("rule_path"))
    fits_pattern = F.rlike(_ascii_lower(F.concat("host", "path")), F.col("pattern"))
    name = F.concat("rule_host", "rule_path")
    found = (tokens.join(_filed(rules, tokens.select("token")), "token")
             .where(F.when(F.col("pattern").isNull(), fits_host).otherwise(fits_pattern))
             .groupBy("judged_url").agg(
                 F.max_by(F.struct(name.alias("rule"), "rule_verdict"), F.struct(F.length(name), name)).alias("best"),
                 F.count("pattern").alias("patterns")))
    address = F.coalesce("url", F.lit(""))
    judged = (carried(pages, "url").join(found, F.col("url") == F.col("judged_url"), "left")
              .withColumn("host", _ascii_lower(F.regexp_extract(address, _ADDRESS, 1)))
              .withColumn("path", F.regexp_extract(address, _ADDRESS, 2))
              .withColumn("rule", F.col("best.rule"))
              .withColumn("verdict", F.coalesce("best.rule_verdict", F.when(F.col("patterns") > 0, "block"),
                                                F.lit("allow"))))
    return delivered(judged, pages.columns, "host", "path", "rule", "verdict")


def judge_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
