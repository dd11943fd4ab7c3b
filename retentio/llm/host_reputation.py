"""URL filtering by empirical-Bayes host reputation, with explicit rules on top.

Few hosts have enough judged pages to be rated alone. The rate of bad pages
is therefore shrunk step by step: all pages, suffix, registered domain, host.
At each step a beta prior, whose strength is estimated from how much the
groups differ, is updated with the group's own outcomes.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict, host and path of each rule. A rule covers its host, all subdomains, and paths that start with its own.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Second labels under which a country's sites are registered. The common ones of large countries; elsewhere the last label is the suffix.
SECOND_LABELS = {
    "ar": "com edu gob net org", "au": "asn com edu gov id net org", "br": "com edu gov net org", "cn": "ac com edu gov net org",
    "hk": "com edu gov net org", "id": "ac co go or web", "il": "ac co gov net org", "in": "ac co edu gov net org", "jp": "ac co go ne or",
    "kr": "ac co go ne or", "mx": "com edu gob net org", "my": "com edu gov net org", "nz": "ac co govt net org", "pl": "com edu gov net org",
    "sg": "com edu gov net org", "th": "ac co go in or", "tr": "com edu gov net org", "tw": "com edu gov net org", "ua": "com edu gov net org",
    "uk": "ac co gov ltd me net nhs org plc sch", "za": "ac co gov net org",
}


#: An IPv4 address, or an IPv6 address in brackets.
IP_ADDRESS = r"^[0-9]+(\.[0-9]+){3}$|^\["


def host_name(host: Column) -> Column:
    """A host without its port."""
    return F.regexp_replace(host, ":[0-9]*$", "")


def registered_domain(host: Column) -> Column:
    """The part of a host that its owner registered: one label and the public suffix, without a port. IP addresses stay whole."""
    name = host_name(host)
    suffixes = [f"{label}.{country}" for country, labels in SECOND_LABELS.items() for label in labels.split()]
    last_two = F.substring_index(name, ".", -2)
    domain = F.when(last_two.isin(suffixes), F.substring_index(name, ".", -3)).otherwise(last_two)
    return F.when(name.rlike(IP_ADDRESS), name).otherwise(domain)


def suffix(host: Column) -> Column:
    """The last label of a host. IP addresses form one group."""
    name = host_name(host)
    return F.when(name.rlike(IP_ADDRESS), "ip").otherwise(F.substring_index(name, ".", -1))


def url_host(url: Column) -> Column:
    """Host with A-Z in lower case, or an empty text."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path without query and fragment, or an empty text."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """Struct of text and verdict of the longest rule that fits, or NULL."""
    longest_first = sorted(rules, key=lambda rule: (-len(rule[1] + rule[2]), rule))
    fitting = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in longest_first
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def prior_strength(groups: DataFrame) -> float:
    """Strength of the beta prior over the groups' bad rates, by the method of moments.

    It counts as that many judged pages: high if the groups differ no more
    than chance explains, low if they differ much. `groups` has n and bad.
    """
    total = groups.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    if not total["n"] or not 0 < total["bad"] < total["n"]:
        return 10.0
    rate = total["bad"] / total["n"]
    seen = groups.agg(
        F.count("*").alias("k"), F.sum(F.col("n") ** 2).alias("squares"), F.sum(F.col("n") * (F.col("bad") / F.col("n") - rate) ** 2).alias("spread")
    ).first()
    noise = rate * (1 - rate)
    room = noise * (total["n"] - seen["squares"] / total["n"] - (seen["k"] - 1))
    share = (seen["spread"] - noise * (seen["k"] - 1)) / room if room > 0 else 0.0
    share = min(0.9, max(0.01, share))
    return (1 - share) / share


def host_reputation(pages: DataFrame, outcomes: DataFrame, deviations: float = 1.64) -> DataFrame:
    """host, bad_rate and bad_rate_bound of every host of `pages`.

    `pages` has page_id and host, `outcomes` page_id and bad (boolean). The
    bound is the posterior mean less `deviations` posterior standard
    deviations: the bad rate is above it with about 95 % certainty. Hosts
    without judged pages take over what is known of their domain or suffix.
    """
    judged = outcomes.where(F.col("bad").isNotNull()).groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    hosts = (
        pages.select("page_id", "host")
        .join(judged, "page_id", "left")
        .groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("suffix", suffix(F.col("host")))
        .withColumn("domain", registered_domain(F.col("host")))
    )
    totals = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    rated = hosts.withColumn("prior", F.lit(((totals["bad"] or 0) + 1) / ((totals["n"] or 0) + 2)))
    for level in ("suffix", "domain", "host"):
        groups = hosts.groupBy(level).agg(F.sum("n").alias("level_n"), F.sum("bad").alias("level_bad"))
        strength = prior_strength(groups.where("level_n > 0").select(F.col("level_n").alias("n"), F.col("level_bad").alias("bad")))
        weight = F.col("level_n") + strength
        rated = (
            rated.join(groups, level)
            .withColumn("prior", (F.col("level_bad") + strength * F.col("prior")) / weight)
            .withColumn("weight", weight)
            .drop("level_n", "level_bad")
        )
    deviation = F.sqrt(F.col("prior") * (1 - F.col("prior")) / (F.col("weight") + 1))
    return rated.select("host", F.col("prior").alias("bad_rate"), F.greatest(F.lit(0.0), F.col("prior") - deviations * deviation).alias("bad_rate_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, most_bad: float = 0.3) -> DataFrame:
    """Verdict for every page: its longest matching rule's, else block if the host's bad rate is surely over `most_bad`.

    One row for each row of `pages` (page_id, url). A NULL url or one without
    `://` has an empty host and path; such pages are rated together.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_rate_bound") > most_bad, "block").otherwise("allow")
    return parsed.join(host_reputation(parsed, outcomes), "host").select(
        "page_id", "host", "path", ruled["rule"].alias("rule"),
        F.coalesce(ruled["verdict"], by_host).alias("verdict"), "bad_rate", "bad_rate_bound",
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the URL of every page of `folder`.

    Outcomes come from the labels: the label with a page's number judges it,
    and low quality or toxic counts as bad.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    outcomes = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), outcomes)
