"""URL filtering by host reputation, with fixed rules on top.

Pages that a rule decides are the labelled outcomes. From them each suffix,
registered domain and host gets a beta-binomial estimate of its share of
blocked pages, shrunk toward the level above; how strongly is fitted per level
from how much the groups really differ. A page is blocked when even the lower
posterior bound of its host's share is high.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainer.functions.columns import small_side
from retainer.llm.storage import stored
from retainer.llm.words import lower_ascii


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


#: Suffixes of two labels, below which domains are registered.
LONG_SUFFIXES = ("ac.uk", "co.uk", "org.uk", "com.au", "com.br", "co.jp", "co.nz", "co.in")
LEVELS = ("suffix", "domain", "host")


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): host with A-Z in lower case; both empty for a null url or one without ://"""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(length, rule, verdict) of the longest rule that fits, or null.

    A rule fits its host and all subdomains when the path starts with its path.
    """
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"),
                            F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in rules]
    return F.array_max(F.array(*fits))


def _levels(host: Column) -> dict[str, Column]:
    labels = F.split(host, r"\.")
    last_two = F.array_join(F.slice(labels, -2, 2), ".")
    long = (F.size(labels) > 2) & last_two.isin(*LONG_SUFFIXES)
    return {"suffix": F.when(long, last_two).otherwise(F.element_at(labels, -1)),
            "domain": F.when(F.size(labels) < 2, host)
            .otherwise(F.array_join(F.slice(labels, F.when(long, -3).otherwise(-2),
                                            F.when(long, 3).otherwise(2)), "."))}


def _prior_strength(groups: DataFrame) -> float:
    """Pseudo-count of the prior, by moments of (n, bad, prior), one row per group.

    The groups' shares vary by chance and by real differences; the larger the
    latter, the weaker the prior. Between 1 and 1000.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    row = groups.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) / F.col("n")).alias("seen"),
        F.sum(spread).alias("chance"), F.sum(spread * (F.col("n") - 1)).alias("real")).first()
    if not row.real or row.seen is None:
        return 1000.0
    correlation = (row.seen - row.chance) / row.real
    return min(1000.0, max(1.0, 1 / correlation - 1)) if correlation > 0 else 1000.0


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior of each host's share of bad pages, from (host, suffix, domain, n, bad).

    ``n`` may be 0, so every host gets its estimate. Returns host, bad_share and its
    variance, which includes what is uncertain about the levels above.
    """
    total = outcomes.agg(F.sum("bad"), F.sum("n")).first()
    n = (total[1] or 0) + 2
    share = ((total[0] or 0) + 1) / n
    known = outcomes.withColumns({"prior": F.lit(share), "above": F.lit(share * (1 - share) / (n + 1))})
    for level in LEVELS:
        groups = stored(known.groupBy(level).agg(
            F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.first("prior").alias("prior"),
            F.first("above").alias("above")), f"{level}-outcomes")
        strength = _prior_strength(groups.filter("n > 0"))
        weight = F.col("n") + strength
        mean = (F.col("bad") + strength * F.col("prior")) / weight
        posterior = (groups.withColumn("mean", mean)
                     .select(level, F.col("mean").alias("prior"),
                             (F.col("mean") * (1 - F.col("mean")) / (weight + 1)
                              + F.pow(strength / weight, 2) * F.col("above")).alias("above")))
        known = known.drop("prior", "above").join(posterior, level)
    return known.select("host", F.col("prior").alias("bad_share"), F.col("above").alias("variance"))


def judge_urls(pages: DataFrame, rules: list[Rule], bound: float = 0.5, deviations: float = 2.0) -> DataFrame:
    """A verdict for each page: its rule's, else its host's reputation.

    ``pages`` has page_id and url; other columns are ignored. A host is blocked
    when the mean of its posterior, less ``deviations`` standard deviations, is over
    ``bound``. Returns page_id, host, path, rule, verdict and bad_share. Null and
    malformed urls have empty host and path and share that host's reputation;
    repeated rows stay.
    """
    host, path = url_parts(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)))
    blocked = F.when(F.col("match.verdict") == "block", 1).otherwise(0)
    outcomes = stored(judged.groupBy("host").agg(F.count("match").alias("n"), F.sum(blocked).alias("bad"))
                      .withColumns(_levels(F.col("host"))), "host-outcomes")
    reputation = stored(host_reputation(outcomes), "host-reputation")
    lower = F.col("bad_share") - deviations * F.sqrt("variance")
    by_host = F.when(lower > bound, "block").otherwise("allow")
    return (judged.join(small_side(reputation), "host")
            .select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", by_host).alias("verdict"), "bad_share"))
