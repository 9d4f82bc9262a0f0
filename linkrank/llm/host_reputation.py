"""URL filter: explicit rules first, then the empirical-Bayes reputation of the host.

A host's share of bad pages is estimated from labelled pages.  Few hosts have many labels,
so each estimate is shrunk: a host towards its registered domain, a domain towards its
public suffix, a suffix towards all pages.  Each step is a beta-binomial model whose prior
has the parent's mean and a strength fitted by the method of moments to how much the
children of that level really differ.  A host is blocked when even the lower bound of its
posterior lies above the tolerated share, so a host without labels of its own or in its
neighbourhood is never blocked by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root

# Second-level names that, before a two-letter country, belong to the public suffix.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("everything", "suffix", "domain", "host")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, from a path on: ``Rule("example.com/en/", "block")``."""

    place: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.place.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _levels(host: Column) -> list[Column]:
    suffix = F.regexp_extract(host, rf"((?:(?:{'|'.join(SECOND_LEVEL)})\.[a-z]{{2}}|[^.]+))$", 1)
    domain = F.regexp_extract(host, rf"([^.]+\.(?:(?:{'|'.join(SECOND_LEVEL)})\.[a-z]{{2}}|[^.]+))$", 1)
    return [F.lit("").alias("everything"), suffix.alias("suffix"), F.when(domain == "", host).otherwise(domain).alias("domain")]


def host_domain(host: Column) -> Column:
    """The registered domain of a host: its public suffix and one name more."""
    return _levels(host)[2]


def _strength(children: DataFrame) -> float:
    """Prior strength, in pages, of a level: ``n, bad, prior`` of its members."""
    n, mean = F.col("n"), F.col("prior")
    row = children.agg(
        F.sum("n").alias("pages"), F.sum(n * n).alias("squares"), F.count(F.lit(1)).alias("members"),
        F.sum(n * F.pow(F.col("bad") / n - mean, 2)).alias("spread"), F.avg(mean * (1 - mean)).alias("noise")).first()
    if not row["pages"] or row["members"] < 2 or not row["noise"]:
        return 1.0
    between = (row["spread"] - (row["members"] - 1) * row["noise"]) / max(row["pages"] - row["squares"] / row["pages"], 1e-9)
    return min(max(row["noise"] / max(between, 1e-9) - 1, 1.0), 1e6)


def host_reputation(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Posterior ``mean`` and ``pages`` (labels plus prior strength) of every name, per level.

    ``outcomes`` holds ``host, bad`` (boolean) of labelled pages; a null outcome is no label.
    """
    checkpoint_root(outcomes.sparkSession)
    hosts = outcomes.where("bad is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
    hosts = hosts.select("*", *_levels(F.col("host"))).checkpoint()
    found: dict[str, DataFrame] = {}
    for parent, level in zip([None, *LEVELS], LEVELS):
        names = [level] if parent is None else [parent, level]
        members = hosts.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if parent is None:
            members, strength = members.withColumn("prior", F.lit(0.5)), 1.0
        else:
            members = members.join(found[parent].select(parent, F.col("mean").alias("prior")), on=parent)
            strength = _strength(members)
        found[level] = members.select(
            level, ((F.col("bad") + F.col("prior") * strength) / (F.col("n") + strength)).alias("mean"),
            (F.col("n") + strength).alias("pages")).checkpoint()
    return found


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], tolerated: float = 0.5,
               deviations: float = 1.645) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, bad_share`` added, or replaced if it has them.

    The longest fitting rule decides (``rule`` names it); otherwise the host is blocked if
    its posterior share of bad pages, less ``deviations`` standard deviations, is above
    ``tolerated``.  Hosts without labels take the posterior of their domain, suffix or of all
    pages.  Null urls and urls without ``://`` have an empty host and path.
    """
    found = host_reputation(outcomes)
    added = ("host", "path", "rule", "verdict", "bad_share")
    rows = pages.select(F.struct(*pages.columns).alias("row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = rows.select("host").distinct().select("host", *_levels(F.col("host")))
    for level in LEVELS:
        hosts = hosts.join(found[level].select(level, F.struct("mean", "pages").alias(f"{level}_known")), on=level, how="left")
    nearest = F.coalesce(*(F.col(f"{level}_known") for level in reversed(LEVELS)))
    hosts = hosts.select(F.col("host").alias("judged"), nearest.alias("posterior")).checkpoint()
    host, path, mean = F.col("host"), F.col("path"), F.col("posterior.mean")
    bound = mean - deviations * F.sqrt(mean * (1 - mean) / (F.col("posterior.pages") + 1))
    rule = F.lit(None).cast("string")
    verdict = F.when(bound > tolerated, "block").otherwise("allow")
    for r in sorted(rules, key=lambda r: len(r.place)):
        rule = F.when(r.fits(host, path), r.place).otherwise(rule)
        verdict = F.when(r.fits(host, path), r.verdict).otherwise(verdict)
    return rows.join(hosts, host == F.col("judged"), "left").select(
        *(F.col("row")[c].alias(c) for c in pages.columns if c not in added),
        "host", "path", rule.alias("rule"), verdict.alias("verdict"), mean.alias("bad_share"))
