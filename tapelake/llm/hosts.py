"""URL filter: allow or block pages by fixed rules and by the reputation of their host.

Reputation is estimated from labelled page outcomes (bad or not) with an
empirical-Bayes hierarchy.  The bad rate of a public suffix is shrunk towards
the overall rate, that of a registered domain towards its suffix, and that of a
host towards its domain, each by a beta-binomial prior.  A host is blocked when
even the lower bound of its posterior bad rate is above the limit, so a host
with few outcomes is judged by its domain and is not blocked on thin evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.functions.columns import stage

#: Outcomes that a prior can weigh at most.
MOST_TRUST = 1000.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first '://' and the next '/', '?', '#' or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to '?', '#' or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of the rules ``(verdict, 'host/path')`` that fits, as struct(rule, verdict), or null.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Label each page as bad (1) or not (0) by its own markup: ``url, bad``.

    A page is bad if its title shouts (repeated exclamation marks) or is a row
    of separated keywords.  Pages without markup give no outcome.
    """
    title = F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1)
    bad = title.contains("!!") | (F.length(title) - F.length(F.replace(title, F.lit("|"), F.lit(""))) >= 3)
    return pages.where(F.col("html").isNotNull()).select("url", bad.cast("int").alias("bad"))


def _shrink(hosts: DataFrame, level: str, parent: str | None, prior: DataFrame | float) -> DataFrame:
    """Posterior beta parameters ``a, b`` and ``mean`` per key of ``level``; its parent's mean is the prior mean.

    The prior's strength is fitted by moments over the keys of the same parent:
    rates that differ more than binomial noise explains mean a weak prior.
    """
    parents = [parent] if parent else []
    keys = hosts.groupBy(level, *parents).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    keys = stage(keys.join(prior, parent) if parent else keys.withColumn("mean", F.lit(prior)))
    noise = F.first(F.col("mean") * (1 - F.col("mean")))
    spread = F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("mean"), 2))
    excess = (spread - F.count("*") * noise) / F.nullif(F.sum("n") - F.count("*"), F.lit(0))
    most = F.greatest(F.lit(2.0), F.least(F.lit(MOST_TRUST), F.sum("n")))  # no more than the outcomes behind it
    strength = F.when(excess > 0, noise / F.when(excess > 0, excess) - 1).otherwise(most)
    fitted = keys.groupBy(*parents).agg(F.least(most, F.greatest(F.lit(2.0), strength)).alias("strength"))
    keys = keys.join(fitted, parent) if parent else keys.withColumn("strength", F.lit(fitted.first()["strength"]))
    a = F.col("bad") + F.col("strength") * F.col("mean")
    b = F.col("n") - F.col("bad") + F.col("strength") * (1 - F.col("mean"))
    return keys.select(level, a.alias("a"), b.alias("b"), (a / (a + b)).alias("mean"))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior bad rate of each host: ``host, bad_rate, lower, upper`` (normal bounds at ``z``).

    ``outcomes`` has ``url`` and ``bad`` (0 or 1); rows with a null in either are
    left out, and so are urls without a host.  Outcomes are summed per host before anything else is shuffled,
    so a host with a large share of all pages is one row afterwards.
    """
    host = url_host(F.col("url"))
    hosts = (
        outcomes.where(F.col("bad").isNotNull() & (host != ""))
        .groupBy(host.alias("host"))
        .agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
        .withColumn("domain", F.substring_index("host", ".", -2))
        .withColumn("suffix", F.substring_index("host", ".", -1))
    )
    hosts = stage(hosts)
    overall = hosts.agg((F.coalesce(F.sum("bad"), F.lit(0)) + 0.5) / (F.coalesce(F.sum("n"), F.lit(0)) + 1.0)).first()[0]
    suffixes = _shrink(hosts, "suffix", None, overall).select("suffix", "mean")
    domains = _shrink(hosts, "domain", "suffix", suffixes).select("domain", "mean")
    posterior = _shrink(hosts, "host", "domain", domains)
    a, b = F.col("a"), F.col("b")
    sd = F.sqrt(a * b / (F.pow(a + b, 2) * (a + b + 1)))
    return posterior.select("host", F.col("mean").alias("bad_rate"), (F.col("mean") - z * sd).alias("lower"), (F.col("mean") + z * sd).alias("upper"))


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: list[tuple[str, str]] = (), max_bad_rate: float = 0.5) -> DataFrame:
    """Add ``host, path, rule, verdict, bad_rate`` to rows that have a ``url``.

    The verdict is that of the longest fitting rule, else 'block' if the lower
    bound of the host's bad rate is above ``max_bad_rate``, else 'allow'; hosts
    without outcomes, and null or malformed urls, are allowed.  Input columns
    with one of the added names are replaced.
    """
    added = {"host", "path", "rule", "verdict", "bad_rate"}
    found = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in added], url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keep = [F.col(f"`{c}`") for c in found.columns]
    found = found.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    known = reputation.select(F.col("host").alias("_host"), F.col("bad_rate"), F.col("lower").alias("_lower"))
    judged = found.join(known, found["host"] == known["_host"], "left")
    learned = F.when(F.coalesce(F.col("_lower") > max_bad_rate, F.lit(False)), "block").otherwise("allow")
    return judged.select(*keep, F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", learned).alias("verdict"), "bad_rate")
