"""Judging page addresses by explicit rules and by the reputation of their hosts.

Reputation is empirical Bayes: the share of good pages of a host is shrunk
towards that of its registered domain, the domain's towards its suffix, and the
suffix's towards all pages. Each level's prior is a beta distribution whose
strength is estimated from how much the groups of that level really differ. A
host is allowed when the lower posterior bound of its share is high enough, so
a few bad pages of a hardly known host do not condemn it, and no labels at all
leave the judgement to the levels above.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.session import new_scratch_path
from fleetgrid.sources.sinks import write_table

# Second-level labels under which the registries of countries hand out names, as in example.co.uk.
SHARED_LABELS = ("ac", "co", "com", "ed", "edu", "gen", "go", "gob", "gouv", "gov", "gv", "id", "ltd", "me", "mil", "ne",
                 "net", "nom", "or", "org", "plc", "sch", "web")
# Domains that give every customer a name of their own.
SHARED_DOMAINS = ("appspot.com", "azurewebsites.net", "blogspot.com", "github.io", "gitlab.io", "herokuapp.com", "netlify.app",
                  "pages.dev", "tumblr.com", "vercel.app", "web.app", "weebly.com", "wixsite.com", "wordpress.com")
LEVELS = ("suffix", "domain", "host")
MAX_STRENGTH = 1000.0


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _with_levels(df: DataFrame) -> DataFrame:
    parts = F.split("host", r"\.")
    registry = (F.length(F.element_at(parts, -1)) == 2) & \
        F.element_at(F.concat(F.array(F.lit("")), parts), -2).isin(*SHARED_LABELS)
    shared = (F.size(parts) > 2) & (registry | F.substring_index("host", ".", -2).isin(*SHARED_DOMAINS))
    return (df.withColumn("suffix", F.when(shared, F.substring_index("host", ".", -2))
                          .otherwise(F.substring_index("host", ".", -1)))
            .withColumn("domain", F.when(shared, F.substring_index("host", ".", -3))
                        .otherwise(F.substring_index("host", ".", -2))))


def host_reputation(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Posterior mean and strength of every suffix, domain and host.

    ``outcomes`` has ``host`` and ``good`` (1 or 0; nulls are ignored). The
    table under each level has the level's name, ``mean`` and ``strength``
    (prior strength plus the number of outcomes).
    """
    hosts = _with_levels(outcomes.filter("good is not null").groupBy("host")
                         .agg(F.sum("good").cast("double").alias("good"), F.count("*").alias("n")))
    hosts = write_table(hosts, new_scratch_path(outcomes.sparkSession, "host-outcomes"))
    total = hosts.agg(F.sum("good").alias("g"), F.sum("n").alias("n")).first()
    overall = (total.g + 1) / (total.n + 2) if total.n else 0.5
    tables, above = {}, None
    for level in LEVELS:
        keys = [level] if above is None else [level, above]
        groups = hosts.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        if above is None:
            groups = groups.withColumn("prior", F.lit(overall))
        else:
            groups = groups.join(tables[above].select(above, F.col("mean").alias("prior")), above)
        # Spread between groups beyond what chance explains gives the prior's strength.
        m = groups.select(F.sum("n").alias("n"), F.count("*").alias("groups"),
                          F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("prior"), 2)).alias("spread"),
                          F.sum(F.col("prior") * (1 - F.col("prior"))).alias("chance")).first()
        strength = MAX_STRENGTH
        if m.groups and m.spread > m.chance and m.n > m.groups:
            between = (m.spread - m.chance) / (m.n - m.groups)
            strength = min(MAX_STRENGTH, max(1.0, (m.chance / m.groups) / between - 1))
        tables[level] = groups.select(
            level, ((F.col("good") + strength * F.col("prior")) / (F.col("n") + strength)).alias("mean"),
            (F.col("n") + strength).alias("strength"))
        above = level
    return tables | {"all": overall}


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]],
                least_share: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """A verdict for every page.

    ``rules`` are pairs of a pattern ``host/path`` and ``allow`` or ``block``. A
    rule fits its host and all subdomains when the address's path starts with
    the rule's; the longest fitting rule decides. Other pages are allowed when
    the share of good pages of their host is at least ``least_share`` with the
    certainty that ``deviations`` standard deviations give. Hosts without
    outcomes take the mean of their domain, suffix or all pages. Null addresses
    and those without ``://`` have an empty host and path. One row per row of
    ``pages``: ``page_id, host, path, rule, verdict, good_share, bound``.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ranked = sorted(rules, key=lambda r: -len(r[0]))

    def fits(pattern: str) -> Column:
        host, _, path = pattern.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)

    def first(choose) -> Column:
        return F.coalesce(F.lit(None).cast("string"), *[F.when(fits(r[0]), F.lit(choose(r))) for r in ranked])

    known = host_reputation(outcomes)
    hosts = reduce(lambda df, level: df.join(
        known[level].select(level, F.struct("mean", "strength").alias(f"{level}_known")), level, "left"),
        LEVELS, _with_levels(split.select("host").distinct()))
    best = F.coalesce("host_known", "domain_known", "suffix_known",
                      F.struct(F.lit(known["all"]).alias("mean"), F.lit(MAX_STRENGTH).alias("strength")))
    # With the hosts in a table of their own, Spark can split a host that has a large share of all pages.
    hosts = write_table(hosts.select("host", best.alias("best")), new_scratch_path(pages.sparkSession, "host-reputation"))
    bound = F.expr(f"best.mean - {deviations} * sqrt(best.mean * (1 - best.mean) / (best.strength + 1))")
    return (split.join(hosts, "host").withColumn("bound", bound)
            .select("page_id", "host", "path", first(lambda r: r[0]).alias("rule"),
                    F.coalesce(first(lambda r: r[1]), F.when(F.col("bound") >= least_share, "allow").otherwise("block"))
                    .alias("verdict"), F.col("best.mean").alias("good_share"), "bound"))
