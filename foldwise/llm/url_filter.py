"""URL filtering by rules, and by trust that flows along links where no rule fits.

A rule names a host, with all its subdomains, and the start of a path; the longest that fits decides. Hosts
with pages that rules allow are seeds of trust, hosts with blocked pages seeds of distrust, each page adding one. Trust flows
forward over the links between hosts (personalised PageRank); distrust flows backward, since a
host that links to bad hosts is suspect itself. A page without a rule is blocked if its host has more
distrust than trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.exact_dedup import LOWER, UPPER
from foldwise.llm.lineage import settled
from foldwise.sources.tables import read_table

TOLERANCE, DAMPING = 1e-6, 0.85
BROADCAST_BYTES, SALTS = 64 << 20, 32
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""

# (host and path start, verdict) of the standard rules
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty for a null url or one without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as (rule, verdict), null if none fits."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(slash + path))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING) -> DataFrame:
    """(host, trust, distrust) from links (source, target, n) between hosts and seeds (host, trust, distrust).

    Each step hands on `damping` of a host's trust to the hosts it links to, and of its distrust to the hosts that link to it,
    in proportion to the number of links. Links from a host to itself are ignored. Steps are repeated until none reaches a new host
    or adds more than TOLERANCE of what a host has.
    """
    links = links.where("source != target")
    ways = settled(
        links.select(F.lit(True).alias("good"), F.col("source").alias("host"), F.col("target").alias("to"), "n").union(
            links.select(F.lit(False), "target", "source", "n")
        )
    )
    if ways.isEmpty():
        return seeds
    out = ways.groupBy("good", "host").agg(F.sum("n").alias("all"))
    ways = settled(ways.join(out, ["good", "host"]).select("good", "host", "to", (damping * F.col("n") / F.col("all")).alias("part")))
    start = settled(
        seeds.select(F.lit(True).alias("good"), "host", F.col("trust").alias("mass"))
        .union(seeds.select(F.lit(False), "host", "distrust"))
        .where("mass > 0")
    )
    own = start.withColumn("mass", (1 - damping) * F.col("mass"))
    now, moving = own.withColumn("before", F.lit(0.0)), True  # before: the mass one step earlier
    while moving:
        for _ in range(4):
            moved = now.join(ways, ["good", "host"]).select(
                "good", F.col("to").alias("host"), (F.col("mass") * F.col("part")).alias("mass"), (F.col("before") * F.col("part")).alias("before")
            )
            both = own.withColumn("before", F.col("mass")).union(moved)
            now = both.groupBy("good", "host").agg(F.sum("mass").alias("mass"), F.sum("before").alias("before"))
        now = settled(now)
        moving = not now.where(F.col("mass") - F.col("before") > TOLERANCE * F.col("mass")).isEmpty()
    return now.groupBy("host").agg(
        F.sum(F.when(F.col("good"), F.col("mass")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("good"), 0.0).otherwise(F.col("mass"))).alias("distrust"),
    )


def _marked(pages: DataFrame, bad: DataFrame) -> DataFrame:
    """Adds `bad`, null unless the page's host is in bad (a table of one column).

    A short list of hosts goes to every executor. A longer one is joined with each host cut into SALTS slices, so that no task gets all
    pages of a large host.
    """
    bad = settled(bad)
    if (bad.agg(F.sum(F.octet_length("bad") + 64)).first()[0] or 0) <= BROADCAST_BYTES:
        return pages.join(F.broadcast(bad), F.col("host") == F.col("bad"), "left")
    bad = bad.select("bad", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    slice_ = F.pmod(F.xxhash64("id", "path"), F.lit(SALTS)).cast("int")
    return pages.withColumn("slice", slice_).join(bad, (F.col("host") == F.col("bad")) & (F.col("slice") == F.col("salt")), "left")


def judge(df: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: id_col, host, path, rule (null if none fits), verdict (allow or block).

    A null url or one without :// has an empty host and path. Hosts that no seed reaches, such as those without links, are
    allowed. Rows with null html have no links. Repeated rows count as often as they stand. An empty table gives an empty result.
    """
    url = F.col(url_col)
    pages = df.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path")).withColumn("fit", _fitting(rules))
    links = (
        df.select(host_of(url).alias("source"), F.explode(F.regexp_extract_all(html_col, F.lit(LINK), F.lit(1))).alias("target"))
        .groupBy("source", F.translate("target", UPPER, LOWER).alias("target"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    is_ = lambda verdict: F.sum(F.when(F.col("fit.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = pages.where("fit is not null").groupBy("host").agg(is_("allow").alias("trust"), is_("block").alias("distrust"))
    bad = spread(links, seeds).where("distrust > trust").select(F.col("host").alias("bad"))
    verdict = F.coalesce("fit.verdict", F.when(F.col("bad").isNotNull(), F.lit("block")).otherwise(F.lit("allow")))
    return _marked(pages, bad).select(F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))


def pages_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's verdict under the standard rules."""
    return judge(read_table(spark, base, "pages"))
