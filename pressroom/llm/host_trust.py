"""URL filtering: rules for hosts and paths, and trust that spreads over the graph of hosts.

A rule names a host, a path and a verdict. It fits urls of that host and its subdomains whose
path starts with the rule's path, and the longest fitting rule decides. For urls without a rule
the host decides: pages that rules allow seed trust, pages that they block seed distrust. Trust
follows links, since good hosts link to good ones; distrust follows them backwards, from a
blocked host to those that link to it. Both are personalised PageRanks over host edges. Subdomains
are joined with the domain above them in both directions, and that one with the next, up to the
domain that someone registered, whether or not the domains between have pages. Suffixes under which
strangers register their domains, such as ``co.uk``, join nobody. Pages without a rule lend their host a
little trust, so a host falls only if blocked pages, its own or its neighbours', weigh more.

Defined results: a url that is null or has no ``://`` has an empty host and path; a host without
any distrust is allowed; null pages have no links. IPv4 addresses, and names longer than the 253
characters that a host name can have, have no domains above them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.llm.storage import settle


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
         Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))

#: Suffixes of two labels under which anyone can register a domain; single labels always are such.
PUBLIC_SUFFIXES = (
    "ac.jp", "ac.nz", "ac.uk", "ac.za", "blogspot.com", "co.id", "co.il", "co.in", "co.jp", "co.ke", "co.kr", "co.nz",
    "co.th", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.co", "com.hk", "com.mx", "com.my", "com.ng",
    "com.pe", "com.ph", "com.pk", "com.pl", "com.sa", "com.sg", "com.tr", "com.tw", "com.ua", "com.vn", "edu.au",
    "edu.cn", "github.io", "gitlab.io", "go.jp", "gov.au", "gov.br", "gov.cn", "gov.in", "gov.uk", "herokuapp.com",
    "ltd.uk", "me.uk", "ne.jp", "net.au", "net.br", "net.cn", "net.nz", "netlify.app", "nhs.uk", "or.jp", "or.kr",
    "org.au", "org.br", "org.cn", "org.nz", "org.uk", "org.za", "pages.dev", "plc.uk", "sch.uk", "vercel.app",
    "web.app", "wordpress.com")

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _plain(host: Column) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the fitting ``rule`` and its verdict (``ruled``)."""
    url = F.coalesce("url", F.lit(""))
    host, path = F.col("host"), F.col("path")
    rule = ruled = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):  # the longest comes last and so is asked first
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        rule, ruled = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(ruled)
    return (pages.select("page_id", _plain(F.regexp_extract(url, _URL, 1)).alias("host"),
                         F.regexp_extract(url, _URL, 2).alias("path"))
            .select("page_id", "host", "path", rule.alias("rule"), ruled.alias("ruled")))


def host_edges(pages: DataFrame, suffixes: tuple[str, ...] = PUBLIC_SUFFIXES) -> DataFrame:
    """``src``, ``dst`` and ``n``: links between hosts, and domains joined with their subdomains
    unless they are among the public ``suffixes``."""
    hosts = pages.select(_plain(F.regexp_extract(F.coalesce("url", F.lit("")), _URL, 1)).alias("src"),
                         F.coalesce("html", F.lit("")).alias("html"))
    links = (hosts.select("src", F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("dst"))
             .select("src", _plain(F.col("dst")).alias("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    names = hosts.select("src").distinct().unionByName(links.select(F.col("dst").alias("src"))).distinct()
    # Every domain on the way up, from the host itself to the one of two labels.
    chain = F.expr("transform(sequence(1, size(labels) - 1), i -> array_join(slice(labels, i, size(labels)), '.'))")
    above = (names.where(r"length(src) <= 253 and src rlike '^[^.]+\\.[^.]+\\.' and not src rlike '^[0-9.]+(:[0-9]*)?$'")
             .select(F.split("src", r"\.").alias("labels")).select(chain.alias("up"))
             .select(F.explode(F.expr("arrays_zip(slice(up, 1, size(up) - 1), slice(up, 2, size(up) - 1))")).alias("step"))
             .select(F.col("step")["0"].alias("src"), F.col("step")["1"].alias("dst"), F.lit(1).cast("long").alias("n"))
             .where(~F.col("dst").isin(*suffixes)).distinct())
    both = above.unionByName(above.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n"))
    return (links.unionByName(both).where("src <> dst and src <> '' and dst <> ''")
            .groupBy("src", "dst").agg(F.sum("n").alias("n")))


def spread(seeds: DataFrame, edges: DataFrame, rounds: int = 8, damping: float = 0.85) -> DataFrame:
    """``kind``, ``host`` and ``mass`` after personalised PageRank from ``seeds`` (same columns)
    over ``edges`` (``kind``, ``src``, ``dst``, ``n``), each kind over its own edges."""
    out = edges.groupBy("kind", "src").agg(F.sum("n").alias("total"))
    shares = settle(edges.join(out, ["kind", "src"]).select(
        "kind", "src", "dst", (F.col("n") / F.col("total") * damping).alias("share")), "host-shares")
    start = settle(seeds.select("kind", "host", (F.col("mass") * (1 - damping)).alias("mass")), "host-seeds")
    now = start
    for _ in range(rounds):
        moved = (now.withColumnRenamed("host", "src").join(shares, ["kind", "src"])
                 .select("kind", F.col("dst").alias("host"), (F.col("mass") * F.col("share")).alias("mass")))
        now = start.unionByName(moved).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
    return settle(now, "host-mass")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, unruled_trust: float = 0.25,
               suffixes: tuple[str, ...] = PUBLIC_SUFFIXES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of every page.

    ``unruled_trust`` is the trust that a page without a rule gives its host; an allowed page gives 1.
    """
    urls = split_urls(pages, rules)
    per_host = urls.groupBy("host").agg(
        (F.count_if(F.col("ruled") == "allow") + unruled_trust * F.count_if(F.col("ruled").isNull())).alias("trust"),
        F.count_if(F.col("ruled") == "block").cast("double").alias("distrust"))
    seeds = (per_host.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "mass")).where("mass > 0"))
    edges = settle(host_edges(pages, suffixes), "host-edges")
    both = edges.select(F.lit("trust").alias("kind"), "src", "dst", "n").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "n"))
    fallen = (spread(seeds, both).groupBy("host")
              .agg(F.sum(F.when(F.col("kind") == "distrust", F.col("mass")).otherwise(-F.col("mass"))).alias("excess"))
              .where("excess > 0").select(F.col("host").alias("fallen")))
    return urls.join(fallen, F.col("host") == F.col("fallen"), "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("fallen").isNotNull(), "block").otherwise("allow")).alias("verdict"))
