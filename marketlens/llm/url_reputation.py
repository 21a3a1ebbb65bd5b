"""URL filter: hand-kept rules first, then the reputation of the page's host.

Few pages of a host are labelled, so a host's share of good pages is uncertain. It is drawn towards that of
its registered domain, this towards its suffix, and this towards all pages. How strongly follows from how
much the shares differ between groups beyond chance. A host is blocked if its share of good pages, with the
given certainty, lies below the limit. Everything runs as built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict and prefix, written as host and path.
Rule = tuple[str, str]

#: Rules for pages of known quality, whatever the reputation of their hosts.
RULES: tuple[Rule, ...] = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

#: Second-level names under which each country registers domains, from the list at publicsuffix.org.
COUNTRY_SUFFIXES = {
    "ae": "ac co gov mil net org sch",
    "ar": "com edu gob gov int mil net org tur",
    "at": "ac co gv or",
    "au": "asn com edu gov id net org",
    "bd": "ac com edu gov info mil net org",
    "br": "adv art blog com eco edu gov ind jus leg mil net org tv",
    "cn": "ac com edu gov mil net org",
    "co": "com edu gov mil net nom org",
    "cy": "ac com gov net org",
    "ec": "com edu fin gob gov info med mil net org",
    "eg": "com edu gov mil net org sci",
    "es": "com edu gob nom org",
    "fr": "asso com gouv nom prd tm",
    "gh": "com edu gov mil org",
    "gr": "com edu gov net org",
    "hk": "com edu gov idv net org",
    "hu": "co info org",
    "id": "ac biz co desa go mil my net or sch web",
    "il": "ac co gov idf k12 muni net org",
    "in": "ac co edu firm gen gov ind mil net nic org res",
    "it": "edu gov",
    "jp": "ac ad co ed go gr lg ne or",
    "ke": "ac co go info me mobi ne or sc",
    "kr": "ac co es go hs kg mil ms ne or pe re sc",
    "lk": "ac com edu gov net org sch",
    "mx": "com edu gob net org",
    "my": "biz com edu gov mil name net org",
    "ng": "com edu gov mil mobi name net org sch",
    "np": "com edu gov mil net org",
    "nz": "ac co cri geek gen govt health iwi kiwi maori mil net org parliament school",
    "pe": "com edu gob mil net nom org",
    "ph": "com edu gov mil net ngo org",
    "pk": "biz com edu fam gob gok gop gos gov net org web",
    "pl": "biz com edu gov info net org waw",
    "pt": "com edu gov int net nome org publ",
    "ro": "com info nom org store www",
    "sa": "com edu gov med net org pub sch",
    "sg": "com edu gov net org",
    "th": "ac co go in mi net or",
    "tr": "av bel biz com dr edu gen gov info k12 mil name net org pol tel tv web",
    "tw": "club com edu gov idv mil net org",
    "tz": "ac co go me mil ne or sc",
    "ua": "com edu gov in kiev kyiv net org",
    "ug": "ac co com go ne or org sc",
    "uk": "ac co gov ltd me net nhs org plc police sch",
    "uy": "com edu gub mil net org",
    "ve": "co com edu gob gov info mil net org web",
    "vn": "ac com edu gov health info int name net org",
    "za": "ac co edu gov law mil net nom org school web",
}
#: Domains that give each customer a name of their own.
SHARED_DOMAINS = "blogspot.com github.io gitlab.io herokuapp.com netlify.app pages.dev vercel.app web.app wordpress.com"
#: Suffixes of several labels; any other suffix is a host's last label.
SUFFIXES = frozenset(f"{name}.{country}" for country, names in COUNTRY_SUFFIXES.items() for name in names.split()) | frozenset(SHARED_DOMAINS.split())


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The verdict and prefix of the longest rule that fits: its host or a subdomain, and the path's start."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, prefix in sorted(rules, key=lambda rule: len(rule[1])):
        rule_host, slash, rest = prefix.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(prefix).alias("rule"))).otherwise(found)
    return found


def _last_labels(host: Column, n: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.array_join(F.slice(labels, -F.least(F.size(labels), n), n), ".")


def suffix_labels(host: Column, suffixes: Collection[str]) -> Column:
    """How many labels the host's suffix has: those of the longest of ``suffixes`` that it ends in, else one."""
    found = F.lit(1)
    for n in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        listed = sorted(suffix for suffix in suffixes if suffix.count(".") + 1 == n)
        found = F.when(_last_labels(host, F.lit(n)).isin(listed), n).otherwise(found)
    return found


def _strength(groups: DataFrame, name: str) -> DataFrame:
    """One row: how many pages of its parent's share a group starts with, by the method of moments.

    With shares that differ no more than chance would have it, a group weighs little against its parent.
    """
    filled = groups.where("n > 0")
    total = filled.agg(
        F.sum("n").alias("all"),
        F.sum("good").alias("g"),
        F.count("*").alias("k"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.try_divide(F.col("good") * F.col("good"), "n")).alias("gg"),
    )
    mean = F.try_divide("g", "all")
    spread = F.try_divide(F.col("gg") - F.col("g") * mean, mean * (1 - mean)) - (F.col("k") - 1)
    room = F.col("all") - F.try_divide("squares", "all") - (F.col("k") - 1)
    between = F.greatest(F.when(room > 0, F.try_divide(spread, room)), F.lit(0.001))
    return total.select(F.greatest(1 / F.coalesce(between, F.lit(0.1)) - 1, F.lit(1.0)).alias(name))


def host_reputation(pages: DataFrame, certainty: float = 1.645, suffixes: Collection[str] = SUFFIXES) -> DataFrame:
    """Reputation of each host in ``pages(host, good)``, where ``good`` is 1, 0 or null if not labelled.

    Returns ``host``, ``n_labelled``, ``share`` (the expected share of good pages) and ``upper``, its bound
    at ``certainty`` standard deviations. Without any labels every host has the share one half. A registered
    domain is one label more than its suffix, which is one of ``suffixes`` or the last label.
    """
    hosts = pages.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    n_labels = suffix_labels(F.col("host"), suffixes)
    hosts = hosts.withColumns({"domain": _last_labels(F.col("host"), n_labels + 1), "suffix": _last_labels(F.col("host"), n_labels)})
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = suffixes.agg(((F.sum("good") + 0.5) / (F.sum("n") + 1)).alias("overall"))
    one_row = [overall, _strength(suffixes, "m3"), _strength(domains, "m2"), _strength(hosts, "m1")]
    constants = reduce(lambda a, b: a.join(F.broadcast(b)), one_row)

    # A group's own pages are left out of its parent's share, or one page would count at every level.
    suffixes = suffixes.join(F.broadcast(constants)).withColumnsRenamed({"n": "n3", "good": "good3"})
    prior = (F.col("good3") - F.col("good") + F.col("m3") * F.col("overall")) / (F.col("n3") - F.col("n") + F.col("m3"))
    domains = domains.join(suffixes, "suffix").select(
        "domain", "m1", "m2", F.col("n").alias("n2"), F.col("good").alias("good2"), prior.alias("by_suffix")
    )
    prior = (F.col("good2") - F.col("good") + F.col("m2") * F.col("by_suffix")) / (F.col("n2") - F.col("n") + F.col("m2"))
    hosts = hosts.join(domains, "domain").withColumn("by_domain", prior)
    share = (F.col("good") + F.col("m1") * F.col("by_domain")) / (F.col("n") + F.col("m1"))
    deviation = F.sqrt(share * (1 - share) / (F.col("n") + F.col("m1") + 1))
    return hosts.select(
        "host", F.col("n").alias("n_labelled"), share.alias("share"), (share + certainty * deviation).alias("upper")
    )


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, least_share: float = 0.5) -> DataFrame:
    """Judge each row of ``pages(page_id, url, good)``: by the longest rule that fits, else by reputation.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and the host's
    ``share`` of good pages. A missing url, or one without ``://``, has an empty host, which has a reputation
    like any other. Repeated rows are judged alike; other columns are ignored.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "good")
    known = host_reputation(parts.select("host", "good"))
    judged = parts.drop("good").join(known, "host").withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("upper") < least_share, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_host).alias("verdict"), "share"
    )


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Judge the url of every row of ``pages``.

    A page's address ends in the number of the document it shows, so it is good if that document is labelled
    as good and not toxic.
    """
    source = source.rstrip("/")
    pages = spark.read.parquet(f"{source}/pages.parquet").select("page_id", "url")
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]{1,18})(\.html)?/?$", 1)
    pages = pages.withColumn("shown", F.when(number != "", number).cast("long"))
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")
    labels = spark.read.parquet(f"{source}/labels.parquet").select(F.col("doc_id").alias("shown"), good.alias("good"))
    return judge_urls(pages.join(labels, "shown", "left"))
