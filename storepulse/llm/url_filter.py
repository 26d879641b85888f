"""URL filtering by host and path rules and by a list of URLs.

Listed URLs form a blocked Bloom filter that most pages fail at once; the few
possible hits meet the list itself in an exact join, which removes the
filter's false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.bloom import bits_of, block_count, block_of, may_hold, word_of
from storepulse.llm.shared import stored

ADDRESS = "://([^/?#]*)([^?#]*)"
#: Host name prefixes that lead to the same site.
SAME_SITE = "^(www|m)\\."


@dataclass(frozen=True)
class Rule:
    """Holds for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark, hash or the end, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def canonical(host: Column, path: Column) -> Column:
    """One spelling for a page's URLs: no scheme, query, fragment, ``www`` or closing slash; null without a host."""
    return F.when(host != "", F.concat(F.regexp_replace(host, SAME_SITE, ""), F.regexp_replace(path, "/+$", "")))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null where none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda x: len(x.host + x.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides.  Without one, a page is blocked when its
    URL is in ``listed`` (column ``url``) in any spelling of the same address.
    A null URL, or one without ``://``, has an empty host and path and is
    allowed.  Repeated rows are judged alike.  ``rules`` are the few that a
    person keeps; long lists belong in ``listed``.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    known = stored(listed.select(canonical(host, path).alias("address")).where("address is not null").distinct(), "listed-urls")
    blocks = block_count(known.count())
    hashed = F.xxhash64("address")
    words = known.groupBy(block_of(hashed, blocks).alias("block")).agg(F.bit_or(word_of(bits_of(hashed))).alias("word"))

    judged = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
        .withColumn("address", F.when(F.col("found").isNull(), canonical(F.col("host"), F.col("path"))))
        .withColumn("hashed", F.when(F.col("address").isNotNull(), hashed))
    )
    tested = may_hold(judged, "hashed", stored(words, "url-filter"), blocks, "may_be_listed")
    result = ["page_id", "host", "path", F.col("found.rule").alias("rule")]
    passed = tested.where(~F.col("may_be_listed")).select(*result, F.coalesce("found.verdict", F.lit("allow")).alias("verdict"))
    hits = tested.where("may_be_listed").join(known.withColumn("listed", F.lit(True)), "address", "left")
    return passed.unionByName(hits.select(*result, F.when(F.col("listed"), "block").otherwise("allow").alias("verdict")))


def with_host_terms(pages: DataFrame, terms: list[str]) -> DataFrame:
    """URLs whose host name has one of ``terms`` as a word, to start a list from."""
    return pages.select("url").where(host_of(F.col("url")).rlike(rf"(^|[.-])({'|'.join(terms)})([.-]|$)"))


def thin_pages(pages: DataFrame, most: int = 1) -> DataFrame:
    """URLs of pages whose ``html`` has at most ``most`` paragraphs, so hardly any text beside their navigation."""
    return pages.where(F.regexp_count(F.lower("html"), F.lit("<p[ >]")) <= most).select("url")
