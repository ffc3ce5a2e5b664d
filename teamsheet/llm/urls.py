"""Judges URLs by host and path rules, then by a list of blocked URLs.

URLs are compared in a canonical form. A Bloom filter of the list, small enough for every task, lets
most URLs pass at once. Only possible hits are joined with the list, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamsheet.llm.bloom import blocks_for, bloom_filter, with_possible

#: (verdict, host and path). A rule holds for the host and its subdomains, and for paths that start with its path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, group), F.lit(""))


def host(url: Column) -> Column:
    """What follows the first :// up to the path, query or fragment, with A-Z folded. Empty if there is none."""
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    return _part(url, 2)


def canonical(url: Column) -> Column:
    """Host without a default port and leading www. or m., path without a final slash, and the query without tracking fields."""
    place = F.regexp_replace(F.regexp_replace(host(url), r":(80|443)$", ""), r"^(www|m)\.", "")
    fields = F.filter(F.split(_part(url, 3), "&"), lambda x: (x != "") & ~x.rlike(r"^(utm_[a-z]+|ref|gclid|fbclid)="))
    query = F.array_join(F.array_sort(fields), "&")
    whole = F.concat(place, F.regexp_replace(path(url), r"/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(place != "", whole)


def matching_rule(url_host: Column, url_path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """(verdict, rule) of the longest rule that holds, else null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        holds = ((url_host == rule_host) | url_host.endswith(f".{rule_host}")) & url_path.startswith(slash + rest)
        found = F.when(holds, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def judged_urls(pages: DataFrame, blocked: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, listed) for every row of ``pages`` (page_id, url).

    The longest matching rule decides. Without one, URLs on the list ``blocked`` (url) are blocked and
    all others allowed. A null url, or one without ://, has an empty host and path and is allowed.
    """
    entries = blocked.select(canonical(F.col("url")).alias("entry")).where("entry is not null").distinct()
    urls = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), canonical(F.col("url")).alias("canonical"))
    size = blocks_for(entries.count())
    possible = with_possible(urls, "canonical", bloom_filter(entries, "entry", size), "possible", size)
    absent = possible.where("not possible").withColumn("listed", F.lit(False))
    looked_up = possible.where("possible").join(entries, F.col("canonical") == F.col("entry"), "left")
    both = absent.unionByName(looked_up.withColumn("listed", F.col("entry").isNotNull()).drop("entry"))
    both = both.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return both.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_list).alias("verdict"), "listed")
