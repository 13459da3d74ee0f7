"""Judging URLs by a short list of rules and a long list of bad pages.

Rules name a host (with its subdomains) and the start of a path; the longest
rule that fits decides. For other URLs the list of bad pages decides. It may
be as long as the corpus: a blocked Bloom filter of its canonical URLs lets
through only possible hits, which an exact join on the canonical URL then
confirms, so no false positive stays. The filter has a fixed largest size and
is the only thing broadcast. Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbooks.llm.bloom import with_possible

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, with A-Z
    lower-cased; empty for null and for text without ``://``."""
    return F.translate(F.regexp_extract(_rest(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path, without query and fragment; empty like the host."""
    return F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1)


def canonical(host: Column, path: Column) -> Column:
    """One spelling for a page: no scheme, ``www.`` or ``m.``, port, query,
    fragment or final slashes."""
    return F.concat(F.regexp_replace(host, "^(www|m)\\.|:[0-9]*$", ""), F.regexp_replace(path, "/+$", ""))


def _rule_of(rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, says in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = name.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, F.lit(name)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict, listed`` for every row of
    ``pages`` (page_id, url).

    ``rules`` are (``host/path``, verdict) pairs, a short configuration list.
    Where none fits, ``rule`` is null and the verdict is ``block`` for pages
    whose canonical URL is among the ``url`` column of ``listed`` and
    ``allow`` for all others, null and malformed URLs too. Repeated rows are
    each judged; other columns are not read.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rule, verdict = _rule_of(rules)
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = split.withColumns({"rule": rule, "verdict": verdict, "key": canonical(F.col("host"), F.col("path"))})
    keys = listed.select(canonical(host, path).alias("key")).where("key <> ''")
    tested = with_possible(judged, keys, "key")
    names = ["page_id", "host", "path", "rule", "verdict"]
    hits = tested.where("possible").join(keys.distinct().withColumn("found", F.lit(True)), "key", "left")
    hits = hits.select(*names, F.coalesce("found", F.lit(False)).alias("listed"))
    out = hits.unionByName(tested.where("not possible").select(*names, F.lit(False).alias("listed")))
    return out.withColumn("verdict", F.coalesce("verdict", F.when(F.col("listed"), "block").otherwise("allow")))
