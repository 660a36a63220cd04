"""Decide for each URL whether a list of host and path rules blocks it.

A rule names a host and the start of a path; it covers all subdomains, and the longest rule
that fits a URL decides. Every URL yields the few canonical keys that could be listed: each
suffix of its host with each directory of its path. A blocked Bloom filter of the listed keys
lets only possible hits through to an exact hash join, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mendframe.operators.reconcile import HOT_KEY_ROWS, salted_join

BITS_PER_KEY = 4
KEYS_PER_WORD = 4
# The filter takes at most 512 KB; a longer list only lets more false positives through to the join.
MOST_WORDS = 1 << 16


def host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_keys(host: Column, path: Column, labels: int, steps: int) -> Column:
    """Every key under which a rule for this URL can be listed: host suffixes, each with path starts that end in ``/``.

    No rule has more than ``labels`` host labels or ``steps`` slashes, so longer keys are left out.
    """
    names, parts = F.split(host, r"\."), F.split(path, "/")
    first = F.greatest(F.lit(1), F.size(names) - labels + 1)
    hosts = F.transform(F.sequence(first, F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    lengths = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.least(F.size(parts) - 1, F.lit(steps)))).otherwise(F.array().cast("array<int>"))
    starts = F.transform(lengths, lambda n: F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/")))
    return F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p)))))


def filter_word(key: Column, words: int) -> Column:
    """The one 64-bit word of the filter that holds all of a key's bits."""
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int")


def filter_bits(key: Column) -> Column:
    """The key's bits within its word."""
    digest = F.xxhash64(key, F.lit("bits"))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(digest, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(BITS_PER_KEY)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_filter(rules: DataFrame, words: int) -> DataFrame:
    """The filter as a single row: an array of ``words`` 64-bit words."""
    set_bits = rules.groupBy(filter_word(F.col("rule"), words).alias("word")).agg(F.bit_or(filter_bits(F.col("rule"))).alias("bits"))
    every = rules.sparkSession.range(words).select(F.col("id").cast("int").alias("word")).join(set_bits, "word", "left")
    ordered = F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return every.agg(F.transform(ordered, lambda w: w.bits).alias("filter"))


def judge_urls(pages: DataFrame, rules: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per page (``page_id``, ``url``): ``host``, ``path``, the deciding ``rule`` or null, and ``verdict``.

    ``rules`` holds ``rule`` (a host and a path start that ends in ``/``, such as
    ``example.com/de/``) and ``verdict`` (``allow`` or ``block``). A URL that no rule fits is
    not listed and is allowed; so are null URLs and those without ``://``, whose host and path
    are empty. Each distinct URL is looked up once, however many rows repeat it; the rows of a
    URL that at least ``hot_rows`` rows share are spread over several tasks, null ones included.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    labels = F.size(F.split(F.substring_index("rule", "/", 1), r"\."))
    listed = rules.agg(F.count("rule"), F.coalesce(F.max(labels), F.lit(1)), F.coalesce(F.max(F.size(F.split("rule", "/")) - 1), F.lit(1))).first()
    size = min(max(1, listed[0] // KEYS_PER_WORD), MOST_WORDS)
    held = bloom_filter(rules, size).scalar()
    urls = pages.select("url").distinct()
    parsed = urls.select("url", listed_keys(host(F.col("url")), path(F.col("url")), *listed[1:]).alias("keys"))
    keys = parsed.select("url", F.explode("keys").alias("rule"))
    bits = filter_bits(F.col("rule"))
    present = F.get(held, filter_word(F.col("rule"), size))
    possible = keys.where(present.bitwiseAND(bits) == bits)
    hits = possible.join(rules, "rule").groupBy("url").agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("hit"))
    judged = salted_join(pages, hits, "url", "left", hot_rows)
    return judged.select(
        "page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
        F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit("allow")).alias("verdict"),
    )
