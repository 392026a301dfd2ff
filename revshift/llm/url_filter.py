"""Exact url filters without joins, by cascades of Bloom filters."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revshift.sources.shared import saved
from revshift.sources.tables import read_table

#: Hosts with the start of a path; each holds for subdomains too, and the longest that fits decides.
BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")

_HASHES = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def filter_urls(pages: DataFrame, blocked: Iterable[str] = BLOCKED, allowed: Iterable[str] = ALLOWED, url_column: str = "url") -> DataFrame:
    """Judge every url by listed hosts and paths, such as ``example.net/en/``.

    Adds ``host`` (from the first ``://`` on, in lower case), ``path``, ``rule``
    (the longest listed entry that fits, or null) and ``verdict`` (``block`` or
    ``allow``; a url that no entry fits is allowed). Columns of the same name are
    replaced. An entry fits its host and all subdomains if the url's path starts
    with the entry's, which ends in ``/``. Null urls and those without ``://``
    have an empty host and path.

    Each url has a key for every entry that could fit it. The keys of all pages
    are known, so the two lists become cascades of Bloom filters that are right
    about each of them: see ``cascade``.
    """
    blocked, allowed = sorted(set(blocked)), sorted(set(allowed) - set(blocked))
    if wrong := [x for x in blocked + allowed if not x.endswith("/") or x.startswith("/")]:
        raise ValueError(f"entries are a host and a path that ends in a slash, not {wrong}")
    split = F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), \
        F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    rows = pages.withColumns({"host": F.translate(split[0], _UPPER, _LOWER), "path": split[1]})
    if not blocked + allowed:
        return rows.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    labels = max(x.split("/")[0].count(".") + 1 for x in blocked + allowed)
    depth = max(x.count("/") for x in blocked + allowed)
    keys = candidate_keys(F.col("host"), F.col("path"), labels, depth)
    universe = saved(rows.select(F.explode(keys).alias("key")).distinct())
    on_blocked, on_allowed = cascade(universe, blocked), cascade(universe, allowed)
    rule = F.get(F.filter(keys, lambda key: contains(on_blocked, key) | contains(on_allowed, key)), F.lit(0))
    return rows.withColumn("rule", rule).withColumn("verdict", F.when(contains(on_blocked, F.col("rule")), "block").otherwise("allow"))


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the url of every row of ``pages``."""
    return filter_urls(read_table(spark, source_dir, "pages", ["page_id", "url"])).select("page_id", "host", "path", "rule", "verdict")


def candidate_keys(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Every end of the host with every start of the path that ends in a slash, longest first.

    No entry has more than ``labels`` host labels or ``depth`` slashes, so no
    longer keys are made.
    """
    names, steps = F.split(host, r"\."), F.split(path, "/")
    ends = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda n: F.array_join(F.slice(names, -n, n), "."))
    starts = F.transform(F.sequence(F.lit(0), F.least(F.size(steps) - 1, F.lit(depth))), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    starts = F.transform(F.filter(starts, lambda x, i: i > 0), lambda x: F.concat(x, F.lit("/")))
    keys = F.flatten(F.transform(ends, lambda end: F.transform(starts, lambda start: F.concat(end, start))))
    return F.transform(F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))), asc=False), lambda x: x.key)


def cascade(universe: DataFrame, listed: list[str]) -> list[tuple[int, str]]:
    """Bloom filters that together tell exactly which of the universe's keys are listed.

    The first filter holds the listed keys, the second those others that the
    first lets pass by mistake, the third the listed keys that the second lets
    pass, and so on until no mistake is left. Filters have enough bits to let
    pass about as many keys as they hold. So their size follows the length of
    the list and only the logarithm of the universe, and only they reach the
    driver.
    """
    spark = universe.sparkSession
    if not listed:
        return []
    members = spark.createDataFrame([(x,) for x in listed], "key string")
    others = universe.join(F.broadcast(members), "key", "left_anti")
    inside, outside, filters = members, others, []
    n_inside, n_outside = len(listed), others.count()
    while n_inside:
        bits = 64 * math.ceil(n_inside * max(4.0, 1.5 * math.log2(1 + n_outside / n_inside)) / 64)
        filters.append((bits, _bloom(inside, bits, len(filters))))
        passed = saved(outside.where(_might_hold(filters[-1], len(filters) - 1, F.col("key"))))
        inside, outside, n_inside, n_outside = passed, inside, passed.count(), n_inside
    return filters


def contains(filters: list[tuple[int, str]], key: Column) -> Column:
    """Whether a key of the universe is listed: it is if the first filter that doesn't hold it is an even one."""
    answer = F.lit(len(filters) % 2 == 1)
    for level in reversed(range(len(filters))):
        answer = F.when(_might_hold(filters[level], level, key), answer).otherwise(F.lit(level % 2 == 1))
    return F.coalesce(answer & key.isNotNull(), F.lit(False))


def _spots(key: Column, bits: int, level: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * _HASHES + i)), F.lit(bits)) for i in range(_HASHES)]


def _bloom(keys: DataFrame, bits: int, level: int) -> str:
    """The filter's 64-bit words as text, which Spark turns into one constant array."""
    spots = keys.select(F.explode(F.array(*_spots(F.col("key"), bits, level))).alias("spot"))
    words = spots.groupBy(F.expr("spot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(spot % 64 as int)))").alias("value")).collect()
    filled = {r.word: r.value for r in words}
    return ",".join(str(filled.get(i, 0)) for i in range(bits // 64))


def _might_hold(bloom: tuple[int, str], level: int, key: Column) -> Column:
    bits, words = bloom
    array = F.split(F.lit(words), ",").cast("array<bigint>")
    held = F.lit(True)
    for spot in _spots(key, bits, level):
        held = held & (F.getbit(F.get(array, F.floor(spot / 64).cast("int")), (spot % 64).cast("int")) == 1)
    return held
