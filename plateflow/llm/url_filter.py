"""URL verdicts from host and path rules, kept as a cascade of Bloom filters.

The first filter holds the listed keys; the next holds the keys of the corpus that the first
takes for listed by mistake; the next the listed keys that the second takes for mistakes, and so
on until none is left. As every key of the corpus took part, the answers for them are exact,
although the filters need only a few bits for each listed key and no join with the list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.scratch import saved
from plateflow.sources.tables import read_source

#: Host and path rules of the default list: the action for a host with its subdomains and a path's start.
DEFAULT_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
HASHES = 4
BITS_PER_KEY = 12
#: Largest filter that is sent to tasks, in bytes: enough for 40 million listed keys.
MAX_FILTER_BYTES = 64 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> list[Column]:
    """The rule strings that could fit a URL, one for each shape ``(host labels, path length)``.

    A shape that the URL is too short for gives null.
    """
    labels = F.split(host, r"\.", -1)

    def key(count: int, length: int) -> Column:
        long_enough = (F.size(labels) >= count) & (F.length(path) >= length) & (host != "")
        return F.when(long_enough, F.concat(F.substring_index(host, ".", -count), F.substring(path, 1, length)))
    return [key(count, length) for count, length in shapes]


class BloomFilter:
    """A Bloom filter in plain Spark functions; its bits are one binary value, seven to a byte."""

    def __init__(self, keys: DataFrame, count: int, level: int):
        """Of the column ``key`` of ``keys``, which has about ``count`` distinct values."""
        self.level, size = level, count * BITS_PER_KEY // 7 + 1
        if size > MAX_FILTER_BYTES:
            raise ValueError(f"{count} listed keys need a filter larger than {MAX_FILTER_BYTES} bytes; "
                             "split the rule list and apply its parts one after the other")
        self.size = size * 7
        bit = F.explode(F.array(*self._places(F.col("key")))).alias("bit")
        set_bytes = (keys.select(bit).groupBy(F.expr("bit div 7").alias("at"))
                     .agg(F.expr("bit_or(shiftleft(1, cast(bit % 7 as int)))").alias("bits")))
        self.bits = bytearray(size)
        for row in set_bytes.collect():
            self.bits[row["at"]] = row["bits"]

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.level), F.lit(i), key), F.lit(self.size)) for i in range(HASHES)]

    def holds(self, key: Column) -> Column:
        byte = lambda place: F.ascii(F.substring(F.lit(self.bits), (place / 7).cast("int") + 1, F.lit(1)).cast("string"))
        return reduce(Column.__and__, [F.getbit(byte(p), (p % 7).cast("int")) == 1 for p in self._places(key)])


class FilterCascade:
    """Exact membership in ``listed`` for every key of ``universe`` (both with one column ``key``)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        inside, outside = listed.select("key").distinct(), universe
        self.filters: list[BloomFilter] = []
        count = inside.count()
        while count:
            latest = BloomFilter(inside, count, len(self.filters))
            self.filters.append(latest)
            wrong = outside.where(latest.holds(F.col("key"))).select("key").distinct()
            if len(self.filters) == 1:  # later levels only hold keys of one side
                wrong = wrong.join(listed, "key", "left_anti")
            wrong = saved(wrong, "filter-level")
            inside, outside, count = wrong, inside, wrong.count()

    def has(self, key: Column) -> Column:
        """True for listed keys: the first level that lacks a key tells which side it is on."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            answer = F.when(self.filters[level].holds(key), answer).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(answer, F.lit(False))


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Judge the column ``url`` of every row of ``pages`` by ``rules(rule, action)``.

    A rule is a host and the start of a path, like ``example.com/de/``; its action is ``allow`` or
    ``block``. It fits the host and all its subdomains. The longest fitting rule decides, and
    ``otherwise`` where none fits; of a rule given with both actions, ``block`` counts. Adds a
    struct ``judged`` with ``host, path, rule, verdict``. A null url, or one without ``://``, has
    an empty host and path and no rule. Null rules are ignored.
    """
    rules = rules.where("rule is not null").groupBy("rule").agg(F.max("action").alias("action"))
    split = rules.select(F.size(F.split(F.substring_index("rule", "/", 1), r"\.", -1)).alias("labels"),
                         (F.length("rule") - F.length(F.substring_index("rule", "/", 1))).alias("length"))
    shapes = [(r["labels"], r["length"]) for r in split.distinct().collect()]
    judged = pages.select("*", F.struct(url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")).alias("judged"))
    if not shapes:
        shapes = [(1, 1)]
    split_urls = judged.select(F.struct(*pages.columns).alias("row"), "judged")
    keyed = split_urls.withColumn("keys", F.array(*rule_keys(F.col("judged.host"), F.col("judged.path"), shapes)))
    universe = keyed.select(F.explode("keys").alias("key")).where("key is not null")
    cascades = {action: FilterCascade(rules.where(F.col("action") == action).select(F.col("rule").alias("key")), universe)
                for action in ("allow", "block")}
    none = F.lit(None).cast("struct<length: int, rule: string, verdict: string>")
    fit = lambda key, verdict: F.struct(F.length(key).alias("length"), key.alias("rule"), F.lit(verdict).alias("verdict"))
    fitting = [F.when(cascades["block"].has(key), fit(key, "block")).when(cascades["allow"].has(key), fit(key, "allow"))
               for key in (F.col(f"key{i}") for i in range(len(shapes)))]
    best = F.greatest(none, none, *fitting)
    each = keyed.select("row", "judged", *[F.get("keys", F.lit(i)).alias(f"key{i}") for i in range(len(shapes))])
    return (each.select("row", "judged", best.alias("best"))
            .select("row.*", F.struct("judged.host", "judged.path", F.col("best.rule").alias("rule"),
                                      F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")).alias("judged")))


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url under the default rules."""
    pages = read_source(spark, source_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(DEFAULT_RULES, "rule string, action string")
    return filter_urls(pages, rules).select("page_id", "judged.*")
