"""Judge URLs by listed hosts and paths, held in cascades of Bloom filters.

A cascade answers exactly for a known universe of keys, here every host and
path prefix that occurs in the corpus. Its first filter holds the listed keys.
Corpus keys that pass it without being listed go into a second filter, listed
keys that pass the second one go into a third, and so on until nothing is left
to tell apart. The first filter that a key fails decides. URLs are never
joined with the list, and the filters' size follows the list, not the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anamnesis.llm.staging import staged

#: (verdict, host and path prefix): a rule holds for its host and all subdomains.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

BITS_PER_KEY = 12
HASHES = 4


def _bit(key: Column, level: int, k: int, words: int) -> Column:
    """The position of the key's k-th bit in the filter of this level."""
    return F.pmod(F.xxhash64(key, F.lit(level * HASHES + k)), F.lit(words * 64))


def _filter_of(keys: DataFrame, level: int, count: int) -> tuple[int, Column]:
    """A Bloom filter over the keys: its number of 64-bit words, and the words as an array."""
    words = max(1, math.ceil(count * BITS_PER_KEY / 64))
    bits = keys.select(F.explode(F.array(*[_bit(F.col("key"), level, k, words) for k in range(HASHES)])).alias("bit"))
    # The set words are few; absent ones read as 0.
    packed = (bits.groupBy(F.shiftright("bit", 6).alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("bits")))
    every = keys.sparkSession.range(words).join(packed, F.col("id") == F.col("word"), "left")
    row = every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long"))
                                                                     .alias("bits")))), lambda x: x.bits)).first()
    return words, F.lit(row[0])


def _passes(key: Column, level: int, built: tuple[int, Column]) -> Column:
    words, bits = built
    passed = F.lit(True)
    for k in range(HASHES):
        at = _bit(key, level, k, words)
        word = F.get(bits, F.shiftright(at, 6).cast("int"))
        passed = passed & (F.call_function("shiftrightunsigned", word, (at % 64).cast("int")).bitwiseAND(F.lit(1)) == 1)
    return passed


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[tuple[int, Column]]:
    """Filters that together tell the listed keys from all other keys of the universe, without error.

    Both frames have one string column ``key``; repeated keys are welcome.
    Only keys that pass the first filter are ever shuffled.
    """
    wanted = staged(listed.distinct(), "listed-keys")
    left = wanted.count()
    if not left:
        return []
    levels = [_filter_of(wanted, 0, left)]
    passing = universe.where(_passes(F.col("key"), 0, levels[0])).distinct()
    others = staged(passing.join(wanted, "key", "left_anti"), "false-positives")
    while True:
        left = others.count()
        if not left:
            return levels
        level = len(levels)
        levels.append(_filter_of(others, level, left))
        # The two sides change roles: those of the other side that pass this filter go into the next one.
        wanted, others = others, staged(wanted.where(_passes(F.col("key"), level, levels[level])), "cascade-keys")


def in_cascade(key: Column, levels: Sequence[tuple[int, Column]]) -> Column:
    """Whether a key of the universe is listed: it is if the first filter that it fails has an odd index."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        answer = F.when(_passes(key, level, levels[level]), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty if it is null or has no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "".join(map(chr, range(65, 91)))
    return (F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit("")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, default: str = "allow",
               id_column: str = "page_id") -> DataFrame:
    """Host, path, matching rule and verdict for the URL of every page.

    A rule is a host and the start of a path, such as ``example.net/en/``. It
    fits its host and every subdomain, if the URL's path begins with the
    rule's. Of several that fit, the longest decides; equally long ones cannot
    both fit one URL unless they are equal, and then a block goes first. A URL
    that fits no rule, a null and a text without ``://`` get ``default``.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    parsed = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    lengths = sorted({len(rule) - rule.index("/") for _, rule in rules})
    # Every key under which the URL could be listed: each parent domain with each path start of a listed length.
    keys = F.expr(f"""
        flatten(transform(filter(sequence(1, length(host)), i -> i = 1 OR substr(host, i - 1, 1) = '.'),
                          i -> transform(filter(array({', '.join(map(str, lengths)) or 'cast(NULL AS int)'}),
                                                n -> n <= length(path)),
                                         n -> concat(substr(host, i), substr(path, 1, n)))))""")
    keys = F.when(F.length("host") > 0, keys).otherwise(F.array().cast("array<string>"))
    parsed = parsed.withColumn("keys", keys)
    universe = parsed.select(F.explode("keys").alias("key"))

    def cascade(verdict: str | None) -> list[tuple[int, Column]]:
        names = [(rule,) for kind, rule in rules if verdict in (None, kind)]
        return build_cascade(spark.createDataFrame(names, "key string"), universe)

    listed, blocked = cascade(None), cascade("block")
    fitting = F.filter("keys", lambda key: in_cascade(key, listed))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("n"), key.alias("key"))))["key"]
    return (parsed.withColumn("rule", longest)
            .select(id_column, "host", "path", "rule",
                    F.when(F.col("rule").isNull(), F.lit(default))
                    .when(in_cascade(F.col("rule"), blocked), F.lit("block")).otherwise(F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every one of the folder's ``pages``."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
