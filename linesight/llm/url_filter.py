"""Allow and block lists for page addresses, decided without a join.

A rule names a host and the beginning of a path. It fits its host and all
subdomains; of several rules that fit an address the longest decides. Every
address has a few possible rules (its host suffixes with the beginnings of
its path), and a Bloom filter cascade over all of these that occur in the
corpus tells exactly which ones are listed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesight.llm.bloom import filter_cascade

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", bits_per_key: float = 12) -> DataFrame:
    """The deciding rule and verdict of every row: (row, host, path, rule, verdict).

    ``rules`` has ``host`` (lower case), ``path`` and ``action`` ('allow' or
    'block'; if a rule is given both, block wins). ``row`` is a struct with
    all columns of ``pages``. ``rule`` is host and path of the deciding rule;
    it is null where none fits, and such pages are allowed. A null address,
    or one without '://', has an empty host and path, and no rule fits it.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), "action")
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]  # a few path lengths
    rows = pages.select(F.struct("*").alias("row"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    rows = rows.withColumn("possible", _possible_rules(F.col("host"), F.col("path"), lengths))
    listing = filter_cascade(listed, rows.select(F.explode("possible").alias("key")), bits_per_key)
    blocking = filter_cascade(listed.where("action = 'block'"), listed, bits_per_key)
    judged = rows.withColumn("rule", F.get(F.filter("possible", listing.holds), F.lit(0)))
    verdict = F.when(F.col("rule").isNotNull() & blocking.holds(F.col("rule")), "block").otherwise("allow")
    return judged.select("row", "host", "path", "rule", verdict.alias("verdict"))


def host(url: Column) -> Column:
    """What stands between '://' and the path, A-Z lower-cased."""
    found = F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _possible_rules(host: Column, path: Column, lengths: list[int]) -> Column:
    """Host suffixes joined to path beginnings of the given lengths, longest first."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length(path))

    def joined(suffix: Column) -> Column:
        return F.transform(fitting, lambda n: F.struct(
            (F.length(suffix) + n).alias("size"), F.length(suffix).alias("host_size"),
            F.concat(suffix, F.substring(path, F.lit(1), n)).alias("key")))

    return F.sort_array(F.flatten(F.transform(suffixes, joined)), asc=False)["key"]
