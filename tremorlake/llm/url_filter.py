"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and the start of a path, and also holds for the host's subdomains. A canonical
key, the host's labels in reverse and then the path, turns a rule into an interval of keys: it
begins at the rule and ends after everything that starts with it. Rules of one host nest like
brackets, so a sweep in key order can keep a stack of the open ones, and its top is the longest
rule that holds. URLs appear in the sweep once for their host and once for each domain above it.

Rules and URLs are sorted together by ranges of keys, so a frequent host spreads over many tasks.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.llm.tables import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_table(spark: SparkSession, rules: Iterable[str]) -> DataFrame:
    """(host, path, verdict) from lines like ``block example.org/shop/``."""
    rows = []
    for rule in rules:
        verdict, _, place = rule.partition(" ")
        host, slash, path = place.strip().partition("/")
        rows.append(F.struct(F.lit(host.lower()).alias("host"), F.lit(slash + path).alias("path"),
                             F.lit(verdict).alias("verdict")))
    if not rows:
        return spark.range(0).select(*[F.lit("").alias(c) for c in ("host", "path", "verdict")])
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path. Both are empty for null and without ``://``."""
    def part(n: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))

    return F.translate(part(1), UPPER, LOWER), part(2)


def judged_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
                default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``urls``.

    ``rules`` has (host, path, verdict); a rule fits if the URL's host is its host or below it and
    the URL's path starts with its path. Of several, the longest wins, and ``block`` over ``allow``
    for the same place. ``rule`` is the winner's host and path; without one it is null and
    ``default`` is the verdict. Rules with a null host, path or verdict are ignored.
    """
    host, path = url_parts(F.col(url_col))
    rows = urls.select(F.col(id_col), host.alias("host"), path.alias("path"))
    best = _swept(rows.select("host", "path").distinct(), _segments(rules))
    return (rows.join(best, ["host", "path"], "left")
            .select(id_col, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))


def _key(owner: Column, path: Column) -> Column:
    return F.encode(F.concat(F.array_join(F.reverse(F.split(owner, r"\.")), "."), F.lit("/"), path), "UTF-8")


def _segments(rules: DataFrame) -> DataFrame:
    """(key, top): from this key on, up to the next one, ``top`` is the longest rule that holds; its
    fields are null where none does."""
    rules = rules.dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn(
        "low", _key(F.col("host"), F.col("path")))
    # No UTF-8 text has the byte FF, so this key follows all that start with the rule's.
    bounds = rules.select("host", F.explode(F.array(
        F.struct(F.col("low").alias("key"), F.lit(1).alias("step"),
                 F.struct(F.concat("host", "path").alias("rule"), "verdict").alias("opened")),
        F.struct(F.concat("low", F.lit(b"\xff")).alias("key"), F.lit(-1).alias("step"),
                 F.lit(None).cast("struct<rule:string,verdict:string>").alias("opened")))).alias("b")).select("host", "b.*")
    in_host = Window.partitionBy("host").orderBy("key")
    at_height = Window.partitionBy("host", "height").orderBy("key")
    # The last rule that raised the stack to its present height is the one on top of it.
    return (bounds.withColumn("height", F.sum("step").over(in_host))
            .withColumn("last", F.last("opened", True).over(at_height))
            .select("key", F.struct(*[F.when(F.col("height") > 0, F.col("last")[c]).alias(c)
                                      for c in ("rule", "verdict")]).alias("top")))


def _swept(places: DataFrame, segments: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) of the places for which a rule holds."""
    labels = F.split("host", r"\.")
    owners = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    points = places.select("host", "path", F.explode(owners).alias("owner"))
    events = points.select(_key(F.col("owner"), F.col("path")).alias("key"), F.lit(1).alias("kind"),
                           F.lit(None).cast(segments.schema["top"].dataType).alias("top"), "host", "path")
    events = events.unionByName(segments.withColumns({
        "kind": F.lit(0), "host": F.lit(None).cast("string"), "path": F.lit(None).cast("string")}))
    # Places under one domain can share a key, as all start pages do. The host, null for segments, spreads
    # them over ranges after the segment that they lie in. Written, so that later steps see the same ranges.
    ranges = written(events.repartitionByRange("key", "host").withColumn("range", F.spark_partition_id()), "keys")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    entering = (ranges.groupBy("range").agg(F.max_by("top", F.when(F.col("kind") == 0, F.col("key"))).alias("final"))
                .select("range", F.last("final", True).over(before).alias("entering")))
    sweep = Window.partitionBy("range").orderBy("key", "kind")
    found = (ranges.withColumn("inside", F.last("top", True).over(sweep)).where("kind = 1")
             .join(entering, "range").withColumn("top", F.coalesce("inside", "entering")).where("top.rule IS NOT NULL"))
    longest = F.max(F.struct(F.length("top.rule").alias("n"), F.col("top.rule"), F.col("top.verdict")))
    return found.groupBy("host", "path").agg(longest.alias("best")).select("host", "path", "best.rule", "best.verdict")
