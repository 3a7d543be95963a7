"""Allow or block web addresses by rules, and by boosted trees where no rule speaks.

A rule is ``host/path``: it fits the host, its subdomains and every path that starts with
the rule's; the longest fitting rule wins. Addresses that a rule decides are the labelled
examples from which gradient-boosted trees learn to judge all others, by the shape of the
address alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
              "com/fr/": "allow", "com/de/": "block"}
#: Hash buckets for the statistics of host and file suffixes, so their table stays small.
SUFFIX_BUCKETS = 4096
_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """Host with ASCII letters in lower case; empty for null or an address without ://."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(_after(url), "/", 1))
    for stop in "?#":
        rest = F.substring_index(rest, stop, 1)
    return F.coalesce(F.translate(rest, *_LOWER), F.lit(""))


def _after(url: Column) -> Column:
    return F.substr(url, F.instr(url, "://") + 3)


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty if there is no ://."""
    rest = F.when(F.instr(url, "://") > 0, _after(url))
    for stop in "?#":
        rest = F.substring_index(rest, stop, 1)
    slash = F.instr(rest, "/")
    return F.coalesce(F.when(slash > 0, F.substr(rest, slash)), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null."""
    best = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith("/" + start)
        best = F.when(fits, F.lit(rule)).otherwise(best)
    return best


def _shape(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Lexical features of an address."""
    size = F.length(url)
    digits = size - F.length(F.translate(url, "0123456789", ""))
    count = lambda text, sign: F.length(text) - F.length(F.translate(text, sign, ""))
    # Entropy of the characters of the host, from the share of each distinct one.
    n = F.length(host)
    chars = F.array_distinct(F.split(host, ""))
    entropy = F.aggregate(chars, F.lit(0.0), lambda total, c: total + F.when(c == "", 0.0).otherwise(
        -(n - F.length(F.replace(host, c))) / n * F.log2((n - F.length(F.replace(host, c))) / n)))
    query = F.substring_index(F.when(F.instr(url, "?") > 0, F.substr(url, F.instr(url, "?") + 1)), "#", 1)
    return {
        "length": size, "host_length": n, "path_length": F.length(path),
        "depth": count(path, "/"), "host_depth": count(host, "."),
        "digit_ratio": digits / F.greatest(size, F.lit(1)),
        "entropy": F.when(n > 0, entropy).otherwise(0.0),
        "hyphens": count(host, "-"),
        "parameters": F.when(F.length(query) > 0, count(query, "&") + 1).otherwise(0),
    }


def judge_urls(pages: DataFrame, rules: Mapping[str, str], fit_rows: int = 50_000,
               trees: int = 20, depth: int = 4) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every row of ``pages``.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored and repeated rows
    judged each. ``rule`` is null where none fits; then the trees decide, and block at a
    score of 0.5 or more. Suffix statistics (how often the top-level domain, the first path
    segment and the file ending were blocked) come from all labelled rows; the trees are
    fitted on about ``fit_rows`` of them, chosen by a hash. Where rules give labels of one
    kind or none, the method has learned nothing against an address and allows it. A null
    or malformed address has an empty host and path and is judged by its shape like others.
    """
    url = F.coalesce("url", F.lit(""))
    parts = pages.select("page_id", url.alias("url"), host_of(url).alias("host"),
                         path_of(url).alias("path"))
    seen = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    host, path = F.col("host"), F.col("path")
    suffixes = {"tld": F.substring_index(host, ".", -1),
                "segment": F.substring_index(F.substr(path, F.lit(2)), "/", 1),
                "ending": F.when(F.instr(F.substring_index(path, "/", -1), ".") > 0,
                                 F.substring_index(path, ".", -1)).otherwise("")}
    shape = _shape(F.col("url"), host, path)
    rows = seen.select("page_id", "url", "host", "path", "rule", by_rule.alias("given"),
                       F.array(*(c.cast("double") for c in shape.values())).alias("shape"),
                       *(F.pmod(F.xxhash64(F.lit(k), v), F.lit(SUFFIX_BUCKETS)).alias(k)
                         for k, v in suffixes.items()))
    labelled = rows.where("given is not null").withColumn(
        "label", (F.col("given") == "block").cast("double"))
    blocked, total = labelled.agg(F.sum("label"), F.count("*")).first()
    if not total or blocked in (0.0, float(total)):
        return rows.select("page_id", "host", "path", "rule",
                           F.coalesce("given", F.lit("allow")).alias("verdict"),
                           F.lit(0.0).alias("block_score"))
    prior = blocked / total

    def with_suffixes(frame: DataFrame) -> DataFrame:
        for name in suffixes:
            stats = labelled.groupBy(name).agg(
                ((F.sum("label") + 10 * prior) / (F.count("*") + 10)).alias(f"{name}_blocked"))
            frame = frame.join(F.broadcast(stats), name, "left")
        extra = F.array(*(F.coalesce(f"{name}_blocked", F.lit(prior)) for name in suffixes))
        return frame.withColumn("features", array_to_vector(F.concat("shape", extra)))

    share = min(1.0, fit_rows / total)
    chosen = labelled.where(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7).fit(
        with_suffixes(chosen).select("features", "label"))
    scored = fitted.transform(with_suffixes(rows))
    score = vector_to_array("probability")[1]
    return scored.select(
        "page_id", "host", "path", "rule",
        F.coalesce("given", F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
        score.alias("block_score"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the address of every page."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), SITE_RULES)
