"""Allow or block URLs by host rules and, where none fits, by boosted trees.

A rule such as ``example.org/docs/`` covers its host with all subdomains and
every path that starts like its own; of several that fit the longest decides.
URLs without a rule are judged by gradient-boosted trees over lexical
features, trained on URLs that rules have labelled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcohort.sources.store import checkpointed

ALLOW, BLOCK = "allow", "block"
SAMPLE_URLS = 20_000
PRIOR_URLS = 20.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased from A to Z, and path; both empty for null and for URLs without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of the longest (rule, verdict) that fits, or null."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, start = rule.partition("/")
        covered = (host == name) | F.endswith(host, F.lit("." + name))
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(covered & F.startswith(path, F.lit(slash + start)), found))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _suffix(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def _features(url: Column, host: Column, path: Column) -> list[Column]:
    """Length, depth, digits, entropy and parameters of a URL and its host."""
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(
        F.array_distinct(F.split(url, "")), F.lit(0.0), lambda s, c: s - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0)
    )
    digits = F.length(F.regexp_replace(url, "[^0-9]", ""))
    return [
        F.length(url),
        F.length(host),
        F.length(path),
        F.regexp_count(path, F.lit("/[^/]")),
        F.regexp_count(host, F.lit(r"\.")),
        F.regexp_count(host, F.lit("-")),
        digits / size,
        F.length(F.regexp_replace(host, "[^0-9]", "")) / F.greatest(F.length(host), F.lit(1)),
        F.when(F.contains(url, F.lit("?")), F.regexp_count(url, F.lit("&")) + 1).otherwise(0),
        entropy,
    ]


def judge(
    pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame | None = None, url_col: str = "url", into: str = "judged"
) -> DataFrame:
    """``pages`` with a struct ``into`` of ``host``, ``path``, ``rule``, ``verdict`` and ``risk``.

    ``labelled`` has the columns ``url`` and ``blocked`` (0 or 1); without it
    the trees learn from the pages that a rule decides. They see at most
    ``SAMPLE_URLS`` of them, chosen by a hash. ``risk`` is the trees'
    probability of a block, also where a rule decides. If all labels agree,
    their verdict holds for all; without any label everything is allowed.
    A null URL has an empty host and path and is judged as an empty one.
    """
    columns = [c for c in pages.columns if c != into]
    url = F.coalesce(F.col(url_col), F.lit(""))
    host, path = host_and_path(url)
    rows = pages.select(F.struct(*columns).alias("row"), url.alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = rows.where("fit IS NOT NULL").select("url", (F.col("fit.verdict") == BLOCK).cast("int").alias("blocked"))
    sample = labelled.select(F.coalesce("url", F.lit("")).alias("url"), "blocked").where("blocked IS NOT NULL")
    sample = checkpointed(sample.orderBy(F.xxhash64("url"), "url", "blocked").limit(SAMPLE_URLS))
    count, blocked = sample.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    if blocked in (0, count):
        risk = F.lit(1.0 if count and blocked else 0.0)
        return rows.select("row.*", _verdict(risk).alias(into))

    sample = sample.select("url", "blocked", *(c.alias(n) for c, n in zip(host_and_path(F.col("url")), ("host", "path"))))
    known = sample.groupBy(_suffix(F.col("host")).alias("suffix")).agg(
        F.log1p(F.count("*")).alias("seen"),
        ((F.sum("blocked") + PRIOR_URLS * blocked / count) / (F.count("*") + PRIOR_URLS)).alias("rate"),
    )
    # One row for each suffix of at most SAMPLE_URLS sampled URLs, so small enough to broadcast.
    known = F.broadcast(checkpointed(known))

    def with_features(df: DataFrame) -> DataFrame:
        df = df.join(known, _suffix(F.col("host")) == known["suffix"], "left")
        statistics = [F.coalesce("seen", F.lit(0.0)), F.coalesce("rate", F.lit(blocked / count))]
        values = [c.cast("double") for c in _features(F.col("url"), F.col("host"), F.col("path")) + statistics]
        return df.withColumn("features", array_to_vector(F.array(*values)))

    trees = GBTClassifier(labelCol="blocked", maxIter=20, maxDepth=4, stepSize=0.2, seed=5)
    model = trees.fit(with_features(sample).select("features", F.col("blocked").cast("double").alias("blocked")))
    scored = model.transform(with_features(rows))
    return scored.select("row.*", _verdict(F.element_at(vector_to_array("probability"), 2)).alias(into))


def _verdict(risk: Column) -> Column:
    guess = F.when(risk >= 0.5, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(F.col("fit.verdict"), guess)
    return F.struct("host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), risk.alias("risk"))
