"""Allowing or blocking pages by their URL: host rules first, then a learned model.

Gradient-boosted trees judge the URLs that no rule covers, by features of the
URL's text alone. They are trained on URLs with known verdicts; by default those
are the ones that the rules decide. All steps are DataFrame expressions and
Spark's own machine learning.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.llm.lineage import settled

TRAINING_URLS = 20_000
TREES = 12
DEPTH = 4
FEATURES = ["length", "host_length", "depth", "host_depth", "digit_share", "host_digit_share", "hyphens", "entropy", "host_entropy", "parameters", "suffix_share", "suffix_blocked"]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host and path of a URL column; both empty if it is null or has no `://`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(rules: dict[str, str], host: str = "host", path: str = "path") -> Column:
    """The longest rule (host, slash, start of path) that fits, or null.

    A rule covers its host and all subdomains.
    """
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fitting.append(F.when(((F.col(host) == name) | F.col(host).endswith("." + name)) & F.col(path).startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("string")


def _entropy(text: str) -> Column:
    """Bits per character of a text."""
    share = f"(length({text}) - length(replace({text}, c, ''))) / length({text})"
    return F.expr(f"coalesce(-aggregate(array_distinct(filter(split({text}, ''), c -> c <> '')), 0D, (a, c) -> a + {share} * log2({share})), 0D)")


def _digits(text: str) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]", "")) / F.greatest(F.length(text), F.lit(1))


def url_features(pages: DataFrame, known: DataFrame) -> DataFrame:
    """Add FEATURES to rows with url, host and path; `known` has host and label (1: block).

    The suffix is the host's last two labels. Its share of all rows and its
    blocked share among known URLs, both smoothed, come from complete counts.
    """
    suffix = F.substring_index("host", ".", -2)
    everywhere = pages.groupBy(suffix.alias("suffix")).agg(F.count("*").alias("seen"))
    judged = known.groupBy(suffix.alias("suffix")).agg(F.sum("label").alias("blocked"), F.count("*").alias("labelled"))
    total = everywhere.agg(F.sum("seen").alias("total"))
    statistics = everywhere.join(judged, "suffix", "left").join(F.broadcast(total))
    statistics = statistics.select(
        "suffix", (F.col("seen") / F.col("total")).alias("suffix_share"),
        ((F.coalesce("blocked", F.lit(0)) + 0.5) / (F.coalesce("labelled", F.lit(0)) + 1)).alias("suffix_blocked"),
    )
    text = pages.withColumn("address", F.coalesce("url", F.lit(""))).withColumn("suffix", suffix)
    return text.join(statistics, "suffix").withColumns({
        "length": F.length("address"), "host_length": F.length("host"), "depth": F.size(F.split("path", "/")), "host_depth": F.size(F.split("host", r"\.")),
        "digit_share": _digits("address"), "host_digit_share": _digits("host"), "hyphens": F.length("host") - F.length(F.translate("host", "-", "")),
        "entropy": _entropy("address"), "host_entropy": _entropy("host"),
        "parameters": F.when(F.col("address").contains("?"), F.size(F.split(F.substring_index("address", "?", -1), "&"))).otherwise(0),
    })


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """A verdict for every row of `pages` (page_id, url; other columns are ignored).

    `rules` maps rules such as `example.com/en/` to `allow` or `block`. Returns
    page_id, host, path, rule (the one that decided, or null) and verdict.
    Without a rule the trees decide, trained on at most TRAINING_URLS of the
    URLs that rules decide, picked by hash. If those have one verdict only, it
    holds for all; if there are none, pages are allowed.
    """
    host, path = url_parts()
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(rules))
    block = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    known = rows.where("rule is not null").select("host", block.cast("int").alias("label"))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    features = url_features(rows, known)
    training = features.where("rule is not null").orderBy(F.xxhash64("url", "page_id")).limit(TRAINING_URLS)
    training = settled(vector.transform(training).select("features", block.cast("double").alias("label")))
    labels = [r.label for r in training.select("label").distinct().collect()]
    if len(labels) == 2:
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, checkpointInterval=-1).fit(training.coalesce(4))
        judged = trees.transform(vector.transform(features)).withColumn("blocked", F.col("prediction") == 1)
    else:
        judged = rows.withColumn("blocked", F.lit(labels == [1.0]))
    verdict = F.when(F.when(F.col("rule").isNull(), F.col("blocked")).otherwise(block), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
