"""Judging web addresses by hand-written rules and, where none fits, by gradient-boosted trees.

The trees see only the address: its length, depth, share of digits, number of parameters, the entropy of its
host's characters, and how often labelled addresses under each of the host's endings were bad. These rates come
from one half of the labelled addresses and the trees from the other, so that trees do not trust rates that
hold the very address they learn from.

A null address and one without ``://`` have an empty host and path. Such an address is allowed, as is every one
that no rule fits where the labels are all alike or missing: nothing speaks against it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import computed, saved
from cardsentry.sources.tables import read_table

#: Labelled addresses that a model is fitted to at most, drawn by a hash. It bounds the table of rates, too.
MAX_LABELLED = 200_000
#: Endings of a host that rates are kept for: its last name, its last two and its last three.
ENDINGS = (1, 2, 3)
#: A rate counts the overall one like so many addresses of its own.
PRIOR = 3
#: An address is blocked from this chance of being bad on.
BLOCK_FROM = 0.75
#: Verdict, host and beginning of the path. A rule also fits all subdomains; the longest that fits wins.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Parts of host names that tell what kind of site it is, one that no training text is taken from.
UNWANTED = ("ads", "adult", "bets", "betting", "casino", "escort", "gambling", "pills", "porn", "spam", "tracker", "xxx")


@dataclass
class UrlModel:
    """Boosted trees with the rates they look up; ``trees`` is None where there was nothing to learn."""

    trees: GBTClassificationModel | None
    rates: DataFrame | None = None
    overall: float = 0.0


def host(url: Column) -> Column:
    found = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct (verdict, rule), else null. Of equally long ones the first wins."""
    found = F.when(F.lit(False), F.struct(F.lit("").alias("verdict"), F.lit("").alias("rule")))
    for verdict, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = found.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule")))
    return found


def _shape(url: Column, host: Column, path: Column) -> list[Column]:
    """Length, depth, share of digits, parameters and the host's entropy."""
    of = lambda n, text: n / F.greatest(F.length(text), F.lit(1))
    share = lambda c: of(F.length(host) - F.length(F.replace(host, c, F.lit(""))), host)
    entropy = F.aggregate(
        F.transform(F.array_distinct(F.split(host, "")), share), F.lit(0.0), lambda s, p: s - F.when(p > 0, p * F.log2(p)).otherwise(0.0)
    )
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    numbers = [
        F.length(url), F.size(F.array_remove(F.split(path, "/"), "")), of(F.regexp_count(url, F.lit("[0-9]")), url),
        F.size(F.array_remove(F.split(query, "&"), "")), entropy,
    ]
    return [F.coalesce(x.cast("double"), F.lit(0.0)) for x in numbers]


def _endings(host: Column) -> list[Column]:
    return [F.concat(F.lit(f"{k} "), F.substring_index(host, ".", -k)) for k in ENDINGS]


def _with_features(urls: DataFrame, model: UrlModel) -> DataFrame:
    """``urls``, which has ``url``, ``host`` and ``path``, with the vector ``_seen`` of what the trees look at."""
    endings = {f"_end{k}": e for k, e in zip(ENDINGS, _endings(F.col("host")), strict=True)}
    urls = urls.withColumns(endings)
    for end in endings:
        rates = model.rates.select(F.col("ending").alias(end), F.col("rate").alias(f"{end}_rate"))
        urls = urls.join(F.broadcast(rates), end, "left")
    rates = [F.coalesce(f"{end}_rate", F.lit(model.overall)) for end in endings]
    seen = array_to_vector(F.array(*_shape(F.col("url"), F.col("host"), F.col("path")), *rates))
    return urls.withColumn("_seen", seen).drop(*endings, *[f"{end}_rate" for end in endings])


def fit_url_model(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> UrlModel:
    """Learn from addresses (url, bad): ``bad`` is 1 or 0; rows with a null are left out."""
    turn = F.xxhash64("url", F.lit(3))
    rows = labelled.select("url", F.col("bad").cast("double").alias("bad")).dropna().withColumn("_turn", turn)
    rows = rows.orderBy("_turn", "bad").limit(max_labelled).withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    rows = saved(rows)
    n, overall = rows.agg(F.count("*"), F.avg("bad")).first()
    if not n or overall in (0, 1):
        return UrlModel(None)
    first = F.pmod("_turn", F.lit(2)) == 0
    ending = rows.where(first).select("bad", F.explode(F.array(*_endings(F.col("host")))).alias("ending"))
    rates = ending.groupBy("ending").agg(((F.sum("bad") + PRIOR * overall) / (F.count("*") + PRIOR)).alias("rate"))
    model = UrlModel(None, saved(rates), overall)
    learned = saved(_with_features(rows.where(~first), model).select("_seen", "bad"))
    if learned.select("bad").distinct().count() < 2:
        return UrlModel(None)
    trees = GBTClassifier(
        featuresCol="_seen", labelCol="bad", predictionCol="_bad", maxIter=20, maxDepth=3, stepSize=0.3,
        minInstancesPerNode=5, seed=5,
    )
    trees = trees.setRawPredictionCol("_margin").setProbabilityCol("_chances").setThresholds([1 - BLOCK_FROM, BLOCK_FROM])
    model.trees = trees.fit(learned)
    return model


def judge_urls(urls: DataFrame, model: UrlModel, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``, which replace columns of these names."""
    urls = computed(urls, host=host(F.col("url")), path=path(F.col("url")))
    bad = F.lit(0.0)
    if model.trees is not None:
        urls, bad = model.trees.transform(_with_features(urls, model)).drop("_seen", "_margin", "_chances"), F.col("_bad")
    urls = urls.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    learned = F.when((bad == 1) & (F.col("host") != ""), "block").otherwise("allow")
    urls = urls.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", learned)})
    return urls.drop("_rule", "_bad")


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Addresses of ``pages`` (url) that are known to be bad or good: (url, bad).

    The first number in a page's path is the ``doc_id`` of the text that it shows. Its address is bad if ``labels``
    (doc_id, toxic) calls that text toxic, or if the host names an unwanted kind of site; it is good if the
    text is labelled and neither holds."""
    number = F.regexp_extract(path(F.col("url")), "/([0-9]{1,18})", 1)
    known = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id"))
    toxic = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    unwanted = F.arrays_overlap(F.split(host(F.col("url")), "[.-]"), F.array(*map(F.lit, UNWANTED)))
    return known.join(toxic, "doc_id", "left").select("url", F.when(unwanted, 1).otherwise(F.col("toxic")).alias("bad"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's address."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    model = fit_url_model(labelled_urls(pages, read_table(spark, root, "labels")))
    return judge_urls(pages, model).select("page_id", "host", "path", "rule", "verdict")
