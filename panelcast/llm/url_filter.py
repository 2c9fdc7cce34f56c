"""URL verdicts from stated rules and from token combinations mined with FP-growth."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import keep
from .tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BAD = "#bad"  # no token of a URL has this sign


class Rule(NamedTuple):
    """A verdict on ``host`` with its subdomains, for paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


SITE_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The distinct words of host and path, without plain numbers."""
    words = F.split(F.lower(F.concat(host_of(url), F.lit("/"), path_of(url))), "[^\\p{L}\\p{N}]+")
    return F.array_distinct(F.filter(words, lambda w: w.rlike("\\p{L}")))


def mine_rules(labelled: DataFrame, min_support: float, min_count: int, min_confidence: float) -> DataFrame:
    """Token combinations that mark bad URLs, from ``url, bad``: rows ``key, tokens``.

    FP-growth finds the combinations that occur often enough; those whose URLs
    are bad in at least ``min_confidence`` of cases are rules. A rule that a
    shorter one implies is pruned. ``key`` is the rule's rarest token, under
    which the inverted index holds it.
    """
    tokens = url_tokens(F.col("url"))
    items = keep(labelled.select(F.when(F.col("bad"), F.array_append(tokens, BAD)).otherwise(tokens).alias("items")), "items")
    support = max(min_support, min_count / max(items.count(), min_count))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.array_contains("consequent", BAD)).select(F.array_sort("antecedent").alias("tokens"))
    rules = keep(rules, "rules")
    counts = keep(model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("token"), "freq"), "token_counts")
    rarest = rules.select("tokens", F.explode("tokens").alias("token")).join(counts, "token").groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("key"))
    rarest = keep(rarest, "index")
    shorter = rarest.select(F.col("key").alias("token"), F.col("tokens").alias("less"))
    implied = rarest.select("tokens", F.explode("tokens").alias("token")).join(shorter, "token")
    implied = implied.where((F.size("less") < F.size("tokens")) & (F.size(F.array_except("less", "tokens")) == 0))
    return rarest.join(implied.select("tokens").distinct(), "tokens", "left_anti").select("key", "tokens")


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = SITE_RULES, min_support: float = 0.001, min_count: int = 20, min_confidence: float = 0.8, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """Give every row of ``pages`` a verdict on its URL.

    Returns ``page_id, host, path, rule, verdict``. Of the stated ``rules``
    that fit, the longest decides. Elsewhere a URL is blocked if it holds all
    tokens of a mined rule, and allowed otherwise. ``labelled`` has ``url``
    and a boolean ``bad``; rows with a null in either teach nothing, and
    without any such rows nothing is mined.

    A null URL or one without ``://`` has an empty host and path and is
    allowed. Repeated rows and null ids are passed on; other columns of
    ``pages`` are ignored.
    """
    pages = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"))
    mined = keep(mine_rules(labelled.where("url is not null and bad is not null"), min_support, min_count, min_confidence), "mined")
    urls = pages.where("url is not null").select("url").distinct().withColumn("held", url_tokens(F.col("url")))
    hits = urls.select("url", "held", F.explode("held").alias("key")).join(mined, "key").where(F.size(F.array_except("tokens", "held")) == 0)
    hits = keep(hits.select("url").distinct(), "hits").withColumn("mined", F.lit("block"))

    host, path = F.col("host"), F.col("path")
    fitting = [(F.concat(F.lit("."), host).endswith(f".{r.host}") & path.startswith(r.path), r) for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    first = lambda value: F.coalesce(F.lit(None).cast("string"), *(F.when(fits, value(r)) for fits, r in fitting))
    judged = pages.join(hits, "url", "left").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    verdict = F.coalesce(first(lambda r: r.verdict), "mined", F.lit("allow"))
    return judged.select("page_id", "host", "path", first(lambda r: r.host + r.path).alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on ``pages``, learnt from the labels of the documents taken from them.

    The last number in a page's path is the id of its document. A page is bad
    if its document is toxic or of low quality.
    """
    pages = read_table(spark, root, "pages").select("page_id", "url")
    labels = read_table(spark, root, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    number = F.regexp_extract(path_of(F.col("url")), "/(\\d+)[^/\\d]*/?$", 1)
    labelled = pages.withColumn("doc_id", number.try_cast("bigint")).join(labels, "doc_id")
    return judge_urls(pages, labelled.select("url", "bad"))
