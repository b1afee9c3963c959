"""URL filters: rules decide the hosts and paths that they name, a learned model all other URLs.

The model is a set of gradient-boosted trees over lexical features of the URL, trained from
labelled URLs. It never sees the page.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, start of the path)
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/"))
#: Words in the host names of sites with pornography, gambling, dubious loans and drugs, pirated software, advertisements or spam; they label URLs where nobody has.
UNWANTED_WORDS = (
    *("adult", "adults", "cams", "escort", "escorts", "erotic", "hentai", "milf", "nsfw", "nude", "nudes", "porn", "porno", "sex", "sexy", "xxx"),
    *("bet", "bets", "betting", "bingo", "blackjack", "casino", "casinos", "gambling", "jackpot", "lottery", "poker", "roulette", "slots"),
    *("loan", "loans", "payday", "cialis", "pharma", "pills", "viagra"),
    *("crack", "cracks", "keygen", "malware", "phishing", "torrent", "torrents", "warez"),
    *("ad", "ads", "adserver", "banner", "banners", "clickbait", "popup", "popups", "spam", "tracker", "tracking"),
)
#: Labelled URLs that the model is trained on at most.
SAMPLE_ROWS = 20_000
FEATURES = ("length", "host_length", "host_labels", "hyphens", "depth", "digit_ratio", "entropy", "parameters", "suffix_share", "suffix_blocked")


def _url(url: Column) -> Column:
    return F.coalesce(url.cast("string"), F.lit(""))


def host(url: Column) -> Column:
    """From the first :// to the path, query or fragment, in lower case; empty without ://."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_url(url), "://([^/?#]*)", 1), upper, upper.lower())


def path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(_url(url), "://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """Name and verdict of the longest rule for the host or a domain above it whose path the URL's starts with; else null."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [((host == h) | host.endswith("." + h)) & path.startswith(p) for _, h, p in ordered]
    pick = lambda values: reduce(lambda rest, x: F.when(x[0], F.lit(x[1])).otherwise(rest), reversed(list(zip(fits, values))), F.lit(None).cast("string"))
    return pick([h + p for _, h, p in ordered]), pick([v for v, _, _ in ordered])


def _count(text: Column, signs: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{signs}]", ""))


def lexical_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Adds FEATURES to rows with `url`; `suffixes` has the statistics of host endings in the training rows."""
    url, name = _url(F.col("url")), host(F.col("url"))
    signs = F.split(name, "")
    share = lambda c: F.size(F.filter(signs, lambda x: x == c)) / F.size(signs)
    entropy = F.aggregate(F.array_distinct(signs), F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c)))
    return (
        urls.withColumns(
            {
                "length": F.length(url),
                "host_length": F.length(name),
                "host_labels": _count(name, "."),
                "hyphens": _count(name, "-"),
                "depth": _count(path(F.col("url")), "/"),
                "digit_ratio": _count(url, "0-9") / F.greatest(F.length(url), F.lit(1)),
                "entropy": entropy,
                "parameters": _count(url, "="),
                "suffix": F.substring_index(name, ".", -1),
            }
        )
        .join(F.broadcast(suffixes), "suffix", "left")
        .fillna(0.0, ["suffix_share", "suffix_blocked"])
    )


class UrlModel:
    """Trained from rows (url, label), 1 for URLs to block; at most SAMPLE_ROWS of them, those with the lowest hash."""

    def __init__(self, labelled: DataFrame):
        sample = labelled.where("label is not null").select(_url(F.col("url")).alias("url"), F.col("label").cast("double").alias("label"))
        sample = sample.orderBy(F.xxhash64("url"), "url", "label").limit(SAMPLE_ROWS).repartition(4, "url").checkpoint()
        rows, blocked = sample.agg(F.count("*"), F.sum("label")).first()
        by_suffix = sample.groupBy(F.substring_index(host(F.col("url")), ".", -1).alias("suffix"))
        # at most one row for each sampled URL
        self.suffixes = by_suffix.agg((F.count("*") / F.lit(float(rows or 1))).alias("suffix_share"), F.avg("label").alias("suffix_blocked")).checkpoint()
        self.model: PipelineModel | None = None
        self.constant = float(bool(rows) and blocked == rows)
        if rows and 0 < blocked < rows:
            trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1)
            self.model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(lexical_features(sample, self.suffixes))

    def blocked(self, urls: DataFrame) -> DataFrame:
        """Adds `blocked`, 0.0 or 1.0. With labels of one kind only, that is the answer for every URL; without labels it is 0."""
        if self.model is None:
            return urls.withColumn("blocked", F.lit(self.constant))
        judged = self.model.transform(lexical_features(urls, self.suffixes))
        return judged.select(*urls.columns, F.col("prediction").alias("blocked"))


def labelled_by_words(urls: DataFrame, words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """Rows (url, label): 1 where a word of the host name is unwanted."""
    unwanted = rf"(^|[.-])({'|'.join(words)})([.-]|$)"
    return urls.select("url", host(F.col("url")).rlike(unwanted).cast("int").alias("label"))


def filter_urls(pages: DataFrame, model: UrlModel, id: str = "page_id", url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rows (id, url, host, path, rule, verdict): allow or block for every page, repeated rows included.

    Null URLs and those without :// have an empty host and path, fit no rule and are judged by the model.
    """
    judged = model.blocked(pages.select(F.col(f"`{id}`").alias("id"), F.col(f"`{url}`").alias("url")))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    learned = F.when(F.col("blocked") > 0.5, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id), F.col("url").alias(url), "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"))
