"""Allow or block URLs: explicit rules first, a classifier for the rest.

A rule names a host and a path prefix; it fits the host and all of its subdomains, and the
longest fitting rule decides.  URLs that no rule fits are judged by gradient-boosted trees on
lexical features: length, depth, digit ratio, entropy, number of parameters, host shape and
the statistics of the host's suffix.  The trees are trained on labelled URLs.  Where no others
are at hand, :func:`labels_by_host_words` labels URLs by the words in their hosts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most so many labelled URLs of each class train the trees.
URLS_PER_CLASS = 20_000
_SHAPE = ["url_chars", "host_chars", "path_chars", "labels", "depth", "digit_ratio", "hyphens", "entropy", "parameters", "secure"]
_SUFFIX = ["suffix_share", "suffix_blocked"]


#: Words in the hosts of adult, gambling, pharmacy, advertising and spam sites.
UNWANTED_WORDS = ("ad ads adserver adult banner bet bets betting bingo casino click escort farm gambling jackpot loan loans "
                  "pharmacy pill pills poker popup porn promo sex slots spam track tracker tracking viagra webcam xxx").split()


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of name and verdict; NULL if none does."""
    fits = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        here = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fits = F.when(here, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def labels_by_host_words(urls: DataFrame, words: Sequence[str] = UNWANTED_WORDS, *, url_col: str = "url") -> DataFrame:
    """(url, verdict) for every URL with a host: ``block`` if the host has one of the words between dots and hyphens."""
    found = F.arrays_overlap(F.split(host_of(F.col(url_col)), "[.-]"), F.array(*map(F.lit, words)))
    return urls.where(host_of(F.col(url_col)) != "") \
        .select(F.col(url_col).alias("url"), F.when(found, "block").otherwise("allow").alias("verdict"))


def _features(urls: DataFrame, url_col: str) -> DataFrame:
    url, host, path = F.coalesce(F.col(url_col), F.lit("")), F.col("host"), F.col("path")
    length = F.greatest(F.length(url), F.lit(1))
    parts = F.split(url, "")
    shares = F.transform(F.array_distinct(parts), lambda c: F.size(F.filter(parts, lambda d: d == c)) / length)
    return urls.withColumns({
        "url_chars": F.length(url), "host_chars": F.length(host), "path_chars": F.length(path),
        "labels": F.size(F.split(host, r"\.")), "depth": F.length(F.regexp_replace(path, "[^/]", "")),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / length, "hyphens": F.length(F.regexp_replace(host, "[^-]", "")),
        "entropy": -F.aggregate(shares, F.lit(0.0), lambda total, p: total + p * F.log2(p)),
        "parameters": F.size(F.regexp_extract_all(url, F.lit("[?&][^=&#]*="), F.lit(0))),
        "secure": url.startswith("https://").cast("int"), "suffix": F.substring_index(host, ".", -1)})


def judge_urls(urls: DataFrame, rules: Sequence[Rule], *, url_col: str = "url", labelled: DataFrame | None = None,
               urls_per_class: int = URLS_PER_CLASS) -> DataFrame:
    """``urls`` with host, path, rule (NULL if none fits) and verdict (``allow`` or ``block``).

    ``labelled`` has url and verdict; without it the URLs that a rule decides are used.  Of
    each class at most ``urls_per_class`` distinct URLs, chosen by their hash, train the
    trees, weighted so that each class counts by its share of all labelled URLs.  If a class is missing, no trees can be trained and the rest is allowed.  NULL and
    texts without ``://`` have an empty host and path.  Columns named like the new ones are
    replaced.
    """
    columns = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]

    def placed(df: DataFrame, url: Column) -> DataFrame:
        return df.withColumns({"host": host_of(url), "path": path_of(url)})

    judged = placed(urls.select(F.struct(*columns).alias("row"), F.col(url_col).alias("url")), F.col("url")) \
        .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    known = placed(labelled.select("url", "verdict"), F.col("url")) if labelled is not None else \
        judged.where("fit IS NOT NULL").select("url", "host", "path", F.col("fit.verdict").alias("verdict"))
    known = known.where("url IS NOT NULL").distinct()
    suffix = F.substring_index("host", ".", -1)
    # Smoothed, so that a suffix with few labels tells little; top-level domains are few (about 1,500).
    blocked = (F.col("verdict") == "block").cast("int")
    suffixes = known.where(suffix.rlike("^[a-z]{2,24}$|^xn--[a-z0-9-]{1,59}$")).groupBy(suffix.alias("suffix")) \
        .agg(F.count("*").alias("n"), F.sum(blocked).alias("bad")).orderBy(F.desc("n"), "suffix").limit(2000).collect()
    total = sum(r.n for r in suffixes) or 1
    table = F.from_json(F.lit("{" + ",".join(f'"{r.suffix}":[{r.n / total},{(r.bad + 5) / (r.n + 10)}]' for r in suffixes) + "}"),
                        "map<string,array<double>>")
    found = F.coalesce(F.try_element_at(table, F.col("suffix")), F.array(F.lit(0.0), F.lit(0.5)))

    def featured(df: DataFrame) -> DataFrame:
        full = _features(df, "url").withColumn("_suffix", found) \
            .withColumns({name: F.get("_suffix", i) for i, name in enumerate(_SUFFIX)})
        return VectorAssembler(inputCols=_SHAPE + _SUFFIX, outputCol="features").transform(full)

    model = _train(known, featured, urls_per_class)
    if model is None:
        scored = judged.withColumn("prediction", F.lit(0.0))
    else:
        scored = model.transform(featured(judged))
    verdict = F.coalesce("fit.verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return scored.select(*[F.col("row").getField(c).alias(c) for c in columns], "host", "path", F.col("fit.name").alias("rule"), verdict.alias("verdict"))


def _train(known: DataFrame, featured, urls_per_class: int) -> GBTClassificationModel | None:
    sizes = {r["verdict"]: r["count"] for r in known.where(F.col("verdict").isin("allow", "block")).groupBy("verdict").count().collect()}
    if len(sizes) < 2:
        return None
    chosen = [known.where(F.col("verdict") == v).orderBy(F.xxhash64("url"), "url").limit(urls_per_class)
              .withColumn("weight", F.lit(max(1.0, n / urls_per_class))) for v, n in sorted(sizes.items())]
    sample = featured(chosen[0].union(chosen[1])).select("features", "weight", (F.col("verdict") == "block").cast("double").alias("label")).cache()
    try:
        return GBTClassifier(maxIter=10, maxDepth=4, seed=7, weightCol="weight").fit(sample)
    finally:
        sample.unpersist()
