"""URL filtering: explicit rules first, then boosted trees on lexical features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlens.llm.banding import broadcast_if_few
from herdlens.llm.boosting import BoostedTrees
from herdlens.llm.samples import bounded_sample, part_of
from herdlens.session import cut_lineage

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"

LEXICAL = ["length", "depth", "digit_ratio", "entropy", "parameters", "site_rate", "domain_rate"]
SAMPLE_URLS = 20_000
PRIOR_URLS = 4


def host(url: Column) -> Column:
    """The host in lower case; empty for NULL and for text without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def matching_rule(rules: dict[str, str], host: str = "host", path: str = "path") -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or NULL.

    ``rules`` maps a host and the beginning of a path, such as ``example.org/en/``, to a
    verdict. A rule also fits all subdomains of its host.
    """
    hits = [F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
            for rule, verdict in rules.items()]
    fits = []
    for rule, hit in zip(rules, hits):
        site, slash, start = rule.partition("/")
        fits.append(F.when(((F.col(host) == site) | F.col(host).endswith("." + site)) & F.col(path).startswith(slash + start), hit))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def suffixes(url_col: str) -> dict[str, Column]:
    """The last three and last two labels of a URL's host."""
    labels = F.split(host(F.col(url_col)), r"\.")
    return {name: F.array_join(F.slice(labels, F.greatest(F.size(labels) - (n - 1), F.lit(1)), n), ".")
            for name, n in (("site", 3), ("domain", 2))}


def lexical_features(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add what a URL's text alone tells: length, path depth, share of digits, entropy, number of parameters.

    Also adds its last three and last two host labels, ``site`` and ``domain``.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    n = F.length(url)
    share = lambda c: (n - F.length(F.replace(url, c, F.lit("")))) / n
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    return urls.withColumns({
        "length": n.cast("double"), "depth": F.size(F.array_remove(F.split(path(url), "/"), "")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(n, F.lit(1)),
        "entropy": F.when(n > 0, entropy).otherwise(0.0),
        "parameters": F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&=]+=?[^&]*")).cast("double"),
        **suffixes(url_col)})


class UrlClassifier:
    """Boosted trees that tell unwanted URLs from others by their text.

    ``labelled`` has ``url_col`` and a boolean ``label_col``, true for unwanted. All of
    it gives suffix statistics, the smoothed share of unwanted URLs for each site and
    domain. A sample of about ``sample_size`` URLs trains the trees. Its statistics come
    from the half of the labelled URLs that a URL isn't in, so the trees learn how far
    statistics from other URLs can be trusted. Suffixes never seen get the overall share.
    """

    def __init__(self, labelled: DataFrame, url_col: str = "url", label_col: str = "unwanted", sample_size: int = SAMPLE_URLS):
        self.url_col = url_col
        known = labelled.select(url_col, F.col(label_col).cast("double").alias("unwanted")).where(F.col(url_col).isNotNull() & F.col("unwanted").isNotNull())
        self.overall = known.agg(F.avg("unwanted")).first()[0] or 0.0
        half = part_of(F.col(url_col), 2)
        sites = cut_lineage(self._counts(known.withColumns({"half": half, **suffixes(url_col)}), "site", "domain"))
        self.counts = {suffix: broadcast_if_few(cut_lineage(self._sums(sites, suffix))) for suffix in ("site", "domain")}
        sample = bounded_sample(known, F.col(url_col), sample_size)
        self.trees = BoostedTrees(self._features(sample, 1 - half), LEXICAL, "unwanted")

    @staticmethod
    def _counts(urls: DataFrame, *keys: str) -> DataFrame:
        """Numbers of URLs and of unwanted ones for each half."""
        return urls.groupBy(*keys).agg(*[f(F.when(F.col("half") == h, F.col("unwanted"))).alias(f"{name}{h}")
                                         for h in (0, 1) for name, f in (("urls", F.count), ("bad", F.sum))])

    @staticmethod
    def _sums(sites: DataFrame, suffix: str) -> DataFrame:
        return sites.groupBy(suffix).agg(F.array(*[F.struct(F.sum(f"urls{h}").alias("urls"), F.coalesce(F.sum(f"bad{h}"), F.lit(0.0)).alias("bad"))
                                                   for h in (0, 1)]).alias(f"{suffix}_counts"))

    def _features(self, urls: DataFrame, half: Column | None = None) -> DataFrame:
        """Lexical features and suffix statistics, of one half of the labelled URLs or of both."""
        out = lexical_features(urls, self.url_col)
        for suffix, counts in self.counts.items():
            halves = F.col(f"{suffix}_counts")
            total = lambda name: (halves[0][name] + halves[1][name]) if half is None else F.get(halves, half.cast("int"))[name]
            rate = (total("bad") + F.lit(PRIOR_URLS * self.overall)) / (total("urls") + PRIOR_URLS)
            out = (out.join(counts, suffix, "left").withColumn(f"{suffix}_rate", F.coalesce(rate, F.lit(self.overall)))
                   .drop(f"{suffix}_counts"))
        return out

    def score(self, urls: DataFrame, out: str = "unwanted_score") -> DataFrame:
        """Add the probability that a URL is unwanted."""
        return self.trees.score(self._features(urls), out).drop(*LEXICAL, "site", "domain")


def judge(pages: DataFrame, rules: dict[str, str], classifier: UrlClassifier, id_col: str = "page_id",
          url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """Judge every URL: ``id``, ``host``, ``path``, ``rule``, ``verdict``, ``unwanted_score``.

    The longest matching rule decides; where none fits, the classifier does. NULL and
    text without ``://`` have an empty host and path. Rows map one to one.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias(classifier.url_col))
    url = F.col(classifier.url_col)
    scored = classifier.score(rows).withColumns({"host": host(url), "path": path(url)}).withColumn("hit", matching_rule(rules))
    guess = F.when(F.col("unwanted_score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.select("id", "host", "path", F.col("hit.rule").alias("rule"),
                         F.coalesce("hit.verdict", guess).alias("verdict"), "unwanted_score")
