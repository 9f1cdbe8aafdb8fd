"""URL filter: a curated rule list first, boosted trees for what it leaves open.

The URLs that a rule decides are the labelled examples.  Gradient-boosted trees
learn from their spelling alone (length, depth, digits, entropy, parameters and
how often URLs with the same ending were blocked) and judge the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: How often URLs with the same ending were blocked, by kind of ending.
_ENDINGS = ("top_domain", "domain", "file_type")
_FOLDS = 5
FEATURES = ("url_length", "depth", "digit_ratio", "entropy", "n_params", "host_labels", "host_hyphens",
            *(f"{name}_rate" for name in _ENDINGS))


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is ``host/path-start``; it covers the host and its subdomains."""

    pattern: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, start = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, without parameters and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _count(text: Column, char: Column | str) -> Column:
    char = F.lit(char) if isinstance(char, str) else char
    return F.length(text) - F.length(F.replace(text, char, F.lit("")))


def lexical_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with what can be read off the spelling of each URL."""
    text, host, path = F.coalesce(F.col(url), F.lit("")), host_of(F.col(url)), path_of(F.col(url))
    n = F.greatest(F.length(text), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: _count(text, c) / n)
    return urls.withColumns({
        "url_length": F.length(text),
        "depth": _count(path, "/"),
        "digit_ratio": (F.length(text) - F.length(F.regexp_replace(text, "[0-9]", ""))) / n,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda s, p: s - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "n_params": _count(text, "="),
        "host_labels": _count(host, ".") + 1,
        "host_hyphens": _count(host, "-"),
        "top_domain": F.substring_index(host, ".", -1),
        "domain": F.substring_index(host, ".", -2),
        "file_type": F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1),
    })


def _rate(blocked: Column, n: Column) -> Column:
    """The share of blocked URLs, drawn towards a half where few are known."""
    return (blocked + 1) / (n + 2)


def _with_rates(urls: DataFrame, rates: dict[str, DataFrame]) -> DataFrame:
    for name, table in rates.items():
        urls = urls.join(table, name, "left").fillna({f"{name}_rate": 0.5})
    return urls


class UrlModel:
    """Boosted trees over `lexical_features`; ``fit`` learns from ``label`` 1 (block) and 0 (allow)."""

    def __init__(self, rates: dict[str, DataFrame], trees=None, only: float = 0.0):
        self._rates, self._trees, self._only = rates, trees, only

    @classmethod
    def fit(cls, labelled: DataFrame, url: str = "url", max_examples: int = 50_000, trees: int = 20,
            depth: int = 4) -> UrlModel:
        """Train on at most ``max_examples`` labelled URLs, taken in hash order.

        How often each ending was blocked is counted over all labelled URLs.  An example
        sees only what the other folds of URLs say of its endings, as a new URL would;
        else an ending that occurs once would tell the label.
        Without examples of both kinds the model repeats the kind there is (allow if none).
        """
        labelled = lexical_features(labelled.select(url, F.col("label").cast("double").alias("label")), url)
        found = {row["label"] for row in labelled.groupBy("label").count().collect()} - {None}
        if len(found) < 2:
            return cls({}, only=max(found, default=0.0))
        labelled = labelled.withColumn("fold", F.pmod(F.xxhash64(url, F.lit("fold")), F.lit(_FOLDS)))
        examples = labelled.orderBy(F.xxhash64(url), url).limit(max_examples)
        rates = {}
        for name in _ENDINGS:
            counts = materialize(labelled.groupBy(name, "fold").agg(F.sum("label").alias("blocked"), F.count("label").alias("n")), "url_endings")
            total = counts.groupBy(name).agg(F.sum("blocked").alias("all_blocked"), F.sum("n").alias("all"))
            rates[name] = total.select(name, _rate(F.col("all_blocked"), F.col("all")).alias(f"{name}_rate"))
            others = counts.join(total, name).select(name, "fold", _rate(F.col("all_blocked") - F.col("blocked"), F.col("all") - F.col("n")).alias(f"{name}_rate"))
            examples = examples.join(others, [name, "fold"])
        data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples)
        # The trees read their examples many times.
        data = materialize(data.select("features", "label"), "url_examples")
        booster = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7, maxBins=64)
        return cls(rates, booster.fit(data))

    def score(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """``urls`` with ``block_score``, the estimated chance that a URL should be blocked."""
        if self._trees is None:
            return urls.withColumn("block_score", F.lit(self._only))
        kept, work = urls.columns, "_url"
        packed = urls.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias(work), F.col(url).alias("url"))
        found = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            _with_rates(lexical_features(packed), self._rates))
        found = self._trees.transform(found.select(work, "features"))
        return found.select(f"{work}.*", vector_to_array("probability")[1].alias("block_score"))


def judge_urls(urls: DataFrame, rules: Sequence[UrlRule], url: str = "url", **training) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest rule that fits decides; ``rule`` is its pattern.  Where none
    fits, ``rule`` is NULL and the trees decide.  New columns replace columns of
    the same name, all others stay.  A NULL URL, or one without ``://``, has an
    empty host and path, so no rule fits it.  Repeated URLs are judged alike.
    ``training`` is passed to `UrlModel.fit`.
    """
    longest_first = sorted(rules, key=lambda r: len(r.pattern), reverse=True)
    found = urls.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})

    def first(of) -> Column:
        return reduce(lambda rest, r: F.when(r.fits(F.col("host"), F.col("path")), F.lit(of(r))).otherwise(rest),
                      reversed(longest_first), F.lit(None).cast("string"))

    found = found.withColumns({"rule": first(lambda r: r.pattern), "verdict": first(lambda r: r.verdict)})
    labelled = found.where(F.col("rule").isNotNull()).select(
        F.col(url).alias("url"), (F.col("verdict") == "block").cast("double").alias("label"))
    scored = UrlModel.fit(labelled, **training).score(found, url)
    return scored.withColumn("verdict", F.coalesce(
        "verdict", F.when(F.col("block_score") > 0.5, "block").otherwise("allow")))
