"""URL filtering: fixed host and path rules, and gradient-boosted trees for what no rule covers.

The trees see only the form of a URL: lengths, depth, digit share, entropy,
numbers of parameters, hyphens and host labels, and how often URLs under the
same host suffix were labelled to be blocked.  Everything runs as Spark
expressions and Spark ML; no page content is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.common import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"://([^/?#]*)([^?#]*)"

# Verdicts by host and path; a rule also covers the subdomains of its host.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def with_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z lower-cased) and ``path``; both empty without a scheme."""
    part = lambda group: F.coalesce(F.regexp_extract(url, AFTER_SCHEME, group), F.lit(""))
    return urls.withColumn("host", F.translate(part(1), UPPER, LOWER)).withColumn("path", part(2))


def rule_for(rules: dict[str, str]) -> Column:
    """The longest rule that covers ``host`` and ``path``, or null."""
    found = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in sorted(rules, key=lambda text: (-len(text), text)):
        host, slash, path = rule.partition("/")
        same_host = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        found = found.when(same_host & F.startswith("path", F.lit(slash + path)), F.lit(rule))
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters of a short text, in bits."""
    chars = F.split(text, "")
    share = lambda c: F.size(F.filter(chars, lambda x: x == c)) / F.greatest(F.size(chars), F.lit(1))
    return F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def suffix_of(host: Column) -> Column:
    """The last three labels of a host: the name someone registered, under one- and two-part endings alike."""
    return F.substring_index(host, ".", -3)


def with_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add the lexical features; needs ``host`` and ``path``."""
    text = F.coalesce(F.col(url), F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    values = {
        "f_length": F.length(text), "f_host_length": F.length("host"), "f_path_length": F.length("path"),
        "f_depth": F.length("path") - F.length(F.replace("path", F.lit("/"))),
        "f_labels": F.size(F.split("host", r"\.")),
        "f_hyphens": F.length("host") - F.length(F.replace("host", F.lit("-"))),
        "f_digits": F.length(F.regexp_replace(text, "[^0-9]", "")) / length,
        "f_parameters": F.length(F.regexp_replace(F.regexp_replace(text, r"^[^?]*|#.*$", ""), "[^?&]", "")),
        "f_entropy": _entropy(F.col("host")),
    }
    return urls.withColumns({name: value.cast("double") for name, value in values.items()})


FEATURES = ["f_length", "f_host_length", "f_path_length", "f_depth", "f_labels", "f_hyphens", "f_digits",
            "f_parameters", "f_entropy", "f_suffix_blocked", "f_suffix_seen"]


@dataclass
class UrlModel:
    trees: GBTClassificationModel
    suffixes: DataFrame  # suffix, n, blocked; no more rows than training URLs
    share: float


def _with_suffix_statistics(urls: DataFrame, suffixes: DataFrame, share: float, own: Column | None = None) -> DataFrame:
    """Join the share of blocked URLs under the same suffix; ``own``, a row's own label, is left out of it."""
    joined = urls.withColumn("_suffix", suffix_of(F.col("host"))).join(
        F.broadcast(suffixes), F.col("_suffix") == F.col("suffix"), "left")
    n, blocked = F.coalesce("n", F.lit(0)), F.coalesce("blocked", F.lit(0))
    if own is not None:
        n, blocked = n - 1, blocked - own
    return joined.withColumn("f_suffix_blocked", (blocked + 2 * F.lit(share)) / (n + 2)).withColumn(
        "f_suffix_seen", F.log1p(n.cast("double"))).drop("_suffix", "suffix", "n", "blocked")


def fit(labelled: DataFrame, sample: int = 5000, trees: int = 10, depth: int = 4) -> UrlModel | None:
    """Train on at most ``sample`` distinct labelled URLs (url, blocked 0 or 1), picked by a hash.

    Returns None when the labels do not hold both kinds.
    """
    rows = labelled.where(F.col("url").isNotNull() & F.col("blocked").isNotNull()).groupBy("url").agg(
        F.max("blocked").cast("int").alias("label"))
    rows = staged(with_parts(rows.orderBy(F.xxhash64("url"), "url").limit(sample)), "labelled-urls")
    n, blocked = rows.agg(F.count("*"), F.sum("label")).first()
    if not blocked or blocked == n:
        return None
    suffixes = staged(rows.groupBy(suffix_of(F.col("host")).alias("suffix")).agg(
        F.count("*").alias("n"), F.sum("label").alias("blocked")), "url-suffixes")
    table = _with_suffix_statistics(with_features(rows), suffixes, blocked / n, F.col("label"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table).select("features", "label")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(vectors)
    return UrlModel(model, suffixes, blocked / n)


def judge(urls: DataFrame, model: UrlModel | None, rules: dict[str, str] = RULES) -> DataFrame:
    """Add host, path, the ``rule`` that decides (or null), ``verdict`` (allow or block) and ``block_score``.

    Where no rule fits, the trees decide; without a model such URLs are
    allowed.  A null URL has an empty host and path.  Rows are judged one by
    one; columns named like a result are replaced.
    """
    results = ["host", "path", "rule", "verdict", "block_score"]
    kept = [c for c in urls.columns if c not in results]
    parts = with_parts(urls.select(F.struct(*[f"`{c}`" for c in kept])
                                   .alias("_in"), "url"))
    parts = parts.withColumn("rule", rule_for(rules))
    if model is None:
        scored = parts.withColumn("block_score", F.lit(0.0))
    else:
        table = _with_suffix_statistics(with_features(parts), model.suffixes, model.share)
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table)
        scored = model.trees.transform(vectors).withColumn("block_score", vector_to_array("probability")[1])
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    by_trees = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return scored.select("_in.*", "host", "path", "rule", F.coalesce(F.try_element_at(verdicts, "rule"), by_trees)
                         .alias("verdict"), "block_score")


# Words in a host that mark sites commonly blocked: gambling, pills, adult content, advertising and link farms.
SEED_WORDS = ["adult", "ads", "bets", "casino", "pills", "porn", "poker", "spam", "viagra", "xxx"]


def seed_labels(urls: DataFrame) -> DataFrame:
    """(url, blocked): label URLs by the words between the dots and hyphens of their host."""
    words = F.split(F.col("host"), r"[.\-]")
    return with_parts(urls.select("url").where(F.col("url").isNotNull())).select(
        "url", F.arrays_overlap(words, F.array(*map(F.lit, SEED_WORDS))).cast("int").alias("blocked"))
