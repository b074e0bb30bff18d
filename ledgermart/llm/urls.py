"""URL filtering with host and path rules, falling back to gradient-boosted trees (GBT).

Features are derived from the URL alone, so a page can be classified before it is fetched.
Features are column expressions and the model uses Spark ML, so no Python UDFs are needed.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from ledgermart.relational.joins import skew_join
from ledgermart.sinks.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Block rates are computed for the last one, two and three labels of a host.
_SUFFIX_LABELS = (1, 2, 3)
_FOLDS = 5
_PRIOR_URLS = 10


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching on the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")

    @property
    def name(self) -> str:
        """The host and the path, such as "example.com/en/"."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Labelled URL counts by host suffix, the overall block rate, and the fitted GBT model.

    `trees` is None unless the training data contained both classes.
    """

    suffixes: DataFrame
    block_rate: float
    trees: GBTClassificationModel | None

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the probability that `url` should be blocked. A null url counts as empty."""
        df = df.drop("score")
        if self.trees is None:
            return df.withColumn("score", lit(self.block_rate))
        wrapped = df.select(struct("*").alias("row"), "url")
        scored = self.trees.transform(
            _with_features(wrapped, self.suffixes, self.block_rate)
        )
        return scored.select(
            "row.*", vector_to_array(col("probability"))[1].alias("score")
        )


def extract_host(url: Column | str) -> Column:
    """Extract the host after the first "://" and lower-case A-Z. Return "" if there is none."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, excluding the query and fragment. Return "" if the URL has no "://"."""
    return _extract_url_part(url, 2)


def match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a (name, verdict) struct, or null. Block wins ties."""
    matched = when(lit(False), lit(None).cast("struct<name: string, verdict: string>"))
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.verdict == ALLOW, r.name)):
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        name = lit(rule.name).alias("name")
        verdict = lit(rule.verdict).alias("verdict")
        matched = matched.when(is_match, struct(name, verdict))
    return matched


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 50_000,
    num_trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Fit a `UrlModel` on (url, blocked) rows, dropping duplicates and rows with nulls.

    Suffix statistics cover all labelled URLs, while the GBT is trained on at most `max_examples`
    rows, sampled by hash. Training uses out-of-fold statistics to prevent target leakage.
    With no training data, every URL scores 0.
    """
    examples = labelled.select("url", col("blocked").cast("int")).dropna().distinct()
    examples = materialize(
        examples.withColumn("fold", pmod(F.hash("url"), lit(_FOLDS)))
    )
    counts_by_fold = {
        name: array(*(count_if(condition & (col("fold") == n)) for n in range(_FOLDS)))
        for name, condition in (("urls", lit(True)), ("blocks", col("blocked") == 1))
    }
    suffix_stats = materialize(
        examples.withColumn("host", extract_host("url"))
        .withColumn("suffix", explode(array(*map(_host_suffix, _SUFFIX_LABELS))))
        .groupBy("suffix")
        .agg(*(counts.alias(name) for name, counts in counts_by_fold.items()))
    )
    block_rate = examples.agg(avg("blocked")).first()[0] or 0.0
    if block_rate in (0.0, 1.0):
        return UrlModel(suffix_stats, block_rate, None)

    sample = examples.orderBy(xxhash64("url"), "url", "blocked").limit(max_examples)
    features = _with_features(sample, suffix_stats, block_rate, own_fold=col("fold"))
    training = materialize(features.select("url", "blocked", "features"))
    classifier = GBTClassifier(
        labelCol="blocked",
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=5,
        checkpointInterval=-1,
        seed=0,
    )
    # The sample is bounded; one sorted partition keeps the fit reproducible and its many jobs fast.
    gbt_model = classifier.fit(
        training.coalesce(1).sortWithinPartitions("url", "blocked")
    )
    return UrlModel(suffix_stats, block_rate, gbt_model)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    labelled: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each (page_id, url) row, returning page_id, host, path, rule, verdict and score.

    The verdict comes from `match_rule`. If no rule matches, `rule` is null and the URL is blocked
    when its score is at least `threshold`. The model is trained on `labelled` (see `fit_url_model`)
    or, by default, on the pages that match a rule.

    A url that is null or has no "://" has an empty host and path. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input gives an empty result.
    """
    pages_with_rule = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    ).withColumn("rule", match_rule(col("host"), col("path"), rules))
    if labelled is None:
        pages_with_rule = materialize(pages_with_rule)
        labelled = pages_with_rule.select(
            "url", (col("rule.verdict") == BLOCK).alias("blocked")
        )
    predicted_verdict = when(col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return (
        fit_url_model(labelled)
        .with_score(pages_with_rule)
        .select(
            "page_id",
            "host",
            "path",
            col("rule.name").alias("rule"),
            coalesce("rule.verdict", predicted_verdict).alias("verdict"),
            "score",
        )
    )


def extract_lexical_features(
    url: Column, host: Column, path: Column
) -> dict[str, Column]:
    """Return lexical feature expressions by name. `url`, `host` and `path` must be non-null."""

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_labels": count_matches(host, "[^.]+"),
        "first_label_length": length(substring_index(host, ".", 1)),
        "host_hyphens": count_matches(host, "-"),
        "depth": count_matches(path, "[^/]+"),
        "parameters": count_matches(query, "[^&]+"),
        "extension_length": length(regexp_extract(path, r"\.([^./]*)$", 1)),
        "digit_share": digit_ratio(url),
        "host_digit_share": digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
    }


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))


def _host_suffix(labels: int) -> Column:
    return concat(lit(f"{labels}:"), substring_index("host", ".", -labels))


def _entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy of `text`, in bits."""

    def char_probability(character: Column) -> Column:
        return 1 - length(replace(text, character)) / length(text)

    probabilities = transform(array_distinct(split(text, "")), char_probability)
    entropy = aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))
    return when(text == "", 0.0).otherwise(entropy)


def _with_features(
    df: DataFrame,
    suffix_stats: DataFrame,
    block_rate: float,
    own_fold: Column | None = None,
) -> DataFrame:
    """Add a `features` vector derived from `url`, excluding suffix counts from `own_fold`."""

    def sum_folds(col_name: str) -> Column:
        total = sum(col(col_name)[fold] for fold in range(_FOLDS))
        return coalesce(
            total - (0 if own_fold is None else get(col_name, own_fold)), lit(0)
        )

    df = df.withColumn("url", coalesce(make_valid_utf8("url"), lit("")))
    df = df.withColumns({"host": extract_host("url"), "path": extract_path("url")})
    features = list(
        extract_lexical_features(col("url"), col("host"), col("path")).values()
    )
    for labels in _SUFFIX_LABELS:
        suffix, urls, blocks = (f"{name}_{labels}" for name in suffix_stats.columns)
        keyed = df.withColumn(suffix, _host_suffix(labels))
        df = skew_join(keyed, suffix_stats.toDF(suffix, urls, blocks), [suffix], "left")
        features.append(
            (sum_folds(blocks) + _PRIOR_URLS * block_rate)
            / (sum_folds(urls) + _PRIOR_URLS)
        )
    return df.withColumn(
        "features", array_to_vector(array(*features).cast("array<double>"))
    )
