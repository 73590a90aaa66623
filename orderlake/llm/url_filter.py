"""Allow or block URLs by the longest matching rule, falling back to boosted trees over lexical features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.boosting import BoostedTrees, fit_trees
from orderlake.llm.columns import array_sum, ascii_lower, bind, sanitize_text
from orderlake.operators.checkpoints import settle

# Hostname keywords of gambling, pharmacy, pornography, advertising and spam sites.
SPAM_WORDS = (
    "casino",
    "poker",
    "bet",
    "bets",
    "betting",
    "slots",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "escort",
    "ads",
    "adserver",
    "spam",
    "warez",
    "payday",
)
LEXICAL_FEATURES = (
    "length",
    "host_length",
    "path_length",
    "host_depth",
    "path_depth",
    "host_hyphens",
    "digit_ratio",
    "host_digit_ratio",
    "entropy",
    "host_entropy",
    "n_parameters",
    "n_tracking_parameters",
)
SUFFIXES = ("host_suffix", "path_suffix")
FEATURES = (
    *LEXICAL_FEATURES,
    *(f"{suffix}_{metric}" for suffix in SUFFIXES for metric in ("urls", "block_rate")),
)

# Suffix block rates are smoothed towards a prior of 0.5, weighted as this many labels.
_PRIOR_LABELS = 20


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus a table of URL counts and block rates for each suffix type."""

    trees: BoostedTrees
    suffix_statistics: Mapping[str, DataFrame]


def label_urls(
    pages: DataFrame, rules: Mapping[str, str], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Generate weak labels: a ``url`` is ``blocked`` if its matching rule blocks it or its host has a spam word."""
    is_spam = F.arrays_overlap(
        F.split("host", "[^a-z]"), F.lit(list(spam_words)).cast("array<string>")
    )
    with_rules = _with_matching_rule(_parse_urls(pages.select("url")), rules)
    return with_rules.select(
        "url", (is_spam | F.col("ruling").eqNullSafe("block")).alias("blocked")
    )


def fit_url_model(labelled: DataFrame, max_rows: int = 20_000) -> UrlModel:
    """Count suffixes over all of ``labelled`` (``url``, ``blocked``), and fit trees on at most ``max_rows`` labels."""
    urls = _parse_urls(labelled.select("url", F.col("blocked").cast("int")))
    block_rate = (F.coalesce(F.sum("blocked"), F.lit(0)) + _PRIOR_LABELS / 2) / (
        F.count("blocked") + _PRIOR_LABELS
    )
    suffix_statistics = {
        name: settle(
            urls.groupBy(name).agg(
                F.count("*").alias(f"{name}_urls"),
                block_rate.alias(f"{name}_block_rate"),
            )
        )
        for name in SUFFIXES
    }
    sample = (
        urls.dropna(subset="blocked")
        .distinct()
        .orderBy(F.xxhash64("url"), "blocked")
        .limit(max_rows)
    )
    rows = sorted(
        _with_features(sample, suffix_statistics).select(*FEATURES, "blocked").collect()
    )
    examples = np.array(rows, float).reshape(len(rows), len(FEATURES) + 1)
    return UrlModel(
        fit_trees(examples[:, :-1], examples[:, -1], trees=20), suffix_statistics
    )


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score``, using only SQL.

    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to ``allow`` or ``block``. A rule matches that
    prefix on the host and its subdomains. The longest match takes precedence, and ties resolve to ``block``. If no rule
    matches, a URL is blocked when its score exceeds 0.5, so a model fitted without labels allows everything.

    A null or empty URL, or one without ``://``, has an empty host and path and is classified by the model. Long URLs
    are not truncated. Returns one row per input row, including duplicates. Empty input produces an empty result.
    """
    features = _with_features(
        _with_matching_rule(_parse_urls(pages.select("page_id", "url")), rules),
        model.suffix_statistics,
    )
    scored = features.withColumn(
        "block_score", 1 / (1 + F.exp(-model.trees.margin_column(FEATURES)))
    )
    verdict = F.coalesce(
        "ruling", F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    )
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score"
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    suffixes = [
        F.substring_index("host", ".", -1),
        F.lower(F.regexp_extract("path", r"\.(\w{1,8})\z", 1)),
    ]
    parsed = urls.withColumn("url", sanitize_text("url")).withColumns(
        {"host": ascii_lower(host), "path": path}
    )
    return parsed.withColumns(dict(zip(SUFFIXES, suffixes)))


def _with_matching_rule(urls: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("A rule must say allow or block")

    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host.lower()}") & F.col(
            "path"
        ).startswith(slash + path)
        return F.when(is_match, F.lit([rule, rules[rule]]))

    by_precedence = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != "block", rule)
    )
    best_match = F.coalesce(
        *map(match_rule, by_precedence), F.lit(None).cast("array<string>")
    )
    return urls.withColumns({"rule": best_match[0], "ruling": best_match[1]})


def _with_features(
    urls: DataFrame, suffix_statistics: Mapping[str, DataFrame]
) -> DataFrame:
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    for name, table in suffix_statistics.items():
        urls = urls.join(table, name, "left").fillna(
            {f"{name}_urls": 0, f"{name}_block_rate": 0.5}
        )
    return urls.withColumns(
        {
            "length": F.length(url),
            "host_length": F.length(host),
            "path_length": F.length(path),
            "host_depth": count_matches(host, r"[^.]+"),
            "path_depth": count_matches(path, "[^/]+"),
            "host_hyphens": count_matches(host, "-"),
            "digit_ratio": digit_ratio(url),
            "host_digit_ratio": digit_ratio(host),
            "entropy": _entropy(url),
            "host_entropy": _entropy(host),
            "n_parameters": count_matches(query, "[^&]+"),
            "n_tracking_parameters": count_matches(
                query, r"(?:^|&)(?:utm_\w+|ref|fbclid|gclid)="
            ),
        }
    )


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy, in bits."""

    def entropy_term(character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return bind(probability, lambda p: -p * F.log2(p))

    return array_sum(
        F.transform(
            F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0)),
            entropy_term,
        ),
        "double",
    )
