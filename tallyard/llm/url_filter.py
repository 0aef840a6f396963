"""Allow or block URLs by rule, falling back to gradient-boosted trees when no rule matches.

The trees use only features derived from the URL string. They are compiled into a SQL expression,
so scoring uses only built-in functions. A null URL is treated as empty and matches no rule.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    translate,
    when,
)

from tallyard.functions.binding import let
from tallyard.llm.kernels.trees import Ensemble, fit_boosted_trees
from tallyard.llm.training import MAX_TRAINING_ROWS, bounded_sample, collect_examples
from tallyard.operators.joins import join_lookup
from tallyard.sources.scratch import Scratch

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Pseudo-count that smooths each suffix's block rate towards 0.5.
_PRIOR_URLS = 20

_NUM_FOLDS = 5

# Scripts, styles, tags and character references. An unclosed script, style or tag matches to the
# end of the input.
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^>]*+>?|&#?\w++;"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, with ``path`` as a path prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble over :data:`FEATURES`, with host suffix statistics from the training URLs."""

    trees: Ensemble
    suffixes: DataFrame


def _url_or_empty() -> Column:
    return coalesce("url", lit(""))


def _parse_host_and_path() -> dict[str, Column]:
    """Extract the host and path after the first ``://``, or empty strings if there is none.

    Only ASCII letters in the host are lower-cased.
    """
    host, path = (
        regexp_extract(_url_or_empty(), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def _host_suffix() -> Column:
    """Return the host's last label, without the port."""
    return substring_index(substring_index("host", ".", -1), ":", 1)


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - let(probability, lambda p: p * log2(p))

    characters = array_remove(array_distinct(split(text, "")), "")
    return aggregate(characters, lit(0.0), add_entropy_term)


def _lexical_features() -> dict[str, Column]:
    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    url = _url_or_empty()
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": length(url),
        "host_length": length(host),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "digit_share": digit_ratio(url),
        "host_digit_share": digit_ratio(host),
        "host_hyphens": count_matches(host, "-"),
        "entropy": let(url, _entropy),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, r"[^&;]+"),
        "query_length": length(query),
        "extension_length": length(regexp_extract(path, r"\.(\w{1,8})$", 1)),
        "suffix_length": length(_host_suffix()),
    }


FEATURES = (
    "url_length",
    "host_length",
    "host_depth",
    "path_depth",
    "digit_share",
    "host_digit_share",
    "host_hyphens",
    "entropy",
    "host_entropy",
    "parameters",
    "query_length",
    "extension_length",
    "suffix_length",
    "suffix_blocked_share",
    "suffix_urls",
)


def _with_features(
    parsed_df: DataFrame, suffix_stats_df: DataFrame, join_key: Column
) -> DataFrame:
    joined_df = join_lookup(
        parsed_df.withColumn("suffix", join_key),
        "suffix",
        suffix_stats_df,
        "known_suffix",
    )
    unseen_suffix_defaults = {"suffix_urls": 0, "suffix_blocked_share": 0.5}
    return joined_df.fillna(unseen_suffix_defaults).withColumns(_lexical_features())


def apply_rules(urls_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` (host plus path) and its ``verdict``.

    ``rule`` and ``verdict`` are null if no rule matches. Ties in length go to the first rule listed.
    """
    host, path = col("host"), col("path")

    def match_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        return when(is_match, lit([rule.host + rule.path, rule.verdict]))

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = coalesce(
        *map(match_rule, longest_first), lit(None).cast("array<string>")
    )
    return urls_df.withColumns(_parse_host_and_path()).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def label_by_content(
    pages_df: DataFrame, min_words: int = 20, max_symbol_ratio: float = 0.05
) -> DataFrame:
    """Return the ``url`` of each fetched page with a ``verdict`` label derived from its ``html``.

    A page is blocked if its visible text has too few words or too many of the characters
    ``#*$%|``. A model trained on these labels can classify a URL before it is fetched.
    """

    def is_low_quality(text: Column) -> Column:
        symbol_count, word_count = (
            regexp_count(text, lit(pattern)) for pattern in ("[#*$%|]", r"\S+")
        )
        return (word_count < min_words) | (
            symbol_count > max_symbol_ratio * length(text)
        )

    visible_text = regexp_replace("html", _MARKUP_PATTERN, " ")
    verdict = when(let(visible_text, is_low_quality), "block").otherwise("allow")
    return pages_df.where("html IS NOT NULL").select("url", verdict.alias("verdict"))


def _aggregate_suffix_stats(counts_df: DataFrame, group_key: Column) -> DataFrame:
    smoothed_block_rate = (F.sum("blocked") + _PRIOR_URLS / 2) / (
        F.sum("urls") + _PRIOR_URLS
    )
    return counts_df.groupBy(group_key.alias("known_suffix")).agg(
        F.sum("urls").alias("suffix_urls"),
        smoothed_block_rate.alias("suffix_blocked_share"),
    )


def train_url_model(
    labelled_df: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> UrlModel:
    """Train a model on ``url`` and ``verdict``, using only rows labelled ``allow`` or ``block``.

    The suffix statistics cover all those rows. The trees are fitted on a hash-based sample of at
    most ``max_training_rows``. With no training rows, every URL scores 0.5.

    A rare suffix's statistics would leak the labels of its URLs. To prevent target leakage, the
    trees are trained on out-of-fold suffix statistics.
    """
    valid_df = labelled_df.where(col("verdict").isin("allow", "block"))
    fold = pmod(F.hash("url"), lit(_NUM_FOLDS))
    with Scratch(labelled_df.sparkSession) as scratch:
        examples_df = scratch.table(
            valid_df.selectExpr("url", "verdict = 'block' AS blocked")
        )
        counts_df = scratch.table(
            examples_df.withColumns(_parse_host_and_path())
            .groupBy(_host_suffix().alias("suffix"), fold.alias("fold"))
            .agg(count("*").alias("urls"), count_if("blocked").alias("blocked"))
        )
        out_of_fold_df = counts_df.withColumn(
            "to", explode(lit(list(range(_NUM_FOLDS))))
        ).where("to != fold")
        features_df = _with_features(
            bounded_sample(examples_df, max_training_rows).withColumns(
                _parse_host_and_path()
            ),
            _aggregate_suffix_stats(out_of_fold_df, concat("to", "suffix")),
            concat(fold, _host_suffix()),
        ).withColumn("suffix_urls", col("suffix_urls") * _NUM_FOLDS / (_NUM_FOLDS - 1))
        trees = fit_boosted_trees(*collect_examples(features_df, FEATURES, "blocked"))
        return UrlModel(
            trees,
            scratch.keep(
                scratch.table(_aggregate_suffix_stats(counts_df, col("suffix")))
            ),
        )


def classify_urls(
    urls_df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    block_threshold: float = 0.5,
    id_column: str = "page_id",
) -> DataFrame:
    """Return each row's ID, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    A matching rule sets the verdict. Otherwise the URL is blocked if its score exceeds
    ``block_threshold``. Rows are classified independently, regardless of ID, and only the ID
    and ``url`` columns are read.
    """
    rule_results_df = apply_rules(
        urls_df.select(col(id_column).alias("id"), "url"), rules
    )
    scored_df = _with_features(
        rule_results_df, model.suffixes, _host_suffix()
    ).withColumn("block_score", expr(model.trees.to_sql(FEATURES)))
    prediction = when(col("block_score") > block_threshold, "block").otherwise("allow")
    verdict = coalesce("verdict", prediction).alias("verdict")
    return scored_df.select(
        col("id").alias(id_column),
        "url",
        "host",
        "path",
        "rule",
        verdict,
        "block_score",
    )
