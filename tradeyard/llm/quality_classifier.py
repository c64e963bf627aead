"""A quality classifier with hierarchical empirical Bayes priors for hosts and paths.

A logistic regression on text statistics gives each document a log-likelihood ratio, its evidence.
The resulting probabilities are aggregated to estimate the quality of each host and of each path
within a host. Each estimate is shrunk toward its parent level, with a prior strength estimated from
the variance between sites. A document's posterior combines its evidence with a leave-one-out prior
computed from the *other* documents in its path and host.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    from_json,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    try_parse_url,
    xxhash64,
)

from tradeyard.functions.names import unique_column_name
from tradeyard.llm.batches import map_slices
from tradeyard.llm.columns import sanitize_text, expand_struct
from tradeyard.llm.corpus import MAX_LABELLED_KEYS
from tradeyard.llm.logistic import fit_logistic
from tradeyard.llm.words import WordBatch, get_bytes_and_offsets
from tradeyard.operators.joins import skew_aware_join
from tradeyard.runtime.workspace import materialize, scratch_tables

# Byte classes whose relative frequencies are used as features. All other bytes fall into class 0.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "|",
    "#*$%&@^~+=_",
    "<>{}[]\\/",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(value) in chars
        ),
        0,
    )
    for value in range(256)
)
_L2_PENALTY = 0.01
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 1e6
# Clamp site priors away from 0 and 1 so that strong text evidence can always override them.
_PRIOR_MARGIN = 0.02


@dataclass(frozen=True)
class DocumentClassifier:
    """Weights for ``extract_text_features`` and the log odds of a good document in the training set."""

    weights: np.ndarray
    base_log_odds: float


def fit_document_classifier(
    examples: DataFrame, max_examples: int = MAX_LABELLED_KEYS
) -> DocumentClassifier:
    """Fit the classifier on up to ``max_examples`` rows of ``text, label``, where 1 means good.

    Examples are deduplicated and unlabelled rows are dropped. If the training set is empty or has
    only one class, the classifier gives every text zero evidence and every document is kept.
    """

    def featurize(texts: pa.Array) -> list[list[np.ndarray]]:
        return [list(extract_text_features(texts))]

    features_df = examples.dropna(subset="label").select(
        map_slices(featurize, "row array<double>", sanitize_text("text"))["row"].alias(
            "features"
        ),
        (col("label") == 1).alias("good"),
    )
    sample = (
        features_df.distinct()
        .orderBy(xxhash64("features", "good"))
        .limit(max_examples)
        .toArrow()
    )
    num_features = extract_text_features(pa.array([""])).shape[1]
    labels = sample["good"].to_numpy().astype(float)
    if not 0 < labels.sum() < len(labels):
        return DocumentClassifier(np.eye(num_features)[0], 1.0)
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    base_log_odds = math.log(labels.sum() / (len(labels) - labels.sum()))
    return DocumentClassifier(
        fit_logistic(features, labels, _L2_PENALTY), base_log_odds
    )


def extract_site_columns(url: Column) -> dict[str, Column]:
    """Return a URL's host and top-level directory as arguments for ``classify_quality``."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")
    top_level_dir = regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)
    return {"host": host, "path": top_level_dir}


def classify_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    *,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add ``evidence``, ``host_prior``, ``path_prior``, ``quality`` and ``kept`` to every document.

    ``quality`` is the posterior probability that a document is good, and ``kept`` is true when it
    is at least ``threshold``. A null host or path forms its own group, null text is treated as
    empty, and duplicate rows each count toward their site. Site statistics are computed in a first
    pass over all documents, with partial aggregation before the shuffle so that large sites do not
    cause skew.

    Texts are never truncated, empty input produces empty output, and existing columns with the same
    names as output columns are overwritten.
    """

    def compute_evidence(texts: pa.Array) -> list[np.ndarray]:
        return [
            extract_text_features(texts) @ classifier.weights - classifier.base_log_odds
        ]

    site_col = unique_column_name("site", docs)
    counts_col = unique_column_name("counts", docs)
    with_site = docs.withColumn(
        site_col, to_json(array(host.cast("string"), path.cast("string")))
    )
    with_evidence = expand_struct(
        with_site, map_slices(compute_evidence, "evidence double", sanitize_text(text))
    )
    doc_prob = _sigmoid(col("evidence") + classifier.base_log_odds)
    priors = _HierarchicalPriors(
        with_evidence.select(col(site_col).alias("site"), doc_prob.alias("good"))
    )

    def leave_one_out_prior(
        level: str, parent_prior: Column, strength: float
    ) -> Column:
        other_prob_sum = col(counts_col)[f"{level}_good"] - doc_prob
        return (other_prob_sum + strength * parent_prior) / (
            col(counts_col)[f"{level}_docs"] - 1 + strength
        )

    host_prior = leave_one_out_prior("host", lit(priors.mean), priors.host_strength)
    path_prior = leave_one_out_prior("path", host_prior, priors.path_strength)
    prior = least(greatest(path_prior, lit(_PRIOR_MARGIN)), lit(1 - _PRIOR_MARGIN))
    quality = _sigmoid(col("evidence") + log(prior / (1 - prior)))
    output_columns = {
        "host_prior": host_prior,
        "path_prior": path_prior,
        "quality": quality,
    }
    joined = skew_aware_join(
        with_evidence,
        priors.sites.toDF(site_col, counts_col),
        site_col,
        keys_like=with_site,
    )
    return joined.withColumns(output_columns | {"kept": quality >= threshold}).drop(
        site_col, counts_col
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return language-independent byte class, repetition and length features for each text."""
    content, offsets = get_bytes_and_offsets(texts)
    byte_lengths = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(texts)) * num_classes, byte_lengths)
    bin_indices += np.frombuffer(content.translate(_BYTE_CLASS_TABLE), np.uint8)
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )

    words = WordBatch(texts, lower=True)
    bigram_starts = words.window_starts(2)
    repetition_counts = np.column_stack(
        [
            words.count_per_text(
                bigram_starts[
                    words.codes[bigram_starts] == words.codes[bigram_starts + 1]
                ]
            ),
            words.count_per_text(words.in_repeated_windows(4)),
        ]
    )
    ratios = np.hstack(
        [
            byte_counts[:, 1:] / np.maximum(byte_lengths, 1)[:, None],
            repetition_counts / np.maximum(words.counts, 1)[:, None],
        ]
    )
    log_word_length = np.log1p(byte_lengths / np.maximum(words.counts, 1))
    length_features = [
        log_word_length,
        np.log1p(words.counts) / 10,
        1 / (1 + words.counts),
    ]
    return np.column_stack(
        [np.ones(len(texts)), ratios, np.sqrt(ratios), *length_features]
    )


class _HierarchicalPriors:
    """Per-site aggregates and prior parameters estimated by the method of moments."""

    def __init__(self, docs: DataFrame) -> None:
        prob = col("good")
        with scratch_tables() as materializer:
            path_stats = docs.groupBy("site").agg(
                count("*").alias("path_docs"),
                F.sum(prob).alias("path_good"),
                F.sum(prob * prob).alias("squares"),
            )
            host = to_json(F.slice(from_json("site", "array<string>"), 1, 1))
            path_stats = materializer(path_stats.withColumn("host", host), "paths")
            host_stats = path_stats.groupBy("host").agg(
                count("*").alias("paths"),
                F.sum("path_docs").alias("host_docs"),
                F.sum("path_good").alias("host_good"),
                F.sum("squares").alias("squares"),
                F.sum(F.pow("path_good", 2) / col("path_docs")).alias("path_squares"),
                F.sum(F.pow("path_docs", 2)).alias("path_sizes"),
            )
            host_stats = materializer(host_stats, "hosts")
            self._estimate_priors(host_stats)
            counts = struct("host_docs", "host_good", "path_docs", "path_good").alias(
                "counts"
            )
            site_stats = skew_aware_join(
                path_stats,
                host_stats.select("host", "host_docs", "host_good"),
                "host",
                "inner",
            )
            self.sites = materialize(
                site_stats.select("site", counts).hint("rebalance"), "sites"
            )

    def _estimate_priors(self, host_stats: DataFrame) -> None:
        """Estimate priors from the host, path and document variance components (nested ANOVA)."""
        host_size = col("host_docs")
        totals = host_stats.agg(
            count("*").alias("hosts"),
            *[F.sum(name).alias(name) for name in ("paths", "squares", "path_squares")],
            F.sum(host_size).alias("docs"),
            F.sum("host_good").alias("good"),
            F.sum(F.pow("host_good", 2) / host_size).alias("host_squares"),
            F.sum(F.pow(host_size, 2)).alias("host_sizes"),
            F.sum("path_sizes").alias("path_sizes"),
            F.sum(col("path_sizes") / host_size).alias("typical_paths"),
        ).first()
        self.mean = totals.good / totals.docs if totals.docs else 0.5
        self.host_strength = self.path_strength = _MOST_STRENGTH
        if not totals.docs:
            return

        # If every path has only one document, fall back to the within-host variance.
        num_groups = totals.paths
        group_squares = totals.path_squares
        if num_groups == totals.docs:
            num_groups = totals.hosts
            group_squares = totals.host_squares
        if num_groups == totals.docs:
            return
        within_variance = (totals.squares - group_squares) / (totals.docs - num_groups)
        path_variance = 0.0
        if totals.paths > totals.hosts:
            excess_squares = (
                totals.path_squares
                - totals.host_squares
                - (totals.paths - totals.hosts) * within_variance
            )
            path_variance = max(
                excess_squares / (totals.docs - totals.typical_paths), 0.0
            )
            self.path_strength = _estimate_prior_strength(
                within_variance, path_variance
            )
        if totals.hosts > 1:
            excess_squares = (
                totals.host_squares
                - totals.good * self.mean
                - (totals.hosts - 1) * within_variance
            )
            excess_squares -= (
                totals.typical_paths - totals.path_sizes / totals.docs
            ) * path_variance
            host_variance = excess_squares / (
                totals.docs - totals.host_sizes / totals.docs
            )
            self.host_strength = _estimate_prior_strength(
                within_variance + path_variance, host_variance
            )


def _estimate_prior_strength(within_variance: float, between_variance: float) -> float:
    """Return the prior's pseudo-count: how many documents a site needs to match its weight."""
    if between_variance <= 1e-12:
        return _MOST_STRENGTH
    return min(max(within_variance / between_variance, _LEAST_STRENGTH), _MOST_STRENGTH)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
