"""Quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed text statistics. Good texts form a tight
cluster surrounded by bad ones, which requires a quadratic rather than a linear decision boundary.
Fitting reads every labelled row, but collects only the per-class moments to the driver.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from rampwise.llm.batches import split_words, make_text_udf

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "repeated_words",
    "stutters",
    "repeated_phrases",
)
_CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": r"\pN",
    "punctuation": r"[.,;:?]",
    "symbols": r"[^\pL\pM\pN.,;:?]",
}
# Avoids zero variance when a statistic is constant across the labelled rows.
_MIN_VARIANCE = 1e-6


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add a `statistics` array computed over each full text, in the order of `STATISTICS`.

    To stabilise variance, sizes are log-transformed and ratios use the arcsine square root
    transform. A null or empty text yields all zeros.
    """
    statistics_udf = make_text_udf(_compute_statistics, pa.list_(pa.float64()))
    return documents.withColumn("statistics", statistics_udf("text"))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    vocabulary = words.vocabulary.cast(pa.large_string())
    codes = words.codes.astype(np.uint64)
    text_ids = words.owners
    word_counts = words.counts

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False)
        return np.bincount(text_ids, values[words.codes], len(texts))

    def count_repeated_ngrams(n: int) -> np.ndarray:
        """Count the word n-grams in each text that duplicate an earlier one."""
        num_ngrams = max(len(codes) - n + 1, 0)
        keys = np.zeros(num_ngrams, np.uint64)
        for offset in range(n):
            keys = (keys + codes[offset:][:num_ngrams]) * np.uint64(0x9E3779B97F4A7C15)
        keys = text_ids[:num_ngrams].astype(np.uint64) << 44 | keys >> 20
        keys = np.sort(keys[text_ids[:num_ngrams] == text_ids[n - 1 :]])
        duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
        return np.bincount(
            (duplicate_keys >> 44).astype(np.int64), minlength=len(texts)
        )

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(np.minimum(count / np.maximum(total, 1), 1)))

    lengths = pc.utf8_length(vocabulary)
    char_counts = sum_per_text(lengths)
    repeat_text_ids = text_ids[1:][
        (codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    features = {
        "words": np.log1p(word_counts),
        "word_length": np.log1p(char_counts / np.maximum(word_counts, 1)),
        "words_per_line": np.log1p(
            word_counts / (pc.count_substring(texts, "\n").to_numpy() + 1)
        ),
        "short_words": arcsine_ratio(
            sum_per_text(pc.less_equal(lengths, 3)), word_counts
        ),
        "repeated_words": arcsine_ratio(count_repeated_ngrams(1), word_counts),
        "stutters": arcsine_ratio(
            np.bincount(repeat_text_ids, minlength=len(texts)), word_counts
        ),
        "repeated_phrases": arcsine_ratio(count_repeated_ngrams(3), word_counts),
    }
    for name, pattern in _CHARACTER_CLASSES.items():
        features[name] = arcsine_ratio(
            sum_per_text(pc.count_substring_regex(vocabulary, pattern)), char_counts
        )
    feature_matrix = np.column_stack([features[name] for name in STATISTICS])
    offsets = np.arange(0, feature_matrix.size + 1, len(STATISTICS), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, feature_matrix.ravel())


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional density, with the covariance stored as its inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density, up to a constant shared by all classes."""
        mahalanobis_sq = np.square((points - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return np.log(np.diag(self.inverse_factor)).sum() - mahalanobis_sq / 2


@dataclass(frozen=True)
class QualityModel:
    good: Gaussian
    bad: Gaussian
    prior_log_odds: float

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Return the posterior probability (0 to 1) that a text with these statistics is good."""

        def posterior(batch: pa.Array) -> pa.Array:
            points = batch.flatten().to_numpy().reshape(len(batch), len(self.good.mean))
            log_likelihood_ratio = self.good.log_density(points) - self.bad.log_density(
                points
            )
            return pa.array(
                np.exp(-np.logaddexp(0, -(self.prior_log_odds + log_likelihood_ratio)))
            )

        return arrow_udf(posterior, "double")(statistics)


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.02,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit on the rows of `with_statistics` whose `doc_id` has a `quality` of 1 or 0 in `labels`.

    Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards the
    overall feature variances by `shrinkage`, so it is invertible even for a single row.

    Labels with a null ID or quality are ignored, and an ID with conflicting labels counts as bad.
    Documents are not deduplicated. If either class is missing, every text's score is the smoothed
    fraction of good labels, or 0.5 when there are no labels.
    """
    num_features = len(STATISTICS)
    deduped_labels = (
        labels.filter(col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality"))
    )
    # Prepend a constant 1 so the pairwise products also yield the row count and feature sums.
    terms = ["1D", *(f"statistics[{idx}]" for idx in range(num_features))]
    products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    totals_df = (
        features_df.select("doc_id", "statistics")
        .join(deduped_labels.toDF("doc_id", "label"), "doc_id")
        .groupBy("label")
        .agg(expr(f"array({products})"))
    )
    moments = np.zeros((2, num_features + 1, num_features + 1))
    upper_indices = np.triu_indices(num_features + 1)
    for label, sums in totals_df.collect():
        moments[int(label)][upper_indices] = moments[int(label)].T[upper_indices] = sums

    class_counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    if not class_counts.all():
        standard_normal = Gaussian.of(np.zeros(num_features), np.eye(num_features))
        return QualityModel(standard_normal, standard_normal, prior_log_odds)

    means, covariances = zip(*map(_compute_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=class_counts)
    diagonal_cov = np.diag(
        np.diag(_compute_mean_and_covariance(moments.sum(axis=0))[1])
    )

    def regularise(covariance: np.ndarray) -> np.ndarray:
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        return (
            (1 - shrinkage) * blended_cov
            + shrinkage * diagonal_cov
            + _MIN_VARIANCE * np.eye(num_features)
        )

    bad, good = (
        Gaussian.of(mean, regularise(cov)) for mean, cov in zip(means, covariances)
    )
    return QualityModel(good, bad, prior_log_odds)


def _compute_mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
