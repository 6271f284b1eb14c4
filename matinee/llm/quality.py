"""A quality classifier: Gaussian-kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel, so fitting needs only fixed-size normal
equations summed over partitions. Isotonic regression then maps leave-one-out ridge scores to the fraction of
high-quality documents.
"""

import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import flatten_list_values, iter_batch_slices
from matinee.llm.columns import apply_batch_text_udf, apply_text_udf
from matinee.sources.scratch import materialize

THRESHOLD = 0.7
N_STATISTICS = 13
EXAMPLES_PER_TASK = 10_000
EXAMPLES_PER_PRODUCT = 2_000
SMALLEST_SPREAD = 0.05

PROSE_PUNCTUATION = ".,;:?'\"()-"
BYTE_CLASSES = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            string.ascii_uppercase,
            string.digits,
            string.whitespace,
            PROSE_PUNCTUATION,
            set(string.punctuation) - set(PROSE_PUNCTUATION),
        )
    ],
    dtype=float,
)


def document_statistics(text: bytes) -> np.ndarray:
    """Return vocabulary-independent features: three log-scaled sizes and the square roots of ten ratios."""
    words = text.lower().split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    sizes = [len(words), word_lengths.sum() / n_words, len(words) / n_lines]
    ratios = [
        *BYTE_CLASSES
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1),
        np.count_nonzero(word_lengths <= 3) / n_words,
        len(word_counts) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    ]
    return np.concatenate([np.log1p(sizes), np.sqrt(ratios)])


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot product approximates a Gaussian kernel with one bandwidth per statistic."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )

    def of_examples(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for rows in iter_batch_slices(batch, EXAMPLES_PER_PRODUCT):
                yield self(
                    flatten_list_values(rows["statistics"]).reshape(-1, N_STATISTICS)
                ), np.asarray(rows["label"])


def isotonic_regression(n_positive: np.ndarray, n_examples: np.ndarray) -> np.ndarray:
    """Return the best non-decreasing fit to ``n_positive / n_examples``, using the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([n_positive, n_examples, np.ones_like(n_examples)]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    positives, totals, pool_sizes = np.transpose(pools)
    return np.repeat(positives / totals, pool_sizes)


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Return the Gram matrix augmented with the right-hand side column, summed from one partial per partition."""
    shape = len(features.phases), len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for feature_matrix, labels in features.of_examples(batches):
            total += feature_matrix.T @ np.column_stack(
                [feature_matrix, labels - base_rate]
            )
        yield pa.record_batch({"equation": np.arange(shape[0]), "terms": list(total)})

    def add_arrays(acc: Column, terms: Column) -> Column:
        return F.zip_with(acc, terms, lambda left, right: left + right)

    partials = examples.mapInArrow(
        sum_partition, "equation bigint, terms array<double>"
    )
    summed = F.aggregate(
        F.collect_list("terms"), F.array_repeat(F.lit(0.0), shape[1]), add_arrays
    )
    equations = (
        partials.groupBy("equation")
        .agg(summed.alias("terms"))
        .toArrow()
        .sort_by("equation")
    )
    return flatten_list_values(equations["terms"]).reshape(shape)


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def _scores(self, texts: list[bytes]) -> np.ndarray:
        statistics = np.array([document_statistics(text) for text in texts])
        calibrated = np.interp(
            self.features(statistics) @ self.weights,
            self.ridge_scores,
            self.probabilities,
        )
        has_words = statistics[:, 0] > 0
        return np.where(has_words, calibrated.round(6), 0.0)

    def classify(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` (probability that ``text`` is high quality) and ``predicted`` (1 if score >= threshold, else 0).

        A text that is null or has no words scores 0, and long texts are not truncated. Each input row produces one
        output row, without a shuffle. Other columns are preserved, but existing columns with the new names are
        overwritten.
        """
        scored = documents.withColumn(
            "score", apply_batch_text_udf(lambda: self._scores, "text", "double")
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def accepted(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to the rows for which ``classify`` predicts 1, without adding columns."""
        return documents.where(
            apply_batch_text_udf(lambda: self._scores, "text", "double") >= threshold
        )


def _kernel_bandwidths(
    stddevs: list[float], covariances: list[float], base_bandwidth: float
) -> np.ndarray:
    """Return one bandwidth per statistic, wider for statistics that correlate weakly with the label.

    This stops an uninformative statistic, such as an unusual length, from making a document dissimilar to all others.
    """
    stddevs = np.maximum(stddevs, SMALLEST_SPREAD)
    relevance = np.abs(covariances) / stddevs
    return base_bandwidth * stddevs / (0.1 + 0.9 * relevance / (relevance.max() or 1))


def fit_quality_model(
    examples: DataFrame,
    n_features: int = 384,
    bandwidth: float = 3.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the output of ``sample_labelled_texts``, where label 1 means high quality.

    ``bandwidth`` is in standard deviations of the most predictive statistic. With no training examples there is no
    evidence of low quality, so the model scores every text that has words as 1.
    """
    statistics = apply_text_udf(document_statistics, "text", "array<double>")
    train_df = materialize(examples.select(statistics.alias("statistics"), "label"))
    stat_cols = [F.col("statistics")[index] for index in range(N_STATISTICS)]
    moments = F.array(*map(F.stddev_pop, stat_cols)), F.array(
        *(F.covar_pop(stat, "label") for stat in stat_cols)
    )
    n_examples, base_rate, stddevs, covariances = train_df.agg(
        F.count("*"), F.avg("label"), *moments
    ).first()
    if not n_examples:
        return QualityModel(
            FourierFeatures.draw(np.ones(N_STATISTICS), 1, seed),
            np.zeros(1),
            np.zeros(1),
            np.ones(1),
        )

    features = FourierFeatures.draw(
        _kernel_bandwidths(stddevs, covariances, bandwidth), n_features, seed
    )
    train_df = train_df.coalesce(-(-n_examples // EXAMPLES_PER_TASK))
    equations = _normal_equations(train_df, features, base_rate)
    inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(n_features))
    weights = inverse @ equations[:, -1]

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for feature_matrix, labels in features.of_examples(batches):
            leverage = (feature_matrix @ inverse * feature_matrix).sum(axis=1)
            scores = (feature_matrix @ weights - leverage * (labels - base_rate)) / (
                1 - leverage
            )
            yield pa.record_batch(
                {"score": scores.clip(-2, 2).round(3), "label": labels}
            )

    scored = train_df.mapInArrow(score_leave_one_out, "score double, label int")
    score_bins = (
        scored.groupBy("score")
        .agg(F.sum("label"), F.count("*"))
        .toArrow()
        .sort_by("score")
    )
    ridge_scores, n_positive, n_scored = map(np.asarray, score_bins.columns)
    return QualityModel(
        features, weights, ridge_scores, isotonic_regression(n_positive, n_scored)
    )
