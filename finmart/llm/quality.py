"""A quality classifier: kernel ridge regression over document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel. This reduces training to a
fixed-size linear system whose normal equations can be summed across partitions for any number of labelled rows.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.columns import binary_labels, text_bytes
from finmart.storage.scratch import temporary

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_line_share",
    "compression_ratio",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
)

_PUNCTUATION = ".,;:?'\"()-"
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PUNCTUATION,
    set(string.punctuation) - set(_PUNCTUATION),
)
_CHAR_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHAR_CLASSES],
    dtype=float,
)
# Ridge scores are quantized to this many steps in [0, 1] for calibration, which bounds the rows collected to the driver.
_CALIBRATION_STEPS = 1000
_ROW_BATCH_SIZE = 2048


def document_statistics() -> Column:
    """Compute ``STATISTICS`` over the full ``text`` as an array column. Values are always finite, even for null text."""

    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [_compute_statistics(text.as_py(), compressor) for text in texts],
            pa.list_(pa.float64()),
        )

    return statistics_udf(text_bytes())


def _compute_statistics(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> list[float]:
    words, lines = text.split(), text.splitlines()
    word_counts = Counter(words)
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        math.log1p(len(words)),
        math.log1p(len(text) / n_words),
        math.log1p(len(words) / n_lines),
        max(len(word_counts), 1) / n_words,
        max(word_counts.values(), default=1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        max(len(set(lines)), 1) / n_lines,
        min(len(compressor.compress(text)) / n_bytes, 1.0),
        *(
            _CHAR_CLASS_MATRIX
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes
        ),
    ]


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate ``1 + exp(-|x - y|^2 / 2)``, in kernel bandwidth units.

    Statistics are first clipped to the training range, so outliers score like the most extreme training
    examples instead of getting noisy extrapolated scores.
    """

    low: np.ndarray
    high: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls,
        low: np.ndarray,
        high: np.ndarray,
        bandwidths: np.ndarray,
        size: int,
        seed: int,
    ) -> "FourierFeatures":
        """Sample ``size`` random features for a kernel with the given bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(bandwidths), size)) / bandwidths[:, None]
        return cls(low, high, frequencies, rng.uniform(0, 2 * math.pi, size))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        clipped = np.clip(
            statistics.flatten().to_numpy().reshape(-1, len(self.low)),
            self.low,
            self.high,
        )
        cosines = np.cos(clipped @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over ``features``, with an isotonic calibration curve mapping ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: Column) -> Column:
        """Return the calibrated probability that a text is high quality, given its ``document_statistics``."""

        @F.arrow_udf("double")
        def probability_udf(values: pa.Array) -> pa.Array:
            scores = np.concatenate(
                [
                    self.features(batch) @ self.weights
                    for batch in _split_batches([values])
                ]
            )
            return pa.array(np.interp(scores.round(9), self.knots, self.probabilities))

        return probability_udf(statistics)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    statistics: Column | None = None,
    n_features: int = 512,
    bandwidth: float = 3.0,
    reg_param: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    ``statistics`` is an optional column of precomputed ``document_statistics``. ``bandwidth`` is the kernel
    width in standard deviations of each statistic. Calibration uses the closed-form leave-one-out scores of
    ridge regression, which avoids in-sample bias without needing a holdout set.

    Null labels and ids are ignored, conflicting labels resolve to 1, and duplicate documents count once per row.
    With only one class, the model scores every text as that class. With no labelled documents, it scores 0.5.
    """
    stats_df = docs.select(
        "doc_id",
        (document_statistics() if statistics is None else statistics).alias(
            "statistics"
        ),
    )
    with temporary(docs.sparkSession, "quality") as temp_dir:
        train_df, n_examples = temp_dir.store_counted(
            stats_df.join(binary_labels(labels, "quality"), "doc_id").select(
                "statistics", "label"
            )
        )
        low, high, stddev = _summarize_statistics(train_df)
        features = FourierFeatures.draw(
            low, high, bandwidth * np.maximum(stddev, 0.02), n_features, seed
        )
        if not n_examples:
            return QualityModel(
                features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
            )
        gram, moments = _normal_equations(train_df, features)
        # Invert by eigendecomposition: OpenBLAS's threaded LU can hang in a process that has forked, as PySpark's has.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        inverse = eigenvectors / (eigenvalues + reg_param) @ eigenvectors.T
        weights = inverse @ moments
        return QualityModel(
            features,
            weights,
            *fit_isotonic_curve(
                _leave_one_out_scores(train_df, features, weights, inverse)
            ),
        )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    statistics: Column | None = None,
) -> DataFrame:
    """Add a ``score`` column in [0, 1] and a ``predicted`` column that is 1 when ``score >= threshold``.

    Scores depend only on the text: identical texts get the same score, and null text is treated as empty.
    """
    scored_df = docs.withColumn(
        "score",
        model.probability(document_statistics() if statistics is None else statistics),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_isotonic_curve(
    score_bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators in ascending (score, count, positives) bins. Return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for score, n_rows, n_positives in score_bins:
        pool = np.array([score * n_rows, n_positives, n_rows], dtype=float)
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, n_positives, n_rows = np.transpose(pools)
    return score_sums / n_rows, n_positives / n_rows


def _summarize_statistics(train_df: DataFrame) -> np.ndarray:
    """Return the minimum, maximum and standard deviation of each statistic."""
    agg_exprs = (
        F.array(
            *(
                F.expr(f"coalesce({agg_func}(statistics[{i}]), 0)")
                for i in range(len(STATISTICS))
            )
        )
        for agg_func in ("min", "max", "stddev_pop")
    )
    return np.array(list(train_df.agg(*agg_exprs).first()))


def _split_batches(batches: Iterator) -> Iterator:
    return (
        batch.slice(start, _ROW_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _ROW_BATCH_SIZE)
    )


def _normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y`` as per-partition partial sums, then aggregate them element-wise in Spark."""
    size = len(features.phases) + 2

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in _split_batches(batches):
            augmented = np.column_stack(
                [features(batch["statistics"]), batch["label"].to_numpy()]
            )
            gram += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch({"cell": flat_indices, "value": gram.flat[flat_indices]})

    partial_sums_df = train_df.mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    upper = np.zeros((size, size))
    upper.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    gram = upper + np.triu(upper, 1).T
    return gram[:-1, :-1], gram[:-1, -1]


def _leave_one_out_scores(
    train_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, int, int]]:
    """Bin rows by leave-one-out score and return sorted (score, row count, positive count) tuples."""

    def bin_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            design_matrix = features(batch["statistics"])
            label = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", design_matrix @ inverse, design_matrix)
            score = np.clip(
                label - (label - design_matrix @ weights) / (1 - leverage), 0, 1
            )
            yield pa.record_batch(
                {
                    "step": np.rint(score * _CALIBRATION_STEPS).astype(np.int32),
                    "label": label,
                }
            )

    counts_df = (
        train_df.mapInArrow(bin_scores, "step int, label int")
        .groupBy("step")
        .agg(F.count("*"), F.sum("label"))
    )
    return sorted(
        (step / _CALIBRATION_STEPS, n_rows, n_positives)
        for step, n_rows, n_positives in counts_df.collect()
    )
