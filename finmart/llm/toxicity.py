"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling (Wang and Manning, 2012) weakens regularization for n-grams that naive Bayes finds discriminative and
strengthens it for the rest. Features use n-gram rates rather than binary presence, because a long clean text
contains almost any n-gram at least once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from finmart.llm.arrays import lengths_to_offsets
from finmart.llm.columns import binary_labels, text_bytes
from finmart.storage.scratch import Scratch, temporary

NGRAM_LENGTHS = range(3, 7)
HASH_BITS = 21

_MULTIPLIER = np.uint32(0x9E3779B1)
# Longer texts are hashed in chunks of this size to bound memory usage.
_PIECE_CHARACTERS = 1 << 20
# Added to the text length to smooth rates (per 1,000 characters), so one word cannot dominate a very short text.
_PRIOR_CHARACTERS = 500
_PRIOR_COUNT = 2.0
# Maximum n-gram features per minority-class example. Above this, the model overfits those examples.
_FEATURES_PER_EXAMPLE = 16


@dataclass(frozen=True)
class NgramFeatures:
    """The hash ``buckets`` of the selected n-grams and their toxic-to-clean log-count ``ratios``."""

    buckets: np.ndarray
    ratios: np.ndarray

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and values of each text's non-zero features."""
        size = len(self.buckets)
        bucket_to_idx = np.full(1 << HASH_BITS, size, np.min_scalar_type(size))
        bucket_to_idx[self.buckets] = np.arange(size)
        for text in map(_normalize_text, texts):
            counts = sum(
                np.bincount(bucket_to_idx.take(chunk), minlength=size + 1)
                for chunk in _ngram_buckets(text)
            )
            indices = np.flatnonzero(counts[:size] > 0)
            yield indices, self.ratios[indices] * np.log1p(
                counts[indices] * (1000 / (len(text) + _PRIOR_CHARACTERS))
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over ``features``."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def probability(self) -> Column:
        """Return the probability that ``text``, scored as a whole, is toxic."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            margins = np.array(
                [
                    self.weights[indices] @ values
                    for indices, values in self.features(texts)
                ]
            )
            return pa.array(0.5 + 0.5 * np.tanh((margins + self.intercept) / 2))

        return toxicity(text_bytes())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_features: int = 4096,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Fit a classifier on the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Up to ``max_examples`` documents are sampled by id hash. The model selects the ``n_features`` n-grams whose
    counts differ most significantly between the classes, or fewer if the minority class is small.
    ``penalty`` is the L2 regularization strength.

    Null labels and ids are ignored, conflicting labels resolve to 1, and duplicate ids keep the lexicographically
    greatest text. If all examples are toxic, every text scores 1. If none are, or the training set is empty,
    every text scores 0.
    """
    labeled = binary_labels(labels, "toxic").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled = labeled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    with temporary(docs.sparkSession, "toxicity") as scratch:
        examples = scratch.store(
            texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        )
        n_examples, n_toxic = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if n_toxic in (0, n_examples):
            empty_features = NgramFeatures(np.zeros(0, int), np.zeros(0))
            return ToxicityModel(
                empty_features, np.zeros(0), math.inf if n_toxic else -math.inf
            )
        max_features = _FEATURES_PER_EXAMPLE * min(n_toxic, n_examples - n_toxic)
        features = _select_ngram_features(
            examples, min(n_features, max_features), scratch
        )
        estimator = LogisticRegression(
            regParam=penalty / n_examples, standardization=False, maxIter=200, tol=1e-7
        )
        lr_model = estimator.fit(scratch.store(_vectorize(examples, features)))
        return ToxicityModel(
            features, lr_model.coefficients.toArray(), lr_model.intercept
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and a ``predicted`` label that is 1 when ``score >= threshold``.

    Scores depend only on the text: identical texts get the same score, and null is treated as empty.
    """
    scored = docs.withColumn("score", model.probability())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, leaving their columns unchanged."""
    return docs.filter(model.probability() < threshold)


def _normalize_text(text: pa.Scalar) -> str:
    """Lowercase and pad text so the first and last words have boundaries and empty text still yields an n-gram."""
    return f"  {text.as_py().decode(errors='replace').lower()} "


def _ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams, one array per chunk. Control characters are treated as spaces."""
    max_length = NGRAM_LENGTHS[-1]
    for start in range(0, len(text), _PIECE_CHARACTERS):
        chunk = text[start : start + _PIECE_CHARACTERS + max_length - 1]
        code_points = np.maximum(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32), ord(" ")
        )
        hashes = np.zeros(min(len(code_points), _PIECE_CHARACTERS), np.uint32)
        ngram_hashes = []
        for length in range(1, max_length + 1):
            last_chars = code_points[length - 1 : length - 1 + len(hashes)]
            hashes = (hashes[: len(last_chars)] + last_chars) * _MULTIPLIER
            if length in NGRAM_LENGTHS:
                ngram_hashes.append(hashes)
        yield np.concatenate(ngram_hashes) >> (32 - HASH_BITS)


def _select_ngram_features(
    examples: DataFrame, n_features: int, scratch: Scratch
) -> NgramFeatures:
    """Count n-grams by class using sublinear term frequency, and select those with the largest z-scores."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << HASH_BITS), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                for chunk in _ngram_buckets(_normalize_text(text)):
                    buckets, counts = np.unique(chunk, return_counts=True)
                    totals[label][buckets] += 1 + np.log2(counts).astype(int)
        nonzero = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "clean": totals[0, nonzero],
                "toxic": totals[1, nonzero],
            }
        )

    partial = examples.mapInArrow(count_ngrams, "bucket long, clean long, toxic long")
    counts = scratch.store(
        partial.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    toxic_fraction = counts.agg(F.sum(toxic) / F.sum(toxic + clean)).first()[0]
    ratio = F.log(
        (toxic / toxic_fraction + _PRIOR_COUNT)
        / (clean / (1 - toxic_fraction) + _PRIOR_COUNT)
    )
    z_score = F.abs(toxic - toxic_fraction * (toxic + clean)) / F.sqrt(
        toxic + clean + _PRIOR_COUNT
    )
    top_k = (
        counts.orderBy(z_score.desc(), "bucket")
        .limit(n_features)
        .select("bucket", ratio.alias("ratio"))
        .toArrow()
    )
    return NgramFeatures(top_k["bucket"].to_numpy(), top_k["ratio"].to_numpy())


def _vectorize(examples: DataFrame, features: NgramFeatures) -> DataFrame:
    """Convert each example to a ``label`` and a sparse MLlib ``features`` vector."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, values = zip(*features(batch["text"]))
            offsets = lengths_to_offsets([len(row) for row in indices])
            fields = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(features.buckets), np.int32),
                "indices": pa.ListArray.from_arrays(
                    offsets, np.concatenate(indices).astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, np.concatenate(values)),
            }
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "features": pa.record_batch(fields).to_struct_array(),
                }
            )

    return examples.mapInArrow(
        vectorize, StructType().add("label", "integer").add("features", VectorUDT())
    )
