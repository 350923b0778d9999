"""A quality classifier: a linear support vector machine on Naive Bayes features (NBSVM).

Each n-gram indicator is scaled by the log ratio of its counts in good and bad documents (Wang and
Manning, "Baselines and bigrams", 2012). The hinge loss over those features is minimised by dual
coordinate descent (Hsieh et al., 2008), and a sigmoid converts margins to probabilities.

Features are word n-grams and word-shape n-grams. Shapes let the model detect all-caps text, symbol
runs, keyword lists and repetition in out-of-vocabulary words. Scoring requires no shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, size

from duebook.functions.expressions import aliased_columns
from duebook.llm.corpus import sample_texts
from duebook.llm.words import (
    CASE_PRESERVING_TABLE,
    TokenBatch,
    mix64,
    ngram_hashes,
    iter_row_chunks,
    run_start_mask,
    sorted_distinct,
    iter_text_chunks,
)
from duebook.sources.scratch import materialize, scratch_scope

QUALITY_THRESHOLD = 0.3

_FEATURE_BITS = 20
_FEATURES = 1 << _FEATURE_BITS
_WORD_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (1, 2, 3)
_CALIBRATION_FOLDS = 3
_MAX_PASSES = 8
_GRADIENT_TOLERANCE = 0.1


def _byte_class(byte: int) -> int:
    """Map letters and digits to their character class, and other ASCII characters to themselves."""
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """An NBSVM model with a log-count ratio and a log-odds weight for each hashed n-gram."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_nonzeros: int = 16_000_000,
        cost: float = 1.0,
    ) -> Self:
        """Train on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

        A single task fits the model on a sample, selected by id hash, of at most ``max_rows``
        documents with at most ``max_nonzeros`` non-zero n-gram indicators in total, at four bytes
        each. ``cost`` is the SVM's C parameter, which trades off hinge loss and regularisation.

        Duplicate labels count once. Labels that are null, conflict or match no document are
        ignored. With no labels, every text scores 0.5.
        """

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = cls._fit_calibrated(*_sort_samples_by_rank(batches), cost)
            parameters = {
                "ratios": model.ratios.tobytes(),
                "weights": model.weights.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([parameters | {"bias": model.bias}])

        with scratch_scope():
            sample = _sample_training_data(
                docs, labels, max_rows, max_nonzeros
            ).coalesce(1)
            model_df = sample.mapInArrow(
                train, "ratios binary, weights binary, bias double"
            )
            *vectors, bias = model_df.first()
        return cls(*(np.frombuffer(vector, np.float32) for vector in vectors), bias)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of good quality, for every row.

        The score depends only on the full text, so duplicate rows and rows with a null id are
        scored normally. A null text is scored as empty, and an empty corpus returns no rows.
        """
        return docs.select(
            "doc_id", self._probability(docs.sparkSession).alias("score")
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all their columns."""
        return docs.where(self._probability(docs.sparkSession) >= threshold)

    @classmethod
    def _fit_calibrated(
        cls, features: Sequence[np.ndarray], labels: np.ndarray, cost: float
    ) -> Self:
        folds = np.arange(len(labels)) % _CALIBRATION_FOLDS
        margins = np.zeros(len(labels))
        for fold in range(_CALIBRATION_FOLDS):
            train_idx, val_idx = np.flatnonzero(folds != fold), np.flatnonzero(
                folds == fold
            )
            svm = cls._fit_margins(
                [features[row] for row in train_idx], labels[train_idx], cost
            )
            margins[val_idx] = [svm._margin(features[row]) for row in val_idx]
        slope, intercept = _fit_sigmoid(margins, labels)
        svm = cls._fit_margins(features, labels, cost)
        return cls(svm.ratios, slope * svm.weights, slope * svm.bias + intercept)

    @classmethod
    def _fit_margins(
        cls, features: Sequence[np.ndarray], labels: np.ndarray, cost: float
    ) -> Self:
        ratios = log_count_ratios(features, labels)

        def get_values(row: int) -> np.ndarray:
            return _l2_normalise(ratios.take(features[row]))

        weights, bias = dual_coordinate_descent(
            features, get_values, np.where(labels, 1, -1), cost
        )
        return cls(ratios, weights, bias)

    def _margin(self, features: np.ndarray) -> float:
        return (
            float(self.weights[features] @ _l2_normalise(self.ratios[features]))
            + self.bias
        )

    def _probability(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margin_fn = broadcast_model.value._margin
            margins = [
                margin_fn(row)
                for _, chunk in iter_text_chunks(texts)
                for row in _extract_features(chunk)
            ]
            return pa.array(_sigmoid(np.array(margins)))

        return quality_score("text")


def log_count_ratios(features: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's frequency in good versus bad documents.

    Each class is smoothed in proportion to its size, so that an unseen feature has a log ratio of 0.
    """
    counts = np.zeros((2, _FEATURES), np.float32)
    for row, label in zip(features, labels, strict=True):
        counts[int(label), row] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freq, positive_freq = counts / totals + 2 / totals.mean()
    return np.log(positive_freq / negative_freq)


def dual_coordinate_descent(
    features: Sequence[np.ndarray],
    get_values: Callable[[int], np.ndarray],
    signs: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the L2-regularised hinge loss over sparse rows.

    Between passes over all rows, only the support vectors are revisited.
    """
    weights, bias = np.zeros(_FEATURES, np.float32), 0.0
    duals = [0.0] * len(signs)
    rng = np.random.default_rng(0)

    def run_pass(rows: np.ndarray) -> bool:
        nonlocal bias
        max_violation = 0.0
        for row in rng.permutation(rows).tolist():
            sign, values = float(signs[row]), get_values(row)
            gradient = sign * (float(weights.take(features[row]) @ values) + bias) - 1
            dual = min(
                max(duals[row] - gradient / (float(values @ values) + 1), 0.0), cost
            )
            if step := sign * (dual - duals[row]):
                weights[features[row]] += step * values
                bias += step
                duals[row] = dual
                max_violation = max(max_violation, abs(gradient))
        return max_violation > _GRADIENT_TOLERANCE

    for _ in range(_MAX_PASSES):
        if not run_pass(np.arange(len(signs))):
            break
        for _ in range(_MAX_PASSES):
            if not run_pass(np.flatnonzero(duals)):
                break
    return weights, bias


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_nonzeros: int
) -> DataFrame:
    """Return the random ``rank``, ``good`` label and ``features`` of each sampled document."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_row_chunks(batches):
            features = pa.array(_extract_features(texts), pa.list_(pa.int32()))
            yield rows.drop_columns("text").append_column("features", features)

    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            *aliased_columns(
                good="min(quality) = 1", agreed="min(quality) = max(quality)"
            )
        )
        .where("agreed")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = materialize(
        sample_texts(docs, valid_labels, max_rows)
        .select(*aliased_columns(rank="xxhash64(doc_id)"), "good", "text")
        .mapInArrow(featurise, "rank long, good boolean, features array<int>")
    )
    sizes = (
        sample.select("rank", size("features").alias("size")).toArrow().sort_by("rank")
    )
    cutoff = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy()), max_nonzeros, side="right"
    )
    if cutoff < len(sizes):
        sample = sample.where(col("rank") < sizes["rank"][cutoff].as_py())
    return sample


def _sort_samples_by_rank(
    batches: Iterable[pa.RecordBatch],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return features and labels sorted by rank, so the model does not depend on partitioning."""
    rows = [
        (rank.as_py(), features.values.to_numpy(), label.as_py())
        for batch in batches
        for rank, label, features in zip(*batch.columns, strict=True)
    ]
    rows.sort(key=lambda row: row[0])
    return [features for _, features, _ in rows], np.array(
        [label for *_, label in rows], bool
    )


def _extract_features(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return the feature indices of the hashed n-grams in each text."""
    words = TokenBatch(texts, CASE_PRESERVING_TABLE)
    doc_offsets = words.owners << _FEATURE_BITS
    key_arrays = []
    for tokens, lengths in (
        (words.hashes, _WORD_NGRAMS),
        (_hash_word_shapes(words), _SHAPE_NGRAMS),
    ):
        for length in lengths:
            features = (ngram_hashes(tokens, length) >> (64 - _FEATURE_BITS)).view(
                np.int64
            )
            start_doc = doc_offsets[: len(features)]
            end_doc = doc_offsets[length - 1 :]
            key_arrays.append((start_doc | features)[start_doc == end_doc])
    keys = sorted_distinct(np.concatenate(key_arrays))
    split_indices = np.searchsorted(keys, np.arange(1, len(texts)) << _FEATURE_BITS)
    return np.split((keys & (_FEATURES - 1)).astype(np.int32), split_indices)


def _hash_word_shapes(words: TokenBatch) -> np.ndarray:
    """Hash each word's first and last byte class, length bucket and consecutive-repeat flag."""
    data = np.frombuffer(words.data, np.uint8)
    first = _BYTE_CLASSES[data[words.starts]]
    last = _BYTE_CLASSES[data[words.ends - 1]]
    length_bucket = np.minimum((words.ends - words.starts) >> 2, 3).view(np.uint64)
    is_run_start = run_start_mask(words.hashes) | run_start_mask(words.owners)
    return mix64(first << 16 | last << 8 | length_bucket << 1 | is_run_start)


def _l2_normalise(vector: np.ndarray) -> np.ndarray:
    return vector / (float(vector @ vector) ** 0.5 or 1.0)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map out-of-fold margins to log odds (Platt scaling).

    A prior keeps both finite on small or separable samples, and the slope is clamped positive.
    Updates use a bound on the curvature, so they cannot overshoot.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([3.0, 0.0])
    step = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    coefs = prior
    for _ in range(500):
        coefs = coefs + step @ (
            inputs.T @ (labels - _sigmoid(inputs @ coefs)) + prior - coefs
        )
    return max(float(coefs[0]), 0.01), float(coefs[1])
