"""A quality classifier: kernel ridge regression over text statistics, then calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a short
feature vector per text. Each partition computes a partial sum of the normal equations, so the model
trains on every labelled row while only one small matrix is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, count, expr, stddev_pop

from orderloom.llm.frames import project
from orderloom.operators.skew import lookup
from orderloom.scratch import temporary_tables

# Model inputs. Log and square root transforms keep outliers from dominating the scale.
_INPUT_EXPRESSIONS = (
    "log1p(n_words)",
    "log1p(word_chars / greatest(n_words, 1))",
    "log1p(n_words / greatest(n_lines, 1))",
    "log1p(n_stops / greatest(n_words, 1))",
    "sqrt(n_symbols / greatest(word_chars, 1))",
    "sqrt(n_capitals / greatest(word_chars, 1))",
    "sqrt(n_digits / greatest(word_chars, 1))",
    "n_dup_lines / greatest(n_lines, 1)",
    "n_repeat_words / greatest(n_words, 1)",
    "n_distinct_words / greatest(n_words, 1)",
)
# For calibration, clip ridge scores to [-1, 2] and round them into bins of width 1/200.
_CALIBRATION_BIN_EXPR = "round(200 * least(greatest(ridge, -1), 2)) / 200"


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map that approximates a Gaussian kernel, with a constant bias feature appended."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random features for the kernel ``exp(-|(x - y) / length_scales|^2 / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, inputs: pa.Array) -> np.ndarray:
        points = inputs.flatten().to_numpy().reshape(-1, len(self.frequencies))
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(points))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and an isotonic curve mapping ridge scores to the probability of label 1."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, text_stats: DataFrame) -> DataFrame:
        """Add or replace ``score``, a probability from 0 to 1, on a DataFrame of text statistics.

        The score depends only on those statistics, so identical texts get the same score. Null and
        empty texts are also scored.
        """

        @arrow_udf("double")
        def predict_probability(inputs: pa.Array) -> pa.Array:
            ridge_scores = self.features(inputs) @ self.weights
            return pa.array(np.interp(ridge_scores, self.knots, self.chances).round(6))

        return text_stats.withColumn(
            "score", predict_probability(_build_input_vector())
        )


def fit_quality_model(
    text_stats: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    label: str = "quality",
    n_features: int = 256,
    bandwidth: float = 3.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on every row of ``text_stats`` that has a 0 or 1 label.

    The kernel ``bandwidth`` is measured in standard deviations of each input. Labels with a null id
    or value are ignored, multiple labels for one id are averaged, and duplicate rows in
    ``text_stats`` count as separate examples. With no labelled rows, the model always predicts 0.5.
    """
    targets = project(
        labels, id=col(id_column), target=col(label).cast("double")
    ).dropna()
    targets = targets.groupBy("id").agg(avg("target").alias("target"))
    input_vectors = project(text_stats, id=col(id_column), inputs=_build_input_vector())

    with temporary_tables(text_stats.sparkSession) as materialize:
        examples = materialize(lookup(input_vectors, targets, ["id"]).drop("id"))
        stddev_exprs = (
            stddev_pop(col("inputs")[i]) for i in range(len(_INPUT_EXPRESSIONS))
        )
        n_examples, *stddevs = examples.agg(count("*"), *stddev_exprs).first()
        length_scales = bandwidth * np.array(
            [max(stddev or 0, 0.01) for stddev in stddevs]
        )
        features = FourierFeatures.draw(length_scales, n_features, seed)
        if not n_examples:
            return QualityModel(
                features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5)
            )

        gram, moments = _compute_normal_equations(examples, features)
        # Avoid ``inv``: OpenBLAS 0.3.30 can deadlock in LU once the process has forked the JVM.
        inverse = np.linalg.pinv(gram + ridge * np.eye(len(gram)), hermitian=True)
        weights = inverse @ moments
        loo_scores = _leave_one_out_scores(examples, features, weights, inverse)
        return QualityModel(
            features, weights, *_calibrate(materialize(_bin_scores(loo_scores)))
        )


def _build_input_vector() -> Column:
    return array(
        *(expr(expression).cast("double") for expression in _INPUT_EXPRESSIONS)
    )


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y`` for the design matrix ``Z`` and targets ``y`` of all examples."""
    n_weights = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_weights, n_weights + 1))
        for batch in batches:
            design = features(batch["inputs"])
            total += design.T @ np.column_stack([design, batch["target"].to_numpy()])
        if total.any():
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    matrix = sums["value"].to_numpy().reshape(n_weights, n_weights + 1)
    return matrix[:, :-1], matrix[:, -1]


def _leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> DataFrame:
    """Compute each example's leave-one-out score using the closed form for ridge regression."""

    @arrow_udf("double")
    def predict_leave_one_out(inputs: pa.Array, targets: pa.Array) -> pa.Array:
        design = features(inputs)
        leverage = ((design @ inverse) * design).sum(axis=1)
        return pa.array(
            (design @ weights - leverage * targets.to_numpy()) / (1 - leverage)
        )

    return examples.select(
        "target", predict_leave_one_out("inputs", "target").alias("ridge")
    )


def _bin_scores(scores: DataFrame) -> DataFrame:
    bins = scores.groupBy(expr(_CALIBRATION_BIN_EXPR).alias("ridge"))
    return bins.agg(avg("target").alias("target"), count("*").alias("examples"))


def _calibrate(bins: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    isotonic = IsotonicRegression(
        featuresCol="ridge", labelCol="target", weightCol="examples"
    )
    model = isotonic.fit(bins.coalesce(1))
    return model.boundaries.toArray(), model.predictions.toArray()
