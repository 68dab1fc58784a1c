"""Logistic regression and linear support vector machine (SVM) classifiers.

Both are fitted with MLlib and stored as one row of coefficients per class, on the original scale
of the predictors, so scoring is a plain column expression.
"""

import logging
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casewright.functions.literals import collection_literal
from casewright.models.preparation import Preparation
from casewright.models.settings import SUPPORT_VECTORS, Settings
from casewright.models.softmax import with_softmax
from casewright.models.training_set import (
    LABEL,
    WEIGHT,
    TrainingSet,
    with_nominal_metadata,
)
from casewright.session import map_concurrently
from casewright.sources.files import FileSystemClient

log = logging.getLogger(__name__)

# Minimal regularization to keep a coefficient finite when its category has only one label.
LOGISTIC_PENALTY = 1e-6
MARGIN_PENALTY = 0.01
MARGIN_TOLERANCE = 1e-3

_MLLIB_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "labelCol": LABEL,
    "weightCol": WEIGHT,
}


@dataclass(frozen=True)
class LinearScorer:
    """Computes class probabilities as the softmax of one linear score per class.

    Each row of ``coefficients`` holds the intercept, one entry per numeric predictor, and then, for
    each text predictor, one entry per category plus one for unseen values. For binary
    classification the first row is zero, so the second gives the log odds.
    """

    preparation: Preparation
    coefficients: np.ndarray

    @classmethod
    def fit(cls, data: TrainingSet, settings: Settings) -> "LinearScorer":
        preparation = data.preparation
        standardize = settings.auto_prepare
        n_categories = sum(stats.n_categories for stats in preparation.texts.values())
        if n_categories * len(data.class_counts) > settings.max_coefficients:
            raise ValueError(
                f"{n_categories} categories need a larger max_coefficients"
            )
        rows = _with_features(data.rows, preparation, standardize)
        rows = rows.select("_features", *data.label_and_weight())
        is_svm = settings.algorithm == SUPPORT_VECTORS
        fit_fn = _fit_linear_svm if is_svm else _fit_logistic
        coefs = fit_fn(rows, len(data.class_counts), settings)
        scorer = cls(
            preparation,
            _unscale_coefficients(coefs, preparation) if standardize else coefs,
        )
        return scorer._calibrated(data, settings) if is_svm else scorer

    def probabilities(self, rows: DataFrame, output_col: str) -> DataFrame:
        return with_softmax(*self._scores(rows), output_col)

    def terms(
        self, class_index: int
    ) -> tuple[float, dict[str, float], dict[str, list[float]]]:
        """Return a class's intercept and its numeric and category coefficients by predictor."""
        intercept, *coefs = self.coefficients[class_index].tolist()
        numeric_coefs = dict(zip(self.preparation.numbers, coefs))
        category_coefs, start = {}, len(numeric_coefs)
        for name in self.preparation.texts:
            end = start + self.preparation.n_indexes(name)
            category_coefs[name], start = coefs[start:end], end
        return intercept, numeric_coefs, category_coefs

    def save(self, spark: SparkSession, folder: str) -> None:
        FileSystemClient(spark, folder).write_json(
            f"{folder}/coefficients.json", self.coefficients.tolist()
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, preparation: Preparation
    ) -> "LinearScorer":
        coefficients = FileSystemClient(spark, folder).read_json(
            f"{folder}/coefficients.json"
        )
        return cls(preparation, np.array(coefficients))

    def _scores(self, rows: DataFrame) -> tuple[DataFrame, list[Column]]:
        rows, indexes = self.preparation.index_categories(rows)
        scores = []
        for class_index in range(len(self.coefficients)):
            intercept, numeric_coefs, category_coefs = self.terms(class_index)
            terms = [
                self.preparation.number(name) * c
                for name, c in numeric_coefs.items()
                if c
            ]
            terms += [
                collection_literal(c, "array<double>")[indexes[n]]
                for n, c in category_coefs.items()
                if any(c)
            ]
            scores.append(sum(terms, lit(intercept)))
        return rows, scores

    def _calibrated(self, data: TrainingSet, settings: Settings) -> "LinearScorer":
        """Calibrate SVM margins to probabilities with logistic regression (Platt scaling, 1999).

        Both steps are linear, so they compose into one row of coefficients per class.
        """
        rows, margins = self._scores(data.rows)
        margin_cols = [f"_margin_{index}" for index in range(len(margins))]
        rows = rows.select(
            *(m.alias(n) for m, n in zip(margins, margin_cols)),
            *data.label_and_weight(),
        )
        rows = VectorAssembler(inputCols=margin_cols, outputCol="_features").transform(
            rows
        )
        platt_coefs = _fit_logistic(
            rows, len(data.class_counts), replace(settings, auto_prepare=True)
        )
        coefficients = platt_coefs[:, 1:] @ self.coefficients
        coefficients[:, 0] += platt_coefs[:, 0]
        return LinearScorer(self.preparation, coefficients)


def _with_features(
    rows: DataFrame, preparation: Preparation, standardize: bool
) -> DataFrame:
    """Add a sparse ``_features`` vector: numeric predictors, then one-hot encoded text predictors."""
    rows, indexes = preparation.index_categories(rows)
    numeric_expr = preparation.z_score if standardize else preparation.number
    numeric_cols = {
        f"_number_{i}": numeric_expr(name) for i, name in enumerate(preparation.numbers)
    }
    rows = rows.withColumns(numeric_cols)
    one_hot_cols = [f"_one_hot_{position}" for position in range(len(indexes))]
    for output_col, (name, index) in zip(one_hot_cols, indexes.items()):
        rows = rows.select(
            "*",
            with_nominal_metadata(
                index, f"{output_col}_index", preparation.n_indexes(name)
            ),
        )
        encoder = OneHotEncoder(
            inputCol=f"{output_col}_index", outputCol=output_col, dropLast=False
        )
        rows = encoder.fit(rows).transform(rows)
    return VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="_features"
    ).transform(rows)


def _fit_estimator(
    estimator: LinearSVC | LogisticRegression, rows: DataFrame, settings: Settings
) -> Model:
    model = estimator.setParams(
        tol=settings.tolerance or estimator.getTol(),
        maxIter=settings.max_iterations,
        standardization=settings.auto_prepare,
        **_MLLIB_COLUMN_PARAMS,
    ).fit(rows)
    summary = model.summary() if isinstance(estimator, LinearSVC) else model.summary
    if summary.totalIterations >= settings.max_iterations:
        log.warning(
            "%s did not converge in %d steps",
            settings.algorithm,
            settings.max_iterations,
        )
    return model


def _fit_logistic(rows: DataFrame, n_classes: int, settings: Settings) -> np.ndarray:
    family = "binomial" if n_classes == 2 else "multinomial"
    model = _fit_estimator(
        LogisticRegression(family=family, regParam=LOGISTIC_PENALTY), rows, settings
    )
    # MLlib returns an infinite intercept when all rows have the same label.
    intercepts = np.nan_to_num(
        model.interceptVector.toArray(), posinf=40.0, neginf=-40.0
    )
    coefs = np.column_stack([intercepts, model.coefficientMatrix.toArray()])
    return np.vstack([np.zeros_like(coefs), coefs]) if n_classes == 2 else coefs


def _fit_linear_svm(rows: DataFrame, n_classes: int, settings: Settings) -> np.ndarray:
    """Fit a single hyperplane for two classes, or one per class (one-vs-rest) for multiclass."""

    def fit_one_vs_rest(class_index: int) -> list[float]:
        binary_label = with_nominal_metadata(col(LABEL) == class_index, LABEL, 2)
        estimator = LinearSVC(regParam=MARGIN_PENALTY, tol=MARGIN_TOLERANCE)
        model = _fit_estimator(
            estimator, rows.select("_features", binary_label, WEIGHT), settings
        )
        return [model.intercept, *model.coefficients.toArray()]

    class_indexes = [1] if n_classes == 2 else range(n_classes)
    return np.array(map_concurrently(rows.sparkSession, fit_one_vs_rest, class_indexes))


def _unscale_coefficients(
    coefficients: np.ndarray, preparation: Preparation
) -> np.ndarray:
    """Convert coefficients fitted on z-scores back to the original scale of the predictors."""
    unscaled = coefficients.copy()
    for position, stats in enumerate(preparation.numbers.values(), start=1):
        unscaled[:, position] = (
            coefficients[:, position] / stats.std if stats.std else 0.0
        )
        unscaled[:, 0] -= unscaled[:, position] * (stats.mean or 0.0)
    return unscaled
