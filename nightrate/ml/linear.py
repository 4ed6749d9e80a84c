"""Pipelines for linear models: least squares, regularized least squares and gamma regression.

All are solved exactly from aggregated moments, regardless of category cardinality. A fitted model consists of an
indexer and one SQL formula, so it scores without assembling a feature vector and loads in any Spark session.
"""

import math

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasMaxIter, HasPredictionCol, HasTol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, exp, log

from nightrate.ml.encoding import (
    Features,
    category_indexer,
    indexed_categories,
    indicator_names,
)
from nightrate.ml.formulas import formula_stage
from nightrate.ml.least_squares import (
    LinearFit,
    fit_elastic_net,
    fit_least_squares,
    fit_ridge,
)
from nightrate.ml.pipelines import get_vocabulary, exponentiate, get_model_constants
from nightrate.operators.execution import cached
from nightrate.operators.moments import Moments, collect_moments


class _LinearEstimator(
    Estimator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Base estimator for ``category_indexer`` output. Uses an indicator per category value plus the numeric columns."""

    categories = Param(
        Params._dummy(),
        "categories",
        "the indexed category columns",
        TypeConverters.toListString,
    )
    numbers = Param(
        Params._dummy(), "numbers", "the numeric columns", TypeConverters.toListString
    )

    def _features(self) -> Features:
        return Features(
            tuple(self.getOrDefault(self.categories)),
            tuple(self.getOrDefault(self.numbers)),
        )

    def _moments(
        self, df: DataFrame, target: Column, weight: Column | None = None
    ) -> Moments:
        features = self._features()
        columns = {
            **{name: col(name) for name in features.numbers},
            self.getLabelCol(): target,
        }
        moments = collect_moments(
            df, columns, indexed_categories(df, features.categories), weight
        )
        if invalid_cols := [
            name for name in columns if math.isnan(moments.mean_of(name))
        ]:
            raise ValueError(
                f"These columns hold null or NaN and must be filled first: {invalid_cols}"
            )
        return moments

    def _formula(self, fit: LinearFit, moments: Moments) -> SQLTransformer:
        return linear_formula(fit, moments, self._features(), self.getPredictionCol())


class LeastSquares(_LinearEstimator):
    """Minimizes ``MSE / 2 + l1 * sum(|w|) + l2 / 2 * sum(w^2)`` over the weights of standardized features."""

    l1 = Param(
        Params._dummy(), "l1", "the penalty on absolute weights", TypeConverters.toFloat
    )
    l2 = Param(
        Params._dummy(), "l2", "the penalty on squared weights", TypeConverters.toFloat
    )

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._setDefault(categories=[], l1=0.0, l2=0.0)
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        moments = self._moments(dataset, col(self.getLabelCol()))
        fit_args = moments, self._features().columns, self.getLabelCol()
        l1 = self.getOrDefault(self.l1)
        l2 = self.getOrDefault(self.l2)
        return self._formula(
            fit_elastic_net(*fit_args, l1, l2) if l1 else fit_ridge(*fit_args, l2),
            moments,
        )


class GammaRegression(_LinearEstimator, HasMaxIter, HasTol):
    """Gamma regression with a log link. The fitted model writes ``log_prediction``.

    ``GeneralizedLinearRegression`` takes undamped steps, and diverges when a few labels are extreme.
    This estimator uses a damped Newton method, initialized from a fit of the log label. Each step is a weighted
    least-squares fit, and the step size is halved whenever the loss does not decrease.
    """

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._setDefault(
            categories=[], predictionCol="log_prediction", maxIter=100, tol=1e-10
        )
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        features = self._features()
        label = self.getLabelCol()
        log_prediction = col(self.getPredictionCol())
        ratio = col(label) * exp(-log_prediction)

        def fit_weighted(
            df: DataFrame, target: Column, weight: Column | None
        ) -> SQLTransformer:
            moments = self._moments(df, target, weight)
            return self._formula(
                fit_least_squares(moments, features.columns, label), moments
            )

        with cached(
            dataset.select(*features.indices, *features.numbers, label)
        ) as train_df:
            best, best_loss, step_size = None, math.inf, 1.0
            candidate = fit_weighted(train_df, log(label), None)
            for _ in range(self.getMaxIter()):
                loss = (
                    candidate.transform(train_df)
                    .agg(avg(ratio + log_prediction))
                    .first()[0]
                )
                if abs(loss - best_loss) < self.getTol():
                    return candidate
                best, best_loss, step_size = (
                    (candidate, loss, 1.0)
                    if loss < best_loss
                    else (best, best_loss, step_size / 2)
                )
                candidate = fit_weighted(
                    best.transform(train_df),
                    log_prediction + step_size * (1 - 1 / ratio),
                    ratio,
                )
        raise ArithmeticError(
            f"Gamma regression did not converge in {self.getMaxIter()} steps."
        )


def linear_formula(
    fit: LinearFit, moments: Moments, features: Features, output_col: str
) -> SQLTransformer:
    """Build the prediction stage for indexed rows. A null numeric feature yields NaN, so aggregates do not skip it."""
    weights = [fit.weights.get(name, 0.0) for name in features.numbers]
    offsets = [1 + moments.blocks[name].start for name in features.categories]
    category_terms = [
        f"constants[{offset} + int(`{index}`)]"
        for offset, index in zip(offsets, features.indices)
    ]
    numeric_terms = [
        f"constants[{i}] * `{name}`"
        for i, name in enumerate(features.numbers, 1 + len(fit.effects))
    ]
    sum_expr = " + ".join(["constants[0]", *category_terms, *numeric_terms])
    return formula_stage(
        [fit.intercept, *fit.effects, *weights],
        {output_col: f"coalesce({sum_expr}, double('NaN'))"},
    )


def least_squares_pipeline(
    features: Features,
    label: str,
    log_scale: bool = False,
    l1: float = 0.0,
    l2: float = 0.0,
) -> Pipeline:
    """Build a ``LeastSquares`` pipeline with an intercept.

    With ``log_scale``, the label must already be log-transformed, and predictions are exponentiated.
    """
    return _build_pipeline(LeastSquares, features, label, log_scale, l1=l1, l2=l2)


def gamma_pipeline(features: Features, label: str) -> Pipeline:
    """Build a pipeline that fits multiplicative effects on a positive label, without log retransformation bias."""
    return _build_pipeline(GammaRegression, features, label, log_scale=True)


def _build_pipeline(
    estimator_cls: type[_LinearEstimator],
    features: Features,
    label: str,
    log_scale: bool,
    **kwargs,
) -> Pipeline:
    categorical_cols = list(features.categories)
    numeric_cols = list(features.numbers)
    output_col = "log_prediction" if log_scale else "prediction"
    estimator = estimator_cls(
        categories=categorical_cols,
        numbers=numeric_cols,
        labelCol=label,
        predictionCol=output_col,
        **kwargs,
    )
    return Pipeline(
        stages=[
            category_indexer(categorical_cols),
            estimator,
            *[exponentiate()] * log_scale,
        ]
    )


def named_weights(model: PipelineModel, features: Features) -> dict[str, float]:
    """Return the unscaled coefficients, keyed by ``intercept``, ``<column>=<value>`` or numeric column name."""
    terms = ["intercept", *indicator_names(get_vocabulary(model)), *features.numbers]
    return dict(zip(terms, get_model_constants(model)))


def effects_over_baseline(model: PipelineModel, features: Features) -> dict[str, float]:
    """Return ``named_weights`` with each category's rarest value absorbed into the intercept as the reference level."""
    weights = named_weights(model, features)
    for name, values in get_vocabulary(model).items():
        *other_terms, baseline_term = indicator_names({name: values})
        baseline = weights.pop(baseline_term)
        weights["intercept"] += baseline
        weights.update({term: weights[term] - baseline for term in other_terms})
    return weights
