"""Tree ensemble pipelines and diagnostics for boosted models."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Predictor, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import var_pop

from nightrate.ml.boosting import fit_boosted
from nightrate.ml.category_means import MeanTargetEncoder
from nightrate.ml.encoding import Features, category_indexer
from nightrate.ml.pipelines import exponentiate, find_stage, untrained_model
from nightrate.operators.execution import cut_lineage
from nightrate.operators.splitting import SEED

# Training scans the rows once per tree level, so a partition should justify the task overhead yet fit in the cache.
_MIN_ROWS_PER_TASK = 8_000
_MAX_ROWS_PER_TASK = 1_000_000
_MOST_VALUES_PER_TASK = 32_000_000

_BINS = 64


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient boosting with squared loss.

    Spark limits tree depth rather than leaf count. Depth 5 is the deepest that stays within 50 leaves.
    """

    max_depth: int = 5
    rounds: int = 100
    learning_rate: float = 0.1
    bins: int = _BINS
    seed: int = SEED

    def regressor(self, label: str, prediction: str = "prediction") -> GBTRegressor:
        # Spark fits each tree to twice the residual, so halve the step size to get the configured learning rate.
        return GBTRegressor(
            labelCol=label,
            predictionCol=prediction,
            maxDepth=self.max_depth,
            maxIter=self.rounds,
            stepSize=self.learning_rate / 2,
            maxBins=self.bins,
            minInstancesPerNode=10,
            checkpointInterval=5,
            seed=self.seed,
        )


def tree_encoding(
    features: Features, label: str, unseen: str = "skip"
) -> list[Estimator | Transformer]:
    """Return stages that assemble ``features`` from target-encoded categorical columns, then numeric columns."""
    categorical_cols = list(features.categories)
    return [
        category_indexer(categorical_cols, unseen),
        MeanTargetEncoder(inputCols=categorical_cols, labelCol=label),
        VectorAssembler(
            inputCols=[
                *(f"{name}_mean" for name in categorical_cols),
                *features.numbers,
            ],
            outputCol="features",
        ),
    ]


def boosted_pipeline(
    features: Features, log_label: str, boosting: Boosting = Boosting()
) -> Pipeline:
    """Build a gradient boosting pipeline that trains on a log-transformed label and exponentiates its predictions."""
    encoding_stages = tree_encoding(features, log_label)
    return Pipeline(
        stages=[
            *encoding_stages,
            boosting.regressor(log_label, "log_prediction"),
            exponentiate(),
        ]
    )


def forest_pipeline(
    features: Features, log_label: str, num_trees: int = 50, max_depth: int = 8
) -> Pipeline:
    """Build a random forest pipeline that trains on a log-transformed label and exponentiates its predictions."""
    forest = RandomForestRegressor(
        labelCol=log_label,
        predictionCol="log_prediction",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=_BINS,
        minInstancesPerNode=5,
        seed=SEED,
    )
    return Pipeline(
        stages=[*tree_encoding(features, log_label), forest, exponentiate()]
    )


def fit_trees(definition: Pipeline, train: DataFrame, key: str | None) -> PipelineModel:
    """Fit a tree pipeline on checkpointed, evenly sized partitions of its feature vectors.

    Boosting runs hundreds of short stages. Without the checkpoint, every task would carry the vectors' full
    lineage, and losing an executor would force it to be recomputed. Given a unique key, rows are partitioned
    and sorted by it, so the sample used to choose split points does not depend on the input file layout.
    Otherwise they are partitioned round-robin. Wider vectors mean fewer rows per partition.
    """
    num_rows = train.count()
    if not num_rows:
        return untrained_model()

    stages = definition.getStages()
    regressor_idx, regressor = next(
        (i, stage) for i, stage in enumerate(stages) if isinstance(stage, Predictor)
    )
    scoring_stages, training_stages = _fit_encoding(
        stages[:regressor_idx], train, [key] if key else train.columns
    )
    metadata = (
        PipelineModel(training_stages)
        .transform(train)
        .schema[regressor.getFeaturesCol()]
        .metadata
    )
    num_values = num_rows * metadata.get("ml_attr", {}).get("num_attrs", 1)
    min_tasks = min(
        train.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / _MIN_ROWS_PER_TASK),
    )
    num_tasks = max(
        min_tasks,
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
        math.ceil(num_values / _MOST_VALUES_PER_TASK),
    )

    partitioned_df = (
        train.repartition(num_tasks, key).sortWithinPartitions(key)
        if key
        else train.repartition(num_tasks)
    )
    encoded_df = PipelineModel(training_stages).transform(partitioned_df)
    examples_df = cut_lineage(
        encoded_df.select(regressor.getFeaturesCol(), regressor.getLabelCol())
    )
    ensemble = (
        fit_boosted(regressor, examples_df, num_rows)
        if isinstance(regressor, GBTRegressor)
        else regressor.fit(examples_df)
    )
    return PipelineModel([*scoring_stages, ensemble, *stages[regressor_idx + 1 :]])


def _fit_encoding(
    stages: list[Estimator | Transformer], train: DataFrame, key_cols: list[str]
) -> tuple[list[Transformer], list[Transformer]]:
    """Return fitted scoring and training stages. The training stages encode out-of-fold to avoid target leakage."""
    row_hash = f"xxhash64({', '.join(f'`{name}`' for name in key_cols)})"
    scoring_stages, training_stages = [], []
    for stage in stages:
        if isinstance(stage, MeanTargetEncoder):
            scoring_stage, training_stage = stage.fit_with_folds(
                PipelineModel(training_stages).transform(train), row_hash
            )
        elif isinstance(stage, Estimator):
            scoring_stage = training_stage = stage.fit(
                PipelineModel(training_stages).transform(train)
            )
        else:
            scoring_stage = training_stage = stage
        scoring_stages.append(scoring_stage)
        training_stages.append(training_stage)
    return scoring_stages, training_stages


def transform_until_stage(
    stage: Transformer, model: PipelineModel, df: DataFrame
) -> DataFrame:
    """Apply the model's stages up to, but not including, ``stage``."""
    return PipelineModel(model.stages[: model.stages.index(stage)]).transform(df)


def rmse_by_round(model: PipelineModel, df: DataFrame) -> tuple[int, list[float]]:
    """Return the scored row count and the RMSE after each boosting round, measured on the model's label column."""
    gbt_model = find_stage(model, GBTRegressionModel)
    if gbt_model is None:
        return 0, []
    encoded_df = transform_until_stage(gbt_model, model, df)
    count = encoded_df.count()
    return count, (
        [
            math.sqrt(loss)
            for loss in gbt_model.evaluateEachIteration(encoded_df, "squared")
        ]
        if count
        else []
    )


def feature_importance(
    model: PipelineModel, features: Features, train: DataFrame
) -> dict[str, float]:
    """Return each feature's share of a boosted model's reduction in squared training error, in descending order.

    Spark's built-in importances sum the gains of all trees, ignoring the shrinkage applied to every tree after
    the first. Here each tree is weighted by its actual error reduction. Ties are ordered by feature name.
    """
    gbt_model = find_stage(model, GBTRegressionModel)
    if gbt_model is None:
        return {}
    baseline_mse = train.agg(var_pop(gbt_model.getLabelCol())).first()[0]
    tree_gains = -np.diff([baseline_mse, *np.square(rmse_by_round(model, train)[1])])
    feature_gains = np.maximum(tree_gains, 0) @ np.array(
        [tree.featureImportances.toArray() for tree in gbt_model.trees]
    )
    importances = zip(
        features.columns, (feature_gains / (feature_gains.sum() or 1.0)).tolist()
    )
    return dict(sorted(importances, key=lambda entry: (-entry[1], entry[0])))
