"""Fit, save, load and apply regression pipelines."""

from typing import Any, TypeVar

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from nightrate.ml.encoding import CategoryVocabulary, in_vocabulary
from nightrate.ml.formulas import get_stage_constants
from nightrate.sources.storage import Folder

Stage = TypeVar("Stage")

_OUTPUT_COLUMNS = ("log_prediction", "prediction")
_EMPTY_PREDICTIONS_SQL = "SELECT *, double(NULL) AS log_prediction, double(NULL) AS prediction FROM __THIS__ WHERE false"


def exponentiate() -> Transformer:
    """Build the final stage of a log-scale model: ``prediction = exp(log_prediction)``, without bias correction."""
    return SQLTransformer(
        statement="SELECT *, exp(log_prediction) AS prediction FROM __THIS__"
    )


def fit_pipeline(pipeline: Pipeline, train_df: DataFrame) -> PipelineModel:
    """Fit the pipeline. If the training data is empty, return a model that outputs no rows."""
    return untrained_model() if train_df.isEmpty() else pipeline.fit(train_df)


def untrained_model() -> PipelineModel:
    return PipelineModel([SQLTransformer(statement=_EMPTY_PREDICTIONS_SQL)])


def score_batch(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return the rows that the model can score, with predictions added and intermediate columns dropped."""
    scored_df = model.transform(df)
    return scored_df.select(
        *df.columns, *[name for name in _OUTPUT_COLUMNS if name in scored_df.columns]
    )


def score_side_by_side(models: dict[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Add a prediction column named after each model, without a join. Keep only rows that all models can score."""
    for name, model in models.items():
        df = (
            score_batch(model, df)
            .drop("log_prediction")
            .withColumnRenamed("prediction", name)
        )
    return df


def find_stage(model: PipelineModel, stage_type: type[Stage]) -> Stage | None:
    return next(
        (stage for stage in model.stages if isinstance(stage, stage_type)), None
    )


def get_vocabulary(model: PipelineModel) -> CategoryVocabulary:
    """Return the category values that the model was trained on."""
    indexer = find_stage(model, StringIndexerModel)
    return (
        dict(zip(indexer.getInputCols(), map(list, indexer.labelsArray)))
        if indexer
        else {}
    )


def get_model_constants(model: PipelineModel) -> list[float]:
    """Return the formula stage's constants: a linear model's weights or a tree model's target encodings."""
    stage_constants = (
        get_stage_constants(stage)
        for stage in model.stages
        if isinstance(stage, SQLTransformer)
    )
    return next(filter(None, stage_constants), [])


def can_score(model: PipelineModel) -> Column:
    """Return a predicate that is true when the model has a vocabulary containing all of a row's category values."""
    return (
        in_vocabulary(vocabulary)
        if (vocabulary := get_vocabulary(model))
        else lit(False)
    )


def save_model(
    model: PipelineModel,
    folder: Folder,
    name: str,
    provenance: dict[str, Any] | None = None,
) -> None:
    """Save a fitted model and its training data provenance as ``<name>_model``, overwriting any existing model."""
    model.write().overwrite().save(folder.path_of(f"{name}_model"))
    folder.child(f"{name}_model").write_json("origin", provenance or {})
    folder.mark_finished(f"{name}_model")


def load_model_provenance(folder: Folder, name: str) -> dict[str, Any]:
    """Load the provenance saved with ``<name>_model``. Return an empty dict if the model or provenance is missing."""
    model_dir = folder.child(f"{name}_model")
    return (
        model_dir.read_json("origin")
        if has_model(folder, name) and model_dir.exists("origin.json")
        else {}
    )


def has_model(folder: Folder, name: str) -> bool:
    return f"{name}_model" in folder.finished()


def load_model(folder: Folder, name: str) -> PipelineModel:
    """Load ``<name>_model``. Reject an unfitted pipeline, which Spark would load and only fail on at scoring time."""
    model = PipelineModel.load(folder.path_of(f"{name}_model"))
    if any(isinstance(stage, Estimator) for stage in model.stages):
        raise ValueError(
            f"{folder.path_of(name)}_model holds an untrained definition, not a fitted model."
        )
    return model


def save_definition(pipeline: Pipeline, folder: Folder, name: str) -> Pipeline:
    """Save an unfitted pipeline as ``<name>_definition`` and return the reloaded copy after verifying its params."""
    pipeline.write().overwrite().save(folder.path_of(f"{name}_definition"))
    loaded = load_definition(folder, name)
    if get_stage_params(loaded) != get_stage_params(pipeline):
        raise ValueError(
            f"The {name} definition has other settings after loading than it was saved with."
        )
    return loaded


def load_definition(folder: Folder, name: str) -> Pipeline:
    return Pipeline.load(folder.path_of(f"{name}_definition"))


def get_stage_params(pipeline: Pipeline) -> list[tuple[str, dict[str, object]]]:
    """Return each stage's class name and params, omitting an unset ``outputCol``, whose default Spark regenerates."""

    def extract_params(stage: Estimator | Transformer) -> dict[str, object]:
        params = stage.extractParamMap().items()
        return {
            param.name: value
            for param, value in params
            if param.name != "outputCol" or stage.isSet(param)
        }

    return [
        (type(stage).__name__, extract_params(stage)) for stage in pipeline.getStages()
    ]
