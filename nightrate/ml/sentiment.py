"""Binary sentiment classification for text."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, concat, concat_ws, size, upper, zip_with

from nightrate.functions.text import words
from nightrate.operators.execution import cached

_HASH_SLOTS = 2**16


def fit_sentiment(
    labeled_df: DataFrame, text_col: str, is_positive: Column
) -> PipelineModel:
    """Fit a logistic regression on hashed unigrams and bigrams. Bigrams capture negations like "not clean".

    Feature hashing avoids storing a vocabulary, so the model size does not depend on the data. If either
    class is missing, the returned model predicts a constant.
    """
    with cached(
        _with_terms(labeled_df, text_col).select(
            "_terms", is_positive.cast("double").alias("label")
        )
    ) as train:
        positive_rate = train.agg(avg("label")).first()[0]
        if positive_rate in (None, 0.0, 1.0):
            constant = 0.5 if positive_rate is None else positive_rate
            statement = f"SELECT *, double({constant}) AS sentiment FROM __THIS__"
            return PipelineModel([SQLTransformer(statement=statement)])
        hashing_tf = HashingTF(
            inputCol="_terms",
            outputCol="features",
            numFeatures=_HASH_SLOTS,
            binary=True,
        )
        classifier = LogisticRegression(
            regParam=0.002, standardization=False, maxIter=30
        )
        return Pipeline(stages=[hashing_tf, classifier]).fit(train)


def score_sentiment(model: PipelineModel, df: DataFrame, text_col: str) -> DataFrame:
    """Add ``sentiment``, the probability that the text is positive. The text must be non-null."""
    scored_df = model.transform(_with_terms(df, text_col))
    if "probability" in scored_df.columns:
        scored_df = scored_df.withColumn("sentiment", vector_to_array("probability")[1])
    return scored_df.select(*df.columns, "sentiment")


def _with_terms(df: DataFrame, text_col: str) -> DataFrame:
    # Uppercasing first also case-folds characters such as the German sharp s.
    tokenized_df = df.withColumn("_words", words(upper(text_col)))
    next_words = F.slice("_words", 2, size("_words"))
    bigrams = zip_with(
        "_words", next_words, lambda first, second: concat_ws(" ", first, second)
    )
    return tokenized_df.withColumn("_terms", concat("_words", bigrams)).drop("_words")
