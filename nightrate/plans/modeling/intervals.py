"""Distribution-free price prediction intervals using split conformal prediction (Papadopoulos et al., 2002)."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, exp, lit

from nightrate.catalog import job
from nightrate.ml.pipelines import score_batch
from nightrate.operators.execution import cached
from nightrate.operators.quantiles import column_quantiles
from nightrate.operators.splitting import holdout_rows, train_rows
from nightrate.plans.features.modeling_rows import load_materialized_modeling_rows
from nightrate.plans.modeling.families import train_log_linear
from nightrate.plans.modeling.tuning import FITTING_BUCKETS
from nightrate.sources.storage import output_folder

COVERAGE = Fraction(9, 10)


def conformal_margin(residuals_df: DataFrame, coverage: Fraction) -> float | None:
    """Return the ``error`` quantile that gives at least ``coverage`` on new data, or None if there are too few rows."""
    with cached(residuals_df):
        row_count = residuals_df.count()
        rank = math.ceil(coverage * (row_count + 1))
        return (
            column_quantiles(residuals_df, ["error"], [Fraction(rank, row_count)])[
                "error"
            ][0]
            if rank <= row_count
            else None
        )


@job
def price_prediction_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a 90% prediction interval for the price of each holdout listing.

    Fit the log-linear model on 80% of the training rows and calibrate the margin on the residuals of the rest.
    Write the margin and its empirical holdout coverage to ``interval_coverage``.
    """
    folder = output_folder(spark, output_dir)
    modeling_df = load_materialized_modeling_rows(data_dir, folder)
    train_df = train_rows(modeling_df)
    is_fitting_row = col("bucket") < FITTING_BUCKETS
    model = train_log_linear(train_df.filter(is_fitting_row))
    residuals_df = score_batch(model, train_df.filter(~is_fitting_row)).selectExpr(
        "abs(log_price - log_prediction) AS error"
    )
    margin = conformal_margin(residuals_df, COVERAGE)

    prediction = col("prediction")
    margin_factor = exp(lit(margin).cast("double"))
    intervals_df = (
        score_batch(model, holdout_rows(modeling_df))
        .select("listing_id", "price", "prediction")
        .withColumns(
            {
                "low_price": prediction / margin_factor,
                "high_price": prediction * margin_factor,
            }
        )
        .withColumn(
            "covered", col("price").between(col("low_price"), col("high_price"))
        )
    )
    saved_df = folder.write_table("price_intervals", intervals_df)
    empirical_coverage = saved_df.agg(avg(col("covered").cast("double"))).first()[0]
    folder.write_json(
        "interval_coverage", {"margin": margin, "covered_share": empirical_coverage}
    )
    return saved_df
