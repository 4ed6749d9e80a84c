"""Deterministic train/test splits.

``randomSplit`` samples per partition, so the same seed gives a different split if the file layout
changes or a task is retried on different input. These splits hash the row's key instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, lit, pmod, when, xxhash64

from nightrate.functions.numeric import bin_index, hash_bucket
from nightrate.operators.quantiles import column_quantiles, quantile_probabilities

SEED = 42
TRAIN_PERCENT = 80

_HASH_BUCKETS = 2**16


def split_by_key(
    df: DataFrame, key: str | None, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add the key's hash ``bucket`` (0 to 99) and ``split``: ``train`` below ``train_percent``, otherwise ``test``.

    If no key is given, the entire row is hashed so that duplicate rows land in the same split.
    """
    bucket = hash_bucket(col(key) if key else xxhash64("*"), seed, 100)
    split = when(col("bucket") < train_percent, "train").otherwise("test")
    return df.withColumn("bucket", bucket).withColumn("split", split)


def split_by_strata(
    df: DataFrame,
    key: str,
    label: str,
    num_strata: int = 10,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add ``stratum``, the label's 1-based quantile bin, and a ``split`` that keeps the train ratio in each stratum.

    Each key is hashed into one of 65,536 buckets. Row counts per bucket determine the last training bucket
    of each stratum, which avoids sorting its rows. The label must not be null.
    """
    bin_edges = column_quantiles(df, [label], quantile_probabilities(num_strata))[label]
    bucketed = df.withColumns(
        {
            "stratum": 1 + bin_index(col(label), bin_edges),
            "_lot": pmod(xxhash64(lit(seed), key), _HASH_BUCKETS),
        }
    )

    stratum_window = Window.partitionBy("stratum")
    bucket_midpoint = (
        F.sum("count").over(stratum_window.orderBy("_lot")) - col("count") / 2
    )
    last_train_buckets = (
        bucketed.groupBy("stratum", "_lot")
        .count()
        .withColumn(
            "trains",
            100 * bucket_midpoint
            <= train_percent * F.sum("count").over(stratum_window),
        )
        .filter("trains")
        .groupBy("stratum")
        .agg(F.max("_lot"))
    )
    cutoffs = dict(last_train_buckets.collect())
    cutoff = element_at(
        lit([cutoffs.get(stratum, -1) for stratum in range(1, num_strata + 1)]),
        col("stratum"),
    )
    return bucketed.withColumn(
        "split", when(col("_lot") <= cutoff, "train").otherwise("test")
    ).drop("_lot")


def train_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "train")


def holdout_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "test")
