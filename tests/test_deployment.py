"""Test that held-out prices do not leak into model predictions."""

import numpy as np
from nightrate.ml.trees import Boosting
from nightrate.plans.modeling.price_models import (
    boosted_price_model,
    linear_price_model,
)
from nightrate.sources.tables import read_table
from tests.brute_force import rmse, split_rows
from tests.support import assert_same_rows, read_rows, write_tables

FAST_BOOSTING = Boosting(3, 2)


def test_held_out_prices_do_not_affect_predictions(spark, tiny_dir, tmp_path):
    held_out_ids = set(split_rows(tiny_dir).query("split == 'test'").listing_id)
    listings = read_rows(f"{tiny_dir}/listings.parquet")
    repriced = [
        {**row, "price": "$9,999.00"} if row["listing_id"] in held_out_ids else row
        for row in listings
    ]
    data_dirs = tiny_dir, write_tables(tmp_path, listings=repriced)
    for job, job_kwargs in [
        (linear_price_model, {}),
        (boosted_price_model, {"boosting": FAST_BOOSTING}),
    ]:
        before_df, after_df = (
            job(spark, data_dir, **job_kwargs).drop("price") for data_dir in data_dirs
        )
        assert_same_rows(before_df, after_df.collect())
