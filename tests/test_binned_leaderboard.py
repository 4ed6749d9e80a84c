"""Test that the leaderboard is unchanged when the boosted model uses the binned training path for large tables."""

from pyspark.ml.regression import GBTRegressor

from nightrate.ml import boosting
from nightrate.ml.pipelines import save_model
from nightrate.ml.trees import Boosting
from nightrate.operators.splitting import train_rows
from nightrate.plans.features.modeling_rows import load_materialized_modeling_rows
from nightrate.plans.modeling import comparison
from nightrate.plans.modeling.families import FAMILIES, train_boosted
from nightrate.sources.storage import Folder
from tests.support import assert_same_rows, listing, write_tables


def test_binned_fit_matches_gbt_regressor_on_leaderboard(spark, tmp_path, monkeypatch):
    rows = [
        listing(
            n, accommodates=str(1 + n % 6), price=f"${40 + 20 * (n % 6) + n % 17}.00"
        )
        for n in range(400)
    ]
    folder = Folder(spark, str(tmp_path / "out"))
    fast_config = Boosting(2, 3)
    train_df = train_rows(
        load_materialized_modeling_rows(write_tables(tmp_path, listings=rows), folder)
    )
    save_model(train_boosted(train_df, fast_config), folder, "regressor")

    monkeypatch.setattr(boosting, "FEWEST_BINNED_ROWS", 0)
    monkeypatch.setattr(GBTRegressor, "_fit", None)
    monkeypatch.setattr(comparison, "CONTENDERS", ("regressor", "boosted"))
    monkeypatch.setitem(FAMILIES, "boosted", lambda df: train_boosted(df, fast_config))
    first, second = comparison.model_leaderboard(
        spark, folder.path, models_dir=folder.path
    ).collect()
    assert first.scored_rows > 50
    assert_same_rows([first[1:5]], [second[1:5]])
