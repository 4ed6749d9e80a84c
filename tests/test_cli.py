"""Tests for the command-line interface."""

import csv
from pathlib import Path

import pytest

from nightrate.catalog import get_all_jobs
from nightrate.cli import main
from nightrate.ml.pipelines import load_definition
from nightrate.sources.storage import Folder
from tests.support import assert_same_rows, read_report, read_rows, sql_result


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []


def test_run_writes_outputs_and_result(spark, tiny_dir, tmp_path):
    for name in ("cleanse_listings", "cleanse_listings", "cleansing_funnel"):
        main(["run", name, "--data", tiny_dir, "--output", str(tmp_path)])
    funnel = {
        row["step"]: row["rows_left"]
        for row in read_rows(tmp_path / "results" / "cleansing_funnel")
    }
    report = read_report(tmp_path, "cleansing_report")
    assert report["rows_left"] == funnel
    assert (
        list(report["gaps_left"].values()) == [0] * 11
        and report["zero_prices_left"] == 0
    )
    assert len(read_rows(tmp_path / "cleansed")) == funnel["stay_within_year"]


def load_boosting_params(spark, models_dir: Path) -> tuple:
    regressor = load_definition(Folder(spark, str(models_dir)), "boosted").getStages()[
        -2
    ]
    return regressor.getMaxIter(), 2 * regressor.getStepSize(), regressor.getMaxDepth()


def test_trains_models_from_cleansed_table_with_given_hyperparameters(
    spark, tiny_dir, tmp_path
):
    cleansing_dir, first_dir, second_dir = (
        tmp_path / name for name in ("cleansing", "first", "second")
    )
    main(
        ["run", "cleanse_listings", "--data", tiny_dir, "--output", str(cleansing_dir)]
    )
    files_before = sorted(cleansing_dir.rglob("*"))
    main(
        [
            "run",
            "linear_price_model",
            "--data",
            str(cleansing_dir),
            "--output",
            str(first_dir),
        ]
    )
    main(
        [
            "run",
            "boosted_price_model",
            "--data",
            str(cleansing_dir),
            "--output",
            str(first_dir),
            "--rounds",
            "2",
        ]
    )
    boosting_args = ["--rounds", "3", "--learning-rate", "0.5", "--max-depth", "2"]
    main(
        [
            "train",
            "--table",
            str(cleansing_dir / "cleansed"),
            "--output",
            str(second_dir),
            *boosting_args,
        ]
    )

    assert (
        sorted(cleansing_dir.rglob("*")) == files_before
        and not (first_dir / "cleansed").exists()
    )
    assert (
        load_boosting_params(spark, first_dir),
        load_boosting_params(spark, second_dir),
    ) == ((2, 0.1, 5), (3, 0.5, 2))
    assert read_report(first_dir, "linear_metrics") == pytest.approx(
        read_report(second_dir, "linear_metrics")
    )


def test_study_resolves_reordered_and_extra_columns_by_name(spark, tiny_dir, tmp_path):
    listings = read_rows(f"{tiny_dir}/listings.parquet")
    exports_dir = tmp_path / "exports"
    output_dir = tmp_path / "study"
    exports_dir.mkdir()
    with (exports_dir / "reordered.csv").open(
        "w", encoding="utf-8", newline=""
    ) as file:
        writer = csv.DictWriter(file, ["extra", *sorted(listings[0])], restval="$1")
        writer.writeheader()
        writer.writerows(listings)
    main(
        [
            "study",
            "--exports",
            str(exports_dir),
            "--output",
            str(output_dir),
            "--by-header",
            "--rounds",
            "2",
        ]
    )

    columns = ["listing_id", "price", "bathrooms", "latitude"]
    expected = sql_result("cleanse_listings", tiny_dir).select(columns).to_pylist()
    assert_same_rows(
        spark.read.parquet(str(output_dir / "cleansed")).select(columns), expected
    )
    assert load_boosting_params(spark, output_dir) == (2, 0.1, 5)


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", "anywhere"])
