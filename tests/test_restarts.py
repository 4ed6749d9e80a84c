"""Check that stateful jobs return the same result regardless of input batching, arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from nightrate.catalog import get_all_jobs
from nightrate.plans.modeling import study
from nightrate.sources.upsert_table import UpsertTable
from nightrate.streaming.monitoring import stream_latest_prices
from tests.brute_force import r2, rmse
from tests.support import (
    as_csv,
    assert_matches_sql,
    listing,
    read_rows,
    scrape,
    write_tables,
)

JOBS = get_all_jobs()


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def make_overlapping_batches(data_dir: str) -> list[list[dict]]:
    """Return the scrape records in random order, split into two overlapping batches."""
    records = [
        {**row, "batch_no": row["batch_no"] % 2}
        for row in read_rows(f"{data_dir}/listing_scrapes.parquet")
    ]
    random.Random(3).shuffle(records)
    return [records[:120], records[80:]]


def copy_listings(source_dir: str, target_dir: Path) -> str:
    return write_tables(
        target_dir, listings=read_rows(f"{source_dir}/listings.parquet")
    )


def crash_after_upserts(monkeypatch, num_upserts: int) -> None:
    original_upsert = UpsertTable.upsert
    completed = []

    def upsert_then_crash(table, rows, label):
        completed.append(original_upsert(table, rows, label))
        if len(completed) == num_upserts:
            raise SimulatedCrash

    monkeypatch.setattr(UpsertTable, "upsert", upsert_then_crash)


@pytest.mark.parametrize("name", ["stream_daily_quality", "stream_latest_prices"])
def test_stream_recovers_from_crash_between_write_and_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    first_batch, second_batch = make_overlapping_batches(awkward_dir)
    data_dir = write_tables(tmp_path, listing_scrapes=first_batch)
    output_dir = str(tmp_path / "out")
    crash_after_upserts(monkeypatch, 1)
    with pytest.raises(StreamingQueryException):
        JOBS[name](spark, data_dir, output_dir)
    write_tables(tmp_path, listing_scrapes=second_batch)
    assert_matches_sql(JOBS[name](spark, data_dir, output_dir), name, data_dir)


def test_stream_with_trigger_interval_processes_new_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", listing_scrapes=[scrape(1, 1, 12, price="$80")]
    )
    write_tables(tmp_path / "staged", listing_scrapes=[scrape(2, 1, 11, price="$70")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_latest_prices,
            spark,
            data_dir,
            str(tmp_path / "out"),
            every="1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "staged/listing_scrapes.parquet/0.parquet").rename(
                f"{data_dir}/listing_scrapes.parquet/late"
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().select("price", "previous_price").collect() == [(80.0, 70.0)]


def test_price_study_reruns_cleansing_only_when_exports_change(
    spark, tmp_path, monkeypatch
):
    def crash(folder, boosting):
        raise SimulatedCrash

    def run_and_list_cleansed_files() -> set[str]:
        with pytest.raises(SimulatedCrash):
            study.run_price_study(spark, str(exports_dir), str(tmp_path / "out"))
        return {path.name for path in (tmp_path / "out" / "cleansed").iterdir()}

    monkeypatch.setattr(study, "save_boosted_definition", crash)
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "first.csv").write_text(as_csv([listing(1)]))
    assert run_and_list_cleansed_files() == run_and_list_cleansed_files()
    (exports_dir / "second.csv").write_text(as_csv([listing(2)]))
    run_and_list_cleansed_files()
    assert len(read_rows(tmp_path / "out" / "cleansed")) == 2
