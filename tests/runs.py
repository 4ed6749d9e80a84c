"""Run jobs concurrently. On small tables a job mostly waits for short stages, so this saves minutes."""

import inspect
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession

from nightrate.catalog import get_all_jobs
from nightrate.sources.storage import Folder


@dataclass(frozen=True)
class JobRun:
    """A completed job run. If the job failed, its exception is re-raised when a test accesses the result."""

    outcome: Future
    output: Path

    @property
    def result(self) -> DataFrame:
        return self.outcome.result()[0]

    @property
    def rows(self) -> list[Row]:
        return self.outcome.result()[1]

    @property
    def columns(self) -> list[str]:
        return self.result.columns

    @property
    def frame(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=self.columns)

    @property
    def folder(self) -> Folder:
        return Folder(self.result.sparkSession, str(self.output))

    def __iter__(self) -> Iterator[Row]:
        return iter(self.rows)


def run_jobs_concurrently(
    spark: SparkSession, data_dir: str, job_names: Iterable[str], output_root: Path
) -> dict[str, JobRun]:
    jobs = get_all_jobs()

    def run_job(name: str) -> tuple[DataFrame, list[Row]]:
        accepts_output_dir = "output_dir" in inspect.signature(jobs[name]).parameters
        result_df = jobs[name](
            spark, data_dir, *[str(output_root / name)] * accepts_output_dir
        )
        rows = result_df.collect()
        assert result_df.count() == len(rows)
        return result_df, rows

    with ThreadPoolExecutor(7) as pool:
        return {
            name: JobRun(pool.submit(run_job, name), output_root / name)
            for name in job_names
        }
