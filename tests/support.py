"""Helpers for building small test tables and comparing results against DuckDB and plain Python."""

import csv
import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from nightrate.catalog import load_reference_sql
from nightrate.listings import LISTING_SCHEMA, SCRAPE_SCHEMA
from tests.runs import JobRun

FIRST_SCRAPE = datetime(2025, 3, 1, 8, 30)

_TIME = pa.timestamp("us")
SCHEMAS = {
    "listings": to_arrow_schema(LISTING_SCHEMA),
    "listing_scrapes": to_arrow_schema(SCRAPE_SCHEMA),
    "listing_files": pa.schema(
        {
            "file_id": "int64",
            "file_name": "string",
            "uploaded_at": _TIME,
            "csv_text": "string",
        }
    ),
    "reviews": pa.schema(
        {
            "review_id": "int64",
            "listing_id": "int64",
            "reviewer_id": "int64",
            "posted_at": _TIME,
            "stars": "int32",
            "review_text": "string",
        }
    ),
    "neighborhoods": pa.schema({"neighborhood": "string", "district": "string"}),
    "landmarks": pa.schema(
        {
            "landmark_id": "int64",
            "landmark_name": "string",
            "landmark_kind": "string",
            "latitude": "double",
            "longitude": "double",
        }
    ),
}


def listing(listing_id: int, **changes) -> dict:
    """Build a valid synthetic raw listing, with ``changes`` overriding the defaults."""
    scores = {
        name: 4.5 for name in LISTING_SCHEMA.names if name.startswith("review_scores")
    }
    return {
        **scores,
        "listing_id": listing_id,
        "host_id": 7,
        "batch_no": 1,
        "scraped_at": FIRST_SCRAPE,
        "title": "A flat",
        "description": "Bright",
        "neighborhood": "Old Town",
        "host_is_superhost": "t",
        "host_total_listings_count": "2",
        "host_identity_verified": "t",
        "latitude": 36.4,
        "longitude": "-41.7",
        "room_type": "Private room",
        "accommodates": "2",
        "bathrooms_text": "1 bath",
        "bedrooms": 1,
        "beds": 1,
        "price": "$100.00",
        "minimum_nights": 2,
        "number_of_reviews": 10.0,
        "review_scores_checkin": "4.5",
        "instant_bookable": "f",
        "reviews_per_month": 1.0,
        "amenities": '["Wifi"]',
        "availability_30": 10,
        "availability_60": 20,
        "availability_90": 30,
        "availability_365": 100,
        **changes,
    }


def scrape(record_id: int, listing_id: int, day: int, **changes) -> dict:
    """Build a feed record scraped and received on the given day of March 2025."""
    timestamp = FIRST_SCRAPE.replace(day=day)
    return {
        **listing(listing_id, batch_no=2, scraped_at=timestamp),
        "record_id": record_id,
        "received_at": timestamp,
        **changes,
    }


def review(review_id: int, listing_id: int, text: str | None, **changes) -> dict:
    defaults = {"reviewer_id": 1, "posted_at": datetime(2025, 1, 1), "stars": None}
    return {
        "review_id": review_id,
        "listing_id": listing_id,
        "review_text": text,
        **defaults,
        **changes,
    }


def upload(file_id: int, text: str) -> dict:
    return {
        "file_id": file_id,
        "file_name": "export.csv",
        "uploaded_at": FIRST_SCRAPE,
        "csv_text": text,
    }


def as_csv(
    listings: Iterable[dict], line_terminator: str = "\n", header: bool = True
) -> str:
    lines = []
    for fields in [LISTING_SCHEMA.names] * header + [
        [row[name] for name in LISTING_SCHEMA.names] for row in listings
    ]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_terminator)
    return "".join(lines)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each named table in ``folder`` and return the data directory path."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[name]),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def read_rows(path: Path | str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def read_report(folder: Path, name: str):
    return json.loads((folder / f"{name}.json").read_text())


def sql_result(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                parquet_glob = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{parquet_glob}')"
                )
        return conn.sql(load_reference_sql(query_name)).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | JobRun, query_name: str, data_dir: str
) -> None:
    expected = sql_result(query_name, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected.to_pylist())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that both inputs have the same rows in any order, comparing floats within a relative tolerance."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    sorted_actual, sorted_expected = (
        sorted(map(_as_tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    assert len(sorted_actual) == len(sorted_expected)
    for actual_row, expected_row in zip(sorted_actual, sorted_expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _as_tuple(row) -> tuple:
    return tuple(row.values() if isinstance(row, Mapping) else row)


def _sort_key(row: tuple) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, (float, list))]
    return exact_values, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=10 * tolerance
        )
    return actual == expected


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def work_done(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Capture the block's task metrics from an event log written to ``folder``. Metrics are populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ExecutionMetrics()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]


def rank_error(values: Sequence[float], estimate: float, quantile: float) -> float:
    """Return the distance from ``quantile * n`` to the closest rank of ``estimate``, which must be in ``values``."""
    return min(
        abs(rank - quantile * len(values))
        for rank, value in enumerate(sorted(values), 1)
        if value == estimate
    )
