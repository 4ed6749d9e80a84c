"""Test that header-based cleansing reads each record once and reports accurately on the rows it writes."""

import gzip

import pytest

from nightrate.listings import IMPUTED_COLUMNS
from nightrate.plans.ingest.exports import cleanse_by_header
from nightrate.session import default_setting
from nightrate.sources.csv_files import read_headers
from nightrate.sources.storage import Folder
from tests.support import as_csv, listing, read_report, work_done

OPEN_COST = "spark.sql.files.openCostInBytes"


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "exports").mkdir()
    return tmp_path / "exports"


def test_reads_each_record_once(spark, exports, tmp_path):
    for i in range(3):
        (exports / f"{i}.csv").write_text(as_csv(map(listing, range(i, 3_000, 3))))
    with work_done(spark, tmp_path) as metrics:
        cleansed_df = cleanse_by_header(
            str(exports), Folder(spark, str(tmp_path / "out"))
        )
    assert cleansed_df.count() == 3_000 and metrics.rows_read < 3_100
    assert spark.conf.get(OPEN_COST, None) is None


@pytest.mark.parametrize(
    "setting", [("spark.sql.files.maxPartitionBytes", 1_000), (OPEN_COST, 0)]
)
def test_reads_one_header_per_file_regardless_of_partitioning(spark, exports, setting):
    files = {
        "long.csv": b"a,b\n" + b"1,2\n" * 2_000,
        "late.csv": b'\r\n\n"c,d",e\r\n1,2\r\n',
        "marked.csv": b"\xef\xbb\xbff",
        "packed.csv.gz": gzip.compress(b"g\n1\n"),
        "blank.csv": b"\n\n",
        "empty.csv": b"",
    }
    for name, content in files.items():
        (exports / name).write_bytes(content)
    with default_setting(spark, *setting):
        actual = [
            (path.rpartition("/")[2], header)
            for path, header in read_headers(spark, str(exports)).collect()
        ]
    expected = [
        ("late.csv", ["c,d", "e"]),
        ("long.csv", ["a", "b"]),
        ("marked.csv", ["f"]),
        ("packed.csv.gz", ["g"]),
    ]
    assert sorted(actual) == expected


def test_empty_directory_or_file_returns_no_headers(spark, exports):
    assert read_headers(spark, str(exports)).collect() == []
    (exports / "empty.csv").write_text("")
    assert read_headers(spark, str(exports)).collect() == []


@pytest.mark.parametrize("kept", [0, 3])
def test_report_counts_nulls_in_cleansed_rows(spark, exports, tmp_path, kept):
    duplicate_rows = [listing(1, beds=None, bedrooms=None)] * kept
    invalid_rows = [
        listing(2, beds=None, price="$0.00"),
        listing(3, host_is_superhost=None),
    ]
    (exports / "all.csv").write_text(as_csv(duplicate_rows + invalid_rows))
    cleansed_rows = cleanse_by_header(
        str(exports), Folder(spark, str(tmp_path / "out"))
    ).collect()

    null_counts = {
        name: sum(row[name] is None for row in cleansed_rows)
        for name in IMPUTED_COLUMNS
    }
    assert null_counts == dict.fromkeys(IMPUTED_COLUMNS, 0) | {"beds": kept}
    assert read_report(tmp_path / "out", "cleansing_report") == {
        "rows_left": {
            "loaded": kept + 2,
            "valid_host": kept + 1,
            "positive_price": kept,
            "stay_within_year": kept,
        },
        "gaps_left": null_counts,
        "zero_prices_left": 0,
    }
