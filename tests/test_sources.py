"""Test CSV parsing, upload landing, Parquet round trips and upserts. The malformed CSV data is synthetic."""

import random
import shutil
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from nightrate.sources import uploads, upsert_table
from nightrate.sources.csv_files import (
    list_files,
    read_by_header,
    read_csv,
    read_headers,
    read_records,
)
from nightrate.sources.storage import Folder, output_folder, shared_root
from nightrate.sources.tables import create_local_dataframe, write_table
from nightrate.sources.upsert_table import UpsertTable
from tests.support import assert_same_rows

COLUMN_NAMES = ["a", "b", "c"]
UPLOAD_SCHEMA = "file_id bigint, csv_text string"


def random_csv(num_records: int, seed: int) -> tuple[str, list[tuple]]:
    """Return CSV text with mixed line endings, blank lines and varying field counts, plus the expected rows."""
    rng = random.Random(seed)
    tokens = [
        ",",
        '"',
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "#",
        "é",
        "😊",
        "word",
        "long " * 20,
    ]
    lines, rows = ["a,b,c\r\n"], []
    for _ in range(num_records):
        fields = [
            "".join(rng.choices(tokens, k=rng.randint(0, 4)))
            for _ in range(rng.choice([1, 2, 3, 3, 4, 5]))
        ]
        quoted = [
            any(char in field for char in ',"\n\r')
            or fields == [""]
            or rng.random() < 0.2
            for field in fields
        ]
        escaped = [
            '"' + field.replace('"', '""') + '"' if quote else field
            for field, quote in zip(fields, quoted)
        ]
        lines.append(",".join(escaped) + rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"]))
        rows.append((*[field or None for field in [*fields, "", ""][:3]], len(fields)))
    return "".join(lines), rows


def test_csv_records_round_trip(spark, tmp_path):
    text, rows = random_csv(40_000, seed=1)
    (tmp_path / "export.csv").write_bytes(text.encode())
    assert_same_rows(
        read_records(spark, str(tmp_path), COLUMN_NAMES).select(
            *COLUMN_NAMES, "field_count"
        ),
        rows,
    )


@pytest.mark.parametrize("names", [COLUMN_NAMES, COLUMN_NAMES[:1]])
def test_records_can_be_counted_without_selecting_columns(spark, tmp_path, names):
    (tmp_path / "export.csv").write_bytes(b'header\r\n1\r\n\r\n\n""\r\n2,3\r\n')
    assert read_records(spark, str(tmp_path), names).count() == 3


def test_malformed_quoting_does_not_affect_other_files(spark, tmp_path):
    (tmp_path / "broken.csv").write_text(
        'a,b,c\n1,"x"y"z,3\n1,"never closed,3\n4,5,6\n'
    )
    (tmp_path / "sound.csv").write_text("a,b,c\n7,8,9")
    records = read_records(spark, str(tmp_path), COLUMN_NAMES).collect()
    assert [row[:3] for row in records if row.file_path.endswith("sound.csv")] == [
        ("7", "8", "9")
    ]


def test_very_wide_record_does_not_fail_load(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("a,b,c\n" + "x," * 200_000 + "\n7,8,9\n")
    assert [
        row.field_count
        for row in read_records(spark, str(tmp_path), COLUMN_NAMES).collect()
    ] == [200_001, 3]


def test_schema_is_inferred_from_complete_records(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "one export.csv").write_bytes(
        b'id,big,score,at,note\r\n1,3000000000,4,2025-03-01 08:30:00,"say ""hi"",\nok"\r\n2,5,4.5,,t\r\ntorn,x\r\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert (
        df.schema.simpleString()
        == "struct<id:int,big:bigint,score:double,at:timestamp_ntz,note:string>"
    )
    first_row = (1, 3_000_000_000, 4.0, datetime(2025, 3, 1, 8, 30), 'say "hi",\nok')
    assert_same_rows(df, [first_row, (2, 5, 4.5, None, "t"), (None,) * 5])


def land_and_read(spark, landing_dir, csv_by_id: dict[int, str]):
    path = uploads.land_uploads(
        create_local_dataframe(spark, csv_by_id.items(), UPLOAD_SCHEMA),
        COLUMN_NAMES,
        Folder(spark, str(landing_dir)),
    )
    return uploads.read_landed(spark, path, COLUMN_NAMES).select(
        "file_id", *COLUMN_NAMES, "field_count"
    )


def test_large_upload_is_split_into_files_and_recovers_from_partial_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(uploads, "RECORDS_PER_FILE", 1_000)
    text, rows = random_csv(10_000, seed=2)
    land_and_read(spark, tmp_path, {5: text})
    assert list_files(spark, str(tmp_path / "files")).count() >= 10

    next(tmp_path.glob("files/*/*c003.csv")).unlink()
    next(tmp_path.glob("receipts/*/_SUCCESS")).unlink()
    assert_same_rows(
        land_and_read(spark, tmp_path, {5: text}), [(5, *row) for row in rows]
    )


def test_landing_uploads_is_idempotent(spark, tmp_path):
    for num_uploads in (1, 2, 2):
        df = land_and_read(
            spark, tmp_path, {n: f"a,b,c\n{n},x,y" for n in range(num_uploads)}
        )
    assert sorted(row.a for row in df.collect()) == ["0", "1"]


def test_uploads_are_coalesced_and_malformed_records_are_isolated(spark, tmp_path):
    valid = {n: f'a,b,c\r\n{n},x,"y\r"\r\n' for n in range(20_000)}
    malformed = {
        -1: "a,b,c\n" + "x," * 2_000_000 + "\n7,8,9",
        -2: 'a,b,c\n1,"x"y"z,3\n1,"never closed,3\n4,5,6\n',
        -3: "",
    }
    df = land_and_read(spark, tmp_path, valid | malformed).filter("file_id != -2")
    expected = [
        (-1, "x", "x", "x", 2_000_001),
        (-1, "7", "8", "9", 3),
        *[(n, str(n), "x", "y\r", 3) for n in valid],
    ]
    assert_same_rows(df, expected)
    assert (
        len(list(tmp_path.glob("files/*/*.csv")))
        <= spark.sparkContext.defaultParallelism
    )


def test_columns_are_resolved_by_header_per_file(spark, tmp_path):
    (tmp_path / "reversed one.csv").write_bytes(
        b'\xef\xbb\xbfc,"b",a\r\n3,"2\r\n",1\r\n'
    )
    (tmp_path / "wider.csv").write_text('\n"x,y",A,c,a\nno,no,6,4\ntorn\n')
    (tmp_path / "empty.csv").write_text("")
    df = read_by_header(str(tmp_path), read_headers(spark, str(tmp_path)), COLUMN_NAMES)
    assert_same_rows(df, [("1", "2\r\n", "3"), ("4", None, "6"), (None, None, None)])


def test_write_table_overwrites_existing_data(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path))
    stored_df = write_table(
        spark.range(3).withColumn("part", col("id") % 2),
        str(tmp_path),
        partition_by=["part"],
    )
    assert_same_rows(stored_df, [(0, 0), (1, 1), (2, 0)])


def test_default_output_folders_are_unique_and_under_shared_root(spark):
    first = output_folder(spark, None)
    second = output_folder(spark, None)
    assert first.path != second.path and first.path.startswith(shared_root(spark))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def keyed(spark, tmp_path) -> UpsertTable:
    return UpsertTable(
        Folder(spark, str(tmp_path)), ["id"], StructType.fromDDL("id int, version int")
    )


def test_upserts_replace_rows_across_compactions(spark, keyed, monkeypatch):
    monkeypatch.setattr(upsert_table, "MAX_CHANGE_SETS", 3)
    assert keyed.read().collect() == []
    for version, ids in enumerate([(1, 2, 3), (2,), (), (2, 4), (1,)]):
        keyed.upsert(
            create_local_dataframe(
                spark, [(key, version) for key in ids], keyed.schema
            ),
            f"step-{version}",
        )
    assert (
        keyed.applied() == [f"step-{version}" for version in range(5)]
        and keyed.superseded()
    )
    assert_same_rows(keyed.read(), [(1, 4), (2, 3), (3, 0), (4, 3)])


def test_upserts_keep_folder_count_bounded_and_resume_after_cleanup(
    spark, keyed, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert_table, "MAX_CHANGE_SETS", 10)
    for version in range(100):
        keyed.upsert(
            create_local_dataframe(spark, [(version % 3, version)], keyed.schema),
            f"step-{version}",
        )
    assert len(list(tmp_path.iterdir())) <= 22

    reopened_table = UpsertTable(keyed.folder, keyed.key, keyed.schema)
    existing_folders = set(keyed.folder.finished())
    reopened_table.compact()
    assert existing_folders < set(keyed.folder.finished())
    for name in reopened_table.superseded():
        shutil.rmtree(tmp_path / name)
    reopened_table.upsert(
        create_local_dataframe(spark, [(0, -1)], keyed.schema), "after"
    )
    assert_same_rows(reopened_table.read(), [(0, -1), (1, 97), (2, 98)])
    assert len(reopened_table.applied()) == 101


def test_small_batch_reads_and_rewrites_only_affected_partitions(
    spark, keyed, tmp_path
):
    keyed.upsert(
        create_local_dataframe(spark, [(key, 0) for key in range(500)], keyed.schema),
        "base",
    )
    batch_df = create_local_dataframe(spark, [(7, 1)], keyed.schema)
    assert (
        len(keyed.read().inputFiles()) == 8
        and len(keyed.read_keys_of(batch_df).inputFiles()) == 1
    )
    keyed.upsert(batch_df, "one")
    keyed.compact()
    assert len(list(tmp_path.glob("00000002-snapshot/rows/partition=*"))) == 1
    assert_same_rows(keyed.read(), [(key, int(key == 7)) for key in range(500)])


def test_uncommitted_upsert_is_ignored(spark, keyed, tmp_path):
    keyed.upsert(create_local_dataframe(spark, [(1, 0)], keyed.schema), "base")
    keyed.upsert(create_local_dataframe(spark, [(1, 1)], keyed.schema), "stopped")
    next(tmp_path.glob("*-stopped/_SUCCESS")).unlink()
    assert keyed.read().collect() == [(1, 0)]
    keyed.upsert(create_local_dataframe(spark, [(2, 2)], keyed.schema), "next")
    assert_same_rows(keyed.read(), [(1, 0), (2, 2)])


def test_newer_versions_filters_out_stale_records(spark, keyed):
    keyed.upsert(
        create_local_dataframe(spark, [(1, 5), (2, 5), (3, None)], keyed.schema), "base"
    )
    incoming_df = create_local_dataframe(
        spark, [(1, 4), (1, 5), (2, 6), (2, 7), (3, -1), (4, 0)], keyed.schema
    )
    assert_same_rows(
        keyed.newer_versions(incoming_df, ["version"]),
        [(2, 7, (5,)), (3, -1, (None,)), (4, 0, None)],
    )
