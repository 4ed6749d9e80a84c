"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nightrate.sources.tables import create_local_dataframe

# Names that collide with the operators' output or temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "_row",
    "salt",
    "lines",
    "run",
    "start",
    "count",
    "position",
    "words",
    "weight",
    "odd.name",
]


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


LONG_TEXT = "\n".join(random_text(line, 12) for line in range(5_000))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One two THREE four"),
    (5, "one two three four"),
    (5, "one two three four"),
    (5, "another text under the same id"),
    (None, "a text without an id"),
    (None, "ONE two three four"),
    (-7, "É é ß İ K 日本語 🙂\x00\x0b\x1c\xa0end"),
    (2**62, LONG_TEXT),
]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, **tables) -> list[tuple]:
    connection = duckdb.connect()
    for name, table in {
        "documents": pq.read_table(f"{data_dir}/documents.parquet"),
        **tables,
    }.items():
        connection.register(name, table)
    return connection.sql(sql).fetchall()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
    )
