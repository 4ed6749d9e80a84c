"""Helpers for keying documents and joining operator results back to them. Uses only built-in Spark functions.

A documents table has an integer ``doc_id`` and a ``text`` column. IDs should be unique and non-null, but this is not
required: a document is keyed by its ID and a hash of its text. When an ID is heavily skewed, operators switch to a
salted plan that distributes even identical rows across tasks. It costs one extra shuffle and gives the same results.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    split,
    struct,
    xxhash64,
)

from nightrate.operators.execution import cut_lineage

# An ID with more rows than this is treated as a hot key.
HOT_ID_ROWS = 1_000

# Salting distributes the rows of one group across at most this many tasks.
_SALT_BUCKETS = 256


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build the ``row`` key from ``doc_id`` and a hash of ``text`` and ``extra_cols``. Keys sort by ID, nulls first."""
    content_hash = xxhash64(xxhash64("text"), *extra_cols)
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("variant")
    ).alias("row")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def compute_salt(salt_by: Column | str) -> Column:
    """Hash a column into a salt bucket."""
    return pmod(xxhash64(salt_by), lit(_SALT_BUCKETS)).cast("short")


def has_hot_id(docs: DataFrame) -> bool:
    """Return whether any ``doc_id``, including null, has more than ``HOT_ID_ROWS`` rows. Scans only the ID column."""
    max_rows_per_id = docs.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    return (max_rows_per_id or 0) > HOT_ID_ROWS


def with_unique_id(docs: DataFrame, uid_col: str) -> DataFrame:
    """Add a unique ID to every row. The result is materialized to keep IDs stable across reads and retries."""
    return cut_lineage(docs.withColumn(uid_col, monotonically_increasing_id()))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each document's ``row`` key, ``text`` and the number of input rows it represents (``copies``).

    Deduplication shuffles the texts, so it runs only when there is a hot ID. Otherwise keys may be duplicated.
    """
    texts = docs.select(row_key(), "text")
    if has_hot_id(docs):
        return texts.groupBy("row", "text").agg(count("*").alias("copies"))
    return texts.withColumn("copies", lit(1).cast("long"))


def join_results(
    docs: DataFrame,
    results: DataFrame,
    key: Column | None = None,
    once: str | None = None,
) -> DataFrame:
    """Left join ``results`` to the documents on the ``row`` key.

    Result columns replace existing columns of the same name. ``once`` names a boolean column that stays true for
    at most one row per key.
    """
    key_col = unique_column_name(docs, "row")
    keyed = docs.withColumn(key_col, row_key() if key is None else key).drop(
        *results.drop("row").columns
    )
    join_fn = _join_salted if has_hot_id(docs) else _join_unsalted
    return join_fn(
        keyed, results.withColumnRenamed("row", key_col), key_col, once
    ).drop(key_col)


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, **agg_exprs: Column
) -> DataFrame:
    """Add per-``key`` aggregates to every row, like a window aggregate but without sending a whole group to one task.

    Aggregates are partially computed map-side, then joined back with a salt derived from ``salt_by``. Each group's
    aggregates are replicated only for the salt values present in that group. ``df`` is scanned twice.
    """
    salted = df.withColumn("salt", compute_salt(salt_by))
    aggregates = [expr.alias(name) for name, expr in agg_exprs.items()]
    groups = salted.groupBy(key).agg(*aggregates, collect_set("salt").alias("salt"))
    return salted.join(groups.withColumn("salt", explode("salt")), [key, "salt"]).drop(
        "salt"
    )


def constant_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build a numeric array that Spark constant-folds once. ``F.lit`` would create one expression per element."""
    return split(lit(",".join(map(str, numbers))), ",").try_cast(
        f"array<{element_type}>"
    )


def _join_unsalted(
    keyed: DataFrame, results: DataFrame, row: str, once: str | None
) -> DataFrame:
    joined = keyed.join(results, row, "left")
    is_first = row_number().over(Window.partitionBy(row).orderBy(row)) == 1
    return joined.withColumn(once, col(once) & is_first) if once else joined


def _join_salted(
    keyed: DataFrame, results: DataFrame, row: str, once: str | None
) -> DataFrame:
    """Salt the join by unique row ID. The first row per key is found with an aggregation instead of a window."""
    uid_col, min_uid_col, salt_col = (
        unique_column_name(keyed, name) for name in ("serial", "first_serial", "salt")
    )
    salted = with_unique_id(keyed, uid_col).withColumn(salt_col, compute_salt(uid_col))
    keys = salted.groupBy(row).agg(
        F.min(uid_col).alias(min_uid_col), collect_set(salt_col).alias(salt_col)
    )
    joined = salted.join(
        keys.join(results, row, "left").withColumn(salt_col, explode(salt_col)),
        [row, salt_col],
    )
    if once:
        joined = joined.withColumn(once, col(once) & (col(uid_col) == col(min_uid_col)))
    return joined.drop(uid_col, min_uid_col, salt_col)
