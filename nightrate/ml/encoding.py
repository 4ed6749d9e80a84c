"""Encode DataFrame columns as feature vectors."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType

from nightrate.functions.conditions import all_of
from nightrate.operators.columns import columns_of_type
from nightrate.operators.moments import Category

CategoryVocabulary = dict[str, list[str]]


@dataclass(frozen=True)
class Features:
    """A model's categorical and numeric input columns."""

    categories: tuple[str, ...]
    numbers: tuple[str, ...]

    @classmethod
    def by_type(cls, df: DataFrame, exclude: Collection[str]) -> "Features":
        """Treat string columns as categorical and double columns as numeric. Pass the key and label in ``exclude``."""
        return cls(
            tuple(columns_of_type(df, StringType, exclude)),
            tuple(columns_of_type(df, DoubleType, exclude)),
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.categories, *self.numbers)

    @property
    def indices(self) -> tuple[str, ...]:
        """The ``category_indexer`` output columns for the categorical features."""
        return tuple(f"{name}_index" for name in self.categories)


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null ``category_value`` per ``column_name``, in a single scan."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "category_value")
    return (
        unpivoted_df.filter("category_value IS NOT NULL")
        .groupBy("column_name", "category_value")
        .count()
    )


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> CategoryVocabulary:
    """Return each column's distinct non-null values, sorted by descending frequency and then by code point."""
    if not columns:
        return {}
    counts = category_counts(df, columns).toArrow()
    vocabulary: CategoryVocabulary = {name: [] for name in columns}
    for row in counts.sort_by(
        [("count", "descending"), ("category_value", "ascending")]
    ).to_pylist():
        vocabulary[row["column_name"]].append(row["category_value"])
    return vocabulary


def in_vocabulary(vocabulary: CategoryVocabulary) -> Column:
    """Return a predicate that is true when all of a row's category values are in the vocabulary."""
    return all_of(col(name).isin(values) for name, values in vocabulary.items())


def indicator_names(vocabulary: CategoryVocabulary) -> list[str]:
    """Return a ``<column>=<value>`` name for each vocabulary entry."""
    return [
        f"{name}={value}" for name, values in vocabulary.items() for value in values
    ]


def category_indexer(
    columns: Sequence[str], handle_invalid: str = "skip"
) -> Estimator | Transformer:
    """Build a stage that indexes string columns into ``<column>_index``, in ``fit_vocabulary`` order.

    Rows with a null or unseen value are dropped, or assigned one extra index with ``handle_invalid="keep"``.
    """
    if not columns:
        return SQLTransformer(statement="SELECT * FROM __THIS__")
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{name}_index" for name in columns],
        handleInvalid=handle_invalid,
    )


def indexed_categories(
    indexed_df: DataFrame, columns: Sequence[str]
) -> dict[str, Category]:
    """Return the index column and cardinality of each column indexed by a ``category_indexer``."""
    sizes = {
        name: len(indexed_df.schema[f"{name}_index"].metadata["ml_attr"]["vals"])
        for name in columns
    }
    return {name: Category(col(f"{name}_index"), size) for name, size in sizes.items()}


def index_stages(features: Features) -> list[Estimator | Transformer]:
    """Return stages that assemble ``features`` from the category indices, followed by the numeric columns."""
    assembler = VectorAssembler(
        inputCols=[*features.indices, *features.numbers], outputCol="features"
    )
    return [category_indexer(features.categories), assembler]


def with_one_hot_vectors(indexed_df: DataFrame, features: Features) -> DataFrame:
    """Add a ``features`` vector: one-hot categories, each without its least frequent value, then numeric columns."""
    sizes = {
        name: category.size
        for name, category in indexed_categories(
            indexed_df, features.categories
        ).items()
    }
    nonconstant_cols = [name for name, size in sizes.items() if size > 1]
    one_hot_cols = [f"{name}_indicators" for name in nonconstant_cols]
    # Strip the values from the metadata: the encoder uses them as slot names and rejects the empty string.
    for name in nonconstant_cols:
        indexed_df = indexed_df.withMetadata(
            f"{name}_index", {"ml_attr": {"type": "nominal", "num_vals": sizes[name]}}
        )
    if nonconstant_cols:
        encoder = OneHotEncoder(
            inputCols=[f"{name}_index" for name in nonconstant_cols],
            outputCols=one_hot_cols,
        )
        indexed_df = encoder.fit(indexed_df).transform(indexed_df)
    return VectorAssembler(
        inputCols=[*one_hot_cols, *features.numbers], outputCol="features"
    ).transform(indexed_df)
