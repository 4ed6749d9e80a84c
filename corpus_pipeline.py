"""Build a tokenized training mix: toxicity filtering, line and near deduplication, source mixing and tokenization.

Each stage consumes the previous stage's output, and all but the last preserve their input columns. See each
operator's docstring for how it handles nulls, empty and long texts, duplicate rows and empty tables. Extra columns
pass through unchanged, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from nightrate.llm.batches import set_default_arrow_batch_size
from nightrate.llm.jobs import (
    TOKENIZER_MODEL_FILE,
    TOXICITY_THRESHOLD,
    train_toxicity_from_dir,
    read_documents,
    round_robin_weights,
    token_digests,
)
from nightrate.llm.line_dedup import remove_repeated_lines
from nightrate.llm.mixing import apply_mix, plan_mix
from nightrate.llm.piece_model import load_piece_model
from nightrate.llm.simhash import find_near_duplicates
from nightrate.llm.tokenization import round_trip_texts
from nightrate.llm.toxicity import score_toxicity
from nightrate.sources.storage import output_folder

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``. With no labels, keep all."""
    model = train_toxicity_from_dir(spark, sf_dir)
    return _apply_preserving_columns(
        docs,
        lambda df: score_toxicity(df, model).filter(
            col("toxicity") <= TOXICITY_THRESHOLD
        ),
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of any three-line span and recompute ``n_chars`` for modified texts. No rows are dropped."""

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        n_chars = when(col("removed_lines") > 0, length("text")).otherwise(
            col("n_chars")
        )
        return remove_repeated_lines(df).withColumn("n_chars", n_chars)

    return _apply_preserving_columns(docs, deduplicate_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near duplicates.

    Two documents are linked if the SimHashes of their three-word shingles are within Hamming distance 2.
    """
    set_default_arrow_batch_size(spark)
    return _apply_preserving_columns(
        docs, lambda df: find_near_duplicates(df).filter("kept")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources with weights 1, 2, 3, preserving the total word count. Each document appears 0 to 3 times."""
    return _apply_preserving_columns(
        docs, lambda df: apply_mix(plan_mix(df, round_robin_weights(df)))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``token_ids`` for every row, with digests of the ids and the decoded text."""
    set_default_arrow_batch_size(spark)
    model = load_piece_model(TOKENIZER_MODEL_FILE)
    return round_trip_texts(docs, model).select(
        "doc_id", "source", "token_ids", *token_digests()
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each output is saved as Parquet under its stage name and read back."""
    folder = output_folder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = folder.write_table(name, stage(spark, docs, sf_dir))
    return docs


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator and select the input columns. Extra columns are temporarily renamed to avoid collisions."""
    temp_names = [
        name if name in _DOCUMENT_COLUMNS else f"extra_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*temp_names)).select(temp_names).toDF(*docs.columns)
