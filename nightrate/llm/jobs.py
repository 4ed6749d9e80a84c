"""Jobs that run each operator on a data directory's full ``documents`` table, with one summary row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from nightrate.llm.batches import set_default_arrow_batch_size, encode_utf8
from nightrate.llm.exact_dedup import find_exact_duplicates, normalized_text
from nightrate.llm.language_model import (
    count_vocabulary,
    score_against_baseline,
    train_language_model,
)
from nightrate.llm.line_dedup import remove_repeated_lines
from nightrate.llm.mixing import plan_mix
from nightrate.llm.piece_model import load_piece_model
from nightrate.llm.sharding import assign_shards, build_uniform_tree, select_shard
from nightrate.llm.simhash import find_near_duplicates
from nightrate.llm.tokenization import round_trip_texts
from nightrate.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from nightrate.operators.execution import ensure_parallelism
from nightrate.operators.ranking import with_position
from nightrate.sources.tables import read_table

TOXICITY_THRESHOLD = 0.5
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"
SHARDS = 24

_TOXICITY_FOLDS = 5
_LANGUAGE_FOLDS = 10
_RECORD_OVERHEAD_BYTES = 8


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned to use all cores, and set the session's default Arrow batch size."""
    set_default_arrow_batch_size(spark)
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id in its group of exact duplicates."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", sha2(normalized_text(), 256)
    )
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels from training."""
    return score_toxicity(
        read_documents(spark, data_dir), train_toxicity_from_dir(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out(_TOXICITY_FOLDS).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards by id, and report its assignment if one more shard were added."""
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(encode_utf8()).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(encode_utf8()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard = select_shard(
        col("doc_id").cast("long"), build_uniform_tree(SHARDS + 1)
    ).alias("grown_shard")
    return assign_shards(doc_stats, build_uniform_tree(SHARDS)).select(
        *doc_stats.columns, "shard", "slot", new_shard
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a bigram model and a unigram baseline, both trained on 90% of the documents."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", is_held_out(_LANGUAGE_FOLDS)
    )
    train_docs = docs.filter("NOT held_out")
    vocabulary = count_vocabulary(train_docs)
    scored = score_against_baseline(docs, train_language_model(train_docs), vocabulary)
    return scored.select(
        "doc_id",
        "held_out",
        col("baseline.tokens").alias("n_tokens"),
        col("baseline.known").alias("n_known"),
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        col("baseline.log10_probability").alias("base_score"),
        col("log10_probability").alias("score"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    model = load_piece_model(TOKENIZER_MODEL_FILE, tokenizer_dir)
    return round_trip_texts(read_documents(spark, data_dir), model).select(
        "doc_id", *token_digests()
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of any three-line span from the documents and report which lines were removed."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines", "removed_spans")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its group of near duplicates."""
    fingerprint = lower(lpad(F.hex("simhash"), 16, "0")).alias("fingerprint")
    return find_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id", "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix with source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, round_robin_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def is_held_out(num_folds: int) -> Column:
    """Check whether the id string's CRC-32 is divisible by ``num_folds``. Null ids hash as empty and are held out."""
    return crc32(encode_utf8(col("doc_id").cast("string"))) % num_folds == 0


def train_toxicity_from_dir(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``documents`` and ``labels`` in ``data_dir``, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(_TOXICITY_FOLDS))
    return train_toxicity_model(read_documents(spark, data_dir), labels)


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling through 1, 2, 3 in code point order with nulls last."""
    ranked = with_position(docs.select("source").distinct(), [asc_nulls_last("source")])
    return ranked.select("source", ((col("position") - 1) % 3 + 1).alias("weight"))


def token_digests() -> list[Column]:
    """Summarize ``round_trip_texts`` output as a token count and SHA-256 digests of the ids and decoded text."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    ]
