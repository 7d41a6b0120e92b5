"""Pipeline that turns raw documents into packed training sequences.

Toxicity filtering runs first, so a toxic document is never kept as the representative of a
near-duplicate cluster. Substring deduplication runs before secret redaction, so masking cannot
create false duplicates. Each stage takes the session, the previous stage's output and the input
data directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from atalaya.llm.packing import assign_pieces_to_sequences
from atalaya.llm.queries import (
    PIECE_COLUMNS,
    tokenize_with_checksums,
    read_table,
    train_toxicity_model,
)
from atalaya.llm.secret_scan import SecretScanner
from atalaya.llm.simhash import drop_near_duplicates
from atalaya.llm.substrings import remove_repeated_passages
from atalaya.runtime import stage_result

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely toxic than not, using a model trained on labels in ``sf_dir``."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(
        docs.select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans found in an earlier document, and drop documents that this empties."""
    deduplicated_df = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    all_words_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return _recompute_n_chars(deduplicated_df.filter(~all_words_removed))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except for widely copied examples. No documents are dropped."""
    return _recompute_n_chars(SecretScanner().redact(docs.select(*DOCUMENT_COLUMNS)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token IDs and position in a 2,048-token sequence."""
    return assign_pieces_to_sequences(tokenize_with_checksums(docs)).select(
        *PIECE_COLUMNS, "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces no pieces.

    Each stage's output is written as Parquet to the shared directory and read back by the next, so
    losing an executor recomputes at most part of one stage. Only the final output is retained.
    """

    def apply_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *cleaning_stages, (_, final_stage_fn) = STAGES
        for _, stage_fn in cleaning_stages:
            docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
        return final_stage_fn(spark, docs, sf_dir)

    return stage_result(spark, apply_stages)
