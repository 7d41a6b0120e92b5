"""Queries that run the corpus operators on a directory of tables with production parameters.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) and ``embeddings`` (vec_id, embedding). Large outputs are reported as digests, so two runs
can be compared without storing the texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from atalaya.llm.embeddings import mark_near_duplicates
from atalaya.llm.language import LanguageModel
from atalaya.llm.packing import tokenize_into_pieces, assign_pieces_to_sequences
from atalaya.llm.secret_scan import DETECTORS, EXAMPLE, LIVE, SecretScanner
from atalaya.llm.sentence_pieces import SentencePieceCodec
from atalaya.llm.simhash import find_near_duplicate_groups
from atalaya.llm.substrings import remove_repeated_passages
from atalaya.llm.tokens import resolve_tokenizer_path
from atalaya.llm.toxicity import ToxicityModel

PACKING_TOKENIZER = "word_bpe_49k.json"
SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds``. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, 5)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out 20% for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it is in the holdout set."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", predicted
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts by kind and by verdict.

    A span covers the full match, so for an assignment it runs from the name to the end of the value.
    ``base_sha256`` hashes only non-tentative spans, which do not depend on the rest of the corpus.
    """
    base_kinds = [detector.kind for detector in DETECTORS if not detector.tentative]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        def format_span(finding: Column) -> Column:
            return concat_ws(
                ":", finding["kind"], finding["match_start"], finding["end"]
            )

        return array_join(transform(findings, format_span), ",")

    scanned = SecretScanner().scan(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        count_findings("verdict", LIVE),
        count_findings("verdict", EXAMPLE),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of documents and holding out the rest."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(2, 4)
    predictions = LanguageModel.fit(docs.filter(~is_holdout)).predict(docs)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces for packing and add a token id checksum, ``ids_crc32``."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(docs, tokenizer_path, END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's sequence id and offset after packing into 2,048-token sequences."""
    pieces = tokenize_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return assign_pieces_to_sequences(pieces.drop("token_ids")).select(*PIECE_COLUMNS)


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    codec = SentencePieceCodec.load(
        resolve_tokenizer_path(SENTENCE_PIECE_MODEL, tokenizer_dir)
    )
    encoded = codec.encode(read_table(spark, data_dir, "documents"))
    return codec.decode(encoded, output="decoded").select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document by deduplicating 13-grams seen in earlier documents.

    ``kept_sha256`` is the digest of the remaining words, joined by single spaces.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs)
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and near-duplicate group (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count (cosine similarity >= 0.9) and connected component."""
    marked = mark_near_duplicates(read_table(spark, data_dir, "embeddings"))
    return marked.select("vec_id", "n_links", "component_id", "kept")
