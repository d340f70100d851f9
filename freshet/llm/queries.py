"""Predefined corpus jobs. Each reads a directory of Parquet tables and returns one DataFrame."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.corpus import version
from freshet.llm.neighbours import build_index, search_index
from freshet.llm.packing import pack_documents
from freshet.llm.pii import find_personal_data
from freshet.llm.pii_labelers import PII_KINDS
from freshet.llm.quality_classifier import score_quality, train_quality_model
from freshet.llm.quality_rules import BASE_RULES, any_rejects, evaluate_quality_rules
from freshet.llm.repeats import find_repeats
from freshet.llm.sentence_pieces import PieceCodec
from freshet.llm.simhash import find_near_duplicate_groups
from freshet.llm.token_files import read_token_files, write_token_files
from freshet.llm.tokenizing import DocumentEncoder, vocabulary_path
from freshet.llm.toxicity import score_toxicity
from freshet.sources.workspace import run_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def default_encoder() -> DocumentEncoder:
    """Load the byte-level BPE tokenizer from ``$TOKENIZER_DIR``, with end-of-document id 0."""
    return DocumentEncoder.from_file(vocabulary_path(BYTE_BPE_FILE))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document as ``kind:start:end``.

    The counts and digest cover only the base kinds, whose spans don't depend on the trained model.
    """

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.format_string("%s:%d:%d", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *[count_spans(kind.name) for kind in PII_KINDS if kind.base],
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["is_base"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each with an id divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search_index(
        build_index(vectors), vectors.where(F.col("vec_id") % 50 == 0), k=5
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts and whether it passes the rules."""
    measure_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality_rules(
        read_documents(spark, data_dir), measure_names
    ).select(
        "doc_id",
        *measure_names,
        any_rejects(BASE_RULES, F.col).alias("base_failed"),
        "kept",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and list the pieces with checksums."""
    return pack_documents(read_documents(spark, data_dir), default_encoder()).select(
        "doc_id",
        "start",
        "length",
        ids_checksum(),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""

    def train_and_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
        return score_quality(docs, train_quality_model(docs, labels))

    return _classify_documents(
        spark, data_dir, "quality", _assign_fold(3) == 1, train_and_score
    )


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the effect of removing 50-byte substrings seen in earlier documents."""
    return find_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and list them with checksums."""
    output_dir = run_folder(spark, "tokens")
    write_token_files(read_documents(spark, data_dir), default_encoder(), output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", ids_checksum()
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with SentencePiece and check whether decoding restores its text."""
    codec = PieceCodec(vocabulary_path(SENTENCE_PIECE_FILE))
    encoded = codec.encode(read_documents(spark, data_dir), version().alias("original"))
    return codec.decode(encoded, "original").select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (version() == F.col("original")).alias("round_trip"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a fifth of the labels from training."""
    return _classify_documents(
        spark, data_dir, "toxic", _assign_fold(5) == 0, score_toxicity
    )


def ids_checksum() -> Column:
    """Return the CRC-32 of the ``ids`` column."""
    return F.crc32("ids").alias("ids_crc32")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _classify_documents(
    spark: SparkSession,
    data_dir: str,
    label_col: str,
    is_held_out: Column,
    train_and_score: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out)
    train_labels = labels.select("doc_id", F.col(label_col).alias("label"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores = train_and_score(read_documents(spark, data_dir), train_labels)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
