"""Jobs that apply the operators to the ``documents`` table under an input root and return per-document reports."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, lit, sha2, size

from shelfgrade.llm import (
    exact_copies,
    fixity,
    languages,
    packing,
    pii,
    pii_labelers,
    quality,
    repeats,
    secret_scan,
    segmentation,
    simhash,
    spans,
    tokenizing,
    warc,
)
from shelfgrade.llm.lattice import Vocabulary
from shelfgrade.sources.storage import spread
from shelfgrade.workspace import run_concurrently

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """Read all columns of the Parquet table at ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by ``TOKENIZER_DIR``."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"Give the path of a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def segment_documents(
    spark: SparkSession, input_root: str, model_file: str | None = None, n_best: int = 4
) -> DataFrame:
    """Encode each text into its n-best SentencePiece segmentations, and check that each one round-trips."""
    vocabulary = Vocabulary(model_file or tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return segmentation.encode_n_best(
        spread(read_table(spark, input_root)), vocabulary, n_best
    )


def report_personal_data(spark: SparkSession, input_root: str) -> DataFrame:
    """Train the span classifier on the corpus, and report the PII detected in each document."""
    documents = read_table(spark, input_root)
    detections = pii.find_personal_data(documents, pii.train_span_classifier(documents))
    return detections.select(
        "doc_id", *_span_report_columns([kind.name for kind in pii_labelers.BASE_KINDS])
    )


def audit_replica(
    spark: SparkSession,
    input_root: str,
    trusted: str = "primary",
    replica: str = "replica",
) -> DataFrame:
    """Find the records that differ between two directories of WARC files under the input root."""

    def build_manifest(name: str) -> fixity.Manifest:
        return fixity.write_manifest(warc.list_records(spark, f"{input_root}/{name}"))

    return fixity.locate_corruption(
        *run_concurrently(
            spark, lambda: build_manifest(trusted), lambda: build_manifest(replica)
        )
    )


def report_quality(spark: SparkSession, input_root: str) -> DataFrame:
    """Learn quality rules from the ``labels`` table, and report each document's statistics and filter result."""
    documents = spread(read_table(spark, input_root))
    rules = quality.learn_quality_rules(
        documents, read_table(spark, input_root, "labels")
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.evaluate_quality(documents, rules).select(
        "doc_id",
        *(f"statistics.{name}" for name in count_fields),
        "base_failed",
        "kept",
        "rejected_by",
    )


def report_secrets(spark: SparkSession, input_root: str) -> DataFrame:
    """Report the credentials detected in each document."""
    detections = secret_scan.find_secrets(read_table(spark, input_root))
    return detections.select(
        "doc_id", *_span_report_columns([rule.kind for rule in secret_scan.BASE_RULES])
    )


def pack_documents(
    spark: SparkSession,
    input_root: str,
    tokenizer_file: str | None = None,
    max_length: int = 1024,
) -> DataFrame:
    """Tokenize the documents and split them into training sequences whose lengths are powers of two."""
    return packed_sequences(
        spread(read_table(spark, input_root)), tokenizer_file, max_length
    ).drop("token_ids")


def packed_sequences(
    documents: DataFrame, tokenizer_file: str | None = None, max_length: int = 1024
) -> DataFrame:
    """Build training sequences with checksums. Each holds a single document chunk, so ``offset`` is always 0."""
    tokenized = tokenizing.tokenize(
        documents, tokenizer_file or tokenizer_path(BYTE_TOKENIZER_FILE)
    )
    return packing.pack_by_powers_of_two(tokenized, max_length).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "token_ids",
    )


def report_repeated_passages(
    spark: SparkSession, input_root: str, window: int = 20
) -> DataFrame:
    """Count the words in each document that repeat an earlier passage, and hash the remaining text."""
    deduplicated = repeats.remove_repeated_passages(
        read_table(spark, input_root), window
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def report_languages(spark: SparkSession, input_root: str) -> DataFrame:
    """Fit language profiles on a 75% training split, and predict the language of every document."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = spread(read_table(spark, input_root)).withColumn("held_out", held_out)
    profiles = languages.fit_language_profiles(documents.filter(~col("held_out")))
    return languages.identify_languages(documents, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def report_near_copies(
    spark: SparkSession, input_root: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = simhash.group_near_duplicates(
        spread(read_table(spark, input_root)), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def report_exact_copies(
    spark: SparkSession, input_root: str, keep: str = "largest"
) -> DataFrame:
    """Group documents with identical text, and report which one to keep from each group."""
    return exact_copies.group_exact_duplicates(read_table(spark, input_root), keep=keep)


def _span_report_columns(base_kinds: Sequence[str]) -> list[Column]:
    """Build the report columns: a span count per base kind, a hash of those spans, and the full span list."""
    spans_col = col("spans")
    return [
        *(
            size(spans.filter_spans_by_kind(spans_col, [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            spans.format_spans(spans.filter_spans_by_kind(spans_col, base_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(spans_col).alias("spans"),
    ]
