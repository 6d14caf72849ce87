"""Build training sequences from raw documents: filter, deduplicate, mask PII, and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every stage but
the last preserves its input columns, whatever they are. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfgrade.llm import exact_copies, jobs, pii, quality, simhash
from shelfgrade.sources.storage import spread, write_table
from shelfgrade.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or those learned from ``labels``, including null and empty texts."""
    rules = quality.learn_quality_rules(docs, jobs.read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, rules)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Duplicate rows are collapsed and null ids are dropped."""
    return exact_copies.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. All rows are kept, including null texts."""
    return pii.mask_personal_data(docs, pii.train_span_classifier(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per training sequence. A null text is encoded as just the end token."""
    return jobs.packed_sequences(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_root: str | None = None) -> DataFrame:
    """Run the stages on ``documents``. Each writes a table under ``output_root`` for the next to read.

    Fails if an output table already exists, since a model may have been trained on it.
    """
    output_root = output_root or new_scratch_path(spark, "corpus")
    docs = spread(jobs.read_table(spark, sf_dir))
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, docs, sf_dir), f"{output_root}/{name}", mode="error"
        )
    return docs
