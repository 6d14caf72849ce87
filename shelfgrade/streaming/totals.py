"""Running totals over the stream of text changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros, when

from shelfgrade.functions.text import word_count
from shelfgrade.functions.weeks import MICROS_PER_HOUR, week_start
from shelfgrade.operators.changes import is_valid_change, is_put, latest_changes
from shelfgrade.operators.publishing import UNKNOWN_LANGUAGE
from shelfgrade.operators.scoring import count_sentences_and_words
from shelfgrade.scaling.joins import broadcast_if_small, prefilter_by_key
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.storage import conform_to_schema
from shelfgrade.sources.versioned import VersionedTable
from shelfgrade.streaming.runner import (
    MergedTable,
    run_available_now,
    state_on_disk,
    get_stream_folder,
)
from shelfgrade.workspace import materialize

LATE_AFTER_HOURS = 24

_WEEKLY_INTAKE_SCHEMA = "week_start date, changes bigint, puts bigint, deletes bigint, late_changes bigint, words bigint"
_FILES_SCHEMA = (
    "location string, arrival_id bigint, modified timestamp, action string, language string, "
    "sentence_count bigint, word_count bigint"
)
_LANGUAGE_TOTALS_SCHEMA = (
    "language string, files bigint, sentences bigint, words bigint"
)


def stream_weekly_intake(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Maintain weekly change counts in ``weekly_intake``. Late events update their event-time week."""
    stream_dir = get_stream_folder(spark, output_root, "weekly_intake")
    table = VersionedTable(spark, f"{stream_dir}/weeks", _WEEKLY_INTAKE_SCHEMA)
    weekly_counts = weekly_intake(Archive(spark, input_root).stream("text_arrivals"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Always compute the batch, even if its output is already written, or the state store won't advance.
        table.write(materialize(batch_df), batch_id)

    with state_on_disk(spark):
        run_available_now(
            weekly_counts, stream_dir, process_batch, table, mode="complete"
        )
    return table.latest()


def weekly_intake(arrivals: DataFrame) -> DataFrame:
    """Deduplicate arrivals and aggregate them by event-time week. Accepts streaming or batch input.

    Texts are reduced to word counts first, so the state holds only one ID per arrival and one row per week.
    """
    delay_micros = unix_micros("received_at") - unix_micros("modified")
    changes = arrivals.select(
        "arrival_id",
        "action",
        week_start("modified").alias("week_start"),
        (delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR).alias("late"),
        when(is_put(), word_count("text")).otherwise(0).alias("words"),
    )
    return (
        changes.dropDuplicates(["arrival_id"])
        .groupBy("week_start")
        .agg(
            count("*").alias("changes"),
            count_if(col("action") == "put").alias("puts"),
            count_if(col("action") == "delete").alias("deletes"),
            count_if("late").alias("late_changes"),
            F.sum("words").alias("words"),
        )
    )


def stream_language_totals(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Maintain ``language_totals`` for the current texts, retracting replaced and deleted versions.

    Each micro-batch looks up its changed locations in ``file_counts``, subtracts their previous
    counts, and adds their current counts.
    """
    archive = Archive(spark, input_root)
    stream_dir = get_stream_folder(spark, output_root, "language_totals")
    file_counts = MergedTable(
        spark, f"{stream_dir}/file_counts", _FILES_SCHEMA, resolve=latest_changes
    )
    totals = VersionedTable(spark, f"{stream_dir}/totals", _LANGUAGE_TOTALS_SCHEMA)
    catalog = archive.read("raw_catalog").withColumnRenamed("_url", "location")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(latest_changes(batch_df))
        changed_keys = broadcast_if_small(changes.select("location"))
        before = materialize(
            latest_changes(
                file_counts.candidates().join(changed_keys, "location", "left_semi")
            )
        )
        enriched = _with_language(
            changes, prefilter_by_key(catalog, changes, "location")
        )
        after = materialize(
            latest_changes(
                before.unionByName(conform_to_schema(enriched, _FILES_SCHEMA))
            )
        )
        # Write totals first: if the batch were replayed after the upsert, `before` would already include it.
        totals.write(
            _apply_deltas(
                totals.latest(),
                _to_signed_deltas(before, -1),
                _to_signed_deltas(after, 1),
            ),
            batch_id,
        )
        file_counts.upsert(after, batch_id)

    changes_with_counts = count_sentences_and_words(
        archive.stream("text_arrivals").filter(is_valid_change())
    )
    run_available_now(changes_with_counts, stream_dir, process_batch, file_counts)
    file_counts.merge()
    return totals.latest()


def _with_language(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    languages = catalog.groupBy("location").agg(F.min("language").alias("language"))
    return changes.join(languages, "location", "left").fillna(
        {"language": UNKNOWN_LANGUAGE}
    )


def _to_signed_deltas(changes: DataFrame, sign: int) -> DataFrame:
    return changes.filter(col("action") == "put").select(
        "language",
        lit(sign).alias("files"),
        (sign * col("sentence_count")).alias("sentences"),
        (sign * col("word_count")).alias("words"),
    )


def _apply_deltas(
    totals: DataFrame, retractions: DataFrame, additions: DataFrame
) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("files", "sentences", "words"))
    updated_totals = (
        totals.unionByName(retractions)
        .unionByName(additions)
        .groupBy("language")
        .agg(*sum_exprs)
    )
    return updated_totals.filter(col("files") > 0)
