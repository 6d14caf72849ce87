"""Match texts to catalog records when the two arrive on separate streams, in either order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from shelfgrade.functions.weeks import MICROS_PER_HOUR
from shelfgrade.operators.changes import is_put
from shelfgrade.operators.matching import MATCH_WINDOW_HOURS, match_nearest_records
from shelfgrade.scaling.joins import lookup_join
from shelfgrade.scaling.picking import last_per_key
from shelfgrade.sources import tsv
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.versioned import VersionedTable
from shelfgrade.streaming.runner import (
    MergedTable,
    run_available_now,
    get_stream_folder,
)
from shelfgrade.workspace import materialize

# An event is either a text arrival, which sets ``arrival_id``, or a catalog record, which sets the columns after it.
_EVENTS_SCHEMA = (
    "location string, received_at timestamp, arrival_id bigint, "
    "batch_path string, record_no bigint, id bigint, title string, language string"
)
_MATCHES_SCHEMA = (
    "arrival_id bigint, location string, batch_path string, id bigint, title string, "
    "language string, batch bigint"
)
_INVALID_RECORDS_SCHEMA = (
    "batch_path string, record_no bigint, record string, reason string"
)


def stream_match_catalog(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Match each incoming text by location to the catalog record nearest in time, within 14 days.

    A stream-stream join would need a watermark, which drops late rows, and would emit every pair
    for a hot key. Instead, both streams append to a narrow ``events`` table. Each micro-batch rematches
    the arrivals it can affect and upserts them into ``matches``, including unmatched ones.
    """
    archive = Archive(spark, input_root)
    stream_dir = get_stream_folder(spark, output_root, "catalog_matches")
    events = VersionedTable(spark, f"{stream_dir}/events", _EVENTS_SCHEMA)
    quarantine = VersionedTable(
        spark, f"{stream_dir}/invalid_records", _INVALID_RECORDS_SCHEMA
    )
    matches = MergedTable(
        spark,
        f"{stream_dir}/matches",
        _MATCHES_SCHEMA,
        resolve=lambda frame: last_per_key(frame, ["arrival_id"], ["batch"]),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        quarantine.write(tsv.invalid_records(batch), batch_id)
        new_events = events.write(tsv.filter_valid_records(batch), batch_id)
        matches.upsert(
            _match_affected_arrivals(new_events, events.increments()).withColumn(
                "batch", lit(batch_id)
            ),
            batch_id,
        )

    puts = (
        archive.stream("text_arrivals")
        .filter(is_put())
        .select("location", "received_at", "arrival_id")
    )
    records = tsv.parse_catalog_batches(archive.stream("catalog_batches"))
    event_stream = puts.unionByName(
        records.withColumnRenamed("_url", "location"), allowMissingColumns=True
    )
    run_available_now(event_stream, stream_dir, process_batch, matches)
    return matches.merge().drop("batch")


def _match_affected_arrivals(new_events: DataFrame, events: DataFrame) -> DataFrame:
    """Match arrivals within one match window of the new events against records within two windows."""
    received_micros = unix_micros("received_at")
    bounds = (
        F.min(received_micros).alias("first"),
        F.max(received_micros).alias("last"),
    )
    # Use literals for the batch's time bounds so that Parquet predicate pushdown can skip older history.
    recent = events.filter(
        _is_within_windows(
            2, *(lit(bound).cast("long") for bound in new_events.agg(*bounds).first())
        )
    )
    event_key = struct("arrival_id", "batch_path", "record_no")
    with_bounds = lookup_join(
        recent,
        new_events.groupBy("location").agg(*bounds),
        ["location"],
        salt_by=event_key,
    )
    start = col("first")
    end = col("last")
    is_arrival = isnotnull("arrival_id")
    candidates = materialize(with_bounds.filter(_is_within_windows(2, start, end)))
    return match_nearest_records(
        candidates.filter(is_arrival & _is_within_windows(1, start, end)),
        candidates.filter(~is_arrival),
    )


def _is_within_windows(num_windows: int, start: Column, end: Column) -> Column:
    margin = num_windows * MATCH_WINDOW_HOURS * MICROS_PER_HOUR
    return col("received_at").between(
        timestamp_micros(start - margin), timestamp_micros(end + margin)
    )
