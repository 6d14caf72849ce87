"""Publish incoming texts to the store with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct

from shelfgrade.functions.encoding import text_digest
from shelfgrade.functions.paths import store_key
from shelfgrade.operators.changes import is_put
from shelfgrade.scaling.addresses import select_with_row_id
from shelfgrade.scaling.joins import filter_by_join, prefilter_by_key
from shelfgrade.scaling.picking import first_per_key
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.store import TextStore
from shelfgrade.sources.versioned import VersionedTable
from shelfgrade.streaming.runner import run_available_now, get_stream_folder
from shelfgrade.workspace import materialize, new_scratch_path

_DELIVERY_ORDER = ("uploaded_at", "arrival_id")


def stream_publish_texts(
    spark: SparkSession, input_root: str, store_root: str | None = None
) -> DataFrame:
    """Insert each incoming text into the store unless its key exists, and list the texts this stream published."""
    archive = Archive(spark, input_root)
    store_root = store_root or new_scratch_path(spark, "store")
    store = archive.store(store_root)
    stream_dir = get_stream_folder(spark, store_root, "published_texts")
    publish_log = VersionedTable(
        spark, f"{stream_dir}/keys", "object_key string, arrival_id bigint"
    )

    def process_batch(arrivals: DataFrame, batch_id: int) -> None:
        publish_log.write(publish_arrivals(arrivals, store), batch_id)

    run_available_now(
        archive.stream("text_arrivals", addressed=True),
        stream_dir,
        process_batch,
        publish_log,
    )
    published_texts = store.read().filter(isnotnull("arrival_id"))
    return published_texts.select(
        "object_key",
        "arrival_id",
        col("uploaded_at").alias("received_at"),
        text_digest("text").alias("text_sha256"),
    )


def publish_arrivals(arrivals: DataFrame, store: TextStore) -> DataFrame:
    """Store the earliest received text for each new key, and return the written keys and arrival IDs.

    Arrivals are checked against the store, so replaying a batch is idempotent. If files are read out of
    order, an earlier text replaces one previously stored by this job. Rows are selected using key columns
    only, and only texts delivered more than once are shuffled for deduplication.
    """
    key = store_key("location").alias("object_key")
    uploaded_at = col("received_at").alias("uploaded_at")
    puts = select_with_row_id(
        arrivals.filter(is_put()), key, uploaded_at, "arrival_id", "text"
    ).dropna()
    delivery_counts = puts.groupBy("object_key", *_DELIVERY_ORDER).count()
    first_deliveries = materialize(
        first_per_key(delivery_counts, ["object_key"], _DELIVERY_ORDER)
    )
    sort_key = struct(*_DELIVERY_ORDER)
    existing = prefilter_by_key(store.read(), first_deliveries, "object_key").select(
        "object_key", sort_key.alias("held")
    )
    is_new = isnull("held")
    is_earlier = isnotnull("held.arrival_id") & (sort_key < col("held"))
    upserts = materialize(
        first_deliveries.join(existing, "object_key", "left").filter(
            is_new | is_earlier
        )
    )
    for write, changes in (
        (store.add, upserts.filter(is_new)),
        (store.replace, upserts.filter(~is_new)),
    ):
        if not changes.isEmpty():
            unique_puts, duplicate_puts = (
                filter_by_join(
                    puts,
                    changes.filter(count_filter).select("arrival_id"),
                    "arrival_id",
                )
                for count_filter in (col("count") == 1, col("count") > 1)
            )
            write(
                unique_puts.unionByName(duplicate_puts.dropDuplicates(["arrival_id"]))
            )
    return upserts.select("object_key", "arrival_id")
