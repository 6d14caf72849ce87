"""Run a streaming query over the available data and merge its micro-batches into a table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfgrade.sources import storage
from shelfgrade.sources.versioned import VersionedTable
from shelfgrade.workspace import new_scratch_path

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def get_stream_folder(spark: SparkSession, root: str | None, name: str) -> str:
    """Return the directory for the named stream's checkpoint and tables."""
    return f"{root or new_scratch_path(spark, 'results')}/streams/{name}"


def run_available_now(
    stream: DataFrame,
    stream_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    table: "VersionedTable | MergedTable",
    mode: str = "append",
) -> None:
    """Pass all unprocessed data to ``process_batch`` in micro-batches, then stop.

    An interrupted batch is replayed with the same ID and rows. ``process_batch`` must write every
    batch to ``table``. Raises ``RuntimeError`` if the table or the checkpoint has been lost, since
    continuing would silently drop rows.
    """
    last_started, last_committed = (
        _get_last_batch_id(stream.sparkSession, f"{stream_dir}/checkpoint/{log}")
        for log in ("offsets", "commits")
    )
    if not last_committed <= table.last_version() <= last_started:
        raise RuntimeError(
            f"The checkpoint and the table in {stream_dir} disagree; restore it, or start a new root"
        )
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .option("checkpointLocation", f"{stream_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, keeping state off the executor heap.

    A state store provider already configured on the session is left unchanged.
    """
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


class MergedTable:
    """A streaming upsert target with one row per key.

    Each batch only appends its own rows, so its cost is independent of the table size. Pending upserts
    are merged into a new table version once per run. ``resolve`` deduplicates to one row per key;
    it must give the same result regardless of how the rows are batched.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self._upserts = VersionedTable(spark, f"{root}/upserts", schema)
        self._merged = VersionedTable(spark, f"{root}/merged", schema)
        self._resolve = resolve

    def last_version(self) -> int:
        """Return the ID of the last batch written, or -1 if there is none."""
        return self._upserts.last_version()

    def upsert(self, frame: DataFrame, batch_id: int) -> None:
        """Deduplicate a batch and stage it for merging. Idempotent for a given ``batch_id``."""
        self._upserts.write(self._resolve(frame), batch_id)

    def candidates(self) -> DataFrame:
        """Return the merged rows and pending upserts without deduplicating, so callers can filter first."""
        pending = self._upserts.increments(after=self._merged.last_version())
        return self._merged.latest().unionByName(pending)

    def merge(self) -> DataFrame:
        """Write a version with all upserts, unless it exists already, and return it."""
        batch_id = self._upserts.last_version()
        if batch_id > self._merged.last_version():
            self._merged.write(self._resolve(self.candidates()), batch_id)
        return self._merged.latest()


def _get_last_batch_id(spark: SparkSession, log_dir: str) -> int:
    return max(
        (
            int(path.rpartition("/")[2])
            for path in storage.glob_paths(spark, f"{log_dir}/[0-9]*")
        ),
        default=-1,
    )
