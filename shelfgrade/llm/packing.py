"""Split tokenized documents into training sequences with power-of-two lengths.

See Pouransari et al., "Dataset Decomposition" (2024).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    substring,
    when,
)

from shelfgrade.llm.batches import sending_small_batches
from shelfgrade.llm.tokenizing import BYTES_PER_ID
from shelfgrade.scaling.sizes import fits_broadcast, get_mask_limit
from shelfgrade.scaling.windows import sliced_window, sum_preceding
from shelfgrade.sources.storage import write_table
from shelfgrade.workspace import materialize, new_scratch_path

# monotonically_increasing_id stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


def pack_by_powers_of_two(
    tokenized: DataFrame, max_length: int = 1024, folder: str | None = None
) -> DataFrame:
    """Split the output of `tokenize` into sequences that need no padding and never cross document boundaries.

    Each document yields sequences of ``max_length``, then one for each set bit of the remaining length.
    Sequences are written to ``folder``, which must not exist yet, partitioned by length. ``sequence_id``
    is contiguous from 0 in descending length order, so a batch of one length is a range of ids.
    Token data is not shuffled unless the per-task offsets are too large to broadcast.

    Returns ``(doc_id, start, length, doc_tokens, sequence_id, token_ids)``. Duplicate rows and rows with
    a null id are packed like any other.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    numbered = (
        _decompose(tokenized, max_length)
        .sortWithinPartitions("length", "doc_id", "start")
        .withColumn("serial", monotonically_increasing_id())
    )
    folder = folder or new_scratch_path(tokenized.sparkSession, "sequences")
    # Write the serial numbers to storage so that rerunning a task cannot change them.
    with sending_small_batches(tokenized.sparkSession):
        sequences = write_table(numbered, folder, "length", mode="error")
    sequences = sequences.withColumn("task", shiftright("serial", _ROW_BITS))

    offsets = materialize(_task_serial_offsets(sequences))
    if fits_broadcast(offsets, get_mask_limit(tokenized.sparkSession)):
        offsets = broadcast(offsets)
    sequence_id = (col("serial") + col("shift")).alias("sequence_id")
    return sequences.join(offsets, ["length", "task"]).select(
        "doc_id", "start", "length", "doc_tokens", sequence_id, "token_ids"
    )


def _task_serial_offsets(sequences: DataFrame) -> DataFrame:
    """Return ``(length, task, shift)``, the offsets that map per-task serial numbers to contiguous global ids."""
    task_counts = sequences.groupBy("length", "task").agg(
        count("*").alias("size"), F.min("serial").alias("first")
    )
    with_sort_key = task_counts.withColumn("bucket", -col("length"))
    running_totals = sliced_window(
        with_sort_key, [], ["bucket", "task"], before=sum_preceding(col("size"))
    )
    return running_totals.select(
        "length", "task", (col("before") - col("first")).alias("shift")
    )


def _decompose(tokenized: DataFrame, max_length: int) -> DataFrame:
    """Explode each document into one slot per full-length sequence and per shorter length, dropping unused slots."""
    doc_tokens = col("doc_tokens")
    slot = col("slot")
    length = col("length")
    n_full = floor(doc_tokens / max_length)
    shift_bits = greatest(slot - n_full + 1, lit(0)).cast("int")
    start = when(slot < n_full, slot * max_length).otherwise(
        doc_tokens - doc_tokens % (2 * length)
    )
    ids = substring("token_ids", start * BYTES_PER_ID + 1, length * BYTES_PER_ID)
    return (
        tokenized.select(
            "doc_id",
            "token_ids",
            floor(F.length("token_ids") / BYTES_PER_ID).alias("doc_tokens"),
        )
        .withColumn(
            "slot", explode(sequence(lit(0), n_full + max_length.bit_length() - 1))
        )
        .withColumn(
            "length",
            call_function("shiftright", lit(max_length).cast("long"), shift_bits),
        )
        .filter((slot < n_full) | (doc_tokens.bitwiseAND(length) != 0))
        .select(
            "doc_id",
            start.alias("start"),
            "length",
            "doc_tokens",
            ids.alias("token_ids"),
        )
    )
