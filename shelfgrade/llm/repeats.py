"""Passage-level deduplication: remove repeated passages from a corpus, keeping the first occurrence."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    sequence,
    size,
    split,
    struct,
    when,
)

from shelfgrade.llm.batches import (
    MEGABYTE,
    join_words,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_batches,
    split_words,
)
from shelfgrade.llm.documents import doc_id, deduplicate_by_id, text_bytes
from shelfgrade.llm.recompression import AnchorRuns, anchor_windows, hash_words
from shelfgrade.sources.storage import write_table
from shelfgrade.workspace import materialize, new_scratch_path

# Caps the broadcast of hot anchors. Any anchor outside the top N accounts for less than 1/N of all occurrences.
_MAX_HOT_ANCHORS = 100_000


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, hot_threshold: int = 256
) -> DataFrame:
    """Return ``(doc_id, n_words, n_removed, text)``, removing the words of windows that also occur earlier.

    A window is ``window`` consecutive words; earlier means in a document with a smaller id, or at a
    smaller offset in the same document. The remaining words are joined with a single space.

    Recompression assigns identical windows the same high-level symbol as their anchor. Windows whose anchor
    occurs once are unique, which resolves most of the corpus without shuffling its words. Passages around
    shared anchors are compared word for word, so a hash collision costs time but never removes text.
    To avoid skew, passages whose anchor occurs more than ``hot_threshold`` times are partitioned by their
    content rather than by anchor alone.

    Null and blank texts have no words. Rows with a null id are dropped, and rows that share an id are
    deduplicated, keeping the greatest text.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    texts = deduplicate_by_id(documents.select(doc_id(), "text")).select(
        "doc_id", text_bytes()
    )
    unique_runs, hot_anchors = _count_anchors(texts, window, hot_threshold)
    with_unique_runs = texts.join(
        _collect_runs_by_document(unique_runs, window, "lone"), "doc_id", "left"
    )

    passages = with_unique_runs.mapInArrow(
        partial(_emit_shared_passages, window),
        "anchor long, doc_id long, start long, passage binary",
    )
    cold_passages = passages.join(
        broadcast(hot_anchors), "anchor", "left_anti"
    ).repartition("anchor")
    hot_passages = passages.join(broadcast(hot_anchors), "anchor", "left_semi")
    first_runs = _first_window_occurrences(cold_passages, window).union(
        _first_window_occurrences(hot_passages, window)
    )

    annotated = with_unique_runs.join(
        _collect_runs_by_document(first_runs, window, "firsts"), "doc_id", "left"
    )
    deduplicated = annotated.mapInArrow(
        partial(_remove_repeated_words, window),
        "doc_id long, n_words long, n_removed long, text binary",
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _count_anchors(
    texts: DataFrame, window: int, hot_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``(doc_id, start, windows)`` runs of anchors that occur once, and the hottest anchors."""
    runs = texts.mapInArrow(
        partial(_emit_anchor_runs, window),
        "anchor long, doc_id long, start long, windows long",
    )
    run_columns = ["doc_id", "start", "windows"]
    frequency = col("uses")
    anchor_counts = (
        runs.groupBy("anchor")
        .agg(
            count("*").alias("uses"), *(F.min(name).alias(name) for name in run_columns)
        )
        .filter((frequency == 1) | (frequency > hot_threshold))
        .withColumn("anchor", when(frequency > 1, col("anchor")))
    )
    anchor_counts = write_table(
        anchor_counts, new_scratch_path(texts.sparkSession, "anchors")
    )
    hot_anchors = (
        anchor_counts.filter(frequency > 1)
        .orderBy(frequency.desc(), "anchor")
        .limit(_MAX_HOT_ANCHORS)
    )
    return anchor_counts.filter(frequency == 1).select(*run_columns), materialize(
        hot_anchors.select("anchor")
    )


def _first_window_occurrences(passages: DataFrame, window: int) -> DataFrame:
    """Return the location of the first occurrence of each distinct window in the passages."""
    distinct = passages.groupBy("anchor", "passage").agg(
        F.min(struct("doc_id", "start")).alias("at")
    )
    windows = distinct.select(
        "anchor", "at", split(col("passage").cast("string"), " ").alias("words")
    )
    windows = windows.withColumn(
        "shift", explode(sequence(lit(0), size("words") - window))
    )
    window_text = concat_ws(" ", F.slice("words", col("shift") + 1, window))
    location = struct("at.doc_id", (col("at.start") + col("shift")).alias("start"))
    first_occurrences = windows.groupBy("anchor", window_text).agg(
        F.min(location).alias("at")
    )
    return first_occurrences.select("at.doc_id", "at.start", lit(1).alias("windows"))


def _collect_runs_by_document(
    runs: DataFrame, window: int, output_column: str
) -> DataFrame:
    """Collect each document's runs, each packed into one integer. A run has at most ``window`` windows."""
    packed: Column = col("start") * window + col("windows") - 1
    return runs.groupBy("doc_id").agg(collect_list(packed).alias(output_column))


def _mark_unlisted_windows(
    offsets: np.ndarray, window: int, *run_lists: pa.ListArray
) -> np.ndarray:
    """Return a mask of the window starts not covered by any run from `_collect_runs_by_document`."""
    is_unlisted = np.zeros(offsets[-1], bool)
    is_unlisted[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    ] = True
    for runs in run_lists:
        start, extra_windows = np.divmod(runs.flatten().to_numpy(), window)
        text_start = np.repeat(
            offsets[:-1], runs.value_lengths().fill_null(0).to_numpy()
        )
        is_unlisted[concat_ranges(text_start + start, extra_windows + 1)] = False
    return is_unlisted


def _anchor_locations(runs: AnchorRuns, doc_ids: pa.Array, offsets: np.ndarray) -> dict:
    doc_indices = np.searchsorted(offsets, runs.start, side="right") - 1
    return {
        "anchor": runs.anchor,
        "doc_id": doc_ids.take(doc_indices),
        "start": runs.start - offsets[doc_indices],
    }


def _emit_anchor_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, MEGABYTE):
        words, offsets = split_words(batch["content"])
        runs = anchor_windows(hash_words(words), offsets, window)
        yield pa.record_batch(
            {
                **_anchor_locations(runs, batch["doc_id"], offsets),
                "windows": runs.windows,
            }
        )


def _emit_shared_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Re-parse the texts that contain a shared anchor and emit the passage covered by each shared run."""
    for batch in split_batches(batches, 2 * MEGABYTE):
        words, offsets = split_words(batch["content"])
        is_shared = _mark_unlisted_windows(offsets, window, batch["lone"])
        has_shared = np.diff(sizes_to_offsets(is_shared)[offsets]) > 0
        word_mask = has_shared[offsets_to_parent_indices(offsets)]
        words = words.filter(word_mask)
        offsets = sizes_to_offsets(np.diff(offsets) * has_shared)

        runs = anchor_windows(hash_words(words), offsets, window)
        run_mask = is_shared[word_mask][runs.start]
        runs = AnchorRuns(*(column[run_mask] for column in runs))
        sizes = runs.windows + window - 1
        passages = join_words(
            words.take(concat_ranges(runs.start, sizes)), sizes_to_offsets(sizes)
        )
        yield pa.record_batch(
            {**_anchor_locations(runs, batch["doc_id"], offsets), "passage": passages}
        )


def _remove_repeated_words(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 2 * MEGABYTE):
        words, offsets = split_words(batch["content"])
        repeat_coverage = np.cumsum(
            _mark_unlisted_windows(offsets, window, batch["lone"], batch["firsts"])
        )
        repeat_coverage[window:] -= repeat_coverage[:-window].copy()
        output_offsets = sizes_to_offsets(repeat_coverage == 0)[offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - output_offsets),
                "text": join_words(words.filter(repeat_coverage == 0), output_offsets),
            }
        )
