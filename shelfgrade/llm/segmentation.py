"""N-best SentencePiece encoding of whole texts, and decoding.

The search follows Nagata, "A Stochastic Japanese Morphological Analyzer Using a Forward-DP Backward-A*
N-Best Search Algorithm" (1994). Training on multiple segmentations makes a model more robust.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit, make_valid_utf8, when

from shelfgrade.llm.batches import (
    MEGABYTE,
    dictionary_encode_chunks,
    flatten_bytes,
    sizes_to_offsets,
    slice_by_bytes,
    split_batches,
)
from shelfgrade.llm.documents import doc_id, text_or_empty
from shelfgrade.llm.lattice import NO_DETOUR, SCORE_UNIT, Lattice, Vocabulary


def encode_n_best(
    documents: DataFrame, vocabulary: Vocabulary, n_best: int = 4
) -> DataFrame:
    """Return ``(doc_id, rank, score, ids, round_trip)`` for the top ``n_best`` segmentations of each whole text.

    ``score`` is the sum of the pieces' log probabilities, and rank 1 is the Viterbi path. Ties are broken
    deterministically. ``round_trip`` is true if decoding the ids reproduces the text, which always holds
    with byte fallback. A text with fewer segmentations yields fewer rows; a null or empty text yields one
    row with no token ids. Duplicate rows and rows with a null id are encoded like any other.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    text = make_valid_utf8(text_or_empty())
    content = when(text != "", concat(lit(vocabulary.prefix.decode()), text)).otherwise(
        ""
    )
    return documents.select(
        doc_id(), content.cast("binary").alias("content")
    ).mapInArrow(
        partial(_encode_batches, vocabulary, n_best),
        "doc_id long, rank int, score double, ids array<int>, round_trip boolean",
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. Null and control ids produce no output."""

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        decoded = vocabulary.spell(id_lists).to_pylist()
        return pa.array(
            [content.removeprefix(vocabulary.prefix) for content in decoded],
            pa.binary(),
        )

    return make_valid_utf8(decode_ids(ids).cast("string"))


def _encode_batches(
    vocabulary: Vocabulary, n_best: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts at token boundaries shared by all paths, and build the lattice once per distinct chunk."""
    for batch in split_batches(batches, 4 * MEGABYTE):
        data, offsets = flatten_bytes(batch["content"])
        chunks, text_offsets = dictionary_encode_chunks(
            data, offsets, vocabulary.safe_cuts(data)
        )
        lattice, chunk_indices = (
            Lattice(vocabulary, chunks.dictionary),
            chunks.indices.to_numpy(),
        )
        for row_slice in slice_by_bytes(batch["content"], MEGABYTE // 4):
            text_bounds = pairwise(text_offsets[row_slice.start : row_slice.stop + 1])
            segmentations = [
                (row, rank, *path)
                for row, (start, end) in enumerate(text_bounds, row_slice.start)
                for rank, path in enumerate(
                    _best_paths(lattice, chunk_indices[start:end], n_best), 1
                )
            ]
            rows, ranks, scores, paths = map(list, zip(*segmentations, strict=True))
            ids = pa.ListArray.from_arrays(
                sizes_to_offsets(list(map(len, paths))), np.concatenate(paths)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "rank": pa.array(ranks, pa.int32()),
                    "score": np.array(scores) * SCORE_UNIT,
                    "ids": ids,
                    "round_trip": pc.equal(
                        vocabulary.spell(ids), batch["content"].take(rows)
                    ),
                }
            )


def _best_paths(
    lattice: Lattice, chunks: np.ndarray, n_best: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the score and token ids of the best paths through the chunks of one text.

    The ``n_best - 1`` lowest-cost detours already give enough paths that score at least as well as any other
    detour, so the search skips all other chunks and keeps their Viterbi path.
    """
    ids, offsets = lattice.best_ids(chunks)
    best_score = int(lattice.best_score[chunks].sum())
    detour_indices = _cheapest_detours(lattice.detour[chunks], n_best - 1)
    viterbi_slices = list(
        map(
            slice,
            [0, *offsets[detour_indices + 1]],
            [*offsets[detour_indices], len(ids)],
        )
    )
    for loss, detour in lattice.search(chunks[detour_indices].tolist(), n_best):
        parts = [ids[viterbi_slices[0]]]
        for pieces, next_slice in zip(detour, viterbi_slices[1:], strict=True):
            parts += [np.array(pieces, np.int32), ids[next_slice]]
        yield best_score - loss, np.concatenate(parts)


def _cheapest_detours(costs: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of up to ``count`` lowest-cost detours, breaking ties by lowest index."""
    threshold = np.partition(costs, count)[count] if count < len(costs) else NO_DETOUR
    indices = np.flatnonzero(costs <= min(threshold, NO_DETOUR - 1))
    return np.sort(indices[np.argsort(costs[indices], kind="stable")[:count]])
