"""Task-level candidate generation and cosine scoring for the book similarity search.

Each book is a sparse vector of word ids (``words``) and ``weights``, assigned to a grade band (``step``).
A posting is one word of one book. Postings are packed many per row into ``offers``, as record array bytes.
Pairwise weight products far outnumber the words in the corpus, so they are summed here and never stored.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

TOP_POSTINGS_SCHEMA = "bucket bigint, step bigint, offers binary"
BLOCK_POSTINGS_SCHEMA = "block bigint, offers binary"
CANDIDATES_SCHEMA = "block bigint, book_id bigint, nominees array<bigint>"
SIMILARITY_SCHEMA = "book_id bigint, grade_level double, similar_book_id bigint, similar_grade_level double, cosine double, word int"

_POSTING_DTYPE = np.dtype(
    [("word", "<i4"), ("book_id", "<i8"), ("grade_level", "<f8"), ("weight", "<f8")]
)
_POSTINGS_PER_BATCH = 1 << 19


def local_leaders(
    batches: Iterable[pa.RecordBatch], buckets: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the local top ``count`` postings per word and step as `TOP_POSTINGS_SCHEMA` rows, bucketed by word."""
    for batch in batches:
        offsets, words, weights = _flatten_vectors(batch)
        steps, ids, grades = (
            batch[name].to_numpy() for name in ("step", "book_id", "grade_level")
        )
        for run in _group_slices(steps, offsets[:-1] // _POSTINGS_PER_BATCH):
            entries = slice(offsets[run.start], offsets[run.stop])
            sizes = np.diff(offsets[run.start : run.stop + 1])
            fields = [
                words[entries],
                ids[run].repeat(sizes),
                grades[run].repeat(sizes),
                weights[entries],
            ]
            postings = _top_postings_per_word(
                np.rec.fromarrays(fields, _POSTING_DTYPE), count
            )
            postings = postings.take(
                np.argsort(postings["word"] % buckets, kind="stable")
            )
            bucket_ids = postings["word"].astype(np.int64) % buckets
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "bucket": bucket_ids[group.start],
                        "step": steps[run.start],
                        "offers": postings[group].tobytes(),
                    }
                    for group in _group_slices(bucket_ids)
                ]
            )


def merge_top_postings(partials: pa.Table, count: int) -> pa.Table:
    """Merge the partial results of `local_leaders` for one bucket and step into a single row."""
    postings = _top_postings_per_word(_unpack_postings(partials), count)
    return (
        partials.select(["bucket", "step"])
        .slice(0, 1)
        .append_column("offers", pa.array([postings.tobytes()]))
    )


def build_block_postings(
    queries: pa.Table, index: pa.Table, radius: int, count: int
) -> pa.Table:
    """Look up the top postings within ``radius`` steps of each block, for its ``words`` in one bucket.

    The lowest step, the highest step and the combined steps in between each contribute up to ``count``
    postings per word. The result follows `BLOCK_POSTINGS_SCHEMA`.
    """
    blocks, packed = [], []
    for step in queries["step"].unique().to_pylist():
        step_queries = queries.filter(queries["step"].to_numpy() == step)
        query_words = step_queries["words"].combine_chunks().flatten().to_numpy()
        delta = index["step"].to_numpy() - step
        groups = (
            _unpack_postings(index.filter(mask))
            for mask in (delta == -radius, abs(delta) < radius, delta == radius)
        )
        postings = np.concatenate(
            [
                _top_postings_per_word(_filter_by_words(group, query_words), count)
                for group in groups
            ]
        )
        blocks += step_queries["block"].to_pylist()
        packed += [
            _filter_by_words(postings, words.values.to_numpy()).tobytes()
            for words in step_queries["words"]
        ]
    return pa.table(
        {"block": pa.array(blocks, pa.int64()), "offers": pa.array(packed, pa.binary())}
    )


def select_candidates(
    books: pa.Table, block_postings: pa.Table, count: int, decimals: int
) -> pa.Table:
    """For each book in a block, select the top ``count`` other books within one grade level.

    Candidates are ranked by partial dot product. The result follows `CANDIDATES_SCHEMA`.
    """
    offsets, words, weights = _flatten_vectors(books)
    postings = _unpack_postings(block_postings)
    order = np.argsort(postings["word"], kind="stable")
    index_words = postings["word"][order]
    index_weights = postings["weight"][order]
    book_codes, ids = pd.factorize(postings["book_id"][order], sort=True)
    grades = np.empty(len(ids))
    slots = np.empty(len(ids), np.int64)
    grades[book_codes] = postings["grade_level"][order]
    starts, stops = (
        np.searchsorted(index_words, words, side) for side in ("left", "right")
    )
    candidates = []
    for row, (book, grade) in enumerate(
        zip(books["book_id"].to_numpy(), books["grade_level"].to_numpy(), strict=True)
    ):
        span = slice(offsets[row], offsets[row + 1])
        sizes = stops[span] - starts[span]
        hits = _concat_ranges(starts[span], sizes)
        codes = book_codes[hits]
        positions = np.arange(len(hits))
        # Use the position of one of each candidate's postings as its group key, which avoids a sort.
        slots[codes] = positions
        keys = slots[codes]
        unique_keys = np.flatnonzero(keys == positions)
        codes = codes[unique_keys]
        scores = np.bincount(keys, weights[span].repeat(sizes) * index_weights[hits])[
            unique_keys
        ]
        is_eligible = (ids[codes] != book) & (abs(grades[codes] - grade) <= 1)
        codes = codes[is_eligible]
        scores = scores[is_eligible].round(decimals)
        if len(scores) > count:
            is_top = scores >= np.partition(scores, -count)[-count]
            codes, scores = codes[is_top], scores[is_top]
        candidates.append(ids[codes[np.lexsort((codes, -scores))[:count]]])
    return books.select(["block", "book_id"]).append_column(
        "nominees", pa.array(candidates, pa.list_(pa.int64()))
    )


def compare(books: pa.Table, others: pa.Table) -> pa.Table:
    """Compute the cosine similarity and top contributing word for each book and each candidate in ``nominees``.

    Ties go to the highest word id. The result follows `SIMILARITY_SCHEMA`. ``others`` must contain each
    candidate exactly once. Every book must have at least one candidate and share a word with each of them.
    """
    (offsets, words, weights), (other_offsets, other_words, other_weights) = (
        _flatten_vectors(books),
        _flatten_vectors(others),
    )
    candidates = books["nominees"].combine_chunks()
    counts = candidates.value_lengths().to_numpy()
    candidate_rows = pd.Index(others["book_id"].to_numpy()).get_indexer(
        candidates.flatten().to_numpy()
    )
    in_book = np.zeros(max(words.max(), other_words.max()) + 1, bool)
    cosines, top_words = [], []
    for row, other_rows in enumerate(np.split(candidate_rows, counts.cumsum()[:-1])):
        span = slice(offsets[row], offsets[row + 1])
        sizes = other_offsets[other_rows + 1] - other_offsets[other_rows]
        entries = _concat_ranges(other_offsets[other_rows], sizes)
        in_book[words[span]] = True
        hits = np.flatnonzero(in_book.take(other_words[entries]))
        in_book[words[span]] = False
        pair_ids = np.arange(len(other_rows)).repeat(sizes)[hits]
        shared_words = other_words[entries[hits]]
        products = (
            weights[span][np.searchsorted(words[span], shared_words)]
            * other_weights[entries[hits]]
        )
        pair_starts = np.searchsorted(pair_ids, np.arange(len(other_rows)))
        is_max = products == np.maximum.reduceat(products, pair_starts)[pair_ids]
        cosines.append(np.bincount(pair_ids, products))
        top_words.append(np.maximum.reduceat(shared_words * is_max, pair_starts))
    book_cols = ["book_id", "grade_level"]
    sides = books.select(book_cols).take(
        np.arange(len(books)).repeat(counts)
    ), others.select(book_cols).take(candidate_rows)
    columns = [
        *sides[0].columns,
        *sides[1].columns,
        np.concatenate(cosines),
        np.concatenate(top_words),
    ]
    return pa.table(
        columns,
        [*book_cols, "similar_book_id", "similar_grade_level", "cosine", "word"],
    )


def _flatten_vectors(
    books: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the book vectors in CSR layout: row offsets, word ids and weights."""
    words, weights = (
        pa.table(books)[name].combine_chunks() for name in ("words", "weights")
    )
    offsets = np.concatenate(
        [[0], words.value_lengths().to_numpy().cumsum(dtype=np.int64)]
    )
    return offsets, words.flatten().to_numpy(), weights.flatten().to_numpy()


def _unpack_postings(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["offers"].to_pylist()), _POSTING_DTYPE)


def _filter_by_words(postings: np.ndarray, words: np.ndarray) -> np.ndarray:
    return postings.compress(np.isin(postings["word"], words, kind="table"))


def _top_postings_per_word(postings: np.ndarray, count: int) -> np.ndarray:
    """Return the top ``count`` postings per word, ordered by descending weight and then by book id."""
    order = np.lexsort((postings["book_id"], -postings["weight"], postings["word"]))
    words = postings["word"][order]
    is_top = np.ones(len(postings), bool)
    is_top[count:] = words[count:] != words[:-count]
    return postings.take(order[is_top])


def _group_slices(*keys: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive rows with equal keys."""
    boundaries = (np.flatnonzero(np.diff(keys).any(axis=0)) + 1).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(keys[0])])


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.arange(sizes.sum()) + (starts - sizes.cumsum() + sizes).repeat(sizes)
