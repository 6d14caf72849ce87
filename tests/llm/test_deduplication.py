"""Tests for exact duplicate, near-duplicate and repeated span detection against brute-force results."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collate

from shelfgrade.llm import exact_copies, recompression, simhash
from shelfgrade.llm.batches import split_words
from tests.llm import plain_models
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize("collation", ["UTF8_BINARY", "UTF8_LCASE"])
def test_exact_deduplication_uses_byte_equality_on_edge_cases(
    spark, large_scale, collation
):
    # The invalid UTF-8 is synthetic test data.
    suffixes = [
        b"",
        b"a",
        b"A",
        b"a ",
        b"a\x00",
        b"\xff",
        b"\xfe",
        b"\xc3",
        "\ufffd".encode(),
    ]
    contents = [
        None,
        *suffixes,
        *(("河" * 30).encode() + suffix for suffix in suffixes),
    ] * 3
    rows = [*enumerate(contents), (2, b"A"), (2, None), (3, b"A"), (None, b"a")]
    documents = spark.createDataFrame(rows, "doc_id long, text binary").withColumn(
        "text", col("text").cast("string")
    )
    groups = exact_copies.group_exact_duplicates(
        documents, lambda text: collate(text, collation)
    )
    texts = [content or b"" for content in contents]
    expected = [
        (
            doc_id,
            texts.index(text),
            texts.count(text),
            doc_id == texts.index(text),
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(groups, expected)


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(3, 1024), (3, 40), (1, 8)])
def test_simhash_components_match_brute_force_with_chains_and_skewed_buckets(
    spark, max_distance, bucket_size
):
    rng = random.Random(max_distance)

    def flip_bits(value: int, num_flips: int, prefix_bits: int = 64) -> int:
        return value ^ sum(
            1 << 63 - bit for bit in rng.sample(range(prefix_bits), num_flips)
        )

    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(
            flip_bits(chain[-1], rng.choice([max_distance] * 9 + [max_distance + 1]))
        )
    values = (
        chain
        + [flip_bits(center, rng.randint(0, 7), prefix_bits=30) for _ in range(400)]
        + [0, 0, 2**64 - 1]
    )
    fingerprints = dict(zip(rng.sample(range(5000), len(values)), values, strict=True))
    signed_values = np.array(values, np.uint64).view(np.int64)
    df = spark.createDataFrame(
        pa.table({"doc_id": list(fingerprints), "fingerprint": signed_values})
    )
    components = simhash.group_fingerprints(df, max_distance, bucket_size).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        components,
        plain_models.find_connected_components(fingerprints, max_distance).items(),
    )


def group_anchors_by_ngram(
    texts: list[str], window_size: int
) -> tuple[dict[tuple, set[int]], recompression.AnchorRuns]:
    words, offsets = split_words(pa.array(texts, pa.string()))
    anchor_runs = recompression.anchor_windows(
        recompression.hash_words(words), offsets, window_size
    )
    assert (
        anchor_runs.windows.sum()
        == np.maximum(np.diff(offsets) - window_size + 1, 0).sum()
    )
    word_list, anchors = words.to_pylist(), {}
    for anchor, run_start, run_length in zip(*anchor_runs, strict=True):
        assert 1 <= run_length <= window_size
        for start in range(run_start, run_start + run_length):
            anchors.setdefault(
                tuple(word_list[start : start + window_size]), set()
            ).add(anchor)
    return anchors, anchor_runs


@settings(max_examples=300, deadline=None)
@given(
    st.data(),
    st.sampled_from([2, 5, 8, 20, 33]),
    st.sampled_from(["ab", "abc", "abcdefgh"]),
)
def test_identical_windows_share_anchor_regardless_of_context(data, size, alphabet):
    def draw_words(min_size: int, max_size: int) -> list[str]:
        return data.draw(
            st.lists(st.sampled_from(alphabet), min_size=min_size, max_size=max_size)
        )

    shared = draw_words(size, 3 * size)
    anchors, _ = group_anchors_by_ngram(
        [" ".join(draw_words(0, 9) + shared + draw_words(0, 9)) for _ in range(4)], size
    )
    baseline, _ = group_anchors_by_ngram([" ".join(shared)], size)
    assert all(
        len(ngram_anchors | baseline.get(ngram, set())) == 1
        for ngram, ngram_anchors in anchors.items()
    )
