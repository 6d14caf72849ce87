"""Tests for n-best segmentation, round-trip decoding and sequence packing."""

import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, repeat

from shelfgrade.llm import jobs, packing, segmentation
from shelfgrade.llm.lattice import Lattice, Vocabulary
from tests.support.tables import HUGE_SCALE, assert_same_rows, settings


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(jobs.tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE))


def compute_n_best_scores(
    text: str, piece_scores: dict[str, int], fallback_score: int, n_best: int
) -> list[int]:
    """Return the n-best segmentation scores, using dynamic programming over every prefix and piece."""
    best_scores = [[0]]
    for end in range(1, len(text) + 1):
        edge_scores = {
            start: piece_scores.get(text[start:end])
            for start in range(max(end - 16, 0), end)
        }
        edge_scores[end - 1] = edge_scores[end - 1] or fallback_score * len(
            text[end - 1].encode()
        )
        path_scores = [
            prev + score
            for start, score in edge_scores.items()
            if score
            for prev in best_scores[start]
        ]
        best_scores.append(sorted(path_scores, reverse=True)[:n_best])
    return best_scores[-1]


def test_search_memory_is_bounded_for_long_run_of_overlapping_pieces(vocabulary):
    text = " " * 20_001
    tracemalloc.start()
    try:
        paths = [
            ids for _, (ids,) in Lattice(vocabulary, pa.array([text])).search([0], 4)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(set(map(tuple, paths))) == 4
    assert vocabulary.spell(pa.array(paths)).to_pylist() == [text.encode()] * 4
    assert peak_bytes < 100 * len(text)


def test_decode_skips_nulls_and_control_tokens(spark, vocabulary):
    df = spark.createDataFrame(
        [(None,), ([],), ([1, 272, None, 2],), ([258],)], "ids array<int>"
    )
    assert_same_rows(
        df.select(segmentation.decode("ids", vocabulary)),
        [("",), ("",), ("the",), ("\ufffd",)],
    )


def test_packed_output_is_partitioned_by_length(spark, tmp_path):
    tokenized = spark.range(3).select(
        col("id").alias("doc_id"), lit(bytes(4 * 21)).alias("token_ids")
    )
    assert (
        packing.pack_by_powers_of_two(tokenized, 8, str(tmp_path / "out")).count()
        == 3 * 4
    )
    assert {path.name for path in tmp_path.glob("out/length=*")} == {
        "length=8",
        "length=4",
        "length=1",
    }
    with pytest.raises(ValueError, match="power of two"):
        packing.pack_by_powers_of_two(tokenized, 1000)


def test_sequence_ids_are_contiguous_across_partitions_without_broadcast(spark):
    ids = repeat(lit("four"), col("id").cast("int")).cast("binary")
    tokenized = spark.range(1, 64, numPartitions=12).select(
        col("id").alias("doc_id"), ids.alias("token_ids")
    )
    lengths = [length for length in (32, 16, 8, 4, 2, 1) for _ in range(32)]
    with settings(spark, HUGE_SCALE):
        assert_same_rows(
            packing.pack_by_powers_of_two(tokenized).select("sequence_id", "length"),
            enumerate(lengths),
        )


def test_packing_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    tokenized = spark.range(1).select(
        col("id").alias("doc_id"), lit(bytes(4)).alias("token_ids")
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        packing.pack_by_powers_of_two(tokenized, folder=str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["mine"]
