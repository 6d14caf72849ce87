"""Nearest-neighbour search over books uses little disk and gives the same results however it is partitioned."""

from pathlib import Path

import numpy as np
import pytest

from shelfgrade.operators import topics
from shelfgrade.sources import storage
from shelfgrade.workspace import materialize, get_shared_folder


def random_keywords(spark, books: int, words: int, vocabulary: int):
    rng, rows = np.random.default_rng(5), []
    for book_id in range(books):
        weights, grade = rng.exponential(size=words), float(rng.uniform(3, 6))
        word_weights = zip(
            rng.choice(vocabulary, words, replace=False),
            weights / np.linalg.norm(weights),
            strict=True,
        )
        rows += [
            (book_id, grade, f"word{word_id}", round(float(weight), 9))
            for word_id, weight in word_weights
        ]
    return materialize(
        spark.createDataFrame(
            rows, "book_id bigint, grade_level double, keyword string, weight double"
        )
    )


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    files = (
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    )
    return {file: file.stat().st_size for file in files if file.exists()}


def test_search_residual_disk_usage_is_below_input_size(spark, large_scale):
    keywords_df = random_keywords(spark, books=300, words=100, vocabulary=1000)
    initial_conf = spark.conf.getAll
    existing_files = get_shuffle_file_sizes(spark)
    neighbours_df = topics.find_nearest_neighbours(keywords_df, places=5)
    assert len(neighbours_df.collect()) == 300 * 5
    assert (
        sum(
            size
            for file, size in get_shuffle_file_sizes(spark).items()
            if file not in existing_files
        )
        < 300 * 100 * 32
    )
    assert not storage.glob_paths(
        spark, f"{get_shared_folder(spark)}/{{vectors,leaders}}-*"
    )
    assert spark.conf.getAll == initial_conf


def test_neighbours_are_independent_of_block_and_batch_size(spark, monkeypatch):
    keywords_df = random_keywords(spark, books=200, words=20, vocabulary=60)
    expected = sorted(
        topics.find_nearest_neighbours(keywords_df, places=3, breadth=3).collect()
    )
    monkeypatch.setattr(topics, "_SMALLEST_TURN", 1500)
    monkeypatch.setattr(topics, "_LARGEST_BLOCK", 300)
    assert len(expected) == 200 * 3
    assert (
        sorted(
            topics.find_nearest_neighbours(keywords_df, places=3, breadth=3).collect()
        )
        == expected
    )


def test_empty_keywords_return_no_neighbours(spark):
    assert not topics.find_nearest_neighbours(
        random_keywords(spark, books=0, words=1, vocabulary=1), places=5
    ).collect()


def test_scratch_table_is_removed_on_exception(spark):
    with pytest.raises(KeyError), storage.scratch_table(
        spark.range(3), "numbers"
    ) as numbers_df:
        assert numbers_df.count() == 3
        raise KeyError
    assert not storage.glob_paths(spark, f"{get_shared_folder(spark)}/numbers-*")
