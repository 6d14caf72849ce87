"""Tests that the scalable operators match standard windows, joins and loops on skewed data."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    first,
    format_string,
    last,
    lit,
    nullif,
    repeat,
    row_number,
    spark_partition_id,
    split,
    zeroifnull,
)

from shelfgrade.operators.catalog import limit_catalog
from shelfgrade.operators.copies import (
    get_catalog_copies,
    select_text_column,
    compute_book_metrics,
    select_texts,
)
from shelfgrade.operators.mirror import assign_transfer_batches
from shelfgrade.operators.recommendations import build_reading_ladders
from shelfgrade.operators.syllables import Hyphenator
from shelfgrade.operators.vocabulary import add_word_list
from shelfgrade.scaling import addresses, joins, sizes, windows
from shelfgrade.scaling.components import group_by_shared_links
from shelfgrade.scaling.picking import long_top_per_key, top_per_key
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.schemas import RAW_CATALOG_SCHEMA, TABLE_SCHEMAS
from tests.support import brute_force
from tests.support.tables import SCALES, assert_same_rows, settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two thirds of its rows on one hot key, some null keys and long runs of null values."""
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None, *"abcdefghi"]
    rows = [
        (rng.choice(keys), n, n if rng.random() < 0.01 else None) for n in range(1200)
    ]
    return spark.createDataFrame(rows, "key string, n bigint, value bigint")


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "one group"])
def test_sliced_window_matches_standard_window(skewed, large_scale, keys):
    value_col, n_col = col("value"), col("n")
    sliced_df = windows.sliced_window(
        skewed,
        keys,
        ["n"],
        position=windows.count_preceding(),
        running=windows.sum_preceding(value_col),
        size=windows.group_size(),
        total=windows.group_total(n_col),
        before=windows.previous_non_null(value_col),
        after=windows.next_non_null(value_col),
    )
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy("n")
    expected_df = skewed.select(
        "*",
        row_number().over(ordered_window) - 1,
        zeroifnull(F.sum(value_col).over(ordered_window)) - zeroifnull(value_col),
        count("*").over(partition_window),
        F.sum(n_col).over(partition_window),
        last(value_col, ignorenulls=True).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        first(value_col, ignorenulls=True).over(
            ordered_window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    assert_same_rows(sliced_df, expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_standard_join_and_distributes_hot_key(
    spark, skewed, large_scale, how
):
    rows = [("hot", 1), ("hot", 2), ("a", 3), ("z", 4), (None, 5)]
    lookup_df = spark.createDataFrame(rows, "key string, x int")
    salted_df = joins.salted_join(skewed, lookup_df, ["key"], salt_by="n", how=how)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))
    partition_counts = Counter(salted_df.select(spark_partition_id()).collect())
    assert max(partition_counts.values()) < 0.3 * partition_counts.total()


def test_fits_broadcast_uses_measured_size(spark):
    with settings(spark, {sizes.BROADCAST_LIMIT_SETTING: "1000"}):
        assert sizes.fits_broadcast(spark.range(0)) and sizes.fits_broadcast(
            spark.range(10)
        )
        assert not sizes.fits_broadcast(spark.range(100))
        assert not sizes.fits_broadcast(
            spark.range(1).select(repeat(lit("x"), 2000).alias("text"))
        )


@pytest.mark.parametrize(
    "mask_bytes", [10**6, 20_000, 0], ids=["with values", "mask alone", "no mask"]
)
def test_row_id_joins_match_standard_joins(spark, tmp_path, large_scale, mask_bytes):
    spark.range(20_000).withColumn(
        "key", format_string("books/%d.txt", "id")
    ).write.parquet(f"{tmp_path}/rows")
    df = addresses.with_row_ids(spark.read.parquet(f"{tmp_path}/rows"))
    ids_df = spark.range(0, 25_000, 7).union(spark.range(60, 70))
    keys_df = ids_df.select(
        format_string("books/%d.txt", "id").alias("key"),
        nullif("id", lit(7)).alias("n"),
    )
    with settings(spark, {sizes.MASK_LIMIT_SETTING: str(mask_bytes)}):
        assert_same_rows(
            joins.join_wide_rows(df, keys_df, "key").select("id", "n"),
            df.join(keys_df, "key")["id", "n"],
        )
        for how in ("left_semi", "left_anti"):
            filtered_df = joins.filter_by_join(df, keys_df, "key", how)
            assert_same_rows(
                filtered_df.select("id"), df.join(keys_df, "key", how).select("id")
            )


@pytest.mark.parametrize("scale", ["large", "huge"])
def test_unselected_copies_are_skipped_when_catalog_exceeds_broadcast_limit(
    spark, handmade, scale
):
    inputs = Archive(spark, handmade)
    copies_df = get_catalog_copies(inputs.read("raw_catalog"))
    texts_df = inputs.read("book_texts", addressed=True)
    expected_df = select_texts(copies_df, texts_df).select(
        "book_id", "object_key", "text"
    )
    seen_keys = []

    def record_keys(df):
        seen_keys.extend(row.object_key for row in df.collect())
        return df

    with settings(spark, SCALES[scale]):
        assert_same_rows(
            compute_book_metrics(copies_df, texts_df, record_keys).select(
                *expected_df.columns
            ),
            expected_df,
        )
        assert_same_rows(
            select_texts(copies_df, texts_df).select(*expected_df.columns), expected_df
        )
        assert_same_rows(
            select_text_column(copies_df, texts_df), expected_df.select("text")
        )
    assert (
        len(seen_keys)
        == expected_df.select("object_key").distinct().count()
        < texts_df.count() - 10
    )


def test_large_top_n_matches_standard_sort(spark, large_scale):
    rows = [
        (None, None, None, "en", None, None if n % 9 == 0 else n % 5000, str(n % 7))
        for n in range(12_000)
    ]
    expected = sorted(rows, key=lambda row: (row[5] is None, row[5] or 0, row[6]))[
        :11_000
    ]
    assert_same_rows(
        limit_catalog(spark.createDataFrame(rows, RAW_CATALOG_SCHEMA), 11_000), expected
    )
    ids_df = spark.range(5000).withColumn("key", col("id") % 2)
    assert_same_rows(
        *(
            top_n(ids_df, ["key"], ["id"], 1500)
            for top_n in (long_top_per_key, top_per_key)
        )
    )


def test_transfer_batches_exceed_limit_by_less_than_last_file_size(spark, large_scale):
    file_sizes = {"a": 6, "b": 0, "c": 4, "d": 9, "e": 25, "f": 1}
    rows = [
        *((path, "add", size) for path, size in file_sizes.items()),
        ("bb", "keep", 0),
        ("g", "delete", 0),
    ]
    actions_df = spark.createDataFrame(
        rows, "path string, action string, transfer_bytes bigint"
    )
    batches_df = assign_transfer_batches(actions_df, batch_bytes=10).select(
        "path", "batch_no"
    )
    assert_same_rows(batches_df, zip(file_sizes, [1, 1, 1, 2, 2, 5], strict=True))


def test_connected_components_handle_long_chains_and_large_stars(spark, large_scale):
    rng = random.Random(2)
    nodes = rng.sample(range(10_000), 500)
    chain = nodes[:150]
    star = nodes[150:490]
    pair = nodes[490:492]
    isolated = nodes[492:]
    links = [
        (node, f"chain {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [(node, "star") for node in star] + [(node, "pair") for node in pair * 2]
    links += [(node, f"own {node}") for node in isolated]
    expected = [
        (node, min(group))
        for group in (chain, star, pair)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(
        group_by_shared_links(spark.createDataFrame(links, "node bigint, link string")),
        expected,
    )


@pytest.mark.parametrize("books_per_row", [10_000, 10], ids=["in rows", "by doubling"])
def test_reading_ladders_match_sequential_reference(spark, large_scale, books_per_row):
    rng = random.Random(3)
    authors = ["society"] * 40 + ["second"] * 5 + [None, *"abcd"]
    books = [
        (book_id, rng.choice(authors), rng.randrange(-20, 100) / 8)
        for book_id in range(300)
    ]
    expected, last_step_by_author = [], {}
    for book_id, author, grade in sorted(books, key=lambda row: (row[2], row[0])):
        step_count, last_grade = last_step_by_author.get(author, (0, float("-inf")))
        if author is not None and grade >= last_grade + 0.5:
            last_step_by_author[author] = step_count + 1, grade
            expected.append((author, step_count + 1, book_id, grade))
    books_df = spark.createDataFrame(
        books, "book_id bigint, author string, grade_level double"
    )
    assert_same_rows(
        build_reading_ladders(books_df, books_per_row=books_per_row), expected
    )


@pytest.mark.parametrize("max_rows", [10**6, 0], ids=["in place", "by joins"])
def test_hyphenation_strategies_match_reference_scorer(spark, archive, max_rows):
    inputs = Archive(spark, archive)
    scorer = brute_force.Scorer.of(archive)
    patterns_df = inputs.read("hyphen_patterns")
    exceptions_df = inputs.read("hyphen_exceptions")
    hyphenator = Hyphenator(patterns_df, exceptions_df, max_rows=max_rows)
    texts_df = inputs.read("book_texts").select(
        "text", array_remove(split("text", "\n"), "").alias("lines")
    )
    rows = hyphenator.count(
        hyphenator.count(texts_df, "text", "whole"), "lines", "by_line"
    ).collect()
    assert len(rows) == texts_df.count()
    for row in rows:
        assert row.whole == (None if row.text is None else scorer.syllables(row.text))
        assert row.by_line == (
            row.lines and [scorer.syllables(line) for line in row.lines]
        )


def test_hyphenation_strategies_produce_same_word_lists(spark, handmade):
    inputs = Archive(spark, handmade)
    patterns_df, exceptions_df, texts_df = map(
        inputs.read, ("hyphen_patterns", "hyphen_exceptions", "book_texts")
    )
    udf_based, join_based = (
        Hyphenator(patterns_df, exceptions_df, max_rows=limit) for limit in (10**6, 0)
    )
    assert_same_rows(
        add_word_list(texts_df, udf_based), add_word_list(texts_df, join_based)
    )


def test_long_entries_and_new_unicode_letters_do_not_affect_plan_or_counts(
    spark, capsys
):
    patterns = [("ab" * 100, 3, 301), ("b", 1, 2), ("\u1c89", 1, 1), ("\u1c8a", 0, 2)]
    exceptions = [("x" * 5000, 9)]
    tokens = ["AB" * 102, "x" * 5000, "aa\u1c89aaa", "abab"]
    tables = [spark.createDataFrame(patterns, TABLE_SCHEMAS["hyphen_patterns"])]
    tables.append(spark.createDataFrame(exceptions, TABLE_SCHEMAS["hyphen_exceptions"]))
    words_df = spark.createDataFrame([(token,) for token in tokens], "word string")
    udf_df, join_df = (
        Hyphenator(*tables, max_rows=limit).count(words_df, "word", "n")
        for limit in (100, 0)
    )
    expected = [
        (token, brute_force.Scorer(patterns, exceptions).pieces(token))
        for token in tokens
    ]
    assert_same_rows(udf_df, expected)
    assert_same_rows(join_df, expected)
    udf_df.explain()
    assert "Exchange" not in capsys.readouterr().out
