"""Tests for ingesting a directory tree into a table and validating input tables. Invalid rows are synthetic."""

import pytest

from shelfgrade.plans import intake
from shelfgrade.sources import crawl
from shelfgrade.sources.archive import Archive
from tests.support.builders import write_files
from tests.support.tables import assert_same_rows, day, write_archive


def test_pack_mirror_tree_lists_all_files_and_stores_text_contents(spark, tmp_path):
    root = tmp_path / "my 100% archive"
    texts = {
        "1/1/11/11.txt": b"\xef\xbb\xbfOne.\r\n",
        "1/1/11/old/11.txt": b"",
        "x y/+5%20.txt.gz": b"caf\xe9",
        ".hidden/_notes.txt": b"Kept.",
        **{f"large/{n}.txt": bytes([n]) * 9_000_000 for n in range(20)},
    }
    write_files(root / "books", texts | {"1/1.zip": b"Listed only."})
    (root / "books" / "empty folder").mkdir()
    source_rows = (
        Archive(spark, str(root))
        .read("mirror_files")
        .select("path", "modified")
        .collect()
    )
    intake.pack_mirror_tree(spark, str(root), str(root))
    packed_by_path = {
        row.path: row
        for row in Archive(spark, str(root)).read("mirror_files").collect()
    }
    assert all(
        abs(packed_by_path[path].modified - modified).total_seconds() < 0.001
        for path, modified in source_rows
    )
    zip_row = packed_by_path.pop("./data/books/1/1.zip")
    assert (zip_row.name, zip_row.length, zip_row.content) == ("1.zip", 12, None)
    assert {
        path.removeprefix("./data/books/"): row.content
        for path, row in packed_by_path.items()
    } == texts


def test_deleted_file_has_null_content_and_missing_directory_raises(spark, tmp_path):
    deleted_file = ("gone.txt", 5, day(0))
    listing_df = spark.createDataFrame(
        [deleted_file], "path string, length bigint, modified timestamp"
    )
    assert_same_rows(
        crawl.with_contents(listing_df, str(tmp_path)), [(*deleted_file, None)]
    )
    with pytest.raises(Exception, match="FileNotFoundError"):
        intake.pack_mirror_tree(spark, str(tmp_path))


def test_counts_missing_values_and_conflicting_keys(spark, tmp_path):
    put_fields = ("./1.txt", "put", day(0), day(1))
    root = write_archive(
        tmp_path,
        book_texts=[("a", "a", day(0), None)] * 3 + [("b", None, None, "Text.")],
        text_arrivals=[
            (1, *put_fields, "Same."),
            (1, *put_fields, "Same."),
            (2, *put_fields, "One."),
            (2, *put_fields, "Other."),
        ],
        level_labels=[(None, 3), (1, None), (1, None)],
    )
    expected = [
        ("book_texts", 4, 1, 1),
        ("text_arrivals", 4, 0, 1),
        ("level_labels", 3, 1, 0),
    ]
    assert_same_rows(intake.check_inputs(spark, root), expected)
