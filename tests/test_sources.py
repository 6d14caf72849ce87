"""Tests for readers and writers. All corrupt files used here are synthetic."""

import csv
import itertools
import zipfile

import pytest
from pyspark.sql.functions import assert_true, col, length

from shelfgrade import workspace
from shelfgrade.sources import bundles, folders, tex, tsv
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.schemas import (
    RAW_CATALOG_SCHEMA,
    RAW_CATALOG_COLUMNS,
    TABLE_SCHEMAS,
)
from shelfgrade.sources.store import TextStore
from shelfgrade.sources.versioned import VersionedTable
from tests.support.builders import bundle, tar_bytes, write_files, zip_bytes
from tests.support.odd_archive import HYPHEN_PATTERNS
from tests.support.tables import assert_same_rows, day


def test_catalog_tsv_round_trips_with_spark_and_csv_readers(spark, tmp_path):
    special_tokens = [
        "",
        " ",
        "\t",
        "\n",
        "\r",
        '"',
        "\\",
        "#",
        "\x00",
        "\ufeff",
        "None",
        "é",
    ]
    values = ["".join(tokens) for tokens in itertools.product(special_tokens, repeat=3)]
    rows = [
        (value, None, value, "en", None, n, value) for n, value in enumerate(values)
    ]
    rows += [(None,) * 7] * 2 + [("long " * 20_000, *[None] * 4, -(2**63), None)]
    output_path = tmp_path / "catalog.tsv"
    for _ in range(2):
        tsv.write_catalog_tsv(
            spark.createDataFrame(rows, RAW_CATALOG_SCHEMA), str(output_path)
        )
    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    assert_same_rows(tsv.read_catalog_tsv(spark, str(output_path)), expected)
    records = []
    for part_file in output_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as stream:
            header, *data_rows = csv.reader(stream, delimiter="\t")
        assert tuple(header) == RAW_CATALOG_COLUMNS
        records += data_rows
    assert sorted(records) == sorted(
        ["" if value is None else str(value) for value in row] for row in rows
    )


def test_legacy_catalog_null_marker_is_read_as_null(spark, tmp_path):
    header = "\t".join(RAW_CATALOG_COLUMNS)
    write_files(
        tmp_path, {"old.tsv": f"{header}\nTides\tNone\tNone\ten\tNone\t7\t./7.txt\n"}
    )
    catalog_df = tsv.read_catalog_tsv(spark, str(tmp_path / "old.tsv"), tsv.LEGACY_NULL)
    assert_same_rows(catalog_df, [("Tides", None, None, "en", None, 7, "./7.txt")])


def test_header_mismatch_and_failed_write_raise_errors(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "other.tsv": "\t".join(sorted(RAW_CATALOG_COLUMNS))
            + "\n"
            + "1\t" * 6
            + "1\n"
        },
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        tsv.read_catalog_tsv(spark, str(tmp_path / "other.tsv")).collect()
    with pytest.raises(Exception, match="other.tsv"):
        tsv.write_catalog_tsv(
            spark.createDataFrame([], RAW_CATALOG_SCHEMA),
            str(tmp_path / "other.tsv" / "below"),
        )


def test_invalid_records_are_reported_with_reason(spark, handmade):
    parsed_df = tsv.parse_catalog_batches(
        Archive(spark, handmade).read("catalog_batches")
    )
    expected = [
        *(("damaged", record_no, "bad_id") for record_no in (1, 2, 3)),
        ("damaged", 4, "no_location"),
        *(("damaged", record_no, "field_count") for record_no in (5, 6)),
        ("damaged", 8, "open_quote"),
        *(("no header", record_no, "bad_header") for record_no in (0, 1)),
    ]
    assert_same_rows(tsv.invalid_records(parsed_df).drop("record"), expected)


def test_large_quoted_field_does_not_cause_stack_overflow(spark):
    content = 'id\t_url\ttitle\n1\ta\t"' + 'x""\n' * 200_000 + '"\n'
    batches_df = spark.createDataFrame(
        [("huge", day(0), content)], TABLE_SCHEMAS["catalog_batches"]
    )
    assert (
        tsv.filter_valid_records(tsv.parse_catalog_batches(batches_df)).first().title
        == 'x"\n' * 200_000
    )


def test_read_texts_returns_whole_files_with_unescaped_paths(spark, tmp_path):
    root = tmp_path / "my books"
    text_files = {
        "1/11/11.txt": b"\xef\xbb\xbfOne.\r\nTwo.\n",
        "1/11/old/11.txt": b"caf\xe9",
        "x y/+5%20.txt": b"Odd name.",
        "a=b/14.old.txt.gz": b"Not compressed.",
    }
    ignored_paths = ["_a.txt", "_a=b/1.txt", ".git/1.txt", "1.TXT", "1.zip"]
    write_files(root, text_files | dict.fromkeys(ignored_paths, "Passed over."))
    file_ids = ["11", "11", "+5%20", "14.old"]
    expected = [
        (
            f"./data/books/{path}",
            file_id,
            len(content),
            content.decode(errors="replace"),
        )
        for file_id, (path, content) in zip(file_ids, text_files.items(), strict=True)
    ]
    texts_df = folders.read_texts(spark, f"{root}/", hidden=False)
    assert_same_rows(texts_df.select("path", "file_id", "length", "text"), expected)
    listed_paths = {row.path for row in folders.list_files(spark, str(root)).collect()}
    assert listed_paths == {*text_files, *ignored_paths}


def test_corrupt_bundle_yields_error_reason_and_no_files(spark):
    tar = tar_bytes(("a", "first"), ("b", "second" * 200))
    corrupt_bundles = {
        "no bytes": b"",
        "no tar": zip_bytes(b"plain text"),
        "cut zip": zip_bytes(tar)[:-30],
        "cut between members": zip_bytes(tar[:1024]),
        "cut in a header": zip_bytes(tar[:1100]),
        "cut in a file": zip_bytes(tar[:2000]),
        "garbled header": zip_bytes(tar[:1024] + b"x" * 512 + tar[1536:]),
        "wrong checksum": zip_bytes(tar, zipfile.ZIP_STORED).replace(
            b"first", b"fir5t"
        ),
    }
    rows = [
        (name, day(0), content)
        for name, content in {**corrupt_bundles, "sound": zip_bytes(tar)}.items()
    ]
    files_df, unreadable_df = bundles.expand_archives(
        spark.createDataFrame(rows, TABLE_SCHEMAS["feed_archives"])
    )
    assert_same_rows(
        files_df.select("archive_path", "path"), [("sound", "a"), ("sound", "b")]
    )
    assert_same_rows(
        unreadable_df.dropna().select("archive_path"),
        [(name,) for name in corrupt_bundles],
    )


def test_large_bundle_is_fully_extracted_in_order(spark):
    files = [(f"{'deep/' * 30}{n}", bytes([n]) * 1_000_000) for n in range(1, 41)]
    archives_df = spark.createDataFrame(
        [("large", day(0), bundle(*files))], TABLE_SCHEMAS["feed_archives"]
    )
    members_df = bundles.expand_archives(archives_df).files.select(
        "member_no", "path", length("content")
    )
    assert_same_rows(
        members_df, [(n, path, 1_000_000) for n, (path, _) in enumerate(files, 1)]
    )


def test_reads_tex_patterns_and_exceptions(spark, tmp_path):
    patterns = "% The TeXbook\nhy3ph he2n hena4 hen5at\n1na n2at 1tio 2io o2n % and more\n.un1 3ing. 1é3to 𝔄1b"
    write_files(
        tmp_path, {"patterns.txt": patterns, "exceptions.txt": "ta-ble Table\npresent"}
    )
    assert_same_rows(
        tex.read_patterns(spark, str(tmp_path / "patterns.txt")), HYPHEN_PATTERNS
    )
    exceptions_df = tex.read_exceptions(spark, str(tmp_path / "exceptions.txt"))
    assert_same_rows(exceptions_df, [("table", 2), ("present", 1)])


def test_failed_or_replayed_write_leaves_versioned_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "a table"), "id bigint, note string")
    assert table.last_version() == -1 and table.latest().isEmpty()
    table.write(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.write(
            spark.range(100).filter(assert_true(col("id") < 99, "lost").isNull())
        )
    table.write(spark.range(50), version=0)
    assert_same_rows(table.latest(), [(0, None), (1, None)])
    table.write(spark.range(7, 8))
    assert_same_rows(table.latest(), [(7, None)])
    assert table.increments().count() == 3 and table.increments(after=0).count() == 1


def test_store_returns_latest_text_per_key(spark, tmp_path):
    def make_texts(**text_by_key):
        return spark.createDataFrame(
            list(text_by_key.items()), "object_key string, text string"
        )

    store = TextStore(spark, str(tmp_path), base=make_texts(a="base", b="base"))
    store.add(make_texts(c="added", d="added"))
    snapshot_df = store.read()
    store.replace(make_texts(a="first", c="first"))
    store.replace(make_texts(a="second"))
    expected_df = make_texts(a="second", b="base", c="first", d="added")
    assert_same_rows(store.read().select("object_key", "text"), expected_df)
    assert {row.text for row in snapshot_df.collect()} == {
        "base",
        "added",
    } and store.keys().count() == 4
    store.remove(
        make_texts(a="withdrawn", b="withdrawn", d="withdrawn").withColumnRenamed(
            "text", "reason"
        )
    )
    store.add(make_texts(a="again"))
    assert_same_rows(
        store.read().select("text", "origin"),
        [("again", "uploaded"), ("first", "replaced")],
    )


def test_missing_input_error_lists_both_formats(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_catalog.parquet or catalog.tsv"):
        Archive(spark, str(tmp_path)).read("raw_catalog")


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch, tmp_path):
    sc = spark.sparkContext
    conf = {}
    checkpoint_dirs = []
    monkeypatch.setattr(spark.conf, "get", conf.get)
    monkeypatch.setattr(sc, "master", "yarn")
    monkeypatch.setattr(sc, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(sc, "setCheckpointDir", checkpoint_dirs.append)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark)
    conf["spark.checkpoint.dir"] = str(tmp_path)
    assert workspace.new_scratch_path(spark, "trial").startswith(f"{tmp_path}/trial-")
    assert checkpoint_dirs == [str(tmp_path)]
