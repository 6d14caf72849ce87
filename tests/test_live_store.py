"""Test that jobs read data published by upstream jobs, from both table and directory sources."""

import pytest

from shelfgrade.plans import cataloguing, passages, scoring, store, vocabulary, weekly
from shelfgrade.sources import results, tsv
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.schemas import RAW_CATALOG_COLUMNS
from shelfgrade.streaming.scores import stream_refresh_scores
from tests.support.builders import language, rdf, record_path, title, write_files
from tests.support.faults import stop_at_marker
from tests.support.odd_archive import TABLES, DIRTY_STORE, DIRTY_STORE_GAPS
from tests.support.tables import (
    SCALES,
    assert_same_rows,
    day,
    collect_rows,
    settings,
    write_archive,
)


def test_directory_and_table_sources_both_include_empty_and_hidden_files(
    spark, tmp_path
):
    books = {
        "1/1.txt": b"One.",
        "2/2.txt": b"",
        "_x/3.txt": b"Three.",
        "1/_notes.txt": b"N",
        "4/4.txt": b"Four.",
    }
    records = {
        record_path(n): rdf(n, title("T"), language("en")) for n in (1, 2, 3)
    } | {record_path(4): ""}
    files = [
        (f"./data/books/{path}", path.split("/")[1], len(data), day(0), data)
        for path, data in books.items()
    ]
    write_files(tmp_path / "plain" / "books", books)
    write_files(tmp_path / "plain" / "metadata", records)
    directory_root = write_archive(
        tmp_path / "plain", hyphen_patterns=TABLES["hyphen_patterns"]
    )
    table_root = write_archive(
        tmp_path / "tables",
        hyphen_patterns=TABLES["hyphen_patterns"],
        mirror_files=files,
        rdf_files=records.items(),
        book_texts=[
            (f"corpus/{path[2:]}", name, mtime, data.decode())
            for path, name, _, mtime, data in files
        ],
    )
    for job, row_count in (
        (cataloguing.build_catalog, 3),
        (cataloguing.catalog_rejects, 2),
        (scoring.score_corpus, 3),
    ):
        actual, expected = (
            collect_rows(job(spark, root, root))
            for root in (directory_root, table_root)
        )
        assert_same_rows(actual, expected)
        assert len(actual) == row_count
    uploads = store.publish_texts(spark, directory_root).select("id", "outcome")
    assert_same_rows(uploads, [(book_id, "uploaded") for book_id in (1, 2, 3)])


def test_text_jobs_read_store_updates_without_compaction(spark, handmade, tmp_path):
    root = str(tmp_path / "store")
    output_root = str(tmp_path / "out")
    initial_scores = collect_rows(weekly.weekly_refresh(spark, handmade, root))
    assert_same_rows(scoring.score_corpus(spark, root), initial_scores)
    assert_same_rows(stream_refresh_scores(spark, root, output_root), initial_scores)

    store.republish_changed_texts(spark, handmade, root)
    store.prune_store(spark, root, root)
    store.compact_store(spark, root, output_root=str(tmp_path / "compact"))
    for job in (
        passages.score_book_bodies,
        passages.chapter_readability,
        vocabulary.word_frequencies,
    ):
        assert_same_rows(job(spark, root), job(spark, str(tmp_path / "compact")))
    updated_scores = collect_rows(stream_refresh_scores(spark, root, output_root))
    assert_same_rows(
        updated_scores, scoring.score_corpus(spark, str(tmp_path / "compact"))
    )
    assert sorted(updated_scores) != sorted(initial_scores)


def test_score_live_store_returns_same_rows_after_interrupted_run(
    spark, handmade, tmp_path
):
    with stop_at_marker("added/v", written=True):
        scoring.score_live_store(spark, handmade, str(tmp_path))
    rerun_scores = scoring.score_live_store(spark, handmade, str(tmp_path))
    assert_same_rows(rerun_scores, scoring.score_live_store(spark, handmade))
    assert {row.origin for row in rerun_scores.collect()} == {
        "stored",
        "uploaded",
        "replaced",
    }


@pytest.mark.parametrize("scale", SCALES)
def test_score_live_store_handles_null_and_duplicate_keys_and_reports_missing_texts(
    spark, tmp_path, scale
):
    root = write_archive(tmp_path / "in", **DIRTY_STORE, mirror_files=(), rdf_files=())
    with settings(spark, SCALES[scale]):
        books = scoring.score_live_store(spark, root, output_root=str(tmp_path / "out"))
    assert_same_rows(
        books.select("id", "word_count"), [("1", 1), ("2", 2), ("4", 4), ("4", 4)]
    )
    missing_texts = spark.read.parquet(f"{tmp_path}/out/missing_texts")
    assert_same_rows(missing_texts.select("book_id", "reason"), DIRTY_STORE_GAPS)


def test_score_live_store_returns_no_rows_for_empty_archive(spark, empty):
    assert scoring.score_live_store(spark, empty).isEmpty()


@pytest.mark.parametrize("scale", SCALES)
def test_replace_stale_texts_updates_all_rows_per_key_and_preserves_id_and_language(
    spark, tmp_path, scale
):
    files = [
        (f"./{name}", name, 4, day(1), content)
        for name, content in (("a", b"New."), ("b", b"New."), ("c", None))
    ]
    archive = Archive(spark, write_archive(tmp_path / "in", mirror_files=files))
    existing = [
        ("a", 1, "en", "Old."),
        ("a", 2, "fr", "New."),
        *[("b", None, None, None)] * 2,
        ("c", 3, "en", "Old."),
    ]
    rows = [(f"corpus/{name}", *values, day(0)) for name, *values in existing]
    text_store = archive.store(str(tmp_path / "store"))
    text_store.add(
        spark.createDataFrame(
            rows, ["object_key", "id", "language", "text", "uploaded_at"]
        )
    )
    with settings(spark, SCALES[scale]):
        outcomes = store.replace_stale_texts(
            archive.read("mirror_files", addressed=True), text_store
        )
    assert outcomes.columns == ["object_key", "outcome", "old_sha256", "new_sha256"]
    expected = [
        (key, book_id, lang, "Old." if book_id == 3 else "New.")
        for key, book_id, lang, *_ in rows
    ]
    assert_same_rows(
        text_store.read().select("object_key", "id", "language", "text"), expected
    )


def test_prune_store_records_removal_reasons_and_is_idempotent(
    spark, handmade, tmp_path
):
    with stop_at_marker("removed/v"):
        store.prune_store(spark, handmade, str(tmp_path))
    first_run, second_run = (
        store.prune_store(spark, handmade, str(tmp_path)) for _ in range(2)
    )
    assert first_run.count() == len(TABLES["book_texts"]) > second_run.count()
    assert_same_rows(second_run, first_run.filter("outcome = 'kept'"))
    removals = (
        Archive(spark, str(tmp_path))
        .own_store()
        .removals()
        .select("object_key", "reason")
    )
    assert_same_rows(
        removals, first_run.filter("outcome != 'kept'").select("object_key", "outcome")
    )


def test_catalog_with_null_sentinels_is_published_and_scored_without_metadata(
    spark, tmp_path
):
    lines = [f"T\tNone\t\ten\tNone\t{n}\t./data/books/{n}.txt" for n in (1, 2)]
    catalog = "\n".join(["\t".join(RAW_CATALOG_COLUMNS), *lines])
    write_files(
        tmp_path, {"catalog.tsv": catalog, "books/1.txt": "One.", "patterns.txt": "1na"}
    )
    root = str(tmp_path)
    store_root = str(tmp_path / "store")
    output_root = str(tmp_path / "out")
    outcomes = store.publish_from_catalog(
        spark, root, store_root, null_value=tsv.LEGACY_NULL
    )
    assert_same_rows(
        outcomes.select("id", "author", "outcome"),
        [(1, None, "uploaded"), (2, None, "no_file")],
    )
    assert (
        scoring.score_corpus(
            spark, store_root, output_root, null_value=tsv.LEGACY_NULL
        ).count()
        == 1
    )
    assert_same_rows(
        results.read_results(spark, output_root).catalog.select("author"), [(None,)] * 2
    )
    with settings(spark, {tsv.NULL_VALUE_SETTING: tsv.LEGACY_NULL}):
        assert_same_rows(
            Archive(spark, root).read("raw_catalog")["author", "author_wiki"],
            [(None, None)] * 2,
        )


def test_store_rejects_circular_lineage(spark, handmade, tmp_path):
    Archive(spark, handmade).store(f"{tmp_path}/first")
    Archive(spark, f"{tmp_path}/first").store(f"{tmp_path}/second")
    with pytest.raises(ValueError, match="was made from"):
        Archive(spark, f"{tmp_path}/second").store(f"{tmp_path}/first")
