"""Tests for job outputs, idempotent reruns and recovery from interrupted runs."""

import pytest

from shelfgrade.operators.syllables import Hyphenator
from shelfgrade.plans import (
    catalog,
    catalog_sql,
    cataloguing,
    metadata,
    mirror,
    reports,
    retention,
    scoring,
    store,
    weekly,
)
from shelfgrade.plans.corpus import SYLLABLES_SETTING
from shelfgrade.sources import results, tsv
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.versioned import VersionedTable
from tests.support.builders import (
    bundle,
    language,
    rdf,
    record_path,
    title,
    write_files,
)
from tests.support.faults import stop_at_marker
from tests.support.odd_archive import TABLES
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    run_sql,
    settings,
    write_archive,
)


@pytest.fixture
def folders(tmp_path) -> str:
    """Create an archive containing only raw files and return its root path."""
    files = {
        "books/1/1.txt": "A nation. Hyphenation!",
        "books/1/old/1.txt": "Older.",
        "books/1/1-8.txt": b"caf\xe9",
        "books/x y/2.txt": "Table",
        "books/3.txt": "Bonjour.",
        f"metadata/{record_path(1)}": rdf(
            1, title('One\t"line"\nmore'), language("en")
        ),
        f"metadata/{record_path(3)}": rdf(3, title("Trois"), language("fr")),
        "feeds/latest.zip": bundle(
            (record_path(2), rdf(2, title("Two"), language("en")))
        ),
        "patterns.txt": "hy3ph he2n hena4 hen5at 1na n2at 1tio 2io o2n",
        "exceptions.txt": "ta-ble",
    }
    write_files(tmp_path / "in", files)
    return str(tmp_path / "in")


def test_raw_files_are_catalogued_and_scored(spark, folders, tmp_path):
    raw_catalog_df = cataloguing.build_catalog(spark, folders, folders)
    assert_same_rows(
        tsv.read_catalog_tsv(spark, f"{folders}/catalog_mini.tsv"), raw_catalog_df
    )
    expected_rejects = [
        ("./data/books/1/1-8.txt", None, "variant_file"),
        ("./data/books/x y/2.txt", 2, "missing_metadata"),
    ]
    assert_same_rows(spark.read.parquet(f"{folders}/rejects"), expected_rejects)
    scoring.score_corpus(spark, folders, str(tmp_path / "out"))
    results.register_result_views(spark, str(tmp_path / "out"))
    report_df = spark.sql(
        """
        SELECT book_title, sentence_count, word_count, syllables_count
        FROM reading_difficulty JOIN scored_copies USING (id) JOIN catalog USING (location)"""
    )
    assert_same_rows(report_df, [('One\t"line"\nmore', 2, 3, 6)])


def test_weekly_refresh_reads_raw_archive_and_ingests_new_files(
    spark, folders, tmp_path
):
    def run_refresh():
        scores_df = weekly.weekly_refresh(
            spark, folders, str(tmp_path / "store"), str(tmp_path / "out")
        )
        return scores_df.select("id", "syllables_count")

    assert_same_rows(run_refresh(), [("1", 6), ("2", 2)])
    write_files(
        tmp_path / "in",
        {"books/2.txt": "A better copy", "books/1/1.txt": "Never republished"},
    )
    assert_same_rows(run_refresh(), [("1", 6), ("2", 3)])


def test_weekly_refresh_scores_only_new_texts_unless_patterns_change(
    spark, folders, tmp_path, monkeypatch
):
    original_count = Hyphenator.count
    counted_texts = []

    def count_spy(self, df, source, target):
        counted_texts.append(sorted(row[source] for row in df.collect()))
        return original_count(self, df, source, target)

    def run_refresh(files):
        write_files(tmp_path / "in", files)
        scores_df = weekly.weekly_refresh(
            spark, folders, str(tmp_path / "store"), str(tmp_path / "out")
        )
        return (
            dict(scores_df.select("id", "syllables_count").collect()),
            counted_texts.pop(),
        )

    monkeypatch.setattr(Hyphenator, "count", count_spy)
    first_text = "A nation. Hyphenation!"
    assert run_refresh({}) == ({"1": 6, "2": 2}, [first_text, "Table"])
    assert run_refresh({"books/2.txt": "A table"}) == ({"1": 6, "2": 3}, ["A table"])
    assert run_refresh({"exceptions.txt": "t-a-b-l-e"}) == (
        {"1": 6, "2": 6},
        [first_text, "A table"],
    )
    summary_df = spark.read.parquet(str(tmp_path / "out/runs/2/summary"))
    assert_same_rows(
        summary_df, [("reading_difficulty", None, 2), ("rejects", "variant_file", 1)]
    )


def test_weekly_refresh_resumes_without_duplicate_writes(spark, handmade, tmp_path):
    store_root = tmp_path / "store"
    output_root = tmp_path / "out"

    def run_refresh():
        return collect_rows(
            weekly.weekly_refresh(spark, handmade, str(store_root), str(output_root))
        )

    def list_committed_files():
        return {
            *(output_root / "metadata_tree").rglob("*"),
            *(store_root / "catalog.tsv").iterdir(),
        }

    with stop_at_marker("runs/0/texts"):
        run_refresh()
    files_before = list_committed_files()
    resumed_rows = run_refresh()
    assert list_committed_files() == files_before
    assert_same_rows(run_refresh(), resumed_rows)
    assert list_committed_files() != files_before
    keys_df = Archive(spark, handmade).store(str(store_root)).keys()
    assert keys_df.count() == keys_df.distinct().count() > len(TABLES["book_texts"])
    unreadable_df = spark.read.parquet(str(output_root / "unreadable_bundles")).dropna()
    assert_same_rows(
        unreadable_df.select("archive_path"), [("cut.zip",), ("cut-tar.zip",)]
    )


def test_bundles_can_be_deleted_after_unpacking(spark, handmade, tmp_path):
    for run_index, bundles in enumerate(
        [TABLES["feed_archives"][:2], TABLES["feed_archives"][1:]]
    ):
        root = write_archive(
            tmp_path / str(run_index),
            rdf_files=TABLES["rdf_files"],
            feed_archives=bundles,
        )
        metadata_df = metadata.unpack_metadata_feed(spark, root, str(tmp_path / "out"))
    assert_same_rows(metadata_df, metadata.unpack_metadata_feed(spark, handmade))


def test_missing_metadata_raises_instead_of_emptying_catalog(spark, tmp_path):
    root = write_archive(tmp_path, mirror_files=TABLES["mirror_files"])
    with pytest.raises(FileNotFoundError, match="rdf_files"):
        weekly.weekly_refresh(spark, root)


def test_publish_catalog_rejects_overwriting_its_source(spark, handmade, tmp_path):
    published_df = catalog.publish_catalog(spark, handmade, str(tmp_path))
    with pytest.raises(ValueError, match="over itself"):
        catalog.publish_catalog(spark, str(tmp_path), f"{tmp_path}/")
    assert published_df.count() == len(TABLES["raw_catalog"])


def test_scoring_is_idempotent_and_reports_missing_texts(spark, handmade, tmp_path):
    first_run_rows = collect_rows(scoring.score_corpus(spark, handmade, str(tmp_path)))
    scoring.score_corpus(spark, handmade, str(tmp_path))
    scoring.score_mini_catalog(spark, handmade, str(tmp_path))
    catalog_df, scores_df = results.read_results(spark, str(tmp_path))
    assert_same_rows(scores_df, first_run_rows)
    assert_same_rows(catalog_df, run_sql(handmade, catalog_sql.ENGLISH_CATALOG))
    missing_df = spark.read.parquet(str(tmp_path / "missing_texts")).select(
        "book_id", "reason"
    )
    expected = [
        ("2", "null_text"),
        ("18", "not_stored"),
        ("19", "no_store_key"),
        ("26", "no_store_key"),
    ]
    assert_same_rows(missing_df, expected)


def test_registered_tables_refresh_on_rerun_and_reject_different_root(
    spark, handmade, tmp_path
):
    spark.sql(f"CREATE DATABASE shelves LOCATION '{tmp_path}/database'")
    for _ in range(2):
        report_df = reports.book_report(
            spark, handmade, str(tmp_path / "out"), database="shelves"
        )
        assert (
            spark.table("shelves.reading_difficulty").count() == report_df.count() > 0
        )
    with pytest.raises(ValueError, match="exists already"):
        reports.book_report(
            spark, handmade, str(tmp_path / "elsewhere"), database="shelves"
        )


def test_reports_can_read_saved_results(spark, handmade, tmp_path):
    scoring.score_corpus(spark, handmade, str(tmp_path))
    assert_same_rows(
        reports.score_works(spark, str(tmp_path)), reports.score_works(spark, handmade)
    )


def test_vowel_groups_replace_patterns_only_when_configured(spark, tmp_path):
    root = write_archive(
        tmp_path, raw_catalog=TABLES["raw_catalog"], book_texts=TABLES["book_texts"]
    )
    with pytest.raises(FileNotFoundError, match="no hyphenation patterns"):
        scoring.score_corpus(spark, root)
    with settings(spark, {SYLLABLES_SETTING: "vowel_groups"}):
        assert (
            scoring.score_corpus(spark, root)
            .filter("id = '-5'")
            .first()
            .syllables_count
            == 12 * 2 + 1
        )


def test_incomplete_results_are_rejected_until_rerun(spark, handmade, tmp_path):
    (tmp_path / "reading_difficulty" / "_temporary").mkdir(parents=True)
    for _ in range(2):
        with pytest.raises(results.IncompleteResultsError):
            reports.corpus_totals(spark, str(tmp_path))
        book_count = scoring.score_corpus(spark, handmade, str(tmp_path)).count()
        catalog.english_catalog(spark, handmade, str(tmp_path))
        assert reports.corpus_totals(spark, str(tmp_path)).first().books == book_count
        with stop_at_marker("_RESULTS"):
            scoring.score_corpus(spark, handmade, str(tmp_path))


def test_reports_do_not_modify_weekly_results(spark, handmade, tmp_path):
    def get_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    scores = weekly.weekly_refresh(spark, handmade, output_root=str(tmp_path)).collect()
    mtimes_before = get_mtimes()
    word_counts = [row.word_count for row in scores]
    assert reports.book_report(spark, str(tmp_path)).count() == len(scores)
    assert reports.book_report(spark, handmade, str(tmp_path)).count() == len(scores)
    total_df = reports.expose_results(
        spark, str(tmp_path), "SELECT sum(word_count) FROM reading_difficulty"
    )
    assert total_df.first()[0] == sum(word_counts)
    column_stats = {
        row[:2]: row[2:]
        for row in reports.expose_results(spark, str(tmp_path)).collect()
    }
    assert (
        len(column_stats) == 11
        and column_stats["reading_difficulty", "grade_level"][4] is None
    )
    expected_stats = (
        len(word_counts),
        0,
        len(set(word_counts)),
        min(word_counts),
        max(word_counts),
    )
    assert column_stats["reading_difficulty", "word_count"] == (
        3,
        "bigint",
        *expected_stats,
    )
    assert column_stats["catalog", "language"][3:] == (0, 1, None, None)
    assert get_mtimes() == mtimes_before


def test_weekly_refresh_unpacks_and_parses_incrementally(
    spark, folders, tmp_path, monkeypatch
):
    captured = {}

    def spy_on(module, func_name: str, column: str) -> None:
        original_func = getattr(module, func_name)

        def spy(df, **kwargs):
            captured[column] = sorted(row[0] for row in df.select(column).collect())
            return original_func(df, **kwargs)

        monkeypatch.setattr(module, func_name, spy)

    def run_refresh(files):
        write_files(tmp_path / "in", files)
        scores_df = weekly.weekly_refresh(
            spark, folders, output_root=str(tmp_path / "out")
        )
        return (
            sorted(row.id for row in scores_df.collect()),
            captured["archive_path"],
            captured["path"],
        )

    spy_on(metadata, "expand_archives", "archive_path")
    spy_on(weekly, "book_records", "path")
    assert run_refresh({}) == (
        ["1", "2"],
        ["latest.zip"],
        [*map(record_path, (1, 2, 3))],
    )
    assert run_refresh({}) == (["1", "2"], [], [])
    changed_files = {
        "feeds/next.zip": bundle(
            (record_path(2), rdf(2, title("Deux"), language("fr")))
        ),
        f"metadata/{record_path(3)}": rdf(3, title("Three"), language("en")),
    }
    assert run_refresh(changed_files) == (
        ["1", "3"],
        ["next.zip"],
        [*map(record_path, (2, 3))],
    )
    with settings(spark, {retention.RETAINED_VERSIONS_SETTING: "2"}):
        (expired,) = retention.expired_versions(spark, str(tmp_path / "out")).collect()
    assert expired.version == 0 and "scored_texts" in expired.table


def test_deleted_standalone_rdf_file_is_removed_and_can_be_restored(spark, tmp_path):
    files = [("a", "first"), ("b", None)]
    for run_index, current_files in enumerate(
        [files, files[:1], [("a", "second"), files[1]]]
    ):
        root = write_archive(tmp_path / str(run_index), rdf_files=current_files)
        metadata_df = metadata.unpack_metadata_feed(spark, root, str(tmp_path / "out"))
        assert_same_rows(metadata_df.drop("archive_path"), current_files)


def test_unknown_mode_is_rejected(spark, handmade):
    with pytest.raises(ValueError, match="mode"):
        scoring.score_corpus(spark, handmade, mode="quick")


def test_publish_texts_uploads_nothing_on_rerun(spark, handmade, tmp_path):
    first_run, second_run = (
        sorted(store.publish_texts(spark, handmade, str(tmp_path)).collect())
        for _ in range(2)
    )
    assert {row.outcome for row in first_run} == {"exists", "uploaded", "unreadable"}
    assert {row.outcome for row in second_run} == {"exists", "unreadable"}
    assert [row.text_sha256 for row in first_run] == [
        row.text_sha256 for row in second_run
    ]


def test_republish_replaces_only_stale_texts_and_is_idempotent(
    spark, handmade, tmp_path
):
    text_store = Archive(spark, handmade).store(str(tmp_path))
    before_df = text_store.read()
    replaced_df = store.republish_changed_texts(spark, handmade, str(tmp_path)).filter(
        "outcome = 'replaced'"
    )
    stale_paths = ("1/old/1.txt", "2/2.txt", "10.txt", "14.txt", "30/old/13/30.txt")
    assert_same_rows(
        replaced_df.select("object_key"),
        [(f"corpus/data/books/{path}",) for path in stale_paths],
    )
    assert text_store.read().count() == before_df.count()
    changed_df = (
        text_store.read()
        .exceptAll(before_df)
        .selectExpr("object_key", "sha2(text, 256)")
    )
    assert_same_rows(changed_df, replaced_df.select("object_key", "new_sha256"))
    rerun_df = store.republish_changed_texts(spark, handmade, str(tmp_path))
    assert_same_rows(rerun_df.select("outcome"), [("same_text",)])


def test_compaction_keeps_latest_texts_and_rejects_existing_output(
    spark, handmade, tmp_path
):
    store_root = str(tmp_path / "store")
    output_root = str(tmp_path / "out")
    store.publish_texts(spark, handmade, store_root)
    store.republish_changed_texts(spark, handmade, store_root)
    store.compact_store(spark, handmade, store_root, output_root)
    compacted_df = Archive(spark, output_root).read("book_texts")
    assert_same_rows(
        compacted_df,
        Archive(spark, handmade).store(store_root).read().select(*compacted_df.columns),
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        store.compact_store(spark, handmade, store_root, handmade)


def test_packing_partitions_output_by_language(spark, handmade, tmp_path):
    packed_df = store.pack_texts_by_language(spark, handmade, str(tmp_path))
    assert (
        len(list(tmp_path.glob("packed_texts/language=*")))
        == packed_df.select("language").distinct().count()
    )
    assert len(list(tmp_path.glob("packed_texts/language=en/*.parquet"))) == 1


def test_mirror_sync_is_idempotent(spark, handmade, tmp_path):
    with stop_at_marker("manifest/v00000001"):
        mirror.apply_mirror_sync(spark, handmade, str(tmp_path))
    first_df, second_df = (
        mirror.apply_mirror_sync(spark, handmade, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df.drop("change"), first_df.drop("change"))
    assert {row.change for row in first_df.collect()} == {
        "added",
        "updated",
        "unchanged",
    }
    assert {row.change for row in second_df.collect()} == {"unchanged"}


def test_upsert_handles_out_of_order_and_duplicate_batches(spark, handmade, tmp_path):
    batches = sorted(TABLES["catalog_batches"], key=lambda row: row[1::-1])
    for run_index, files in enumerate([batches[3:], batches[:5]]):
        root = write_archive(
            tmp_path / str(run_index),
            raw_catalog=TABLES["raw_catalog"],
            catalog_batches=files,
        )
        merged_df = catalog.upsert_catalog(spark, root, str(tmp_path / "out"))
    expected = run_sql(handmade, catalog_sql.UPSERT_CATALOG)
    assert_same_rows(merged_df, expected)


def test_upsert_recovers_from_interruption_and_ingests_new_base_rows(spark, tmp_path):
    root = write_archive(
        tmp_path,
        raw_catalog=TABLES["raw_catalog"][::2],
        catalog_batches=TABLES["catalog_batches"],
    )
    with stop_at_marker("current_catalog/v00000001", written=True):
        catalog.upsert_catalog(spark, root, f"{root}/out")
    for new_rows in ((), TABLES["raw_catalog"][1::2]):
        write_archive(tmp_path, raw_catalog=new_rows)
        assert_same_rows(
            catalog.upsert_catalog(spark, root, f"{root}/out"),
            run_sql(root, catalog_sql.UPSERT_CATALOG),
        )


def test_rescoring_applies_deletes_and_is_idempotent(spark, handmade, tmp_path):
    first_df, second_df = (
        scoring.rescore_changed_books(spark, handmade, str(tmp_path)) for _ in range(2)
    )
    assert {row.change for row in first_df.collect()} == {
        "inserted",
        "updated",
        "deleted",
        "unchanged",
    }
    assert_same_rows(second_df, first_df)
    table = VersionedTable(
        spark, f"{tmp_path}/rescored/reading_difficulty", results.SCORE_ROWS_SCHEMA
    )
    assert_same_rows(
        table.latest().drop("location"),
        first_df.filter("change != 'deleted'").drop("change"),
    )
