"""Streaming jobs produce the same final table regardless of input batching, ordering or interruptions."""

import shutil

import pytest

from shelfgrade.plans import catalog, reports, reports_sql, scoring, scoring_sql
from shelfgrade.plans.metadata import unpack_metadata_feed
from shelfgrade.sources.archive import BATCH_BYTES_SETTING
from shelfgrade.sources.results import read_results
from shelfgrade.sources.versioned import VersionedTable
from shelfgrade.streaming import (
    matching,
    metadata,
    publishing,
    results_sql,
    scores,
    totals,
)
from tests.support.faults import stop_at_marker
from tests.support.odd_archive import TABLES, DIRTY_STORE, DIRTY_STORE_GAPS
from tests.support.tables import (
    SCALES,
    assert_same_rows,
    collect_rows,
    run_sql,
    settings,
    write_archive,
)

# Maps each job to its streaming source tables and the write in its second batch after which a failure is injected.
STREAMS = {
    scores.stream_refresh_scores: (["book_texts"], "upserts/v00000001"),
    scores.stream_latest_scores: (["text_arrivals"], "upserts/v00000001"),
    publishing.stream_publish_texts: (["text_arrivals"], "replaced/v"),
    totals.stream_weekly_intake: (["text_arrivals"], "weeks/v00000001"),
    totals.stream_language_totals: (["text_arrivals"], "totals/v00000001"),
    metadata.stream_metadata_records: (["feed_archives"], "upserts/v00000001"),
    matching.stream_match_catalog: (
        ["text_arrivals", "catalog_batches"],
        "events/v00000001",
    ),
}


def get_delivery_rows(table: str, delivery_index: int) -> list[tuple]:
    """Return one third of a table's rows. Adjacent rows go to different deliveries, mostly in reverse order."""
    return TABLES[table][2 - delivery_index :: 3]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_incremental_deliveries_with_restart_match_single_delivery(
    spark, handmade, tmp_path, job
):
    source_tables, stop_marker = STREAMS[job]
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    root = write_archive(
        input_dir,
        **{name: rows for name, rows in TABLES.items() if name not in source_tables},
    )
    for delivery_index in range(3):
        write_archive(
            input_dir,
            **{
                table: get_delivery_rows(table, delivery_index)
                for table in source_tables
            },
        )
        if delivery_index == 1:
            with stop_at_marker(stop_marker, written=True):
                job(spark, root, str(output_dir))
        else:
            job(spark, root, str(output_dir))
    output_files = set(output_dir.rglob("*.parquet"))
    assert_same_rows(job(spark, root, str(output_dir)), job(spark, handmade))
    assert set(output_dir.rglob("*.parquet")) == output_files


@pytest.mark.parametrize("first", ["text_arrivals", "catalog_batches"])
def test_catalog_matching_is_independent_of_source_arrival_order(
    spark, handmade, tmp_path, first
):
    source_tables = ("text_arrivals", "catalog_batches")
    for is_first_delivery in (True, False):
        rows = {
            name: TABLES[name] if (name == first) == is_first_delivery else ()
            for name in source_tables
        }
        root = write_archive(tmp_path / "in", **rows)
        result_df = matching.stream_match_catalog(spark, root, str(tmp_path / "out"))
    assert_same_rows(result_df, matching.stream_match_catalog(spark, handmade))


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    root = write_archive(tmp_path / "in", raw_catalog=TABLES["raw_catalog"])
    for delivery_index in range(3):
        write_archive(
            tmp_path / "in",
            text_arrivals=get_delivery_rows("text_arrivals", delivery_index),
        )
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        result_df = totals.stream_language_totals(spark, root, str(tmp_path / "out"))
    assert_same_rows(result_df, run_sql(root, results_sql.LANGUAGE_TOTALS))
    assert len(list(tmp_path.glob("out/streams/language_totals/totals/v*"))) == 3


def test_invalid_arrivals_are_quarantined(spark, handmade, tmp_path):
    scores.stream_latest_scores(spark, handmade, str(tmp_path))
    quarantine_dir = f"{tmp_path}/streams/latest_scores/failed_arrivals"
    quarantine = VersionedTable(
        spark, quarantine_dir, "arrival_id bigint, reason string"
    )
    assert_same_rows(
        quarantine.increments(), [(7, "put_without_text"), (8, "unknown_action")]
    )


def test_streaming_and_batch_jobs_can_share_output_root(spark, handmade, tmp_path):
    jobs = [
        *STREAMS,
        scoring.score_corpus,
        unpack_metadata_feed,
        catalog.read_catalog_tsv,
    ]
    isolated_results = {job: collect_rows(job(spark, handmade)) for job in jobs}
    for job in [*jobs, *STREAMS]:
        assert_same_rows(job(spark, handmade, str(tmp_path)), isolated_results[job])
    assert_same_rows(
        read_results(spark, str(tmp_path)).scores,
        run_sql(handmade, scoring_sql.SCORE_CORPUS),
    )


def test_reports_read_score_stream_output(spark, handmade, tmp_path):
    scores.stream_refresh_scores(spark, handmade, str(tmp_path))
    assert_same_rows(
        reports.book_report(spark, str(tmp_path)),
        run_sql(handmade, reports_sql.BOOK_REPORT),
    )


@pytest.mark.parametrize("scale", SCALES)
def test_scores_delivery_with_null_and_duplicate_keys_after_empty_delivery(
    spark, tmp_path, scale
):
    root = write_archive(tmp_path / "in", **DIRTY_STORE | {"book_texts": ()})
    with settings(spark, SCALES[scale]):
        assert scores.stream_refresh_scores(
            spark, root, str(tmp_path / "out")
        ).isEmpty()
        write_archive(tmp_path / "in", book_texts=DIRTY_STORE["book_texts"])
        books_df = scores.stream_refresh_scores(spark, root, str(tmp_path / "out"))
    assert_same_rows(
        books_df.select("id", "word_count"), [("1", 1), ("2", 2), ("4", 4)]
    )
    missing_texts_df = spark.read.parquet(f"{tmp_path}/out/missing_texts")
    assert_same_rows(missing_texts_df.select("book_id", "reason"), DIRTY_STORE_GAPS)


@pytest.mark.parametrize("lost", ["checkpoint", "file_scores"])
def test_stream_fails_when_table_or_checkpoint_is_missing(
    spark, handmade, tmp_path, lost
):
    scores.stream_latest_scores(spark, handmade, str(tmp_path / "whole"))
    shutil.copytree(
        tmp_path / "whole", tmp_path / "part", ignore=shutil.ignore_patterns(lost)
    )
    with pytest.raises(RuntimeError, match="disagree"):
        scores.stream_latest_scores(spark, handmade, str(tmp_path / "part"))
