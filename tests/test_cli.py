"""Tests for the command-line interface."""

import pytest

from shelfgrade import cli


def test_job_accepts_options_and_saves_result(spark, handmade, tmp_path):
    cli.main(
        ["limit_catalog", handmade, "--limit", "3", "--save", str(tmp_path / "first")]
    )
    assert [
        row.id for row in spark.read.parquet(str(tmp_path / "first")).collect()
    ] == [0, 1, 1]


def test_prints_result_without_save_option(spark, handmade, tmp_path, capsys):
    cli.main(["english_catalog", handmade, "--output-root", str(tmp_path)])
    assert "book_title" in capsys.readouterr().out and (tmp_path / "catalog").is_dir()


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert {"weekly_refresh", "stream_latest_scores"} < set(cli.discover_jobs())
    assert all(name in help_text for name in cli.discover_jobs())


def test_boolean_option_is_parsed_as_flag():
    parser = cli.build_parser()
    job_args = ["similar_books_at_level", "archive"]
    parsed_values = [
        parser.parse_args([*job_args, *flags]).exact
        for flags in ([], ["--exact"], ["--no-exact"])
    ]
    assert parsed_values == [False, True, False]
