"""Tests that physical plans avoid unnecessary scans, shuffles and UDF calls at scale."""

import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from shelfgrade.operators.passages import score_bodies
from shelfgrade.operators.scoring import score_texts
from shelfgrade.operators.syllables import VowelGroups
from shelfgrade.plans import (
    cataloguing,
    formulas,
    learning,
    metadata,
    mirror,
    passages,
    recommendations,
    reports,
    scoring,
    store,
    vocabulary,
)
from shelfgrade.plans.corpus import Corpus
from shelfgrade.sources import folders, storage
from shelfgrade.sources.archive import BATCH_BYTES_SETTING
from shelfgrade.streaming.scores import stream_refresh_scores
from shelfgrade.streaming.totals import stream_weekly_intake
from tests.support.odd_archive import TABLES
from tests.support.tables import SCALES, settings, write_archive


@pytest.fixture
def nodes(large_scale, monkeypatch, capsys):
    """Return a function that lists the physical plan nodes of a given type under large-scale settings."""
    monkeypatch.setattr(storage, "spread", lambda df: df)

    def find_nodes(df, node_type: str) -> list[str]:
        df.explain("formatted")
        return re.findall(
            rf"(?m)^\(\d+\) {node_type}\b.*(?:\n.+)*", capsys.readouterr().out
        )

    return find_nodes


@pytest.mark.parametrize(
    "job",
    [
        reports.corpus_totals,
        reports.score_works,
        scoring.score_standard_flesch,
        scoring.compare_syllable_methods,
        passages.chapter_readability,
        passages.hardest_passages,
        passages.sampled_readability,
        passages.score_book_bodies,
        formulas.readability_indices,
    ],
    ids=lambda job: job.__name__,
)
def test_texts_are_read_once_hyphenated_once_and_never_shuffled(
    spark, handmade, nodes, job
):
    result_df = job(spark, handmade)
    assert sum("text#" in scan for scan in nodes(result_df, "Scan")) == 1
    assert "".join(nodes(result_df, "ArrowEvalPython")).count("count_pieces") == 1
    exchanges = nodes(result_df, "Exchange")
    assert exchanges and not any(
        re.search(r"\b(text|pieces|tokens)#", node) for node in exchanges
    )
    assert all("_mask#" in node for node in nodes(result_df, "BroadcastExchange"))


@pytest.fixture
def plans_run(spark, monkeypatch, capsys):
    """Return a function that runs a job and captures the plan nodes of its result, checkpoints and writes."""
    monkeypatch.setattr(storage, "spread", lambda df: df)
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain("formatted") or checkpoint(df)
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: df.explain("formatted") or write.fget(df)),
    )

    def capture_plan_nodes(job, root: str, scale: str) -> list[str]:
        with settings(spark, SCALES[scale]):
            job(spark, root).explain("formatted")
        return re.findall(r"(?m)^\(\d+\) (\w.*(?:\n.+)*)", capsys.readouterr().out)

    return capture_plan_nodes


def find_text_exchanges(plan_nodes: list[str]) -> list[str]:
    return [
        node
        for node in plan_nodes
        if re.match(r"(?s)Exchange.*\b(text|lines?|parts|body|rdf_xml)#", node)
    ]


@pytest.mark.parametrize("scale", ["small", "large"])
@pytest.mark.parametrize(
    ("job", "most_scans"),
    [
        (scoring.score_corpus, 1),
        (vocabulary.word_frequencies, 2),
        (vocabulary.hard_word_glossary, 1),
        (vocabulary.pattern_usage, 2),
        (vocabulary.propose_hyphen_exceptions, 2),
        (formulas.find_abbreviations, 2),
        (recommendations.similar_books_at_level, 1),
        (learning.find_unmarked_licence, 4),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_selected_texts_have_bounded_scans_and_no_shuffle(
    handmade, plans_run, job, most_scans, scale
):
    plan_nodes = plans_run(job, handmade, scale)
    scans = [node for node in plan_nodes if node.startswith("Scan") and "text#" in node]
    assert 1 <= sum("IsNull(text)" not in scan for scan in scans) <= most_scans
    assert not find_text_exchanges(plan_nodes)


@pytest.mark.parametrize("scale", ["small", "large"])
@pytest.mark.parametrize(
    "job",
    [
        store.publish_texts,
        store.compact_store,
        scoring.rescore_changed_books,
        metadata.unpack_metadata_feed,
    ],
    ids=lambda job: job.__name__,
)
def test_copy_and_merge_jobs_do_not_shuffle_text(handmade, plans_run, job, scale):
    assert not find_text_exchanges(plans_run(job, handmade, scale))


def find_table_scans(plan_nodes: list[str], table_name: str) -> list[str]:
    return [
        node
        for node in plan_nodes
        if node.startswith("Scan") and f"/{table_name}]" in node
    ]


@pytest.mark.parametrize("scale", SCALES)
def test_score_live_store_scans_catalog_and_null_texts_once(handmade, plans_run, scale):
    plan_nodes = plans_run(scoring.score_live_store, handmade, scale)
    assert (
        len(find_table_scans(plan_nodes, "catalog.tsv"))
        == len(find_table_scans(plan_nodes, "catalog"))
        == 1
    )
    assert (
        sum(
            "IsNull(text)" in scan
            for scan in find_table_scans(plan_nodes, "book_texts.parquet")
        )
        == 1
    )


def test_republish_scans_store_once_for_timestamps_and_once_for_hashes(
    handmade, plans_run, tmp_path
):
    plan_nodes = plans_run(
        partial(store.republish_changed_texts, store_root=str(tmp_path)),
        handmade,
        "small",
    )
    assert len(find_table_scans(plan_nodes, "book_texts.parquet")) == 2


# Building a row mask requires an extra scan to read the row IDs.
@pytest.mark.parametrize(("scale", "passes"), [("small", 2), ("large", 3)])
def test_score_stream_reuses_catalog_and_batch_keys(
    spark, plans_run, tmp_path, scale, passes
):
    root = write_archive(
        tmp_path / "in",
        **{name: TABLES[name] for name in ("raw_catalog", "hyphen_patterns")},
    )
    for batch_index in range(3):
        write_archive(tmp_path / "in", book_texts=TABLES["book_texts"][batch_index::3])
    job = partial(stream_refresh_scores, output_root=str(tmp_path / "out"))
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        plan_nodes = plans_run(job, root, scale)
    assert (
        sum(
            node.startswith("Scan ExistingRDD") and " text#" in node
            for node in plan_nodes
        )
        == 3 * passes
    )
    # One scan is shared by all micro-batches; the other is for the result tables.
    assert len(find_table_scans(plan_nodes, "raw_catalog.parquet")) == 2
    assert not find_table_scans(plans_run(job, root, scale), "raw_catalog.parquet")


@pytest.mark.parametrize("scale", SCALES)
def test_packing_shuffles_texts_once(handmade, plans_run, scale):
    assert (
        len(
            find_text_exchanges(
                plans_run(store.pack_texts_by_language, handmade, scale)
            )
        )
        == 1
    )


def test_scoring_text_table_does_not_shuffle(spark, handmade, nodes):
    corpus = Corpus(spark, handmade)
    assert not nodes(
        score_bodies(corpus.read("book_texts"), corpus.syllables), "Exchange"
    )
    assert not nodes(
        score_texts(corpus.read("book_texts"), VowelGroups()), r"(?:Exchange|\w+Python)"
    )
    assert not nodes(vocabulary.text_word_counts(spark, handmade), "Exchange")


@pytest.mark.parametrize(
    "job",
    [metadata.book_records, metadata.hidden_english_books, metadata.creator_directory],
    ids=lambda job: job.__name__,
)
def test_each_metadata_file_is_parsed_once_in_the_jvm(spark, handmade, nodes, job):
    plan = "".join(nodes(job(spark, handmade), r"\w+"))
    assert (
        plan.count("from_xml(StructField(pgterms:ebook") == 1 and "Python" not in plan
    )


@pytest.mark.parametrize(
    "job",
    [vocabulary.text_word_counts, formulas.readability_indices],
    ids=lambda job: job.__name__,
)
def test_counting_udf_runs_once_per_text(spark, handmade, nodes, job):
    assert "".join(nodes(job(spark, handmade), "ArrowEvalPython")).count("_tally_") == 1


def test_listings_do_not_read_file_contents(spark, handmade, nodes):
    listings = (
        mirror.plan_mirror_sync(spark, handmade),
        cataloguing.catalog_funnel(spark, handmade),
        folders.list_files(spark, handmade).filter(col("length") > 0),
    )
    for listing_df in listings:
        scans = nodes(listing_df, "Scan")
        assert scans and not any("content" in scan for scan in scans)


@pytest.mark.parametrize(
    "job",
    [reports.easiest_hardest_books, recommendations.recommend_by_grade],
    ids=lambda job: job.__name__,
)
def test_top_n_applies_partial_limit_before_shuffle(spark, handmade, nodes, job):
    assert any(
        "Partial" in node for node in nodes(job(spark, handmade), "WindowGroupLimit")
    )


def test_stream_uses_rocksdb_state_store_and_restores_session_config(
    spark, handmade, tmp_path
):
    original_conf = spark.conf.getAll
    stream_weekly_intake(spark, handmade, str(tmp_path))
    assert (
        "RocksDB"
        in Path(tmp_path, "streams/weekly_intake/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.getAll == original_conf
