"""Compare each job that can be expressed in SQL against its reference query run in DuckDB."""

import pytest

from shelfgrade.plans import (
    catalog,
    catalog_sql,
    formulas,
    formulas_sql,
    intake,
    intake_sql,
    mirror,
    mirror_sql,
    passages,
    passages_sql,
    recommendations,
    recommendations_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    store,
    store_sql,
    vocabulary,
    vocabulary_sql,
)
from shelfgrade.streaming import matching, publishing, results_sql, scores, totals
from tests.support.tables import assert_same_rows, run_sql

SQL_BY_JOB = {
    intake.check_inputs: intake_sql.CHECK_INPUTS,
    mirror.plan_mirror_sync: mirror_sql.PLAN_MIRROR_SYNC,
    mirror.plan_transfer_batches: mirror_sql.PLAN_TRANSFER_BATCHES,
    mirror.apply_mirror_sync: mirror_sql.APPLY_MIRROR_SYNC,
    mirror.folder_usage: mirror_sql.FOLDER_USAGE,
    mirror.encoding_audit: mirror_sql.ENCODING_AUDIT,
    catalog.publish_catalog: catalog_sql.PUBLISH_CATALOG,
    catalog.english_catalog: catalog_sql.ENGLISH_CATALOG,
    catalog.read_catalog_tsv: catalog_sql.READ_CATALOG_TSV,
    catalog.append_catalog: catalog_sql.APPEND_CATALOG,
    catalog.upsert_catalog: catalog_sql.UPSERT_CATALOG,
    catalog.catalog_history: catalog_sql.CATALOG_HISTORY,
    catalog.resolve_authors: catalog_sql.RESOLVE_AUTHORS,
    store.prune_store: store_sql.PRUNE_STORE,
    store.compact_store: store_sql.COMPACT_STORE,
    store.pack_texts_by_language: store_sql.PACK_TEXTS_BY_LANGUAGE,
    store.catalog_text_audit: store_sql.CATALOG_TEXT_AUDIT,
    store.duplicate_copies: store_sql.DUPLICATE_COPIES,
    scoring.score_corpus: scoring_sql.SCORE_CORPUS,
    scoring.score_mini_catalog: scoring_sql.SCORE_MINI_CATALOG,
    scoring.rescore_changed_books: scoring_sql.RESCORE_CHANGED_BOOKS,
    scoring.revision_score_drift: scoring_sql.REVISION_SCORE_DRIFT,
    scoring.join_text_counts: scoring_sql.JOIN_TEXT_COUNTS,
    scoring.score_documents: scoring_sql.SCORE_DOCUMENTS,
    scoring.score_standard_flesch: scoring_sql.SCORE_STANDARD_FLESCH,
    scoring.compare_syllable_methods: scoring_sql.COMPARE_SYLLABLE_METHODS,
    passages.split_sentences: passages_sql.SPLIT_SENTENCES,
    passages.score_book_bodies: passages_sql.SCORE_BOOK_BODIES,
    passages.chapter_readability: passages_sql.CHAPTER_READABILITY,
    passages.hardest_passages: passages_sql.HARDEST_PASSAGES,
    passages.sentence_length_profile: passages_sql.SENTENCE_LENGTH_PROFILE,
    vocabulary.text_word_counts: vocabulary_sql.TEXT_WORD_COUNTS,
    vocabulary.word_syllables: vocabulary_sql.WORD_SYLLABLES,
    vocabulary.pattern_usage: vocabulary_sql.PATTERN_USAGE,
    vocabulary.propose_hyphen_exceptions: vocabulary_sql.PROPOSE_HYPHEN_EXCEPTIONS,
    vocabulary.word_frequencies: vocabulary_sql.WORD_FREQUENCIES,
    vocabulary.hard_word_glossary: vocabulary_sql.HARD_WORD_GLOSSARY,
    vocabulary.approx_frequent_words: vocabulary_sql.FREQUENT_WORDS,
    formulas.readability_indices: formulas_sql.READABILITY_INDICES,
    formulas.compare_formulas_with_teachers: formulas_sql.COMPARE_FORMULAS_WITH_TEACHERS,
    formulas.vocabulary_load: formulas_sql.VOCABULARY_LOAD,
    reports.book_report: reports_sql.BOOK_REPORT,
    reports.corpus_totals: reports_sql.CORPUS_TOTALS,
    reports.language_totals: reports_sql.LANGUAGE_TOTALS,
    reports.weekly_corpus_growth: reports_sql.WEEKLY_CORPUS_GROWTH,
    reports.easiest_hardest_books: reports_sql.EASIEST_HARDEST_BOOKS,
    reports.difficulty_bands: reports_sql.DIFFICULTY_BANDS,
    reports.difficulty_ranks: reports_sql.DIFFICULTY_RANKS,
    reports.author_readability: reports_sql.AUTHOR_READABILITY,
    reports.score_works: reports_sql.SCORE_WORKS,
    reports.score_outliers: reports_sql.SCORE_OUTLIERS,
    reports.header_title_check: reports_sql.HEADER_TITLE_CHECK,
    reports.group_editions: reports_sql.GROUP_EDITIONS,
    recommendations.recommend_by_grade: recommendations_sql.RECOMMEND_BY_GRADE,
    recommendations.next_harder_books: recommendations_sql.NEXT_HARDER_BOOKS,
    recommendations.reading_ladders: recommendations_sql.READING_LADDERS,
    scores.stream_refresh_scores: scoring_sql.SCORE_CORPUS,
    scores.stream_latest_scores: results_sql.LATEST_SCORES,
    publishing.stream_publish_texts: results_sql.PUBLISHED_TEXTS,
    totals.stream_weekly_intake: results_sql.WEEKLY_INTAKE,
    totals.stream_language_totals: results_sql.LANGUAGE_TOTALS,
    matching.stream_match_catalog: results_sql.CATALOG_MATCHES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, archive, job):
    expected = run_sql(archive, SQL_BY_JOB[job])
    result = job(spark, archive)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
