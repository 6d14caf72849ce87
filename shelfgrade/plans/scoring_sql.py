"""DuckDB reference queries for the scoring jobs."""

from shelfgrade.plans.corpus_sql import (
    WHITESPACE,
    DISTINCT_PUTS,
    ENGLISH_BOOKS,
    GRADE_LEVEL,
    LATEST_CHANGES,
    READING_EASE,
    SCORED_BOOKS,
    SCORES,
    SENTENCE_COUNT,
    WORD_COUNT,
    english_books_sql,
    trim_sql,
    with_syllables,
    with_scores,
)

_VOWEL_GROUPS = "greatest(1, len(regexp_extract_all(word, '[aeiouyAEIOUY]+')))"

SCORE_CORPUS = f"SELECT book_id::VARCHAR AS id, {SCORES} FROM ({SCORED_BOOKS})"

SCORE_MINI_CATALOG = f"""
    WITH mini AS (FROM raw_catalog ORDER BY id NULLS LAST, _url NULLS LAST, language NULLS LAST LIMIT 20)
    FROM (WITH raw_catalog AS (FROM mini) {SCORE_CORPUS})"""

_CHANGED_STORE = f"""
    WITH winners AS (
        SELECT 'corpus/' || location[3:] AS object_key, action, text
        FROM ({LATEST_CHANGES}) WHERE starts_with(location, './'))
    SELECT object_key, text FROM book_texts ANTI JOIN winners USING (object_key)
    UNION ALL SELECT object_key, text FROM winners WHERE action = 'put'"""

RESCORE_CHANGED_BOOKS = f"""
    SELECT book_id::VARCHAR AS id, CASE
            WHEN old_counts IS NULL THEN 'inserted'
            WHEN word_count IS NULL THEN 'deleted'
            WHEN old_counts <> [sentence_count, word_count, syllables_count] THEN 'updated'
            ELSE 'unchanged' END AS change,
        {SCORES}
    FROM (SELECT book_id, [sentence_count, word_count, syllables_count] AS old_counts
          FROM ({SCORED_BOOKS}))
    FULL JOIN ({with_scores(english_books_sql(_CHANGED_STORE))}) USING (book_id)"""

REVISION_SCORE_DRIFT = f"""
    SELECT arrival_id, location, row_number() OVER revisions AS revision_no, word_count, grade_level,
        lag(word_count) OVER revisions AS previous_word_count,
        lag(grade_level) OVER revisions AS previous_grade_level
    FROM ({with_scores(DISTINCT_PUTS)})
    WINDOW revisions AS (PARTITION BY location ORDER BY modified, arrival_id)"""

JOIN_TEXT_COUNTS = f"""
    SELECT object_key, split_part(name, '.txt', 1) AS id, sentence_count, word_count, syllables_count
    FROM ({with_scores("FROM book_texts WHERE text IS NOT NULL")})"""

SCORE_DOCUMENTS = f"""
    SELECT doc_id, {SENTENCE_COUNT} AS sentence_count, {WORD_COUNT} AS word_count,
        list_sum([{_VOWEL_GROUPS} FOR word IN string_split(text, ' ')])::BIGINT AS syllables_count,
        {GRADE_LEVEL} AS grade_level, {READING_EASE} AS reading_ease
    FROM documents WHERE lang = 'en'"""

_UNWRAPPED_BOOKS = f"""
    SELECT book_id, regexp_replace({trim_sql("text")}, '{WHITESPACE}+', ' ', 'g') AS text
    FROM ({ENGLISH_BOOKS})"""

SCORE_STANDARD_FLESCH = f"""
    SELECT book_id, sentence_count, word_count, syllables_count, grade_level,
        206.835::DOUBLE - 1.015::DOUBLE * word_count / sentence_count
            - 84.6::DOUBLE * syllables_count / word_count AS reading_ease_standard
    FROM ({with_scores(_UNWRAPPED_BOOKS)})"""

_BOOK_TOKENS = (
    f"SELECT book_id, unnest(string_split(text, ' ')) AS word FROM ({ENGLISH_BOOKS})"
)

COMPARE_SYLLABLE_METHODS = f"""
    SELECT book_id, word_count, pattern_syllables, syllables_count AS vowel_syllables,
        differing_tokens, pattern_grade, {GRADE_LEVEL} AS vowel_grade
    FROM (
        SELECT book_id, sentence_count, word_count, syllables_count AS pattern_syllables,
            grade_level AS pattern_grade
        FROM ({SCORED_BOOKS}))
    JOIN (
        SELECT book_id, sum({_VOWEL_GROUPS})::BIGINT AS syllables_count,
            count(*) FILTER (syllables <> {_VOWEL_GROUPS}) AS differing_tokens
        FROM ({with_syllables(_BOOK_TOKENS)}) GROUP BY book_id) USING (book_id)"""
