"""Expected results of the body, chapter, passage and sentence jobs, in DuckDB SQL."""

from shelfgrade.plans.corpus_sql import (
    ENGLISH_BOOKS,
    GRADE_LEVEL,
    NON_WHITESPACE,
    SCORED_BOOKS,
    SCORES,
    split_sentences_sql,
    trim_sql,
    with_scores,
)

SPLIT_SENTENCES = f"""
    SELECT object_key, sentence_no, text AS sentence
    FROM ({split_sentences_sql("FROM book_texts", "object_key")})"""

_BODY_LINES = "lines[coalesce(start_line, 0) + 1 : coalesce(end_line - 1, len(lines))]"
BODIES = rf"""
    WITH started AS (
        SELECT book_id, string_split(text, chr(10)) AS lines, list_position(
            [regexp_matches(line, '^\*\*\* *START OF') FOR line IN lines], true) AS start_line
        FROM ({ENGLISH_BOOKS})),
    ended AS (
        SELECT *, list_position([
            regexp_matches(line, '^\*\*\* *END OF') AND i > coalesce(start_line, 0)
            FOR line, i IN lines], true) AS end_line
        FROM started)
    SELECT book_id, CASE
            WHEN start_line > 0 AND end_line > 0 THEN 'both'
            WHEN start_line > 0 THEN 'start'
            WHEN end_line > 0 THEN 'end'
            ELSE 'none' END AS markers,
        {trim_sql(f"array_to_string({_BODY_LINES}, chr(10))")} AS text
    FROM ended"""

SCORE_BOOK_BODIES = f"""
    SELECT book_id, markers, {SCORES}, full_grade_level
    FROM ({with_scores(BODIES)})
    JOIN (SELECT book_id, grade_level AS full_grade_level FROM ({SCORED_BOOKS})) USING (book_id)"""

_CHAPTERS = rf"""
    WITH body_lines AS (
        SELECT book_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT book_id, string_split(text, chr(10)) AS lines FROM ({BODIES}))),
    headed AS (
        SELECT *, regexp_full_match(line, 'CHAPTER [IVXLCDM]+\.\r?') AS is_heading,
            count(*) FILTER (is_heading) OVER (PARTITION BY book_id ORDER BY line_no) AS chapter_no
        FROM body_lines)
    SELECT book_id, chapter_no,
        {trim_sql("string_agg(if(is_heading, '', line), chr(10) ORDER BY line_no)")} AS text
    FROM headed WHERE chapter_no > 0 GROUP BY book_id, chapter_no"""

CHAPTER_READABILITY = (
    f"SELECT book_id, chapter_no, {SCORES} FROM ({with_scores(_CHAPTERS)})"
)

_BOOK_SENTENCES = split_sentences_sql(ENGLISH_BOOKS, "book_id")

HARDEST_PASSAGES = f"""
    SELECT *, {GRADE_LEVEL} AS grade_level
    FROM (
        SELECT book_id, sentence_no AS first_sentence, count(*) OVER passage AS sentence_count,
            sum(word_count) OVER passage::BIGINT AS word_count,
            sum(syllables_count) OVER passage::BIGINT AS syllables_count
        FROM ({with_scores(_BOOK_SENTENCES)})
        WINDOW passage AS (
            PARTITION BY book_id ORDER BY sentence_no ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING))
    WHERE sentence_count = 10 OR first_sentence = 1
    QUALIFY 1 = row_number() OVER (PARTITION BY book_id ORDER BY grade_level DESC, first_sentence)"""

SENTENCE_LENGTHS = f"""
    SELECT book_id, len(regexp_extract_all(text, '{NON_WHITESPACE}+')) AS words
    FROM ({_BOOK_SENTENCES}) WHERE words > 0"""

SENTENCE_LENGTH_PROFILE = f"""
    SELECT book_id, count(*) AS sentences, avg(words) AS mean_words,
        list(words ORDER BY words)[(count(*) + 1) // 2] AS median_words,
        list(words ORDER BY words)[(9 * count(*) + 9) // 10] AS p90_words,
        max(words) AS max_words, count(*) FILTER (words > 30) AS long_sentences
    FROM ({SENTENCE_LENGTHS}) GROUP BY book_id"""
