"""Expected results of the report jobs, in DuckDB SQL."""

from shelfgrade.plans.corpus_sql import (
    WHITESPACE,
    ENGLISH_BOOKS,
    GRADE_LEVEL,
    NON_WHITESPACE,
    READING_EASE,
    SCORED_BOOKS,
    SCORES,
    SENTENCE_COUNT,
    STORE_KEY,
    SUMMED_COUNTS,
    WORD_COUNT,
    trim_sql,
    week_start_sql,
)

BOOK_REPORT = (
    f"SELECT book_id, book_title, author, location, {SCORES} FROM ({SCORED_BOOKS})"
)

CORPUS_TOTALS = f"""
    SELECT books, coalesce(sentence_count, 0) AS sentences, coalesce(word_count, 0) AS words,
        coalesce(syllables_count, 0) AS syllables
    FROM (SELECT count(*) AS books, {SUMMED_COUNTS} FROM ({SCORED_BOOKS}))"""

LANGUAGE_TOTALS = f"""
    SELECT code AS language, count(*) AS books, sum({SENTENCE_COUNT})::BIGINT AS sentences,
        sum({WORD_COUNT})::BIGINT AS words, words / sentences AS words_per_sentence
    FROM (
        SELECT coalesce(language, 'unknown') AS code, text
        FROM raw_catalog JOIN book_texts ON object_key = {STORE_KEY}
        WHERE id IS NOT NULL AND text IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY code, id ORDER BY contains(_url, '/old/'), _url))
    GROUP BY code"""

WEEKLY_CORPUS_GROWTH = f"""
    SELECT week_start, books, words, total_books, word_count AS total_words,
        {GRADE_LEVEL} AS total_grade
    FROM (
        SELECT week_start, books, word_count AS words, sum(books) OVER so_far::BIGINT AS total_books,
            sum(sentence_count) OVER so_far::BIGINT AS sentence_count,
            sum(word_count) OVER so_far::BIGINT AS word_count,
            sum(syllables_count) OVER so_far::BIGINT AS syllables_count
        FROM (
            SELECT {week_start_sql("uploaded_at")} AS week_start, count(*) AS books, {SUMMED_COUNTS}
            FROM ({SCORED_BOOKS}) GROUP BY 1)
        WINDOW so_far AS (ORDER BY week_start))"""

EASIEST_HARDEST_BOOKS = f"""
    SELECT side, place::INT AS place, book_id, book_title, author, word_count, grade_level,
        reading_ease
    FROM (
        SELECT *, unnest(['easiest', 'hardest']) AS side, unnest([from_top, from_bottom]) AS place
        FROM (
            SELECT *, row_number() OVER (ORDER BY reading_ease DESC, book_id) AS from_top,
                row_number() OVER (ORDER BY reading_ease, book_id) AS from_bottom
            FROM ({BOOK_REPORT})))
    WHERE place <= 25"""

DIFFICULTY_BANDS = f"""
    WITH bands(band, low, high) AS (VALUES
        ('very_easy', 90, 'inf'::DOUBLE), ('easy', 80, 90), ('fairly_easy', 70, 80),
        ('standard', 60, 70), ('fairly_difficult', 50, 60), ('difficult', 30, 50),
        ('very_difficult', '-inf'::DOUBLE, 30))
    SELECT band, count(book_id) AS books, coalesce(sum(word_count), 0)::BIGINT AS words,
        count(book_id) / nullif(sum(count(book_id)) OVER (), 0) AS share,
        avg(grade_level) AS mean_grade
    FROM bands LEFT JOIN ({SCORED_BOOKS}) ON reading_ease >= low AND reading_ease < high
    GROUP BY band"""

DIFFICULTY_RANKS = f"""
    SELECT book_id, author, grade_level, rank() OVER (ORDER BY grade_level) AS corpus_rank,
        (corpus_rank - 1) / count(*) OVER () AS easier_share,
        if(author IS NULL, NULL, rank() OVER (PARTITION BY author ORDER BY grade_level)) AS author_rank
    FROM ({SCORED_BOOKS})"""

AUTHOR_READABILITY = f"""
    SELECT author, books, word_count AS words, {GRADE_LEVEL} AS pooled_grade, mean_grade,
        median_grade, easiest_book_id, hardest_book_id
    FROM (
        SELECT author, count(*) AS books, {SUMMED_COUNTS}, avg(grade_level) AS mean_grade,
            median(grade_level) AS median_grade,
            first(book_id ORDER BY grade_level, book_id) AS easiest_book_id,
            first(book_id ORDER BY grade_level DESC, book_id) AS hardest_book_id
        FROM ({SCORED_BOOKS}) WHERE author IS NOT NULL GROUP BY author)"""

_VOLUME_ENDING = r"'(?i)[ ,;—-]+vol(ume|\.) ([0-9]+|[ivxlc]+)( \(of [0-9]+\))?$'"

SCORE_WORKS = f"""
    SELECT *, {GRADE_LEVEL} AS grade_level, {READING_EASE} AS reading_ease
    FROM (
        SELECT min(book_id) AS work_id, regexp_replace(book_title, {_VOLUME_ENDING}, '') AS work_title,
            author, count(*) AS books, {SUMMED_COUNTS}
        FROM ({SCORED_BOOKS})
        GROUP BY work_title, author, if(regexp_matches(book_title, {_VOLUME_ENDING}), NULL, book_id))"""

SCORE_OUTLIERS = f"""
    WITH measures AS (
        SELECT book_id, unnest(['words_per_sentence', 'syllables_per_word']) AS measure,
            unnest([word_count / sentence_count, syllables_count / word_count]) AS value
        FROM ({SCORED_BOOKS})),
    quartiles AS (
        SELECT measure, list(value ORDER BY value)[(count(*) + 3) // 4] AS q1,
            list(value ORDER BY value)[(3 * count(*) + 3) // 4] AS q3
        FROM measures GROUP BY measure)
    SELECT book_id, measure, value, q1 - 1.5 * (q3 - q1) AS low_fence,
        q3 + 1.5 * (q3 - q1) AS high_fence
    FROM measures JOIN quartiles USING (measure) WHERE value < low_fence OR value > high_fence"""

HEADER_TITLE_CHECK = rf"""
    WITH title_lines AS (
        SELECT book_id, book_title,
            [line FOR line IN string_split(text, chr(10)) IF starts_with(line, 'Title:')][1] AS found
        FROM ({ENGLISH_BOOKS})),
    bare AS (
        SELECT *, {trim_sql("found[7:]")} AS header_title,
            regexp_replace(lower(coalesce(header_title, '')), '[^\pL\p{{Nd}}]', '', 'g') AS a,
            regexp_replace(lower(coalesce(book_title, '')), '[^\pL\p{{Nd}}]', '', 'g') AS b
        FROM title_lines)
    SELECT book_id, book_title, header_title, CASE
        WHEN a = '' THEN 'no_header'
        WHEN b = '' THEN 'no_title'
        WHEN a = b THEN 'match'
        WHEN starts_with(a, b) OR starts_with(b, a) THEN 'partial'
        ELSE 'mismatch' END AS status
    FROM bare"""

GROUP_EDITIONS = f"""
    WITH RECURSIVE books AS (
        SELECT book_id, author, if(regexp_matches(text, '{NON_WHITESPACE}'), text, NULL) AS content,
            nullif(regexp_replace(lower({trim_sql("book_title")}), '{WHITESPACE}+', ' ', 'g'), '') AS title
        FROM ({ENGLISH_BOOKS})),
    links(near, far) AS (
        SELECT a.book_id, b.book_id FROM books a JOIN books b USING (content)
        UNION SELECT a.book_id, b.book_id FROM books a JOIN books b USING (author, title)),
    reach(book_id, other) AS (
        SELECT book_id, book_id FROM books
        UNION SELECT book_id, far FROM reach JOIN links ON near = other)
    SELECT book_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY book_id"""
