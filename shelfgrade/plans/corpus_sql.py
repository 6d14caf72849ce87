"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

Those queries define the expected output of the corresponding jobs in plain SQL and are not meant to scale.
They read the input tables as views of the same names, and the tests compare their results with the jobs'.
"""

WHITESPACE = r"[ \t\n\x0B\f\r]"
NON_WHITESPACE = r"[^ \t\n\x0B\f\r]"
STORE_KEY = "CASE WHEN starts_with(_url, './') THEN 'corpus/' || _url[3:] END"
SCORES = "sentence_count, word_count, syllables_count, grade_level, reading_ease"
WORD_COUNT = "len(string_split(text, ' '))"
LETTER_WORD = r"lower(unnest(regexp_extract_all(text, '\pL+')))"
# DuckDB has no lookbehind, so the two kinds of abbreviation are counted and subtracted.
SENTENCE_COUNT = rf"""(1 + len(regexp_extract_all(text, '[.?]{WHITESPACE}'))
    - len(regexp_extract_all(text, '\w\.\w[.?]{WHITESPACE}'))
    - len(regexp_extract_all(text, '[A-Z][a-z]\.{WHITESPACE}')))"""
GRADE_LEVEL = """(0.39::DOUBLE * word_count / sentence_count
    + 11.8::DOUBLE * syllables_count / word_count - 15.59::DOUBLE)"""
READING_EASE = """(206.835::DOUBLE - word_count / sentence_count
    - 84.6::DOUBLE * syllables_count / word_count)"""
SUMMED_COUNTS = """sum(sentence_count)::BIGINT AS sentence_count,
    sum(word_count)::BIGINT AS word_count, sum(syllables_count)::BIGINT AS syllables_count"""


def trim_sql(text: str) -> str:
    """Return SQL that strips leading and trailing ASCII whitespace from an expression."""
    return f"regexp_replace({text}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def week_start_sql(timestamp: str) -> str:
    """Return SQL for the Sunday that starts the UTC week of a timestamp."""
    return f"(DATE '1970-01-04' + (7 * floor((epoch_us({timestamp}) / 86400e6 - 3) / 7))::INT)"


def pattern_matches_sql(forms: str) -> str:
    """Join distinct lowercase ``form`` rows to the hyphenation patterns that weight a ``place`` within the margins."""
    return f"""
    WITH starts AS (SELECT *, unnest(range(1, length(form) + 3)) AS start FROM ({forms})),
    stretches AS (
        SELECT *, unnest(range(1, (SELECT max(length(letters)) + 1 FROM hyphen_patterns))) AS size
        FROM starts)
    SELECT *, start + gap - 2 AS place
    FROM stretches JOIN hyphen_patterns
        ON substr('.' || form || '.', start, size) = letters AND size = length(letters)
    WHERE place BETWEEN 2 AND length(form) - 3"""


def with_syllables(words: str) -> str:
    """Add ``syllables`` to a relation with a ``word`` column."""
    return f"""
    WITH given AS MATERIALIZED ({words}),
    gaps AS (
        SELECT form, place, max(weight) AS weight
        FROM ({pattern_matches_sql("SELECT DISTINCT lower(word) AS form FROM given")}) GROUP BY ALL),
    breaks AS (SELECT form, count(*) AS break_count FROM gaps WHERE weight % 2 = 1 GROUP BY form)
    SELECT given.*, coalesce(pieces, break_count + 1, 1)::BIGINT AS syllables
    FROM given
    LEFT JOIN breaks ON lower(given.word) = form
    LEFT JOIN hyphen_exceptions ON lower(given.word) = hyphen_exceptions.word"""


def with_scores(texts: str) -> str:
    """Add the count and readability columns in `SCORES` to a relation with a non-null ``text`` column."""
    tokens = "SELECT row_no, unnest(string_split(text, ' ')) AS word FROM numbered"
    return f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({texts}))
    SELECT * EXCLUDE (row_no), {SENTENCE_COUNT} AS sentence_count, {WORD_COUNT} AS word_count,
        {GRADE_LEVEL} AS grade_level, {READING_EASE} AS reading_ease
    FROM numbered JOIN (
        SELECT row_no, sum(syllables)::BIGINT AS syllables_count
        FROM ({with_syllables(tokens)}) GROUP BY row_no) USING (row_no)"""


def split_sentences_sql(texts: str, key_col: str) -> str:
    """Return SQL for ``(key_col, sentence_no, text)``: split after whitespace, then concatenate chunks by sentence."""
    return rf"""
    WITH chunks AS (
        SELECT {key_col}, unnest(parts) AS chunk, generate_subscripts(parts, 1) AS chunk_no
        FROM (
            SELECT {key_col}, regexp_extract_all(text, '{NON_WHITESPACE}*{WHITESPACE}')
                || [regexp_extract(text, '{NON_WHITESPACE}*$')] AS parts
            FROM ({texts}) WHERE text IS NOT NULL)),
    judged AS (
        SELECT *, regexp_matches(chunk, '[.?]{WHITESPACE}$')
            AND NOT regexp_matches(chunk, '(\w\.\w.|[A-Z][a-z]\.){WHITESPACE}$') AS closes
        FROM chunks),
    numbered_chunks AS (
        SELECT *, 1 + sum(closes::INT) OVER (PARTITION BY {key_col} ORDER BY chunk_no)::BIGINT
            - closes::INT AS sentence_no
        FROM judged)
    SELECT {key_col}, sentence_no,
        string_agg(if(closes, chunk[:-2], chunk), '' ORDER BY chunk_no) AS text
    FROM numbered_chunks GROUP BY ALL"""


def english_books_sql(stored_texts: str) -> str:
    """Return SQL for the preferred text of each English book in ``stored_texts``, with its title and author."""
    return f"""
    SELECT id AS book_id, title AS book_title, author, _url AS location, stored.*
    FROM raw_catalog JOIN ({stored_texts}) stored ON object_key = {STORE_KEY}
    WHERE language = 'en' AND id IS NOT NULL AND text IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY contains(_url, '/old/'), _url, title NULLS LAST, author NULLS LAST)"""


ENGLISH_BOOKS = english_books_sql("FROM book_texts")
SCORED_BOOKS = with_scores(ENGLISH_BOOKS)
LATEST_CHANGES = """
    FROM text_arrivals WHERE action = 'delete' OR (action = 'put' AND text IS NOT NULL)
    QUALIFY 1 = row_number() OVER (PARTITION BY location ORDER BY modified DESC, arrival_id DESC)"""
DISTINCT_PUTS = (
    "SELECT DISTINCT * FROM text_arrivals WHERE action = 'put' AND text IS NOT NULL"
)
