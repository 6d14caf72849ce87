"""DuckDB reference queries for the vocabulary jobs."""

from shelfgrade.plans.corpus_sql import (
    ENGLISH_BOOKS,
    LETTER_WORD,
    pattern_matches_sql,
    with_syllables,
)

TEXT_WORD_COUNTS = """
    SELECT object_key, word, count(*) AS occurrences, min(token_no) AS first_position
    FROM (
        SELECT object_key, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS token_no
        FROM (SELECT object_key, string_split(text, ' ') AS tokens FROM book_texts))
    GROUP BY ALL"""

WORD_SYLLABLES = with_syllables(
    """
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(string_split(text, ' ')) AS word FROM book_texts) GROUP BY word"""
)

_BOOK_WORDS = f"""
    SELECT book_id, word, count(*) AS occurrences
    FROM (SELECT book_id, {LETTER_WORD} AS word FROM ({ENGLISH_BOOKS})) GROUP BY ALL"""

_PATTERNED_FORMS = f"""
    SELECT form, count(*) AS occurrences
    FROM (SELECT lower(unnest(string_split(text, ' '))) AS form FROM ({ENGLISH_BOOKS}))
    WHERE form NOT IN (SELECT word FROM hyphen_exceptions) GROUP BY form"""

PATTERN_USAGE = f"""
    SELECT letters, gap, weight, coalesce(sum(occurrences), 0)::BIGINT AS matched,
        coalesce(sum(occurrences) FILTER (standing = 1), 0)::BIGINT AS decided
    FROM hyphen_patterns LEFT JOIN (
        SELECT *, rank() OVER (PARTITION BY form, place ORDER BY weight DESC) AS standing
        FROM ({pattern_matches_sql(_PATTERNED_FORMS)})) USING (letters, gap, weight)
    GROUP BY ALL"""

PROPOSE_HYPHEN_EXCEPTIONS = f"""
    SELECT word, len(string_split(divided, '-'))::INT AS pieces, occurrences,
        syllables AS counted_pieces, (pieces - syllables) * occurrences AS syllables_gained
    FROM ({with_syllables("FROM word_divisions")})
    JOIN (SELECT word, sum(occurrences)::BIGINT AS occurrences FROM ({_BOOK_WORDS}) GROUP BY word)
        USING (word)
    WHERE pieces <> syllables"""

WORD_FREQUENCIES = f"""
    SELECT *, row_number() OVER ranking AS word_rank,
        sum(occurrences) OVER ranking / sum(occurrences) OVER () AS coverage
    FROM (
        SELECT word, sum(occurrences)::BIGINT AS occurrences, count(*) AS books
        FROM ({_BOOK_WORDS}) GROUP BY word)
    WINDOW ranking AS (ORDER BY occurrences DESC, word)"""

HARD_WORD_GLOSSARY = f"""
    SELECT book_id,
        row_number() OVER (
            PARTITION BY book_id ORDER BY occurrences DESC, syllables DESC, word)::INT AS place,
        word, syllables, occurrences, count(*) OVER (PARTITION BY word) AS corpus_books
    FROM ({with_syllables(_BOOK_WORDS)}) WHERE syllables >= 3 QUALIFY place <= 10"""

FREQUENT_WORDS = f"""
    SELECT word, count(*) AS occurrences, sum(count(*)) OVER ()::BIGINT AS total_words
    FROM (SELECT {LETTER_WORD} AS word FROM book_texts)
    GROUP BY word QUALIFY occurrences * 1000 >= total_words"""
