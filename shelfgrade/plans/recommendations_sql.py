"""Expected results of the recommendation jobs, in DuckDB SQL."""

from shelfgrade.plans.corpus_sql import SCORED_BOOKS

_BOOKS = f"SELECT book_id, book_title, author, grade_level FROM ({SCORED_BOOKS})"

RECOMMEND_BY_GRADE = f"""
    SELECT grade, row_number() OVER (PARTITION BY grade ORDER BY distance, book_id)::INT AS place,
        book_id, book_title, author, grade_level
    FROM (
        SELECT *, floor(grade_level)::INT AS grade, abs(grade_level - (grade + 0.5)) AS distance
        FROM ({_BOOKS}) WHERE floor(grade_level) BETWEEN 1 AND 12
        QUALIFY author IS NULL
            OR 1 = row_number() OVER (PARTITION BY grade, author ORDER BY distance, book_id))
    QUALIFY place <= 10"""

NEXT_HARDER_BOOKS = f"""
    WITH books AS ({_BOOKS})
    SELECT own.book_id,
        row_number() OVER (
            PARTITION BY own.book_id ORDER BY other.grade_level, other.book_id)::INT AS place,
        own.grade_level, other.book_id AS next_book_id, other.grade_level AS next_grade_level
    FROM books own JOIN books other ON other.grade_level >= own.grade_level + 0.5
    QUALIFY place <= 3"""

READING_LADDERS = f"""
    WITH RECURSIVE books AS MATERIALIZED ({_BOOKS}),
    ladder(author, step, book_id, grade_level) AS (
        SELECT author, 1::BIGINT, first(book_id ORDER BY grade_level, book_id), min(grade_level)
        FROM books WHERE author IS NOT NULL GROUP BY author
        UNION ALL
        SELECT author, step + 1, first(books.book_id ORDER BY books.grade_level, books.book_id),
            min(books.grade_level)
        FROM ladder JOIN books USING (author)
        WHERE books.grade_level >= ladder.grade_level + 0.5 GROUP BY author, step)
    FROM ladder"""
