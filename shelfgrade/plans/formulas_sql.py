"""Expected results of the alternative readability formula jobs, in DuckDB SQL."""

from shelfgrade.plans.corpus_sql import LETTER_WORD, SENTENCE_COUNT, with_syllables
from shelfgrade.plans.passages_sql import BODIES

_BODY_WORDS = f"SELECT book_id, {LETTER_WORD} AS word FROM ({BODIES})"
_BODY_SENTENCES = f"SELECT book_id, {SENTENCE_COUNT} AS sentences FROM ({BODIES})"
_INDICES = "flesch_kincaid, gunning_fog, smog, coleman_liau, automated_readability"

READABILITY_INDICES = f"""
    SELECT *,
        0.39e0 * words / sentences + 11.8e0 * syllables / nullif(words, 0) - 15.59e0 AS flesch_kincaid,
        0.4e0 * (words / sentences + 100 * polysyllables / nullif(words, 0)) AS gunning_fog,
        if(words > 0, 1.043e0 * sqrt(30 * polysyllables / sentences) + 3.1291e0, NULL) AS smog,
        5.88e0 * letters / words - 29.6e0 * sentences / nullif(words, 0) - 15.8e0 AS coleman_liau,
        4.71e0 * letters / nullif(words, 0) + 0.5e0 * words / sentences - 21.43e0 AS automated_readability,
        list_median([{_INDICES}]) AS consensus_grade
    FROM (
        SELECT book_id, sentences, count(word) AS words, coalesce(sum(length(word)), 0)::BIGINT AS letters,
            coalesce(sum(pieced.syllables), 0)::BIGINT AS syllables,
            count(*) FILTER (pieced.syllables >= 3) AS polysyllables
        FROM ({_BODY_SENTENCES}) LEFT JOIN ({with_syllables(_BODY_WORDS)}) pieced USING (book_id)
        GROUP BY book_id, sentences)"""

COMPARE_FORMULAS_WITH_TEACHERS = f"""
    SELECT formula, count(*) AS books, avg(score - label) AS bias, avg(abs(score - label)) AS mean_error,
        avg((abs(score - label) <= 1)::INT) AS share_within_one_grade,
        nullif(corr(score, label), 'NaN'::DOUBLE) AS correlation
    FROM ({READABILITY_INDICES}) UNPIVOT (score FOR formula IN ({_INDICES}, consensus_grade))
    JOIN (SELECT book_id, avg(grade) AS label FROM level_labels WHERE grade BETWEEN 1 AND 16 GROUP BY ALL)
        USING (book_id)
    GROUP BY formula"""

VOCABULARY_LOAD = f"""
    WITH uses AS MATERIALIZED ({_BODY_WORDS}),
    familiar AS (
        SELECT word, count(DISTINCT book_id) AS books FROM uses
        GROUP BY word ORDER BY books DESC, word LIMIT 3000)
    SELECT *, 0.1579e0 * (100 * unfamiliar_words / nullif(words, 0)) + 0.0496e0 * words / sentences
        + if(20 * unfamiliar_words > words, 3.6365e0, 0) AS dale_chall
    FROM (
        SELECT book_id, sentences, count(word) AS words,
            count(word) FILTER (books IS NULL) AS unfamiliar_words,
            count(DISTINCT word) FILTER (books IS NULL) AS distinct_unfamiliar_words
        FROM ({_BODY_SENTENCES}) LEFT JOIN uses USING (book_id) LEFT JOIN familiar USING (word)
        GROUP BY book_id, sentences)"""
