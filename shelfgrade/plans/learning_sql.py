"""Expected results of the model-independent parts of the learning jobs, in DuckDB SQL."""

from shelfgrade.plans.corpus_sql import LETTER_WORD

LABELLED_WORDS = f"""
    SELECT word, count(object_key) AS occurrences,
        CASE WHEN divided IS NULL THEN 'unlabelled' WHEN md5(word) < '3' THEN 'test' ELSE 'train' END AS role,
        len(string_split(divided, '-')) AS label
    FROM (SELECT object_key, {LETTER_WORD} AS word FROM book_texts)
    FULL JOIN word_divisions USING (word) GROUP BY word, divided"""
