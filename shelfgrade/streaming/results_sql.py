"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from shelfgrade.plans.catalog_sql import VALID_RECORDS
from shelfgrade.plans.corpus_sql import (
    DISTINCT_PUTS,
    LATEST_CHANGES,
    SCORES,
    SENTENCE_COUNT,
    WORD_COUNT,
    week_start_sql,
    with_scores,
)

_LIVE_TEXTS = f"FROM ({LATEST_CHANGES}) WHERE action = 'put'"

LATEST_SCORES = (
    f"SELECT location, arrival_id, modified, {SCORES} FROM ({with_scores(_LIVE_TEXTS)})"
)

PUBLISHED_TEXTS = f"""
    SELECT 'corpus/' || location[3:] AS object_key, arrival_id, received_at,
        sha256(text) AS text_sha256
    FROM ({DISTINCT_PUTS})
    WHERE starts_with(location, './') AND object_key NOT IN (SELECT object_key FROM book_texts)
    QUALIFY 1 = row_number() OVER (PARTITION BY location ORDER BY received_at, arrival_id)"""

WEEKLY_INTAKE = f"""
    SELECT {week_start_sql("modified")} AS week_start, count(*) AS changes,
        count(*) FILTER (action = 'put') AS puts, count(*) FILTER (action = 'delete') AS deletes,
        count(*) FILTER (epoch_us(received_at) - epoch_us(modified) > 24 * 3600e6) AS late_changes,
        coalesce(sum({WORD_COUNT}) FILTER (action = 'put'), 0)::BIGINT AS words
    FROM (SELECT DISTINCT * FROM text_arrivals) GROUP BY 1"""

LANGUAGE_TOTALS = f"""
    SELECT coalesce(code, 'unknown') AS language, count(*) AS files,
        sum({SENTENCE_COUNT})::BIGINT AS sentences, sum({WORD_COUNT})::BIGINT AS words
    FROM ({_LIVE_TEXTS})
    LEFT JOIN (SELECT _url, min(language) AS code FROM raw_catalog GROUP BY _url) ON _url = location
    GROUP BY 1"""

CATALOG_MATCHES = f"""
    SELECT arrival_id, location, batch_path, id, title, language
    FROM (SELECT *, epoch_us(received_at) AS arrived FROM ({DISTINCT_PUTS}))
    LEFT JOIN (SELECT *, epoch_us(received_at) AS recorded FROM ({VALID_RECORDS}))
        ON _url = location AND abs(recorded - arrived) <= 336 * 3600e6
    QUALIFY 1 = row_number() OVER (
        PARTITION BY arrival_id
        ORDER BY abs(recorded - arrived), recorded, batch_path DESC, record_no DESC)"""
