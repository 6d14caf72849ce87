"""DuckDB reference queries for the store's pruning, compaction, packing and audit jobs."""

from shelfgrade.plans.catalog_sql import APPEND_CATALOG
from shelfgrade.plans.corpus_sql import WHITESPACE, STORE_KEY
from shelfgrade.plans.mirror_sql import PLAN_MIRROR_SYNC

COMPACT_STORE = (
    "SELECT object_key, uploaded_at, sha256(text) AS text_sha256 FROM book_texts"
)

PRUNE_STORE = f"""
    WITH judged AS (
        SELECT object_key, text, './' || object_key[8:] AS location, CASE
            WHEN NOT starts_with(object_key, 'corpus/') THEN 'kept'
            WHEN location IN (SELECT path FROM ({PLAN_MIRROR_SYNC}) WHERE action = 'delete') THEN 'withdrawn'
            WHEN location IN (SELECT _url FROM ({APPEND_CATALOG})) THEN 'kept'
            ELSE 'uncatalogued' END AS outcome
        FROM book_texts)
    SELECT object_key, outcome, if(outcome = 'kept', 0, coalesce(strlen(text), 0)) AS freed_bytes,
        if(outcome = 'kept', sha256(text), NULL) AS text_sha256
    FROM judged"""

PACK_TEXTS_BY_LANGUAGE = f"""
    SELECT object_key, id, coalesce(nullif(raw_catalog.language, ''), 'unknown') AS language,
        strlen(text) AS text_bytes, sha256(text) AS text_sha256
    FROM raw_catalog JOIN book_texts ON object_key = {STORE_KEY}
    WHERE id IS NOT NULL AND text IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY object_key ORDER BY id, raw_catalog.language NULLS LAST)"""

CATALOG_TEXT_AUDIT = f"""
    WITH listed AS (
        SELECT coalesce({STORE_KEY}, _url) AS object_key, id, language
        FROM raw_catalog WHERE _url IS NOT NULL)
    SELECT object_key, 'no_text' AS problem FROM listed ANTI JOIN book_texts USING (object_key)
    UNION SELECT object_key, 'uncatalogued' FROM book_texts ANTI JOIN listed USING (object_key)
    UNION SELECT object_key, 'null_text' FROM book_texts WHERE text IS NULL
    UNION SELECT object_key, 'blank_text' FROM book_texts WHERE regexp_full_match(text, '{WHITESPACE}*')
    UNION SELECT object_key, 'no_id' FROM listed WHERE id IS NULL
    UNION SELECT object_key, 'several_ids' FROM listed GROUP BY 1 HAVING count(DISTINCT id) > 1
    UNION SELECT object_key, 'several_languages' FROM listed
        GROUP BY 1 HAVING count(DISTINCT language) > 1
    UNION SELECT object_key, 'id_mismatch' FROM listed
        WHERE id::VARCHAR <> split_part(string_split(object_key, '/')[-1], '.txt', 1)"""

DUPLICATE_COPIES = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY contains(_url, '/old/'), _url) AS place
        FROM (SELECT DISTINCT id, _url FROM raw_catalog) JOIN book_texts ON object_key = {STORE_KEY}
        WHERE id IS NOT NULL AND text IS NOT NULL)
    SELECT id AS book_id, count(*) AS copies,
        count(*) FILTER (contains(_url, '/old/')) AS old_copies,
        count(DISTINCT text) AS distinct_texts, min(_url) FILTER (place = 1) AS kept_location,
        (sum(strlen(text)) FILTER (place > 1))::BIGINT AS spare_bytes
    FROM ranked GROUP BY id HAVING count(*) > 1"""
