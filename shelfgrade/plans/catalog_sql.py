"""DuckDB reference queries for the catalog jobs."""

_COLUMN_NAMES = ("title", "author", "author_wiki", "language", "weblink", "id", "_url")
_COLUMNS = ", ".join(_COLUMN_NAMES)
_COLUMNS_BY_HEADER = ", ".join(
    f"nullif(nullif(fields[list_position(header, '{name}')], ''), 'None') AS {name}"
    for name in _COLUMN_NAMES
)

# Splits each file into fields, then groups them into records. A field ending in a line feed ends a record.
VALID_RECORDS = rf"""
    WITH cells AS (
        SELECT batch_path, received_at, unnest(parts) AS cell,
            generate_subscripts(parts, 1) AS cell_no
        FROM (
            SELECT *,
                regexp_extract_all(content || chr(10), '("([^"]|"")*("|$))?[^\t\n]*([\t\n]|$)') AS parts
            FROM catalog_batches)),
    placed AS (
        SELECT *, cell[:-2] AS field, count(*) FILTER (ends_with(cell, chr(10))) OVER (
            PARTITION BY batch_path ORDER BY cell_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
        FROM cells),
    lines AS (
        SELECT batch_path, received_at, line_no,
            bool_or(regexp_full_match(cell, '"([^"]|"")*')) AS is_open,
            list(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                ORDER BY cell_no) AS fields
        FROM placed GROUP BY ALL HAVING count(*) > 1 OR max(field) <> ''),
    records AS (
        SELECT *, row_number() OVER in_file - 1 AS record_no, first(fields) OVER in_file AS header
        FROM lines WINDOW in_file AS (PARTITION BY batch_path ORDER BY line_no))
    SELECT * REPLACE (try_cast(id AS BIGINT) AS id)
    FROM (
        SELECT batch_path, received_at, record_no, {_COLUMNS_BY_HEADER} FROM records
        WHERE record_no > 0 AND NOT is_open AND len(fields) = len(header))
    WHERE regexp_full_match(id, '[0-9]+') AND try_cast(id AS BIGINT) IS NOT NULL
        AND _url IS NOT NULL"""

PUBLISH_CATALOG = """
    SELECT nullif(title, '') AS title, nullif(author, '') AS author,
        nullif(author_wiki, '') AS author_wiki, nullif(language, '') AS language,
        nullif(weblink, '') AS weblink, id, nullif(_url, '') AS _url
    FROM raw_catalog"""

ENGLISH_CATALOG = """
    SELECT DISTINCT title AS book_title, author, language, id::VARCHAR AS book_id, _url AS location
    FROM raw_catalog WHERE language = 'en'"""

READ_CATALOG_TSV = f"SELECT * EXCLUDE (received_at) FROM ({VALID_RECORDS})"

APPEND_CATALOG = f"""
    SELECT {_COLUMNS}, NULL::VARCHAR AS batch_path FROM raw_catalog
    UNION ALL SELECT {_COLUMNS}, batch_path FROM ({VALID_RECORDS})"""

UPSERT_CATALOG = f"""
    WITH base AS (
        SELECT _url AS location, struct_pack({_COLUMNS}) AS old_row FROM raw_catalog
        WHERE _url IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY _url ORDER BY id, title, author, author_wiki, language, weblink)),
    winners AS (
        SELECT _url AS location, struct_pack({_COLUMNS}) AS new_row FROM ({VALID_RECORDS})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY _url ORDER BY received_at DESC, batch_path DESC, record_no DESC))
    SELECT unnest(coalesce(new_row, old_row)), CASE
        WHEN old_row IS NULL THEN 'inserted'
        WHEN new_row IS NOT NULL AND new_row IS DISTINCT FROM old_row THEN 'updated'
        ELSE 'unchanged' END AS change
    FROM base FULL JOIN winners USING (location)"""

CATALOG_HISTORY = f"""
    WITH timeline AS (
        FROM ({VALID_RECORDS})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY _url, received_at ORDER BY batch_path DESC, record_no DESC)),
    openings AS (
        FROM timeline
        QUALIFY [title, author, language] IS DISTINCT FROM
            lag([title, author, language]) OVER (PARTITION BY _url ORDER BY received_at))
    SELECT _url, row_number() OVER in_time AS version, title, author, language,
        received_at AS valid_from, lead(received_at) OVER in_time AS valid_to
    FROM openings WINDOW in_time AS (PARTITION BY _url ORDER BY received_at)"""

RESOLVE_AUTHORS = """
    WITH RECURSIVE pages AS (
        SELECT DISTINCT author, author_wiki FROM raw_catalog
        WHERE author IS NOT NULL AND author_wiki <> ''),
    reach(author, other) AS (
        SELECT DISTINCT author, author FROM raw_catalog WHERE author IS NOT NULL
        UNION
        SELECT reach.author, far.author
        FROM reach JOIN pages near ON near.author = other JOIN pages far USING (author_wiki))
    SELECT reach.author, min(other) AS person, count(DISTINCT other) AS names,
        count(DISTINCT id) AS books
    FROM reach JOIN raw_catalog ON raw_catalog.author = other GROUP BY reach.author"""
