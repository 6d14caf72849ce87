"""Expected results of the mirror jobs, in DuckDB SQL."""

_LISTING_DIFF = """
    SELECT path, theirs, ours, CASE
        WHEN ours IS NULL THEN 'add'
        WHEN theirs IS NULL THEN 'delete'
        WHEN theirs.modified > ours.modified THEN 'update'
        WHEN theirs.modified = ours.modified AND theirs.length <> ours.length THEN 'update'
        ELSE 'keep' END AS action
    FROM (SELECT './data/books/' || path AS path, struct_pack(length, modified) AS theirs
          FROM source_listing)
    FULL JOIN (SELECT path, struct_pack(length, modified) AS ours FROM mirror_files) USING (path)
    WHERE ends_with(path, '.txt')"""

PLAN_MIRROR_SYNC = f"""
    SELECT path, action, if(action IN ('add', 'update'), theirs.length, 0) AS transfer_bytes
    FROM ({_LISTING_DIFF})"""

PLAN_TRANSFER_BATCHES = f"""
    SELECT *,
        ((sum(transfer_bytes) OVER (ORDER BY path) - transfer_bytes) // (1 << 30))::BIGINT + 1 AS batch_no
    FROM ({PLAN_MIRROR_SYNC}) WHERE action IN ('add', 'update')"""

APPLY_MIRROR_SYNC = f"""
    WITH actions AS ({_LISTING_DIFF})
    SELECT path, theirs.length, theirs.modified, if(action = 'add', 'added', 'updated') AS change
    FROM actions WHERE action IN ('add', 'update')
    UNION ALL
    SELECT path, length, modified, 'unchanged' FROM mirror_files
    WHERE path NOT IN (SELECT path FROM actions WHERE action <> 'keep')"""

FOLDER_USAGE = """
    SELECT folder, if(folder = '', 0, len(string_split(folder, '/')))::INT AS depth,
        count(*) AS files, sum(length)::BIGINT AS total_bytes,
        count(*) FILTER (ends_with(path, '.txt')) AS text_files,
        sum(if(ends_with(path, '.txt'), length, 0))::BIGINT AS text_bytes, max(modified) AS newest
    FROM (
        SELECT *, unnest([''] || [
            left(path, i - 1) FOR i IN range(2, length(path) + 1) IF path[i] = '/']) AS folder
        FROM source_listing)
    GROUP BY folder"""

ENCODING_AUDIT = r"""
    WITH counted AS (
        SELECT path, content, regexp_replace(hex(content), '..', ' \0', 'g') AS bytes,
            len(regexp_extract_all(bytes, ' 0D 0A')) AS crlf_lines,
            len(regexp_extract_all(bytes, ' 0A')) - crlf_lines AS lf_lines,
            len(regexp_extract_all(bytes, ' [89A-F]')) AS high_bytes
        FROM mirror_files WHERE contains(name, '.txt'))
    SELECT path, CASE
            WHEN content IS NULL THEN 'unreadable'
            WHEN bytes = '' THEN 'empty'
            WHEN high_bytes = 0 THEN 'ascii'
            WHEN try(decode(content)) IS NULL THEN 'not_utf8'
            WHEN starts_with(bytes, ' EF BB BF') THEN 'utf8_bom'
            ELSE 'utf8' END AS encoding,
        crlf_lines, lf_lines, high_bytes
    FROM counted"""
