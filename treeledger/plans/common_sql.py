"""SQL fragments shared by the DuckDB reference queries.

The reference queries favour simple logic, such as a prefix check or NOT EXISTS, over performance.
"""


def basename_sql(path: str) -> str:
    """Return SQL for the substring after the last '/'."""
    return f"string_split({path}, '/')[-1]"


def parent_path_sql(path: str) -> str:
    """Return SQL for the substring before the last '/', or NULL if the path has no '/'."""
    return f"if(contains({path}, '/'), regexp_replace({path}, '/[^/]*$', ''), NULL)"


def ancestor_paths_sql(path: str) -> str:
    """Return SQL for the list of ancestor paths: all non-empty prefixes followed by a '/'."""
    return f"[{path}[:i - 1] FOR i IN range(2, length({path}) + 1) IF {path}[i] = '/']"


def epoch_millis_sql(timestamp: str) -> str:
    """Return SQL for floored epoch milliseconds, using integers because doubles lose microseconds for distant dates."""
    return f"(epoch_us({timestamp}) - (epoch_us({timestamp}) % 1000 + 1000) % 1000) // 1000"


# Accepted imports with their predecessors (`accepted`), their listing rows (`listed`) and prior state (`previous`).
IMPORT_STATES_CTE = f"""
accepted AS (
    SELECT import_id, tree_id, lag(import_id) OVER (PARTITION BY tree_id ORDER BY import_id) AS previous_id,
           import_id = max(import_id) OVER (PARTITION BY tree_id) AS is_last
    FROM imports i
    WHERE waiting AND (
        SELECT count(*) = count(DISTINCT path) FILTER (
            bytes IS NOT NULL AND mtime_ms IS NOT NULL AND type IN ('file', 'directory', 'link', 'other'))
        FROM listings l WHERE l.import_id = i.import_id AND l.tree_id = i.tree_id AND l.error IS NULL)
),
listed AS (
    SELECT import_id, tree_id, path, type, bytes, mtime_ms, is_last
    FROM listings JOIN accepted USING (import_id, tree_id) WHERE error IS NULL
),
previous AS (
    SELECT a.import_id, a.tree_id, path, type, bytes, mtime_ms
    FROM accepted a JOIN listed l ON l.import_id = a.previous_id
    UNION ALL
    SELECT import_id, tree_id, path, type, bytes, {epoch_millis_sql("mtime")}
    FROM accepted JOIN catalog_entries USING (tree_id) WHERE previous_id IS NULL
),
fresh AS (FROM listed ANTI JOIN previous USING (import_id, path)),
gone AS (FROM previous ANTI JOIN listed USING (import_id, path)),
edited AS (SELECT l.* FROM listed l JOIN previous p USING (import_id, path) WHERE l.mtime_ms <> p.mtime_ms)
"""

# All parsed messages (`decoded`), the valid subset (`valid`) and the first message per tree and import (`events`).
MESSAGES_CTE = r"""
json_messages AS (
    SELECT *, json_valid(payload)
              AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
              AS is_json
    FROM stream_messages
),
members AS (
    SELECT message_id, e.key,
           CASE WHEN e.key = 'import_id' THEN TRY_CAST(regexp_extract(e.value::VARCHAR, '^"([0-9]+)"$', 1) AS BIGINT)
                WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(e.value::VARCHAR AS DOUBLE) % 1 = 0
                THEN TRY_CAST(e.value::VARCHAR AS BIGINT) END AS number
    FROM json_messages, json_each(if(is_json, payload, '{}')) e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY message_id, e.key)
),
fields AS (
    SELECT message_id,
           max(number) FILTER (key = 'import_id') AS import_id, max(number) FILTER (key = 'tree_id') AS tree_id,
           max(number) FILTER (key = 'entryCount') AS entry_count, max(number) FILTER (key = 'newCount') AS new_count,
           max(number) FILTER (key = 'changedCount') AS changed_count,
           max(number) FILTER (key = 'deletedCount') AS deleted_count
    FROM members GROUP BY message_id
),
decoded AS (
    SELECT message_id, sent_at, f.* EXCLUDE (message_id),
           CASE WHEN NOT is_json THEN 'not_json' WHEN import_id IS NULL THEN 'bad_fields' ELSE 'ok' END AS status
    FROM json_messages LEFT JOIN (FROM fields WHERE COLUMNS(*) IS NOT NULL) f USING (message_id)
),
valid AS (SELECT * EXCLUDE (status) FROM decoded WHERE status = 'ok'),
events AS (FROM valid QUALIFY message_id = min(message_id) OVER (PARTITION BY tree_id, import_id))
"""

# Imports whose finish time and all four counts are non-null.
COMPLETED_IMPORTS_CTE = """
completed AS (
    FROM imports WHERE finished_at IS NOT NULL AND entry_count + new_count + changed_count + deleted_count IS NOT NULL
)
"""

# The JSON event payload for an import ledger row.
PAYLOAD_EXPR = """printf(
    '{"import_id":"%d","tree_id":%d,"entryCount":%d,"newCount":%d,"changedCount":%d,"deletedCount":%d}',
    import_id, tree_id, entry_count, new_count, changed_count, deleted_count)"""
