"""DuckDB SQL equivalents of the `imports` plans."""

from treeledger.plans.common_sql import (
    IMPORT_STATES_CTE,
    PAYLOAD_EXPR,
    ancestor_paths_sql,
    epoch_millis_sql,
    basename_sql,
    parent_path_sql,
)

_EXTENSION_EXPR = r"lower(regexp_extract(path, '\.?[^./]*$'))"

# `versions` holds every version of each path, joined to the entry it belongs to. `catalog` holds the current versions.
_VERSIONS_CTE = f"""{IMPORT_STATES_CTE},
openings AS (
    SELECT tree_id, path, -9223372036854775807 AS clock, true AS is_birth, ext1, type, first_discovery_at,
           bytes, mtime, last_change_at
    FROM catalog_entries
    UNION ALL
    SELECT tree_id, path, import_id, is_birth, {_EXTENSION_EXPR}, type, import_id,
           bytes, epoch_ms(mtime_ms) AT TIME ZONE 'UTC', import_id
    FROM (SELECT *, true AS is_birth FROM fresh UNION ALL SELECT *, false FROM edited)
),
closings AS (
    SELECT tree_id, path, import_id, 'changed' AS ended_by FROM edited
    UNION ALL SELECT tree_id, path, import_id, 'deleted' FROM gone
),
versions AS (
    SELECT o.tree_id, o.path, b.ext1, b.type, o.bytes, o.mtime, b.first_discovery_at, o.last_change_at,
           o.clock, c.import_id AS valid_to, c.ended_by
    FROM openings o
    ASOF JOIN (FROM openings WHERE is_birth) b ON b.tree_id = o.tree_id AND b.path = o.path AND b.clock <= o.clock
    ASOF LEFT JOIN closings c ON c.tree_id = o.tree_id AND c.path = o.path AND c.import_id > o.clock
),
catalog AS (SELECT * EXCLUDE (clock, valid_to, ended_by) FROM versions WHERE ended_by IS NULL)
"""

_OUTCOMES_CTE = f"""{IMPORT_STATES_CTE},
counted AS (
    SELECT import_id,
           (SELECT count(*) FROM listed x WHERE x.import_id = a.import_id) AS entry_count,
           (SELECT count(*) FROM fresh x WHERE x.import_id = a.import_id) AS new_count,
           (SELECT count(*) FROM edited x WHERE x.import_id = a.import_id) AS changed_count,
           (SELECT count(*) FROM gone x WHERE x.import_id = a.import_id) AS deleted_count
    FROM accepted a
),
outcomes AS (
    SELECT import_id, tree_id,
           CASE WHEN c.entry_count IS NULL THEN 'rejected'
                WHEN c.new_count + c.changed_count + c.deleted_count = 0 THEN 'unchanged'
                ELSE 'recorded' END AS outcome,
           c.* EXCLUDE (import_id)
    FROM imports LEFT JOIN counted c USING (import_id) WHERE waiting
)
"""

_MOVES_CTE = f"""{IMPORT_STATES_CTE},
moves AS (
    SELECT import_id, g.path AS old_path, g.tree_id, f.path AS new_path, bytes
    FROM gone g JOIN fresh f USING (import_id, type, bytes, mtime_ms)
    WHERE type = 'file' AND bytes > 0
    QUALIFY count(*) OVER (PARTITION BY import_id, bytes, mtime_ms) = 1
)
"""

IMPORT_SNAPSHOTS = f"WITH {_VERSIONS_CTE} SELECT * FROM catalog"

IMPORT_LEDGER = f"WITH {_OUTCOMES_CTE} SELECT * FROM outcomes"

IMPORT_REMOVAL_LOG = f"""
WITH {_VERSIONS_CTE} SELECT tree_id, path, ext1, valid_to AS removed_at FROM versions WHERE ended_by = 'deleted'
"""

IMPORT_EVENTS = f"""
WITH {_OUTCOMES_CTE}
SELECT import_id || '_done' AS id, 'ImportFinished' AS name, {PAYLOAD_EXPR} AS payload
FROM outcomes WHERE outcome = 'recorded'
"""

SNAPSHOT_IMPORT_STREAM = f"""
WITH {_VERSIONS_CTE}
SELECT tree_id, accepted_count, rejected_count,
       (SELECT count(*) FROM catalog c WHERE c.tree_id = t.tree_id) AS entry_count,
       (SELECT coalesce(sum(bytes), 0)::BIGINT FROM catalog c WHERE c.tree_id = t.tree_id AND type = 'file')
           AS total_bytes,
       (SELECT max(last_change_at) FROM catalog c WHERE c.tree_id = t.tree_id) AS last_change_at,
       (SELECT count(*) FROM gone g WHERE g.tree_id = t.tree_id) AS removed_count
FROM (
    SELECT tree_id, count(is_last) AS accepted_count, count(*) - count(is_last) AS rejected_count
    FROM imports LEFT JOIN accepted USING (import_id, tree_id) WHERE waiting GROUP BY tree_id
) t
"""

LISTING_TSV_LOAD = f"""
SELECT tree_id, path, {_EXTENSION_EXPR} AS ext1, type, bytes, epoch_ms(mtime_ms) AT TIME ZONE 'UTC' AS mtime,
       import_id AS first_discovery_at, import_id AS last_change_at
FROM listings
WHERE error IS NULL AND path IS NOT NULL AND bytes IS NOT NULL AND mtime_ms IS NOT NULL
  AND type IN ('file', 'directory', 'link', 'other')
"""

LISTING_VALIDATION = """
WITH entries AS (
    SELECT *, count(path) OVER (PARTITION BY tree_id, import_id, path) AS copies FROM listings WHERE error IS NULL
),
broken AS (
    SELECT tree_id, import_id, path, unnest([
        if(path IS NULL, 'null_path', NULL), if(type IS NULL, 'null_type', NULL),
        if(bytes IS NULL, 'null_bytes', NULL), if(mtime_ms IS NULL, 'null_mtime', NULL),
        if(type NOT IN ('file', 'directory', 'link', 'other'), 'unknown_type', NULL),
        if(copies > 1, 'repeated_path', NULL)]) AS rule
    FROM entries
)
SELECT *, count(*) AS row_count FROM broken WHERE rule IS NOT NULL GROUP BY ALL
"""

SCAN_ERROR_REPORT = """
WITH errors AS (
    SELECT tree_id, import_id, path, error, count(*) AS reports FROM listings WHERE error IS NOT NULL GROUP BY ALL
),
hidden AS (
    SELECT e.*, if(c.type = 'file', c.bytes, 0) AS bytes
    FROM errors e JOIN catalog_entries c ON c.tree_id = e.tree_id AND starts_with(c.path || '/', e.path || '/')
    WHERE NOT EXISTS (
        FROM listings l WHERE (l.tree_id, l.import_id, l.path) = (e.tree_id, e.import_id, c.path) AND l.error IS NULL)
)
SELECT e.*, count(h.bytes) AS hidden_entries, coalesce(sum(h.bytes), 0)::BIGINT AS hidden_bytes
FROM errors e LEFT JOIN hidden h USING (tree_id, import_id, path, error) GROUP BY ALL
"""

UNREACHABLE_ENTRIES = f"""
WITH listed AS (
    SELECT import_id, path, type, rtrim(root_path, '/') || '/' AS inside
    FROM listings JOIN imports USING (import_id, tree_id) WHERE waiting AND error IS NULL AND path IS NOT NULL
),
gaps AS (
    SELECT import_id, path, arg_min(directory, length(directory)) AS gap
    FROM (SELECT *, unnest({ancestor_paths_sql("path")}) AS directory FROM listed) d
    WHERE starts_with(directory, inside) AND NOT EXISTS (
        FROM listed l WHERE l.import_id = d.import_id AND l.path = d.directory AND l.type = 'directory')
    GROUP BY ALL
)
SELECT import_id, path, 'gap' AS reason, gap FROM gaps
UNION SELECT import_id, path, 'outside', NULL FROM listed WHERE NOT starts_with(path, inside)
"""

SNAPSHOT_DIFF = f"""
WITH {IMPORT_STATES_CTE}
SELECT tree_id, path, import_id,
       CASE WHEN c.type IS NULL THEN 'new' WHEN l.type IS NULL THEN 'deleted'
            WHEN {epoch_millis_sql("c.mtime")} <> l.mtime_ms THEN 'changed' ELSE 'unchanged' END AS status,
       c.bytes AS old_bytes, l.bytes AS new_bytes,
       c.mtime AS old_mtime, epoch_ms(l.mtime_ms) AT TIME ZONE 'UTC' AS new_mtime
FROM (FROM catalog_entries JOIN accepted USING (tree_id) WHERE is_last) c
FULL JOIN (FROM listed WHERE is_last) l USING (tree_id, path, import_id)
"""

ENTRY_HISTORY = f"""
WITH {_VERSIONS_CTE}
SELECT tree_id, path, row_number() OVER (PARTITION BY tree_id, path ORDER BY clock)::INTEGER AS version_no,
       bytes, mtime, last_change_at AS valid_from, valid_to, ended_by
FROM versions
"""

SILENT_CHANGES = f"""
WITH {_VERSIONS_CTE}
SELECT tree_id, path, c.type AS catalog_type, l.type AS listed_type, c.bytes AS catalog_bytes, l.bytes AS listed_bytes
FROM catalog c JOIN listed l USING (tree_id, path) WHERE is_last AND (c.type <> l.type OR c.bytes <> l.bytes)
"""

MASS_CHANGE_ALERTS = f"""
WITH {IMPORT_STATES_CTE},
damage AS (
    SELECT import_id, p.tree_id, count(*) AS files_before, count(*) - count(l.type) AS files_deleted,
           count(*) FILTER (l.mtime_ms <> p.mtime_ms) AS files_changed,
           sum(if(l.type IS NULL, p.bytes, 0))::BIGINT AS bytes_deleted
    FROM previous p LEFT JOIN listed l USING (import_id, path) WHERE p.type = 'file' GROUP BY ALL
)
SELECT import_id, tree_id,
       CASE WHEN import_id NOT IN (SELECT import_id FROM listed) THEN 'empty'
            WHEN files_deleted >= files_changed THEN 'deletion' ELSE 'rewrite' END AS alert,
       files_before, files_deleted, files_changed, bytes_deleted
FROM damage WHERE 2 * (files_deleted + files_changed) > files_before
"""

GUARDED_IMPORT = f"""
WITH {IMPORT_STATES_CTE},
first_types AS (
    SELECT tree_id, path, import_id AS since, type FROM fresh
    UNION ALL SELECT tree_id, path, -9223372036854775808, type FROM catalog_entries
),
cataloged AS (
    SELECT p.* REPLACE (f.type AS type)
    FROM previous p ASOF JOIN first_types f ON f.tree_id = p.tree_id AND f.path = p.path AND p.import_id > f.since
),
alerts AS (
    SELECT import_id, p.tree_id FROM cataloged p LEFT JOIN listed l USING (import_id, path) WHERE p.type = 'file'
    GROUP BY ALL HAVING 2 * count(*) FILTER (l.mtime_ms IS DISTINCT FROM p.mtime_ms) > count(*)
),
judged AS (
    SELECT *, outcome <> 'rejected' AND EXISTS (
        FROM alerts a WHERE a.tree_id = o.tree_id AND a.import_id <= o.import_id) AS held_back
    FROM ({IMPORT_LEDGER}) o
)
SELECT * FROM judged WHERE NOT held_back
UNION ALL BY NAME SELECT import_id, tree_id, 'held' AS outcome, held_back FROM judged WHERE held_back
"""

MOVE_DETECTION = f"""
WITH {_MOVES_CTE}
SELECT *, if({parent_path_sql("old_path")} IS NOT DISTINCT FROM {parent_path_sql("new_path")}, 'renamed', 'moved') AS kind
FROM moves
"""

DIRECTORY_MOVES = f"""
WITH {_MOVES_CTE},
folders AS (
    SELECT import_id, {parent_path_sql("old_path")} AS old_directory, {parent_path_sql("new_path")} AS new_directory, tree_id,
           count(*) AS file_count, sum(bytes)::BIGINT AS total_bytes
    FROM moves
    WHERE contains(old_path, '/') AND contains(new_path, '/') AND {basename_sql("old_path")} = {basename_sql("new_path")}
    GROUP BY ALL
)
SELECT * FROM folders f
WHERE file_count >= 2 AND NOT EXISTS (
    FROM listed l WHERE l.import_id = f.import_id AND starts_with(l.path || '/', f.old_directory || '/'))
"""

FILE_LINEAGE = f"""
WITH RECURSIVE {_MOVES_CTE},
ended AS (
    SELECT m.*, (
        SELECT min(a.import_id) FROM accepted a
        WHERE a.tree_id = m.tree_id AND a.import_id > m.import_id
          AND NOT EXISTS (FROM listed l WHERE l.import_id = a.import_id AND l.path = m.new_path)) AS vacated_at
    FROM moves m
),
chains AS (
    SELECT import_id AS first_import_id, old_path AS first_path, tree_id, import_id AS last_import_id,
           new_path AS last_path, 1 AS moves, vacated_at
    FROM ended b WHERE NOT EXISTS (FROM ended a WHERE a.vacated_at = b.import_id AND a.new_path = b.old_path)
    UNION ALL
    SELECT c.first_import_id, c.first_path, c.tree_id, b.import_id, b.new_path, c.moves + 1, b.vacated_at
    FROM chains c JOIN ended b ON b.import_id = c.vacated_at AND b.old_path = c.last_path
)
SELECT * EXCLUDE (vacated_at) FROM chains QUALIFY moves = max(moves) OVER (PARTITION BY first_import_id, first_path)
"""
