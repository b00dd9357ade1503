"""DuckDB reference queries for `history`."""

from treeledger.plans.common_sql import COMPLETED_IMPORTS_CTE, ancestor_paths_sql

RETURNING_PATHS = """
WITH removed AS (
    SELECT tree_id, path, count(*) AS removals, max(removed_at) AS last_removed_at FROM tombstones GROUP BY ALL
)
SELECT r.*, type IS NOT NULL AS present, first_discovery_at AS returned_at,
       if(type IS NULL, NULL, (
           SELECT count(finished_at) FROM imports i
           WHERE i.tree_id = r.tree_id AND import_id >= last_removed_at AND import_id < first_discovery_at)
       ) AS imports_missed
FROM removed r LEFT JOIN catalog_entries USING (tree_id, path) WHERE removals > 1 OR type IS NOT NULL
"""

DELETED_SUBTREES = """
WITH tops AS (
    FROM tombstones t WHERE NOT EXISTS (
        FROM tombstones o
        WHERE o.tree_id = t.tree_id AND o.removed_at = t.removed_at AND starts_with(t.path, o.path || '/'))
)
SELECT tree_id, removed_at, tops.path, count(*) AS entries_removed,
       count(*) FILTER (t.ext1 IN ('.jpg', '.jpeg')) AS images_removed
FROM tops JOIN tombstones t USING (tree_id, removed_at) WHERE starts_with(t.path || '/', tops.path || '/') GROUP BY ALL
"""

DIRECTORY_CHURN = f"""
WITH changes AS (
    SELECT tree_id, path, last_change_at AS import_id, true AS is_edit
    FROM catalog_entries WHERE type = 'file' AND last_change_at <> first_discovery_at
    UNION ALL SELECT tree_id, path, removed_at, false FROM tombstones
)
SELECT tree_id, directory, count(*) FILTER (is_edit) AS edits, count(*) FILTER (NOT is_edit) AS removals,
       count(DISTINCT import_id) AS active_imports, max(import_id) AS last_import
FROM (SELECT *, unnest({ancestor_paths_sql("path")}) AS directory FROM changes) GROUP BY ALL
"""

TREE_SIZE_HISTORY = f"""
WITH {COMPLETED_IMPORTS_CTE},
dated AS (SELECT *, date_trunc('week', finished_at AT TIME ZONE 'UTC') AS week FROM completed),
weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start FROM dated)
SELECT tree_id, week_start, count(*) FILTER (week = week_start) AS import_count,
       sum(if(week = week_start, new_count, 0))::BIGINT AS new_count,
       sum(if(week = week_start, changed_count, 0))::BIGINT AS changed_count,
       sum(if(week = week_start, deleted_count, 0))::BIGINT AS deleted_count,
       last(entry_count ORDER BY finished_at, import_id) AS entry_count
FROM dated JOIN weeks ON week <= week_start GROUP BY ALL
"""

IMPORT_HEALTH = """
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY tree_id ORDER BY import_id)
              - row_number() OVER (PARTITION BY tree_id, finished_at IS NULL ORDER BY import_id) AS run
    FROM imports WHERE NOT waiting
),
runs AS (SELECT tree_id, count(*) AS failures FROM attempts WHERE finished_at IS NULL GROUP BY tree_id, run),
finished AS (
    SELECT tree_id, finished_at, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds,
           (epoch_us(finished_at) - lag(epoch_us(finished_at)) OVER (PARTITION BY tree_id ORDER BY finished_at)) / 1e6
               AS pause
    FROM attempts WHERE finished_at IS NOT NULL
),
totals AS (
    SELECT tree_id, count(finished_at) FILTER (NOT waiting) AS finished_count,
           count(*) FILTER (NOT waiting AND finished_at IS NULL) AS failed_count,
           count(*) FILTER (waiting) AS waiting_count,
           (SELECT coalesce(max(failures), 0) FROM runs r WHERE r.tree_id = i.tree_id) AS longest_failure_run
    FROM imports i GROUP BY tree_id
)
SELECT totals.*, max(finished_at) AS last_finished_at, median(seconds) AS median_seconds,
       max(pause) AS longest_pause_seconds
FROM totals LEFT JOIN finished USING (tree_id) GROUP BY ALL
"""
