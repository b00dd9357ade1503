"""DuckDB reference queries for `events`."""

from treeledger.plans.common_sql import (
    COMPLETED_IMPORTS_CTE,
    MESSAGES_CTE,
    PAYLOAD_EXPR,
)

_CHANGES_CTE = """
changes AS (
    SELECT tree_id, last_change_at AS import_id, path,
           if(first_discovery_at = last_change_at, 'new', 'changed') AS change, ext1, type, bytes
    FROM catalog_entries
    UNION ALL SELECT tree_id, removed_at, path, 'deleted', ext1, NULL, NULL FROM tombstones
)
"""

OUTBOX_RECOVERY = f"""
WITH all_messages AS MATERIALIZED (
    SELECT row_number() OVER () AS message_id, * FROM (
        SELECT payload, sent_at, false AS relayed FROM stream_messages
        UNION ALL SELECT payload, queued_at, true FROM outbox)
),
{MESSAGES_CTE.replace("stream_messages", "all_messages")}
SELECT tree_id, import_id, count(*) FILTER (NOT m.relayed) AS earlier_messages, bool_or(m.relayed) AS relayed
FROM valid JOIN all_messages m USING (message_id) GROUP BY ALL
"""

MESSAGE_VALIDATION = f"WITH {MESSAGES_CTE} SELECT message_id, status, * EXCLUDE (message_id, status, sent_at) FROM decoded"

EVENT_DELIVERY_AUDIT = f"""
WITH {MESSAGES_CTE}, {COMPLETED_IMPORTS_CTE},
undelivered AS (
    SELECT *, import_id || '_done' AS event_id,
           CASE WHEN event_id IN (SELECT id FROM outbox) THEN 'queued'
                WHEN finished_at < (SELECT min(sent_at) FROM stream_messages) THEN 'expired' ELSE 'lost' END AS status
    FROM completed ANTI JOIN valid USING (tree_id, import_id)
    WHERE new_count > 0 OR changed_count > 0 OR deleted_count > 0
)
SELECT import_id, tree_id, event_id, status, if(status = 'lost', {PAYLOAD_EXPR}, NULL) AS payload FROM undelivered
"""

CHANGE_FEED = f"""
WITH {_CHANGES_CTE}
SELECT tree_id, import_id, path, change,
       CASE WHEN ext1 IN ('.jpg', '.jpeg') AND (change = 'deleted' OR type = 'file') THEN 'image'
            WHEN ext1 = '.galleryrc' AND change <> 'deleted' THEN 'config' ELSE 'other' END AS feed,
       type, bytes
FROM changes JOIN imports USING (tree_id, import_id) WHERE finished_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
"""

EVENT_DEDUP_STREAM = f"WITH {MESSAGES_CTE} SELECT tree_id, import_id, * EXCLUDE (tree_id, import_id) FROM events"

STRICT_CONSUMER_STREAM = f"""
WITH {MESSAGES_CTE}
SELECT message_id, if(status = 'ok', 'handled', 'blocked') AS state, tree_id, import_id
FROM decoded d WHERE NOT EXISTS (FROM decoded bad WHERE bad.status <> 'ok' AND bad.message_id < d.message_id)
"""

CHANGE_FEED_STREAM = f"""
WITH {MESSAGES_CTE}, {_CHANGES_CTE} SELECT * EXCLUDE (type) FROM changes SEMI JOIN valid USING (tree_id, import_id)
"""

CHANGE_VOLUME_STREAM = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('hour', d.sent_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS message_count,
       count(*) FILTER (status <> 'ok') AS invalid_count, count(e.import_id) AS event_count,
       coalesce(sum(e.new_count), 0)::BIGINT AS new_count, coalesce(sum(e.changed_count), 0)::BIGINT AS changed_count,
       coalesce(sum(e.deleted_count), 0)::BIGINT AS deleted_count
FROM decoded d LEFT JOIN events e USING (message_id) GROUP BY ALL
"""

TREE_STATUS_STREAM = f"""
WITH {MESSAGES_CTE},
judged AS (
    SELECT *, EXISTS (
        FROM events o WHERE o.tree_id = e.tree_id AND o.message_id < e.message_id AND o.import_id > e.import_id) AS late
    FROM events e
)
SELECT tree_id, max(import_id) AS latest_import_id, arg_max(entry_count, import_id) AS entry_count,
       count(*) AS event_count, (SELECT count(*) FROM valid v WHERE v.tree_id = j.tree_id) - count(*) AS repeat_count,
       count(*) FILTER (late) AS late_count
FROM judged j GROUP BY tree_id
"""

DELIVERY_LAG_STREAM = f"""
WITH {MESSAGES_CTE}
SELECT i.import_id, i.tree_id, count(v.sent_at) > 0 AS on_time,
       min(epoch_us(v.sent_at) - epoch_us(i.finished_at)) // 1000 AS lag_ms
FROM imports i LEFT JOIN valid v
  ON v.tree_id = i.tree_id AND v.import_id = i.import_id
 AND v.sent_at BETWEEN i.finished_at AND i.finished_at + INTERVAL 1 HOUR
WHERE i.finished_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' GROUP BY ALL
"""
