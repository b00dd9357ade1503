"""DuckDB SQL equivalents of the `upkeep` plans."""

from treeledger.plans.common_sql import (
    COMPLETED_IMPORTS_CTE,
    basename_sql,
    parent_path_sql,
)
from treeledger.plans.events_sql import EVENT_DELIVERY_AUDIT

DANGLING_REFERENCES = """
WITH used(child_table, child_column, missing_id, kind) AS (
    SELECT 'catalog_entries', 'first_discovery_at', first_discovery_at, 'import' FROM catalog_entries
    UNION ALL SELECT 'catalog_entries', 'last_change_at', last_change_at, 'import' FROM catalog_entries
    UNION ALL SELECT 'tombstones', 'removed_at', removed_at, 'import' FROM tombstones
    UNION ALL SELECT 'gallery_access', 'gallery_id', gallery_id, 'gallery' FROM gallery_access
    UNION ALL SELECT 'gallery_items', 'gallery_id', gallery_id, 'gallery' FROM gallery_items
    UNION ALL SELECT 'gallery_items', 'image_id', image_id, 'image' FROM gallery_items
),
known(missing_id, kind) AS (
    SELECT import_id, 'import' FROM imports
    UNION ALL SELECT gallery_id, 'gallery' FROM galleries
    UNION ALL SELECT image_id, 'image' FROM images
)
SELECT child_table, child_column, missing_id, count(*) AS row_count
FROM used ANTI JOIN known USING (missing_id, kind) GROUP BY ALL
"""

LEDGER_RECONCILIATION = f"""
WITH {COMPLETED_IMPORTS_CTE},
checks(import_id, check_name, tree_id, recorded, expected) AS (
    SELECT import_id, 'balance', tree_id, entry_count,
           lag(entry_count, 1, 0) OVER (PARTITION BY tree_id ORDER BY import_id) + new_count - deleted_count
    FROM completed
    UNION ALL
    SELECT import_id, 'removals', tree_id, deleted_count,
           (SELECT count(*) FROM tombstones t WHERE t.tree_id = c.tree_id AND t.removed_at = c.import_id)
    FROM completed c
    UNION ALL
    SELECT import_id, 'catalog_size', tree_id, entry_count,
           (SELECT count(*) FROM catalog_entries e WHERE e.tree_id = c.tree_id)
    FROM completed c QUALIFY import_id = max(import_id) OVER (PARTITION BY tree_id)
)
SELECT * FROM checks WHERE recorded <> expected
"""

IMAGE_INDEX_DRIFT = """
SELECT tree_id, path,
       CASE WHEN ver IS NULL THEN 'unindexed' WHEN last_change_at IS NULL THEN 'orphaned' ELSE 'outdated' END
           AS problem,
       last_change_at AS catalog_ver, ver AS image_ver
FROM (FROM catalog_entries WHERE type = 'file' AND ext1 IN ('.jpg', '.jpeg')) FULL JOIN images USING (tree_id, path)
WHERE ver IS DISTINCT FROM last_change_at
"""

IMAGE_FIXITY_AUDIT = """
SELECT image_id, tree_id, path, if(content IS NULL, 'unreadable', 'altered') AS problem,
       lower(hex(i.sha256)) AS stored_sha256, sha256(content) AS actual_sha256
FROM images i JOIN catalog_entries USING (tree_id, path) LEFT JOIN file_contents USING (tree_id, path)
WHERE ver = last_change_at AND stored_sha256 IS DISTINCT FROM actual_sha256
"""

GALLERY_RESEQUENCE = """
WITH members AS (
    SELECT gallery_id, row_number() OVER (PARTITION BY gallery_id ORDER BY taken_at, path)::INTEGER AS seq,
           image_id, taken_at
    FROM galleries g JOIN images i ON i.tree_id = g.tree_id AND starts_with(path, root_path || '/')
),
wanted AS (
    SELECT gallery_id, list(image_id ORDER BY image_id) AS ids, list((seq, taken_at) ORDER BY seq) AS times
    FROM members GROUP BY ALL
),
stored AS (
    SELECT gallery_id, list(image_id ORDER BY image_id) AS ids, list((seq, taken_at) ORDER BY seq) AS times
    FROM gallery_items LEFT JOIN images USING (image_id) GROUP BY ALL
)
SELECT gallery_id, seq, image_id FROM members SEMI JOIN (FROM wanted EXCEPT FROM stored) USING (gallery_id)
"""

GALLERY_HIDE_FILES = f"""
WITH marked AS (
    SELECT gallery_id, seq AS old_seq, image_id,
           {basename_sql("path")} = 'cover.jpg' OR {basename_sql("path")} LIKE '.%' AS hidden
    FROM gallery_items JOIN images USING (image_id)
)
SELECT gallery_id, row_number() OVER (PARTITION BY gallery_id ORDER BY old_seq)::INTEGER AS seq, image_id, old_seq
FROM marked WHERE NOT hidden AND gallery_id IN (SELECT gallery_id FROM marked WHERE hidden)
"""

ORPHAN_GALLERY_CLEANUP = f"""
WITH configs AS (SELECT tree_id, {parent_path_sql("path")} AS parent FROM catalog_entries WHERE ext1 = '.galleryrc')
SELECT gallery_id, tree_id, root_path,
       (SELECT count(*) FROM gallery_access a WHERE a.gallery_id = g.gallery_id) AS grants_removed,
       (SELECT count(*) FROM gallery_items i WHERE i.gallery_id = g.gallery_id) AS items_removed
FROM galleries g
WHERE NOT EXISTS (
    FROM configs c WHERE c.tree_id = g.tree_id AND if(parent = '', '/', coalesce(parent, '.')) = g.root_path)
"""

ORPHAN_THUMBNAIL_CLEANUP = """
SELECT lower(hex(orig_sha256)) AS sha256, variant, thumb_path,
       if(orig_sha256 IN (SELECT i.sha256 FROM images i), 'file_gone', 'no_image') AS reason
FROM thumbnails
WHERE orig_sha256 NOT IN (SELECT i.sha256 FROM images i JOIN catalog_entries USING (tree_id, path) WHERE type = 'file')
"""

TOMBSTONE_RETENTION = """
WITH judged AS (
    SELECT tree_id, path, removed_at,
           CASE WHEN removed_at < max(removed_at) OVER (PARTITION BY tree_id, path) THEN 'removed_again'
                WHEN EXISTS (FROM catalog_entries c WHERE c.tree_id = t.tree_id AND c.path = t.path) THEN 'returned'
           END AS reason
    FROM tombstones t
)
SELECT * FROM judged
WHERE reason IS NOT NULL
  AND removed_at IN (SELECT import_id FROM imports WHERE finished_at < TIMESTAMPTZ '2024-06-01 00:00:00+00')
"""

LOST_EVENT_REQUEUE = f"""
SELECT event_id AS id, 'ImportFinished' AS name, payload FROM ({EVENT_DELIVERY_AUDIT}) WHERE status = 'lost'
"""

CATALOG_RESTORE = """
WITH chosen AS (
    SELECT *, count(*) OVER (PARTITION BY tree_id, path) - 1 AS superseded
    FROM restored_entries
    WHERE COLUMNS(* EXCLUDE (ext1)) IS NOT NULL AND type IN ('file', 'directory', 'link', 'other')
    QUALIFY row_number() OVER (
        PARTITION BY tree_id, path
        ORDER BY last_change_at DESC, mtime DESC, bytes DESC, first_discovery_at DESC, type DESC, ext1 DESC NULLS LAST
    ) = 1
)
FROM chosen c
WHERE NOT EXISTS (FROM tombstones t WHERE t.tree_id = c.tree_id AND t.path = c.path AND removed_at > last_change_at)
"""

RETIRED_TREE_PURGE = """
WITH retired AS (
    SELECT tree_id FROM imports
    EXCEPT SELECT tree_id FROM imports WHERE waiting OR started_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
),
lost_images AS (FROM images SEMI JOIN retired USING (tree_id)),
lost_galleries AS (SELECT DISTINCT gallery_id, tree_id FROM galleries SEMI JOIN retired USING (tree_id)),
gone AS (
    SELECT tree_id, 'imports' AS table_name FROM imports
    UNION ALL SELECT tree_id, 'catalog_entries' FROM catalog_entries
    UNION ALL SELECT tree_id, 'tombstones' FROM tombstones
    UNION ALL SELECT tree_id, 'images' FROM images
    UNION ALL SELECT tree_id, 'galleries' FROM galleries
    UNION ALL SELECT tree_id, 'gallery_access' FROM gallery_access JOIN lost_galleries USING (gallery_id)
    UNION ALL
    SELECT coalesce(tree_id, (SELECT min(tree_id) FROM lost_images l WHERE l.image_id = i.image_id)), 'gallery_items'
    FROM gallery_items i LEFT JOIN lost_galleries USING (gallery_id)
    UNION ALL
    SELECT (SELECT min(tree_id) FROM lost_images WHERE sha256 = orig_sha256), 'thumbnails' FROM thumbnails
    WHERE orig_sha256 NOT IN (SELECT sha256 FROM images ANTI JOIN retired USING (tree_id))
),
wanted AS (
    SELECT tree_id, unnest(['imports', 'catalog_entries', 'tombstones', 'images', 'galleries', 'gallery_access',
                            'gallery_items', 'thumbnails']) AS table_name
    FROM retired
)
SELECT tree_id, table_name, count(gone.tree_id) AS rows_deleted
FROM wanted LEFT JOIN gone USING (tree_id, table_name) GROUP BY ALL
"""
