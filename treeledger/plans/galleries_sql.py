"""DuckDB reference queries for `galleries`, limited to those that need no image decoding or config parsing."""

from treeledger.plans.common_sql import MESSAGES_CTE

DIRTY_GALLERIES = f"""
WITH {MESSAGES_CTE},
touches AS (
    SELECT c.tree_id, path, if(ext1 = '.galleryrc', 'config', 'changed') AS kind
    FROM catalog_entries c JOIN events e ON e.tree_id = c.tree_id AND e.import_id = c.last_change_at
    WHERE ext1 = '.galleryrc' OR (type = 'file' AND ext1 IN ('.jpg', '.jpeg'))
    UNION
    SELECT t.tree_id, path, 'removed'
    FROM tombstones t JOIN events e ON e.tree_id = t.tree_id AND e.import_id = t.removed_at
    WHERE ext1 IN ('.jpg', '.jpeg')
),
below AS (
    SELECT gallery_id, kind, NOT contains(path[length(root_path) + 2:], '/') AS direct
    FROM galleries g JOIN touches t ON t.tree_id = g.tree_id AND starts_with(path, root_path || '/')
)
SELECT gallery_id, count(*) FILTER (kind = 'changed') AS changed_images,
       count(*) FILTER (kind = 'removed') AS removed_images, count(*) FILTER (kind = 'config') AS changed_configs,
       NOT bool_or(direct) AS nested_only
FROM below WHERE direct OR kind <> 'config' GROUP BY gallery_id
"""

MISSING_THUMBNAILS = """
WITH sources AS (
    SELECT *, count(*) OVER (PARTITION BY sha256) AS image_count
    FROM images WHERE image_id IN (SELECT image_id FROM gallery_items)
    QUALIFY row_number() OVER (PARTITION BY sha256 ORDER BY tree_id, path) = 1
),
variants(variant, box_w, box_h) AS (VALUES (0::SMALLINT, 160::BIGINT, 100::BIGINT), (1::SMALLINT, 1280, 800))
SELECT lower(hex(sha256)) AS sha256, variant, image_count, tree_id, path,
       if(w > 0 AND h > 0, if(w * box_h >= h * box_w, box_w, greatest(1, round(w * box_h / h))), NULL)::INTEGER
           AS thumb_w,
       if(w > 0 AND h > 0, if(w * box_h >= h * box_w, greatest(1, round(h * box_w / w)), box_h), NULL)::INTEGER
           AS thumb_h
FROM sources s, variants v
WHERE NOT EXISTS (FROM thumbnails t WHERE t.orig_sha256 = s.sha256 AND t.variant = v.variant)
"""
