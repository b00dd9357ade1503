"""DuckDB SQL equivalents of the `viewer` plans."""

_PICTURES_CTE = """
pictures AS (
    SELECT gallery_id, seq, image_id, path, sha256, taken_at,
           (SELECT thumb_path FROM thumbnails WHERE orig_sha256 = sha256 AND variant = 0) AS small_path,
           (SELECT thumb_path FROM thumbnails WHERE orig_sha256 = sha256 AND variant = 1) AS large_path
    FROM gallery_items JOIN images USING (image_id) SEMI JOIN galleries USING (gallery_id)
)
"""

ACCOUNT_GALLERY_INDEX = f"""
WITH {_PICTURES_CTE},
cards AS (
    SELECT gallery_id, name, count(seq) AS item_count, min(taken_at) AS first_taken_at, max(taken_at) AS last_taken_at,
           first(small_path ORDER BY seq) FILTER (small_path IS NOT NULL) AS cover_path
    FROM galleries LEFT JOIN pictures USING (gallery_id) GROUP BY ALL
)
SELECT account, gallery_id,
       row_number() OVER (PARTITION BY account ORDER BY last_taken_at DESC NULLS LAST, gallery_id)::INTEGER AS position,
       cards.* EXCLUDE (gallery_id)
FROM gallery_access JOIN cards USING (gallery_id)
"""

GALLERY_MANIFEST_EXPORT = f"""
WITH {_PICTURES_CTE}
SELECT gallery_id, (row_number() OVER w)::INTEGER AS position, ceil(row_number() OVER w / 50)::INTEGER AS page,
       image_id, path, lag(image_id) OVER w AS previous_image_id, lead(image_id) OVER w AS next_image_id,
       small_path, large_path
FROM pictures WINDOW w AS (PARTITION BY gallery_id ORDER BY seq)
"""

ACCOUNT_PHOTO_TIMELINE = f"""
WITH {_PICTURES_CTE},
months AS (
    SELECT account, date_trunc('month', taken_at AT TIME ZONE 'UTC')::DATE AS month_start,
           count(DISTINCT image_id) AS image_count, count(DISTINCT sha256) AS content_count
    FROM gallery_access JOIN pictures USING (gallery_id) GROUP BY ALL
)
SELECT *, (sum(image_count) OVER (PARTITION BY account ORDER BY month_start))::BIGINT AS images_so_far FROM months
"""

NESTED_GALLERY_EXPOSURE = """
WITH filled AS (
    SELECT gallery_id, g.tree_id, root_path, count(*) AS exposed_images
    FROM galleries g JOIN images i ON i.tree_id = g.tree_id AND starts_with(path, root_path || '/') GROUP BY ALL
)
SELECT f.gallery_id, a.account, arg_max(o.gallery_id, length(o.root_path)) AS via_gallery_id, exposed_images
FROM filled f
JOIN galleries o ON o.tree_id = f.tree_id AND starts_with(f.root_path, o.root_path || '/')
JOIN gallery_access a ON a.gallery_id = o.gallery_id
WHERE NOT EXISTS (FROM gallery_access own WHERE own.gallery_id = f.gallery_id AND own.account = a.account)
GROUP BY ALL
"""

PHOTO_SESSIONS = """
WITH spaced AS (
    SELECT tree_id, taken_at,
           epoch_us(taken_at) - lag(epoch_us(taken_at)) OVER (PARTITION BY tree_id ORDER BY taken_at) AS pause,
           NOT EXISTS (FROM galleries g WHERE g.tree_id = i.tree_id AND starts_with(path, root_path || '/')) AS outside
    FROM images i
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 21600000000) OVER (PARTITION BY tree_id ORDER BY taken_at) AS session FROM spaced
)
SELECT tree_id, min(taken_at) AS started_at, max(taken_at) AS ended_at, count(*) AS image_count,
       count(*) FILTER (outside) AS outside_count
FROM numbered GROUP BY tree_id, session
"""

GALLERY_CLUSTERS = f"""
WITH RECURSIVE {_PICTURES_CTE},
links AS (SELECT DISTINCT a.gallery_id AS a, b.gallery_id AS b FROM pictures a JOIN pictures b USING (sha256)),
reached(gallery_id, origin) AS (
    SELECT gallery_id, gallery_id FROM galleries
    UNION SELECT b, origin FROM reached JOIN links ON a = gallery_id WHERE origin < b
),
members AS (SELECT gallery_id, min(origin) AS cluster_id FROM reached GROUP BY ALL),
clusters AS (
    SELECT cluster_id, count(DISTINCT gallery_id) AS cluster_size, count(DISTINCT sha256) AS content_count
    FROM members LEFT JOIN pictures USING (gallery_id) GROUP BY ALL
)
SELECT gallery_id, clusters.* FROM members JOIN clusters USING (cluster_id)
"""
