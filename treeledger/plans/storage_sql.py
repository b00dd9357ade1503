"""DuckDB SQL equivalents of the `storage` plans that have exact results."""

from treeledger.plans.common_sql import (
    ancestor_paths_sql,
    basename_sql,
    parent_path_sql,
)

_FILES_CTE = "files AS (FROM catalog_entries WHERE type = 'file')"
_FILE_ANCESTORS_CTE = f"{_FILES_CTE}, below AS (SELECT *, unnest({ancestor_paths_sql('path')}) AS directory FROM files)"

DIRECTORY_USAGE = f"""
WITH below AS (SELECT *, unnest({ancestor_paths_sql("path")}) AS directory FROM catalog_entries),
folders AS (
    SELECT tree_id, directory FROM below UNION SELECT tree_id, path FROM catalog_entries WHERE type = 'directory'
)
SELECT tree_id, directory, count(path) AS entry_count, count(*) FILTER (type = 'file') AS file_count,
       sum(if(type = 'file', bytes, 0))::BIGINT AS total_bytes, max(mtime) FILTER (type = 'file') AS newest_mtime
FROM folders LEFT JOIN below USING (tree_id, directory) GROUP BY ALL
"""

LARGEST_FILES = f"""
WITH {_FILES_CTE}
SELECT tree_id, row_number() OVER (PARTITION BY tree_id ORDER BY bytes DESC, path)::INTEGER AS position, path, bytes,
       bytes / nullif(sum(bytes) OVER (PARTITION BY tree_id), 0) AS share
FROM files QUALIFY position <= 10
"""

EXTENSION_USAGE = f"""
WITH {_FILES_CTE},
named AS (SELECT *, if(ext1 IS NULL, '(unknown)', if(ext1 LIKE '.%', ext1, '(none)')) AS extension FROM files),
levels AS (
    SELECT 'tree_extension' AS level, tree_id, extension, bytes FROM named
    UNION ALL SELECT 'tree', tree_id, NULL, bytes FROM named
    UNION ALL SELECT 'extension', NULL, extension, bytes FROM named
    UNION ALL SELECT 'all', NULL, NULL, bytes FROM named
)
SELECT level, tree_id, extension, count(*) AS file_count, sum(bytes)::BIGINT AS total_bytes, max(bytes) AS max_bytes
FROM levels GROUP BY ALL
"""

FILE_AGE_SIZE_PROFILE = f"""
WITH {_FILES_CTE},
aged AS (
    SELECT *, (epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(mtime)) / 86400e6 AS days,
           count(*) OVER (PARTITION BY tree_id) AS tree_files
    FROM files
)
SELECT tree_id,
       CASE WHEN days < 0 THEN 'future' WHEN days < 30 THEN 'month' WHEN days < 365 THEN 'year'
            WHEN days < 1825 THEN 'five_years' ELSE 'older' END AS age_band,
       CASE WHEN bytes <= 0 THEN 'empty' WHEN bytes < 4096 THEN 'tiny' WHEN bytes < 1048576 THEN 'small'
            WHEN bytes < 1073741824 THEN 'large' ELSE 'huge' END AS size_band,
       count(*) AS file_count, sum(bytes)::BIGINT AS total_bytes, count(*) / max(tree_files) AS file_share
FROM aged GROUP BY ALL
"""

COLD_DIRECTORIES = f"""
WITH {_FILE_ANCESTORS_CTE},
cold AS (
    SELECT tree_id, directory, count(*) AS file_count, sum(bytes)::BIGINT AS total_bytes, max(mtime) AS newest_mtime
    FROM below GROUP BY ALL HAVING newest_mtime < TIMESTAMPTZ '2023-07-01 00:00:00+00'
)
SELECT * FROM cold c
WHERE NOT EXISTS (FROM cold o WHERE o.tree_id = c.tree_id AND starts_with(c.directory, o.directory || '/'))
"""

EMPTY_DIRECTORIES = """
WITH hollow AS (
    SELECT d.tree_id, d.path, count(*) AS directory_count
    FROM catalog_entries d JOIN catalog_entries e ON e.tree_id = d.tree_id AND starts_with(e.path || '/', d.path || '/')
    WHERE d.type = 'directory' GROUP BY ALL HAVING bool_and(e.type = 'directory')
)
SELECT * FROM hollow h
WHERE NOT EXISTS (FROM hollow o WHERE o.tree_id = h.tree_id AND starts_with(h.path, o.path || '/'))
"""

PATH_SEARCH = r"""
WITH patterns(pattern, regex) AS (VALUES
    ('**/*.tar.gz', '.*/[^/]*\.tar\.gz'),
    ('**/Pictures/**/IMG_????.jpg', '.*/Pictures/.*/IMG_[^/]{4}\.jpg'),
    ('/home/*/src/**', '/home/[^/]*/src/.*'),
    ('**/.*', '.*/\.[^/]*'),
    ('**/*%*', '.*/[^/]*%[^/]*'),
    ('**/*note.txt', '.*/[^/]*note\.txt'))
SELECT pattern, tree_id, path, type, bytes FROM catalog_entries JOIN patterns ON regexp_full_match(path, regex, 's')
"""

NAME_COLLISIONS = f"""
SELECT tree_id, path, lower(nfc_normalize({basename_sql("path")})) AS folded_name,
       count(*) OVER (PARTITION BY tree_id, {parent_path_sql("path")}, folded_name) AS group_size
FROM catalog_entries QUALIFY group_size > 1
"""

DUPLICATE_FILE_CANDIDATES = f"""
WITH {_FILES_CTE}
SELECT {basename_sql("path")} AS name, bytes, mtime, count(DISTINCT path) AS copies, count(DISTINCT tree_id) AS tree_count,
       min(path) AS first_path, bytes * (copies - 1) AS wasted_bytes
FROM files WHERE bytes > 0 GROUP BY name, bytes, mtime HAVING copies > 1
"""

DUPLICATE_CONTENTS = """
SELECT tree_id, path, sha256(content) AS sha256, octet_length(content) AS bytes,
       count(*) OVER (PARTITION BY content) AS copies,
       row_number() OVER (PARTITION BY content ORDER BY tree_id, path) = 1 AS keep
FROM file_contents WHERE octet_length(content) > 0 QUALIFY copies > 1
"""

DUPLICATE_DIRECTORIES = f"""
WITH {_FILE_ANCESTORS_CTE},
inventories AS (
    SELECT tree_id, directory, list((path[length(directory) + 1:], bytes) ORDER BY path) AS inventory,
           count(*) AS file_count, sum(bytes)::BIGINT AS total_bytes
    FROM below GROUP BY ALL HAVING file_count >= 3
)
SELECT tree_id, directory, first(tree_id) OVER w AS first_tree_id, first(directory) OVER w AS first_directory,
       count(*) OVER (PARTITION BY inventory) AS copies, file_count, total_bytes
FROM inventories WINDOW w AS (PARTITION BY inventory ORDER BY tree_id, directory) QUALIFY copies > 1
"""

SIMILAR_DIRECTORIES = f"""
WITH {_FILES_CTE},
members AS (
    SELECT tree_id, {parent_path_sql("path")} AS directory, {basename_sql("path")} AS name, bytes,
           count(*) OVER (PARTITION BY tree_id, directory) AS size
    FROM files WHERE contains(path, '/') QUALIFY size >= 5
)
SELECT a.tree_id AS tree_a, a.directory AS directory_a, b.tree_id AS tree_b, b.directory AS directory_b,
       count(*) AS shared_files, count(*) / (max(a.size) + max(b.size) - count(*)) AS jaccard
FROM members a JOIN members b USING (name, bytes)
WHERE (a.tree_id, a.directory) < (b.tree_id, b.directory) GROUP BY ALL HAVING jaccard >= 0.7
"""

OVERLAPPING_TREES = """
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY tree_id) AS size FROM catalog_entries)
SELECT a.tree_id AS tree_a, b.tree_id AS tree_b, count(*) AS shared_paths,
       count(*) FILTER ((a.type, a.bytes, a.mtime) <> (b.type, b.bytes, b.mtime)) AS differing_paths,
       max(a.size) - count(*) AS only_a, max(b.size) - count(*) AS only_b
FROM sized a JOIN sized b ON a.path = b.path AND a.tree_id < b.tree_id GROUP BY ALL
"""

FREQUENT_FILE_NAMES = f"""
WITH {_FILES_CTE}
SELECT {basename_sql("path")} AS name, count(*) AS file_count
FROM files GROUP BY name HAVING file_count * 1000 >= (SELECT count(*) FROM files)
"""
