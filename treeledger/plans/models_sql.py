"""DuckDB SQL equivalent of the growth forecast, the only `models` plan with a closed-form solution."""

TREE_GROWTH_FORECAST = """
WITH points AS (
    SELECT tree_id, entry_count,
           (epoch_us(finished_at) - min(epoch_us(finished_at)) OVER (PARTITION BY tree_id)) / 86400e6 AS day
    FROM imports WHERE finished_at IS NOT NULL AND entry_count IS NOT NULL
)
SELECT tree_id, count(*) AS points, regr_slope(entry_count, day) AS entries_per_day,
       greatest(0, regr_intercept(entry_count, day) + entries_per_day * (max(day) + 90)) AS forecast_entries
FROM points GROUP BY tree_id HAVING count(*) >= 3 AND count(DISTINCT day) >= 2
"""
