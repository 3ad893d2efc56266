"""DuckDB SQL queries for implicit feedback, features, index mappings and matrices."""

from shelfrank.plans.extracts_sql import (
    CATALOG_ITEMS_WITHOUT_GROUPS,
    EXTRACT_CATALOG,
    EXTRACT_FACET_COUNTS,
    CATALOG_ITEMS_WITH_ALL_GROUPS,
    upper,
)

EXCLUDED_ITEMS = (
    f"SELECT DISTINCT item_id, category FROM ({CATALOG_ITEMS_WITHOUT_GROUPS})"
)

ITEM_LOOKUP = f"""
SELECT item_id, min(description) AS description, count(DISTINCT description) AS n_descriptions
FROM ({CATALOG_ITEMS_WITH_ALL_GROUPS})
WHERE item_id IS NOT NULL
GROUP BY item_id
"""

DAILY_CLICKS = """
SELECT click_date, user_id, item_id, coalesce(sum(n_clicks), 0)::BIGINT AS n_clicks
FROM search_clicks
WHERE company = 1 AND click_date IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY click_date, user_id, item_id
"""

INTERACTIONS = f"""
SELECT user_id, item_id, count(*) AS weight, min(click_date) AS first_date, max(click_date) AS last_date
FROM ({DAILY_CLICKS}) ANTI JOIN ({EXCLUDED_ITEMS}) USING (item_id)
GROUP BY user_id, item_id
"""

ITEM_FEATURES = f"""
SELECT DISTINCT item_id, {upper("token")} AS feature, 1::BIGINT AS weight
FROM (
    SELECT item_id, unnest([category, attr_name_1 || '-' || attr_value_1, attr_name_2 || '-' || attr_value_2,
                            attr_name_3 || '-' || attr_value_3, attr_name_4 || '-' || attr_value_4]) AS token
    FROM ({EXTRACT_CATALOG})
)
WHERE item_id IS NOT NULL AND token IS NOT NULL
"""

USER_FEATURES = f"""
SELECT user_id, feature, sum(n_records)::BIGINT AS weight
FROM ({EXTRACT_FACET_COUNTS}) SEMI JOIN ({INTERACTIONS}) USING (user_id)
GROUP BY user_id, feature
"""

PURCHASE_INTERACTIONS = """
SELECT user_id, item_id, (CASE net WHEN 0 THEN 1 ELSE net END)::BIGINT AS weight, description
FROM (SELECT user_id, item_id, coalesce(sum(quantity), 0) AS net FROM retail_lines GROUP BY user_id, item_id)
JOIN (SELECT item_id, min(description) AS description FROM retail_lines GROUP BY item_id) USING (item_id)
WHERE user_id IS NOT NULL AND net >= 0
"""

USER_INDEX = f"""
SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx FROM ({INTERACTIONS}) GROUP BY user_id
"""

ITEM_INDEX = f"""
SELECT item_id, row_number() OVER (ORDER BY min(first_date), item_id) - 1 AS item_idx, min(first_date) AS first_date
FROM ({INTERACTIONS})
GROUP BY item_id
"""

# Interactions labeled as train or test according to the standard split.
SPLIT_PAIRS = f"""
SELECT user_id, item_id, weight, item_idx, CASE WHEN n < 10 OR from_end <= n // 10 THEN 'test' ELSE 'train' END AS split
FROM (
    SELECT user_id, item_id, weight, item_idx, count(*) OVER (PARTITION BY user_id) AS n,
           row_number() OVER (PARTITION BY user_id ORDER BY item_idx DESC) AS from_end
    FROM ({INTERACTIONS}) JOIN ({ITEM_INDEX}) USING (item_id)
)
"""

INTERACTION_MATRIX = f"""
SELECT user_idx, item_idx, weight
FROM ({INTERACTIONS}) JOIN ({USER_INDEX}) USING (user_id) JOIN ({ITEM_INDEX}) USING (item_id)
"""

FEATURE_MATRICES = f"""
SELECT side, row_idx, dense_rank() OVER (PARTITION BY side ORDER BY feature) - 1 AS feature_idx, feature, weight
FROM (
    SELECT 'item' AS side, item_idx AS row_idx, feature, weight
    FROM ({ITEM_FEATURES}) JOIN ({ITEM_INDEX}) USING (item_id)
    UNION ALL
    SELECT 'user', user_idx, feature, weight FROM ({USER_FEATURES}) JOIN ({USER_INDEX}) USING (user_id)
)
"""

MATRIX_SHAPES = f"""
WITH pairs AS ({SPLIT_PAIRS}),
shapes (matrix, n_rows, n_cols, n_cells) AS (
    SELECT 'interactions', count(DISTINCT user_id), count(DISTINCT item_id), count(*) FROM pairs
    UNION ALL
    SELECT 'train', count(DISTINCT user_id), count(DISTINCT item_id), count(*) FILTER (split = 'train') FROM pairs
    UNION ALL
    SELECT 'test', count(DISTINCT user_id), count(DISTINCT item_id), count(*) FILTER (split = 'test') FROM pairs
    UNION ALL
    SELECT 'item_features', count(DISTINCT item_id), count(DISTINCT feature), count(*) FROM ({ITEM_FEATURES})
    UNION ALL
    SELECT 'user_features', (SELECT count(DISTINCT user_id) FROM pairs), count(DISTINCT feature),
           count(*) FILTER (weight > 0)
    FROM ({USER_FEATURES})
)
SELECT *, n_cells / nullif(n_rows * n_cols, 0) AS density FROM shapes
"""
