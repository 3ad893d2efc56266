"""DuckDB SQL that fully recomputes the expected contents of the stored tables after their first incremental update."""

from shelfrank.plans.datasets_sql import EXCLUDED_ITEMS, ITEM_LOOKUP
from shelfrank.plans.scores_sql import TOP_ITEMS
from shelfrank.plans.serving_sql import (
    PUBLISH_RECOMMENDATION_LISTS,
    USER_ORDERS,
    build_user_lists_sql,
)

ELIGIBLE_CLICKS = f"""
SELECT * FROM search_clicks ANTI JOIN ({EXCLUDED_ITEMS}) USING (item_id)
WHERE company = 1 AND user_id IS NOT NULL AND item_id IS NOT NULL AND click_date IS NOT NULL
"""

MERGE_CLICK_INCREMENT = f"""
SELECT user_id, item_id, count(DISTINCT click_date) AS weight,
       min(click_date) AS first_date, max(click_date) AS last_date,
       CASE count(DISTINCT click_date) FILTER (loaded_at < TIMESTAMP '2024-10-25')
            WHEN 0 THEN 'inserted' WHEN weight THEN 'unchanged' ELSE 'updated' END AS change
FROM ({ELIGIBLE_CLICKS})
GROUP BY user_id, item_id
"""

EXTEND_INDEXES = f"""
WITH loads AS (SELECT *, loaded_at >= TIMESTAMP '2024-10-01' AS later FROM ({ELIGIBLE_CLICKS}))
SELECT side, entity_id, row_number() OVER (PARTITION BY side ORDER BY is_new, first_date, entity_id) - 1 AS idx, is_new
FROM (
    SELECT 'item' AS side, item_id AS entity_id, bool_and(later) AS is_new,
           coalesce(min(click_date) FILTER (NOT later), min(click_date)) AS first_date
    FROM loads
    GROUP BY item_id
    UNION ALL
    SELECT 'user', user_id, bool_and(later), NULL FROM loads GROUP BY user_id
)
"""

ROLL_RECENT_ORDERS = f"""
SELECT user_id, item_id, coalesce(today, yesterday) AS last_ordered_at,
       CASE WHEN yesterday IS NULL THEN 'inserted' WHEN today IS NULL THEN 'expired'
            WHEN today > yesterday THEN 'updated' ELSE 'unchanged' END AS change
FROM (
    SELECT user_id, item_id,
           max(ordered_at) FILTER (ordered_at < TIMESTAMP '2024-10-31') AS yesterday,
           max(ordered_at) FILTER (ordered_at > TIMESTAMP '2024-10-02') AS today
    FROM ({USER_ORDERS})
    WHERE ordered_at > TIMESTAMP '2024-10-01'
    GROUP BY user_id, item_id
)
"""

LAST_WEEKS_RECOMMENDATIONS = f"""
SELECT * FROM ({TOP_ITEMS})
SEMI JOIN ({ITEM_LOOKUP}) USING (item_id)
ANTI JOIN (
    SELECT * FROM ({USER_ORDERS}) WHERE ordered_at > TIMESTAMP '2024-09-25' AND ordered_at < TIMESTAMP '2024-10-25'
) USING (user_id, item_id)
"""

UPSERT_RECOMMENDATION_LISTS = f"""
SELECT user_id, later.items,
       (len(later.items) - len(list_intersect(later.items, earlier.items)))::INT AS n_added,
       (len(earlier.items) - len(list_intersect(later.items, earlier.items)))::INT AS n_removed,
       CASE WHEN later.items = earlier.items THEN DATE '2024-10-25' ELSE DATE '2024-11-01' END AS updated_on
FROM ({PUBLISH_RECOMMENDATION_LISTS}) later JOIN ({build_user_lists_sql(LAST_WEEKS_RECOMMENDATIONS)}) earlier USING (user_id)
"""
