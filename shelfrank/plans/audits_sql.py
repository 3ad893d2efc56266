"""Data quality audit queries in DuckDB SQL."""

from shelfrank.plans.datasets_sql import DAILY_CLICKS, INTERACTIONS, ITEM_FEATURES
from shelfrank.plans.extracts_sql import (
    CATALOG_ITEMS_WITHOUT_GROUPS,
    EXTRACT_FACET_COUNTS,
    CATALOG_ITEMS_WITH_ALL_GROUPS,
)
from shelfrank.plans.serving_sql import PARSED_REQUESTS

CLICK_AUDIT = f"""
SELECT load_date, outcome, count(*) AS n_rows, count(*) FILTER (click_date < load_date) AS n_late
FROM (
    SELECT loaded_at::DATE AS load_date, click_date,
           CASE WHEN company IS DISTINCT FROM 1 THEN 'other_company'
                WHEN user_id IS NULL THEN 'no_user'
                WHEN item_id IS NULL THEN 'no_item'
                WHEN click_date IS NULL THEN 'no_date'
                WHEN item_id IN (SELECT item_id FROM ({CATALOG_ITEMS_WITHOUT_GROUPS})) THEN 'excluded_item'
                ELSE 'used' END AS outcome
    FROM search_clicks
)
GROUP BY load_date, outcome
"""

CATALOG_GAPS = f"""
SELECT item_id, gap, count(DISTINCT user_id) AS n_users, max(click_date) AS last_date
FROM (
    SELECT *, CASE WHEN item_id IN (SELECT item_id FROM ({CATALOG_ITEMS_WITHOUT_GROUPS})) THEN 'excluded'
                   WHEN item_id IN (SELECT item_id FROM ({CATALOG_ITEMS_WITH_ALL_GROUPS})) THEN NULL
                   WHEN item_id IN (SELECT item_id FROM item_catalog WHERE company = 1) THEN 'incomplete'
                   ELSE 'not_in_catalog' END AS gap
    FROM ({DAILY_CLICKS})
)
WHERE gap IS NOT NULL
GROUP BY item_id, gap
"""

TIED_ITEM_GROUPS = f"""
SELECT item_id, min(item_id) OVER same AS group_item_id, count(*) OVER same AS group_size, len(features) AS n_features
FROM (SELECT item_id, list(feature ORDER BY feature) AS features FROM ({ITEM_FEATURES}) GROUP BY item_id)
WINDOW same AS (PARTITION BY features)
QUALIFY group_size > 1
"""

UNKNOWN_REQUESTERS = f"""
SELECT user_id, count(*) AS n_requests, max(received_at) AS last_received_at,
       CASE WHEN user_id IN (SELECT user_id FROM ({INTERACTIONS})) THEN 'clicks'
            WHEN user_id IN (SELECT user_id FROM ({EXTRACT_FACET_COUNTS}) WHERE n_records > 0) THEN 'filters'
            ELSE 'none' END AS evidence
FROM ({PARSED_REQUESTS}) ANTI JOIN saved_user_factors USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
"""
