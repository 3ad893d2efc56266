"""DuckDB reference queries for the output of the feedback streams after all input has been processed."""

from shelfrank.plans.datasets_sql import INTERACTIONS
from shelfrank.plans.extracts_sql import EXTRACT_FACET_COUNTS
from shelfrank.plans.serving_sql import USER_ORDERS

STREAM_INTERACTIONS = INTERACTIONS

STREAM_FACET_COUNTS = f"""
SELECT user_id, feature, sum(n_records)::BIGINT AS weight
FROM ({EXTRACT_FACET_COUNTS})
WHERE user_id IS NOT NULL
GROUP BY user_id, feature
"""

STREAM_RECENT_ORDERS = f"""
SELECT user_id, item_id, max(ordered_at) AS last_ordered_at, count(DISTINCT order_id) AS n_orders
FROM ({USER_ORDERS})
WHERE ordered_at > TIMESTAMP '2024-10-02'
GROUP BY user_id, item_id
"""
