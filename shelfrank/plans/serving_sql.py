"""DuckDB SQL for recommendations and request responses."""

from shelfrank.plans.datasets_sql import INTERACTIONS, ITEM_FEATURES, ITEM_LOOKUP
from shelfrank.plans.extracts_sql import (
    EXTRACT_CLICK_HISTORY,
    EXTRACT_RECENT_ORDERS,
    CATALOG_ITEMS_WITH_ALL_GROUPS,
    RECENT_ORDER_LINES,
)
from shelfrank.plans.scores_sql import ALL_SCORES, TOP_ITEMS

_ITEM_RANK = "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS item_rank"

USER_ORDERS = """
SELECT user_id, item_id, order_id, ordered_at
FROM order_lines JOIN customer_contacts USING (customer_id)
WHERE company = 1 AND user_id IS NOT NULL AND item_id IS NOT NULL
"""

RECOMMEND_ALL_USERS = f"""
SELECT user_id, item_rank, item_id, description, score
FROM ({TOP_ITEMS})
JOIN ({ITEM_LOOKUP}) USING (item_id)
ANTI JOIN ({EXTRACT_RECENT_ORDERS}) USING (user_id, item_id)
"""

RECOMMEND_BACKFILL = f"""
SELECT user_id, {_ITEM_RANK}, item_id, description, score
FROM ({ALL_SCORES})
JOIN ({ITEM_LOOKUP}) USING (item_id)
ANTI JOIN ({EXTRACT_RECENT_ORDERS}) USING (user_id, item_id)
QUALIFY item_rank <= 10
"""

RECOMMEND_UNSEEN = f"""
SELECT user_id, {_ITEM_RANK}, item_id, score
FROM ({ALL_SCORES})
SEMI JOIN ({ITEM_LOOKUP}) USING (item_id)
ANTI JOIN ({EXTRACT_RECENT_ORDERS}) USING (user_id, item_id)
ANTI JOIN ({INTERACTIONS}) USING (user_id, item_id)
QUALIFY item_rank <= 10
"""

RECOMMEND_POPULAR = f"""
WITH pairs AS ({INTERACTIONS}),
chart AS (
    SELECT item_id, sum(weight)::BIGINT AS popularity,
           row_number() OVER (ORDER BY sum(weight) DESC, item_id)::INT AS item_rank
    FROM pairs
    GROUP BY item_id
)
SELECT user_id, item_rank, item_id, description, popularity
FROM (SELECT * FROM (SELECT DISTINCT user_id FROM pairs), chart WHERE item_rank <= 10)
JOIN ({ITEM_LOOKUP}) USING (item_id)
ANTI JOIN ({EXTRACT_RECENT_ORDERS}) USING (user_id, item_id)
"""

RECOMMEND_PER_CUSTOMER = f"""
SELECT customer_id, item_rank, item_id, score, n_users
FROM (
    SELECT customer_id, item_id, sum(score) / count(*) AS score, count(*) AS n_users,
           row_number() OVER (PARTITION BY customer_id ORDER BY sum(score) DESC, item_id)::INT AS item_rank
    FROM (SELECT DISTINCT * FROM customer_contacts WHERE customer_id IS NOT NULL) JOIN ({ALL_SCORES}) USING (user_id)
    GROUP BY customer_id, item_id
)
SEMI JOIN ({ITEM_LOOKUP}) USING (item_id)
ANTI JOIN ({RECENT_ORDER_LINES}) USING (customer_id, item_id)
WHERE item_rank <= 10
"""


def build_user_lists_sql(ranked_sql: str) -> str:
    """Build SQL that collects one list per known user from a query with ``user_id``, ``item_rank`` and ``item_id``."""
    return f"""
    SELECT user_id, coalesce(list(item_id ORDER BY item_rank) FILTER (item_id IS NOT NULL), []) AS items
    FROM saved_user_factors LEFT JOIN ({ranked_sql}) USING (user_id)
    GROUP BY user_id
    """


PUBLISH_RECOMMENDATION_LISTS = f"""
SELECT user_id, len(items)::INT AS n_items, items, json_object(user_id, items)::VARCHAR AS document
FROM ({build_user_lists_sql(RECOMMEND_ALL_USERS)})
"""

PARSED_REQUESTS = """
SELECT DISTINCT request_id, received_at,
       CASE WHEN json_type(document, '$.userid') = 'VARCHAR' THEN document ->> '$.userid' END AS user_id
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM predict_requests)
"""

ANSWER_REQUESTS = f"""
SELECT request_id, user_id,
       CASE WHEN user_id IS NULL THEN 'bad_request' WHEN items IS NULL THEN 'unknown_user' ELSE 'ok' END AS status,
       items, response
FROM ({PARSED_REQUESTS})
LEFT JOIN (
    SELECT *, json_object(user_id, items)::VARCHAR AS response
    FROM ({build_user_lists_sql(f"SELECT * FROM ({RECOMMEND_ALL_USERS}) WHERE item_rank <= 5")})
) USING (user_id)
"""

REPLAY_REQUESTS = f"""
SELECT request_id, user_id,
       coalesce(list(item_id ORDER BY item_rank) FILTER (item_id IS NOT NULL AND NOT suppressed), []) AS items,
       count(*) FILTER (suppressed)::INT AS n_suppressed
FROM (
    SELECT request_id, user_id, item_id, item_rank, EXISTS (
        SELECT 1 FROM ({USER_ORDERS}) o
        WHERE o.user_id = r.user_id AND o.item_id = t.item_id
          AND o.ordered_at > r.received_at - INTERVAL 30 DAY AND o.ordered_at <= r.received_at
    ) AS suppressed
    FROM ({PARSED_REQUESTS}) r
    SEMI JOIN saved_user_factors USING (user_id)
    LEFT JOIN (SELECT * FROM ({TOP_ITEMS}) SEMI JOIN ({ITEM_LOOKUP}) USING (item_id) WHERE item_rank <= 5) t
        USING (user_id)
)
GROUP BY request_id, user_id
"""

DROPPED_CANDIDATES = f"""
SELECT user_id, item_rank, item_id,
       CASE WHEN count(customer_id) > 0 THEN 'recently_ordered' ELSE 'not_in_lookup' END AS reason,
       count(DISTINCT order_id) AS n_orders
FROM (
    SELECT user_id, item_rank, item_id FROM ({TOP_ITEMS})
    EXCEPT
    SELECT user_id, item_rank, item_id FROM ({RECOMMEND_ALL_USERS})
)
LEFT JOIN ({EXTRACT_RECENT_ORDERS}) USING (user_id, item_id)
GROUP BY user_id, item_rank, item_id
"""

SEEN_ITEMS = f"""
SELECT DISTINCT user_id, description
FROM ({EXTRACT_CLICK_HISTORY}) JOIN ({CATALOG_ITEMS_WITH_ALL_GROUPS}) USING (item_id)
WHERE user_id IS NOT NULL
"""

REVIEW_RECOMMENDATIONS = f"""
SELECT user_id, description, bool_or(seen) AS seen, min(item_rank) AS best_rank
FROM (
    SELECT user_id, description, false AS seen, item_rank FROM ({RECOMMEND_ALL_USERS})
    UNION ALL
    SELECT user_id, description, true, NULL FROM ({SEEN_ITEMS})
)
SEMI JOIN saved_user_factors USING (user_id)
GROUP BY user_id, description
"""

EXPLAIN_RECOMMENDATIONS = f"""
SELECT user_id, item_rank, item_id, score, feature,
       list_dot_product(u.factors::DOUBLE[], f.factors::DOUBLE[]) + f.bias::DOUBLE AS contribution
FROM ({RECOMMEND_ALL_USERS})
JOIN saved_user_factors u USING (user_id)
LEFT JOIN (SELECT * FROM ({ITEM_FEATURES}) JOIN saved_feature_factors USING (feature)) f USING (item_id)
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY contribution DESC, feature) = 1
"""

REBUILD_LIST_HISTORY = f"""
WITH arrivals AS (
    SELECT item_id, min(loaded_at) AS loaded_at FROM search_clicks
    WHERE company = 1 AND user_id IS NOT NULL AND click_date IS NOT NULL
    GROUP BY item_id
), ranked AS (
    SELECT day, user_id, item_id,
           row_number() OVER (PARTITION BY day, user_id ORDER BY score DESC, item_id)::INT AS item_rank
    FROM ({ALL_SCORES}) JOIN arrivals USING (item_id)
    JOIN generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2024-10-31', INTERVAL 1 DAY) days(day) ON loaded_at < day
    QUALIFY item_rank <= 10
), shown AS (
    SELECT *, dayofmonth(day) - row_number() OVER (PARTITION BY user_id, item_rank, item_id ORDER BY day) AS run
    FROM ranked r SEMI JOIN ({ITEM_LOOKUP}) USING (item_id)
    WHERE NOT EXISTS (
        FROM ({USER_ORDERS}) o
        WHERE o.user_id = r.user_id AND o.item_id = r.item_id
          AND ordered_at > day - INTERVAL 30 DAY AND ordered_at < day
    )
), entries AS (
    SELECT user_id, item_rank, item_id, min(day)::DATE AS valid_from, max(day)::DATE + 1 AS valid_to
    FROM shown GROUP BY user_id, item_rank, item_id, run
)
SELECT user_id, item_rank, item_id, valid_from, valid_to,
       count(DISTINCT order_id) FILTER (ordered_at >= valid_from AND ordered_at < valid_to) AS n_orders
FROM entries LEFT JOIN ({USER_ORDERS}) USING (user_id, item_id)
GROUP BY ALL
"""
