"""DuckDB SQL for the expected output of the service streams once all input has been processed."""

from shelfrank.plans.scores_sql import TOP_ITEMS
from shelfrank.plans.serving_sql import ANSWER_REQUESTS, PARSED_REQUESTS, USER_ORDERS

STREAM_ANSWER_REQUESTS = (
    f"SELECT request_id, user_id, status, response FROM ({ANSWER_REQUESTS})"
)

STREAM_REQUEST_HEALTH = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (status = 'bad_request') AS n_bad,
       count(*) FILTER (status = 'unknown_user') AS n_unknown,
       count(*) FILTER (len(items) = 0) AS n_empty
FROM ({ANSWER_REQUESTS}) JOIN ({PARSED_REQUESTS}) USING (request_id)
GROUP BY hour_start
"""

STREAM_REQUEST_CONVERSIONS = f"""
SELECT request_id, item_id, user_id, item_rank, min(ordered_at) AS first_ordered_at
FROM ({PARSED_REQUESTS})
JOIN ({TOP_ITEMS}) USING (user_id)
JOIN ({USER_ORDERS}) USING (user_id, item_id)
WHERE item_rank <= 5 AND ordered_at > received_at AND ordered_at <= received_at + INTERVAL 72 HOUR
GROUP BY request_id, item_id, user_id, item_rank
"""

STREAM_SERVED_LISTS = f"""
SELECT request_id, received_at, a.user_id, status, items, 0 AS model_version, 0 AS orders_version
FROM ({ANSWER_REQUESTS}) a JOIN ({PARSED_REQUESTS}) USING (request_id)
"""
