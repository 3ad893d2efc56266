"""DuckDB SQL queries for the non-random splits."""

from shelfrank.plans.datasets_sql import DAILY_CLICKS, INTERACTIONS, SPLIT_PAIRS

HOLDOUT_TAIL = f"SELECT user_id, item_id, weight, split FROM ({SPLIT_PAIRS})"

HOLDOUT_RECENT = f"""
SELECT user_id, item_id, weight, last_date,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY last_date DESC, item_id DESC)
                 <= count(*) OVER (PARTITION BY user_id) // 10
            THEN 'test' ELSE 'train' END AS split
FROM ({INTERACTIONS})
"""

HOLDOUT_USERS = f"""
SELECT user_id,
       count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'test') AS n_test,
       coalesce(sum(weight) FILTER (split = 'train'), 0)::BIGINT AS train_weight,
       coalesce(sum(weight) FILTER (split = 'test'), 0)::BIGINT AS test_weight,
       n_train = 0 AS untrained
FROM ({HOLDOUT_TAIL})
GROUP BY user_id
HAVING n_test > 0
"""

SPLIT_BY_TIME = f"""
SELECT *, row_number() OVER (ORDER BY click_date, user_id, item_id) - 1 AS row_idx,
       CASE WHEN row_idx < 4 * count(*) OVER () // 5 THEN 'TRAIN' ELSE 'VALIDATION' END AS split
FROM ({DAILY_CLICKS})
"""
