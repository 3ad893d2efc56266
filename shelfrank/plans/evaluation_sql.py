"""Evaluation metrics for the saved model in DuckDB SQL, computed directly from their pairwise definitions."""

from shelfrank.plans.datasets_sql import INTERACTIONS, ITEM_INDEX, SPLIT_PAIRS
from shelfrank.plans.scores_sql import ALL_SCORES, SCORE_HOLDOUT_PAIRS, TOP_ITEMS
from shelfrank.plans.serving_sql import RECOMMEND_ALL_USERS

TEST_PAIRS = f"SELECT * FROM ({SPLIT_PAIRS}) WHERE split = 'test'"
TRAIN_PAIRS = f"SELECT * FROM ({SPLIT_PAIRS}) WHERE split = 'train'"
EVALUATED_LISTS = (
    f"SELECT * FROM ({TOP_ITEMS}) SEMI JOIN ({TEST_PAIRS}) USING (user_id)"
)


def build_auc_query(scores_query: str) -> str:
    """Build the SQL for each test user's AUC, given a query that returns ``(user_id, item_id, score)``."""
    return f"""
    WITH labelled AS (
        SELECT user_id, score, split IS NOT NULL AS positive
        FROM ({scores_query}) LEFT JOIN ({TEST_PAIRS}) USING (user_id, item_id)
    )
    SELECT user_id, n_pos, n_neg, auc
    FROM (
        SELECT user_id, count(*) FILTER (positive) AS n_pos, count(*) FILTER (NOT positive) AS n_neg
        FROM labelled
        GROUP BY user_id
    )
    LEFT JOIN (
        SELECT user_id, sum(sign(p.score - n.score) + 1) / (2 * count(*)) AS auc
        FROM labelled p JOIN labelled n USING (user_id)
        WHERE p.positive AND NOT n.positive
        GROUP BY user_id
    ) USING (user_id)
    WHERE n_pos > 0
    """


def build_precision_sql(scores_query: str) -> str:
    """Build the SQL for each test user's precision at 5, given a query that returns ``(user_id, item_id, score)``."""
    return f"""
    SELECT user_id, count(*) AS n_test, count(*) FILTER (place <= 5)::INT AS n_hits, n_hits / 5 AS precision_at_5
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS place FROM ({scores_query}))
    SEMI JOIN ({TEST_PAIRS}) USING (user_id, item_id)
    GROUP BY user_id
    """


USER_AUC = build_auc_query(ALL_SCORES)

PRECISION_AT_FIVE = build_precision_sql(ALL_SCORES)

PRECISION_RECALL_CURVE = f"""
SELECT k::INT AS k, count(*) AS n_users, avg(n_hits / k) AS precision, avg(n_hits / n_test) AS recall,
       avg((n_hits > 0)::INT) AS hit_rate
FROM (
    SELECT k, user_id, count(*) AS n_test, count(*) FILTER (item_rank <= k) AS n_hits
    FROM ({TEST_PAIRS}) SEMI JOIN saved_user_factors USING (user_id) LEFT JOIN ({TOP_ITEMS}) USING (user_id, item_id),
         generate_series(1, 10) lengths (k)
    GROUP BY k, user_id
)
GROUP BY k
"""

EVALUATE_UNSEEN = f"""
WITH unseen AS (SELECT * FROM ({ALL_SCORES}) ANTI JOIN ({TRAIN_PAIRS}) USING (user_id, item_id))
SELECT user_id, n_pos, n_neg, auc, precision_at_5
FROM ({build_auc_query("FROM unseen")}) JOIN ({build_precision_sql("FROM unseen")}) USING (user_id)
"""

THRESHOLD_PRECISION = f"""
SELECT user_id, count(*)::INT AS n_checked, count(*) FILTER (score > 1)::INT AS n_above,
       n_above / n_checked AS threshold_precision
FROM (
    SELECT user_id, score
    FROM ({SCORE_HOLDOUT_PAIRS}) JOIN ({ITEM_INDEX}) USING (item_id)
    WHERE split = 'test' AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY item_idx) <= 5
)
GROUP BY user_id
"""

EVALUATE_SAVED_MODEL = f"""
SELECT count(*) AS n_users, count(auc) AS n_auc_users, avg(auc) AS auc, avg(threshold_precision) AS threshold_precision
FROM ({USER_AUC}) JOIN ({THRESHOLD_PRECISION}) USING (user_id)
"""

PERSONALIZATION_INDEX_COSINE = f"""
WITH numbers AS (
    SELECT user_id, list(item_idx::DOUBLE ORDER BY item_rank) AS vector, max(item_idx) > 0 AS non_zero
    FROM ({EVALUATED_LISTS}) JOIN ({ITEM_INDEX}) USING (item_id)
    GROUP BY user_id
)
SELECT count(*) AS n_users,
       1 - (
           SELECT coalesce(sum(list_cosine_similarity(a.vector, b.vector)), 0)
           FROM numbers a JOIN numbers b ON a.user_id < b.user_id AND a.non_zero AND b.non_zero
       ) / nullif(count(*) * count(*), 0) AS personalization
FROM numbers
"""

PERSONALIZATION_OVERLAP = f"""
WITH listed AS ({EVALUATED_LISTS}),
lists AS (SELECT user_id, list(item_id) AS items FROM listed GROUP BY user_id)
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       1 - (
           SELECT avg(len(list_intersect(a.items, b.items)) / len(a.items))
           FROM lists a JOIN lists b ON a.user_id < b.user_id
       ) AS personalization
FROM listed
"""

ITEM_POPULARITY = f"""
SELECT item_id,
       coalesce(sum(weight) FILTER (split = 'test'), 0)::BIGINT AS test_weight,
       coalesce(sum(weight) FILTER (split = 'train'), 0)::BIGINT AS train_weight,
       count(*) FILTER (split = 'test') AS n_test_users,
       count(*) FILTER (split = 'train') AS n_train_users
FROM ({SPLIT_PAIRS})
GROUP BY item_id
"""

POPULARITY_AUC = f"""
WITH everyone AS (SELECT * FROM (SELECT DISTINCT user_id FROM ({INTERACTIONS})), ({ITEM_POPULARITY}))
SELECT user_id, n_pos, n_neg, by_test.auc AS auc_test_popularity, by_train.auc AS auc_train_popularity
FROM ({build_auc_query("SELECT user_id, item_id, test_weight AS score FROM everyone")}) by_test
JOIN ({build_auc_query("SELECT user_id, item_id, train_weight AS score FROM everyone")}) by_train USING (user_id, n_pos, n_neg)
"""

MODEL_VS_POPULARITY = f"""
SELECT band, count(*) AS n_users, avg(auc) AS model_auc, avg(auc_train_popularity) AS popularity_auc,
       count(*) FILTER (auc > auc_train_popularity) AS n_model_better
FROM ({USER_AUC})
JOIN ({POPULARITY_AUC}) USING (user_id)
JOIN (
    SELECT user_id,
           unnest(['all', CASE WHEN count(*) < 10 THEN 'light' WHEN count(*) < 100 THEN 'regular' ELSE 'heavy' END])
               AS band
    FROM ({INTERACTIONS})
    GROUP BY user_id
) USING (user_id)
WHERE auc IS NOT NULL
GROUP BY band
"""

ITEM_EXPOSURE = f"""
SELECT item_id, n_users, coalesce(ranked, 0) AS n_top, coalesce(shown, 0) AS n_recommended, best_rank,
       coalesce(shown, 0) / sum(shown) OVER () AS share
FROM (SELECT item_id, count(*) AS n_users FROM ({INTERACTIONS}) GROUP BY item_id)
LEFT JOIN (SELECT item_id, count(*) AS ranked FROM ({TOP_ITEMS}) GROUP BY item_id) USING (item_id)
LEFT JOIN (
    SELECT item_id, count(*) AS shown, min(item_rank) AS best_rank FROM ({RECOMMEND_ALL_USERS}) GROUP BY item_id
) USING (item_id)
"""

PURCHASE_KPI = f"""
SELECT customer_id, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_ordered,
       count(DISTINCT item_id) FILTER (item_rank IS NOT NULL) AS n_hits, n_hits / n_ordered AS hit_rate
FROM order_lines
LEFT JOIN (SELECT * FROM customer_contacts SEMI JOIN saved_user_factors USING (user_id)) USING (customer_id)
LEFT JOIN ({TOP_ITEMS}) USING (user_id, item_id)
WHERE company = 1 AND ordered_at > TIMESTAMP '2024-10-29' AND customer_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY customer_id
"""
