"""DuckDB SQL for the saved model's scores. The queries cross join users and items, so they only suit small tables."""

from shelfrank.plans.datasets_sql import INTERACTIONS, ITEM_FEATURES, SPLIT_PAIRS

ITEM_VECTORS = f"""
WITH clicked AS (SELECT DISTINCT item_id FROM ({INTERACTIONS})),
tokens AS ({ITEM_FEATURES}),
parts AS (
    SELECT item_id, count(feature) AS n_features, count(bias) AS n_known, list(factors::DOUBLE[]) AS vectors,
           coalesce(sum(bias::DOUBLE), 0) AS bias, (SELECT max(len(factors)) FROM saved_feature_factors) AS width
    FROM (SELECT item_id FROM clicked UNION SELECT item_id FROM tokens)
    LEFT JOIN tokens USING (item_id)
    LEFT JOIN saved_feature_factors USING (feature)
    GROUP BY item_id
)
SELECT item_id, item_id IN (SELECT item_id FROM clicked) AS interacted, n_features, n_known,
       [coalesce(list_sum([vector[j] FOR vector IN vectors]), 0) FOR j IN range(1, width + 1)] AS factors, bias
FROM parts
"""

_SCORE = "list_dot_product(u.factors::DOUBLE[], i.factors) + u.bias::DOUBLE + i.bias"

ALL_SCORES = f"""
SELECT user_id, item_id, {_SCORE} AS score FROM saved_user_factors u, ({ITEM_VECTORS}) i WHERE interacted
"""

TOP_ITEMS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS item_rank, item_id, score
FROM ({ALL_SCORES})
QUALIFY item_rank <= 10
"""

SCORE_HOLDOUT_PAIRS = f"""
SELECT user_id, item_id, split, (split = 'test')::INT AS label, {_SCORE} AS score
FROM ({SPLIT_PAIRS}) JOIN ({ITEM_VECTORS}) i USING (item_id) LEFT JOIN saved_user_factors u USING (user_id)
"""

SCORE_PROFILE = f"""
SELECT user_id, count(score) AS n_items, min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       count(*) FILTER (score > 1) AS n_above_one, count(*) FILTER (score = best) AS n_at_max
FROM saved_user_factors
LEFT JOIN (SELECT *, max(score) OVER (PARTITION BY user_id) AS best FROM ({ALL_SCORES})) USING (user_id)
GROUP BY user_id
"""

COLD_ITEM_AUDIENCE = f"""
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS user_rank, user_id, score
FROM (
    SELECT user_id, item_id, {_SCORE} AS score
    FROM saved_user_factors u, ({ITEM_VECTORS}) i
    WHERE NOT interacted AND n_known > 0
)
QUALIFY user_rank <= 10
"""
