"""DuckDB SQL queries for the snapshot extracts."""


def upper(expr: str) -> str:
    """Return SQL that uppercases ``expr`` like Spark. DuckDB maps characters 1:1, so expand the German sharp s first."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


CATALOG_ITEMS_WITH_ALL_GROUPS = """
SELECT * FROM item_catalog
WHERE company = 1 AND group_1 IS NOT NULL AND group_2 IS NOT NULL AND group_3 IS NOT NULL
"""

CATALOG_ITEMS_WITHOUT_GROUPS = "SELECT * FROM item_catalog WHERE company = 1 AND coalesce(group_1, group_2, group_3) IS NULL"

RECENT_ORDER_LINES = "SELECT * FROM order_lines WHERE company = 1 AND ordered_at > TIMESTAMP '2024-10-02'"

EXTRACT_CATALOG = f"""
SELECT item_id, category, attr_name_1, attr_value_1, attr_name_2, attr_value_2,
       attr_name_3, attr_value_3, attr_name_4, attr_value_4
FROM ({CATALOG_ITEMS_WITH_ALL_GROUPS}) ANTI JOIN ({CATALOG_ITEMS_WITHOUT_GROUPS}) USING (item_id)
"""

EXTRACT_CLICK_HISTORY = (
    "SELECT user_id, item_id, n_clicks, click_date FROM search_clicks WHERE company = 1"
)

EXTRACT_RECENT_ORDERS = f"""
SELECT customer_id, user_id, item_id, order_id
FROM ({RECENT_ORDER_LINES}) LEFT JOIN customer_contacts USING (customer_id)
"""

EXTRACT_FACET_COUNTS = f"""
SELECT user_id, category_id, {upper("facet || '-' || choice")} AS feature, count(n_clicks) AS n_records
FROM facet_clicks
WHERE company = 1 AND facet IS NOT NULL AND choice IS NOT NULL
GROUP BY ALL
"""

REFRESH_SNAPSHOTS = f"""
SELECT 'clicks' AS snapshot, count(*) AS n_rows, count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users
FROM ({EXTRACT_CLICK_HISTORY})
UNION ALL
SELECT 'items', count(*), count(DISTINCT item_id), NULL FROM ({EXTRACT_CATALOG})
UNION ALL
SELECT 'excluded_items', count(DISTINCT (item_id, category)), count(DISTINCT item_id), NULL FROM ({CATALOG_ITEMS_WITHOUT_GROUPS})
UNION ALL
SELECT 'item_lookup', count(*), count(DISTINCT item_id), NULL FROM ({CATALOG_ITEMS_WITH_ALL_GROUPS})
UNION ALL
SELECT 'recent_orders', count(*), count(DISTINCT item_id), count(DISTINCT user_id) FROM ({EXTRACT_RECENT_ORDERS})
UNION ALL
SELECT 'facet_counts', count(*), NULL, count(DISTINCT user_id) FROM ({EXTRACT_FACET_COUNTS})
"""
