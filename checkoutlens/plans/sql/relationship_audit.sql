-- Per reference: rows whose key is missing, names nothing, or names several rows.
, used AS (
    SELECT 'web_sessions' AS "table", 'user_id' AS column_name, 'shoppers' AS target, nullif(user_id, 'guest') AS v FROM clean_visits
    UNION ALL SELECT 'web_sessions' AS "table", 'campaign_id' AS column_name, 'campaigns' AS target, campaign_id AS v FROM clean_visits
    UNION ALL SELECT 'session_events' AS "table", 'session_id' AS column_name, 'web_sessions' AS target, session_id AS v FROM clean_actions
    UNION ALL SELECT 'session_events' AS "table", 'product_id' AS column_name, 'products' AS target, product_id AS v FROM clean_actions
    UNION ALL SELECT 'shop_orders' AS "table", 'session_id' AS column_name, 'web_sessions' AS target, session_id AS v FROM clean_order_rows
    UNION ALL SELECT 'shop_orders' AS "table", 'user_id' AS column_name, 'shoppers' AS target, nullif(user_id, 'guest') AS v FROM clean_order_rows
    UNION ALL SELECT 'order_items' AS "table", 'order_id' AS column_name, 'shop_orders' AS target, order_id AS v FROM clean_lines
    UNION ALL SELECT 'order_items' AS "table", 'product_id' AS column_name, 'products' AS target, product_id AS v FROM clean_lines
),
named AS (
    SELECT 'web_sessions' AS "table", 'user_id' AS column_name, user_id AS v, count(*) AS n FROM clean_users GROUP BY user_id
    UNION ALL SELECT 'web_sessions' AS "table", 'campaign_id' AS column_name, campaign_id AS v, count(*) AS n FROM clean_campaign_rows GROUP BY campaign_id
    UNION ALL SELECT 'session_events' AS "table", 'session_id' AS column_name, session_id AS v, count(*) AS n FROM clean_visits GROUP BY session_id
    UNION ALL SELECT 'session_events' AS "table", 'product_id' AS column_name, product_id AS v, count(*) AS n FROM clean_catalogue GROUP BY product_id
    UNION ALL SELECT 'shop_orders' AS "table", 'session_id' AS column_name, session_id AS v, count(*) AS n FROM clean_visits GROUP BY session_id
    UNION ALL SELECT 'shop_orders' AS "table", 'user_id' AS column_name, user_id AS v, count(*) AS n FROM clean_users GROUP BY user_id
    UNION ALL SELECT 'order_items' AS "table", 'order_id' AS column_name, order_id AS v, count(*) AS n FROM clean_order_rows GROUP BY order_id
    UNION ALL SELECT 'order_items' AS "table", 'product_id' AS column_name, product_id AS v, count(*) AS n FROM clean_catalogue GROUP BY product_id
)
SELECT "table", column_name, target, count(*) AS rows, count(*) FILTER (v IS NULL) AS missing, count(*) FILTER (v IS NOT NULL AND n IS NULL) AS unmatched,
    count(DISTINCT v) FILTER (n IS NULL) AS unmatched_values, count(*) FILTER (n > 1) AS ambiguous
FROM used LEFT JOIN named USING ("table", column_name, v) GROUP BY "table", column_name, target
