-- Visits that viewed, carted and ordered each product, and units sold.
, ids AS (
    SELECT product_id FROM clean_catalogue UNION SELECT product_id FROM clean_lines WHERE product_id IS NOT NULL
    UNION SELECT product_id FROM clean_actions WHERE product_id IS NOT NULL
),
seen AS (
    SELECT product_id, count(DISTINCT session_id) FILTER (event_type = 'product_view') AS viewing, count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS carting
    FROM clean_actions WHERE event_ts IS NOT NULL GROUP BY product_id
),
bought AS (SELECT product_id, count(DISTINCT session_id) AS ordering FROM clean_lines JOIN clean_order_rows USING (order_id) GROUP BY product_id),
sold AS (SELECT product_id, sum(quantity) AS units FROM clean_lines GROUP BY product_id),
kinds AS (SELECT product_id, min(category) AS category FROM clean_catalogue GROUP BY product_id),
counts AS (
    SELECT product_id, category, coalesce(viewing, 0) AS viewing, coalesce(carting, 0) AS carting, coalesce(ordering, 0) AS ordering, CAST(coalesce(units, 0) AS BIGINT) AS units
    FROM ids LEFT JOIN kinds USING (product_id) LEFT JOIN seen USING (product_id) LEFT JOIN bought USING (product_id) LEFT JOIN sold USING (product_id)
)
SELECT *, carting / nullif(viewing, 0) AS cart_rate, ordering / nullif(carting, 0) AS order_rate FROM counts
