-- Purchases without an order and orders without a purchase, per arm.
, bought AS (SELECT DISTINCT session_id FROM clean_actions WHERE event_type = 'purchase' AND event_ts IS NOT NULL),
arms AS (SELECT DISTINCT session_id, variant FROM clean_visits),
sides AS (
    SELECT coalesce(b.session_id, o.session_id) AS session_id, o.order_id IS NOT NULL AS is_order, o.net_amount,
        CASE WHEN b.session_id IS NULL THEN 'order without purchase' WHEN o.order_id IS NULL THEN 'purchase without order' ELSE 'matched' END AS outcome
    FROM bought b FULL JOIN clean_order_rows o ON b.session_id = o.session_id
)
SELECT coalesce(variant, 'unknown') AS variant, outcome, count(DISTINCT session_id) AS sessions, count(*) FILTER (is_order) AS orders, coalesce(sum(net_amount), 0) AS net_amount
FROM sides LEFT JOIN arms USING (session_id) GROUP BY 1, 2
