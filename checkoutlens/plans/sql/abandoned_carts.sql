-- Products whose latest cart action adds them, with no purchase at or after it.
, known_visits AS (SELECT DISTINCT session_id, user_id FROM clean_visits WHERE user_id <> 'guest' AND user_id IN (SELECT user_id FROM clean_users)),
acts AS (SELECT DISTINCT user_id, event_type, product_id, event_ts FROM clean_actions JOIN known_visits USING (session_id) WHERE event_ts IS NOT NULL),
bought AS (
    SELECT user_id, event_ts AS at FROM acts WHERE event_type = 'purchase'
    UNION SELECT user_id, order_ts FROM clean_order_rows WHERE order_ts IS NOT NULL
    UNION SELECT v.user_id, order_ts FROM clean_order_rows o JOIN known_visits v USING (session_id) WHERE order_ts IS NOT NULL
),
added AS (SELECT user_id, product_id, max(event_ts) AS added_ts FROM acts WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL GROUP BY ALL)
SELECT a.*, EXISTS (SELECT 1 FROM acts c WHERE c.user_id = a.user_id AND c.event_type = 'begin_checkout' AND c.event_ts >= added_ts) AS checkout_begun
FROM added a
WHERE NOT EXISTS (SELECT 1 FROM acts r WHERE r.user_id = a.user_id AND r.product_id = a.product_id AND r.event_type = 'remove_from_cart' AND r.event_ts >= added_ts)
    AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.user_id = a.user_id AND b.at >= added_ts)
