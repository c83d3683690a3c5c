-- Purchases per payment attempt, by the method of the visit's first order.
, methods AS (
    SELECT session_id, payment_method FROM clean_order_rows WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY order_ts NULLS LAST, order_id NULLS LAST, payment_method NULLS LAST) = 1
)
SELECT coalesce(payment_method, 'unknown') AS payment_method, variant_label, count(*) AS attempts, avg(has_purchase) AS success_rate
FROM known_flagged_visits LEFT JOIN methods USING (session_id) WHERE has_payment_attempt = 1 GROUP BY 1, 2
