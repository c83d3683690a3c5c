-- Visits of arm B at each step over those of arm A, each visit counted once.
, counts AS (
    SELECT unnest([1, 2, 3, 4, 5])::int AS step_idx, unnest(['product_view', 'add_to_cart', 'begin_checkout', 'payment_attempt', 'purchase']) AS step, variant,
        unnest([has_product_view, has_add_to_cart, has_begin_checkout, has_payment_attempt, has_purchase]) AS flag
    FROM flagged_visits
)
SELECT step_idx, step, coalesce(sum(flag) FILTER (variant = 'a'), 0)::bigint AS count_a, coalesce(sum(flag) FILTER (variant = 'b'), 0)::bigint AS count_b,
    count_b::double / nullif(count_a, 0) - 1 AS count_lift
FROM counts GROUP BY step_idx, step
