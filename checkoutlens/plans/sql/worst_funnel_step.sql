-- The step with the largest rounded loss, the earliest of equal ones.
SELECT variant_label, step, ['Product View', 'Add to Cart', 'Checkout', 'Payment', 'Purchase'][step_idx] AS step_label, round(100 - rate, 2) AS max_drop_off_pct
FROM step_losses QUALIFY row_number() OVER (PARTITION BY variant_label ORDER BY round(100 - rate, 2) DESC, step_idx) = 1
