-- The share of visits lost from step to step.
SELECT variant_label, step_idx, step, sessions, round(rate, 2) AS step_rate_pct, round(100 - rate, 2) AS drop_off_pct FROM step_losses
