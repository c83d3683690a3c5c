-- Each step's visits as a share of those of the first.
SELECT c.variant_label, c.step_idx, c.step, c.sessions, 100.0::double * c.sessions / nullif(f.sessions, 0) AS pct_of_first
FROM step_counts c JOIN step_counts f ON f.variant_label = c.variant_label AND f.step_idx = 1
