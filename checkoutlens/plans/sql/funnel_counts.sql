-- Visits that reach each step.
SELECT variant_label, step_idx, step, sessions FROM step_counts
