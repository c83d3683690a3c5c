-- Order lines without exact copies, ids normalized.
SELECT order_id, product_id, quantity FROM clean_lines
