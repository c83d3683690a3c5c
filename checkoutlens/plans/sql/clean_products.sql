-- The catalogue without exact copies, text normalized.
SELECT product_id, category, cost, rating, title FROM clean_catalogue
