-- Registered users without exact copies, text normalized.
SELECT user_id, signup_date, segment, city_tier, preferred_device FROM clean_users
