-- The cleaned campaign list.
SELECT * FROM clean_campaign_rows
