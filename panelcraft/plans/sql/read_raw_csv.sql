-- The production table, as read back from its CSV copy.
SELECT * FROM raw_milk_production
