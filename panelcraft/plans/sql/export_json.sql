-- The trends mart, as read back from its JSON Lines export.
SELECT * FROM build_trends_mart
