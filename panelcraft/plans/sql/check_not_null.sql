-- Ranking rows whose z-score is NULL.
SELECT * FROM build_ranking_mart WHERE per_cow_zscore IS NULL
