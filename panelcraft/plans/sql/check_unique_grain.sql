-- Repeated state-months of staged production.
SELECT state_alpha, month_date, count(*) AS n_rows FROM stage_production
GROUP BY state_alpha, month_date HAVING count(*) > 1
