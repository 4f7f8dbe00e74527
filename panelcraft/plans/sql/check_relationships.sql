-- Monthly-panel state codes missing from staged production.
SELECT c.state_alpha FROM align_monthly AS c
WHERE c.state_alpha IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stage_production AS p WHERE p.state_alpha = c.state_alpha)
