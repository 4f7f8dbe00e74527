-- Unit labels of staged production other than LB.
SELECT unit_desc, count(*) AS n_rows FROM stage_production
WHERE unit_desc IS NOT NULL AND unit_desc <> 'LB' GROUP BY unit_desc
