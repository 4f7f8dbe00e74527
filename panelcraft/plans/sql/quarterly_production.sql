-- Production per state and quarter: the quarter's own figure, else the sum of its three months.
WITH labels AS (
  SELECT * FROM (VALUES ('JAN', 1, 1), ('FEB', 1, 2), ('MAR', 1, 3), ('APR', 2, 1), ('MAY', 2, 2), ('JUN', 2, 3),
    ('JUL', 3, 1), ('AUG', 3, 2), ('SEP', 3, 3), ('OCT', 4, 1), ('NOV', 4, 2), ('DEC', 4, 3),
    ('JAN THRU MAR', 1, 0), ('APR THRU JUN', 2, 0), ('JUL THRU SEP', 3, 0), ('OCT THRU DEC', 4, 0)) AS t(label, quarter, part)
), known AS (
  SELECT state_alpha, year, CAST(quarter AS INTEGER) AS quarter,
         max(milk_production_lb) FILTER (part = 0) AS own,
         max(milk_production_lb) FILTER (part = 1) + max(milk_production_lb) FILTER (part = 2)
           + max(milk_production_lb) FILTER (part = 3) AS months
  FROM parse_measure JOIN labels ON reference_period_desc = label
  GROUP BY state_alpha, year, quarter
)
SELECT k.state_alpha, k.year, k.quarter, coalesce(k.own, k.months) AS production_lb,
       CASE WHEN k.own IS NOT NULL THEN 'quarterly' WHEN k.months IS NOT NULL THEN 'monthly' END AS basis,
       coalesce(k.own, k.months) / nullif(coalesce(u.own, u.months), 0) AS us_share
FROM known AS k LEFT JOIN known AS u
  ON u.state_alpha = 'US' AND u.year IS NOT DISTINCT FROM k.year AND u.quarter = k.quarter
