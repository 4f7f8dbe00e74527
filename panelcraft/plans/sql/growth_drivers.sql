-- Yearly change in production as herd growth at mean yield plus yield growth at mean herd.
WITH months AS (
  SELECT state_alpha, month_date, max(p) AS p, max(c) AS c
  FROM (SELECT state_alpha, month_date, milk_production_lb AS p, NULL AS c FROM stage_production
        UNION ALL SELECT state_alpha, month_date, NULL, milk_cow_head FROM stage_inventory)
  GROUP BY ALL
), years AS (
  SELECT state_alpha, CAST(year(month_date) AS INTEGER) AS year,
         CASE WHEN count(p) = 12 THEN sum(p) END AS p, CASE WHEN count(c) = 12 THEN avg(c) END AS c
  FROM months GROUP BY ALL
), nation AS (
  SELECT year + 1 AS year, p AS p0 FROM years WHERE state_alpha = 'US'
)
SELECT n.state_alpha, n.year, n.p - o.p AS production_change_lb,
       (n.c - o.c) * (n.p / n.c + o.p / o.c) / 2 AS herd_effect_lb,
       (n.p / n.c - o.p / o.c) * (n.c + o.c) / 2 AS yield_effect_lb,
       (n.p - o.p) / nullif(u.p0, 0) AS national_growth_part
FROM years AS n JOIN years AS o ON n.state_alpha = o.state_alpha AND o.year = n.year - 1
LEFT JOIN nation AS u ON u.year = n.year
WHERE n.p IS NOT NULL AND o.p IS NOT NULL AND n.c > 0 AND o.c > 0
