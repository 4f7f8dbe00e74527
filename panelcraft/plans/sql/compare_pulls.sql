-- Stored figures against those of the latest pull.
WITH landed AS (
  SELECT r.series_name, l.state_alpha, l.year, l.reference_period_desc, l.load_time, max(trim(l."Value", ' ')) AS value
  FROM union_geo_levels AS l
  JOIN (SELECT s.spec_id, s.series_name, s.source_desc, s.sector_desc, s.group_desc, s.commodity_desc,
               s.class_desc, s.statisticcat_desc, coalesce(m.matched_short_desc, s.short_desc) AS short_desc,
               s.freq_desc, s.min_year
        FROM series_specs AS s LEFT JOIN match_drifted_labels AS m ON s.spec_id = m.spec_id) AS r
    ON l.source_desc = r.source_desc AND l.sector_desc = r.sector_desc AND l.group_desc = r.group_desc
   AND l.commodity_desc = r.commodity_desc AND l.statisticcat_desc = r.statisticcat_desc
   AND l.short_desc = r.short_desc AND l.freq_desc = r.freq_desc
   AND (r.class_desc IS NULL OR l.class_desc = r.class_desc)
   AND l.year >= r.min_year
  WHERE l.agg_level_desc IN ('STATE', 'NATIONAL')
  GROUP BY ALL
), latest AS (
  SELECT * FROM landed
  QUALIFY row_number() OVER (PARTITION BY series_name, state_alpha, year, reference_period_desc ORDER BY load_time DESC) = 1
), stored AS (
  SELECT series_name, state_alpha, year, reference_period_desc, max(trim(value, ' ')) AS value
  FROM (SELECT 'milk_production_monthly' AS series_name, * FROM raw_milk_production
        UNION ALL SELECT 'milk_per_cow_monthly', * FROM raw_milk_per_cow
        UNION ALL SELECT 'milk_cow_inventory_monthly', * FROM raw_cow_inventory
        UNION ALL SELECT 'licensed_herds_annual', * FROM raw_licensed_herds)
  GROUP BY ALL
)
SELECT coalesce(n.series_name, o.series_name) AS series_name, coalesce(n.state_alpha, o.state_alpha) AS state_alpha,
       coalesce(n.year, o.year) AS year, coalesce(n.reference_period_desc, o.reference_period_desc) AS reference_period_desc,
       o.value AS old_value, n.value, n.load_time,
       CASE WHEN o.series_name IS NULL THEN 'added' WHEN n.series_name IS NULL THEN 'withdrawn'
            WHEN o.value IS NOT DISTINCT FROM n.value THEN 'unchanged' ELSE 'revised' END AS change
FROM latest AS n FULL JOIN stored AS o
  ON n.series_name = o.series_name AND n.state_alpha IS NOT DISTINCT FROM o.state_alpha
 AND n.year IS NOT DISTINCT FROM o.year AND n.reference_period_desc IS NOT DISTINCT FROM o.reference_period_desc
