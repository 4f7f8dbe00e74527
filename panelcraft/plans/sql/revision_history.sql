-- Versions of each landed figure that differ from the one before, with the time each was valid.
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
), changes AS (
  SELECT * FROM landed
  WINDOW figure AS (PARTITION BY series_name, state_alpha, year, reference_period_desc ORDER BY load_time)
  QUALIFY row_number() OVER figure = 1 OR value IS DISTINCT FROM lag(value) OVER figure
)
SELECT series_name, state_alpha, year, reference_period_desc, value, load_time AS valid_from,
       lead(load_time) OVER (PARTITION BY series_name, state_alpha, year, reference_period_desc ORDER BY load_time) AS valid_to
FROM changes
