-- Landed rows of each wanted series.
SELECT s.spec_id, s.series_name, l.*
FROM union_geo_levels AS l
JOIN series_specs AS s
  ON l.source_desc = s.source_desc AND l.sector_desc = s.sector_desc AND l.group_desc = s.group_desc
 AND l.commodity_desc = s.commodity_desc AND l.statisticcat_desc = s.statisticcat_desc
 AND l.short_desc = s.short_desc AND l.freq_desc = s.freq_desc
 AND (s.class_desc IS NULL OR l.class_desc = s.class_desc)
 AND l.year >= s.min_year
WHERE l.agg_level_desc IN ('STATE', 'NATIONAL')
