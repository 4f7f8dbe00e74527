-- Landed rows of each spec under its resolved label, in the raw columns.
SELECT r.series_name, l.year, l.freq_desc, l.reference_period_desc, l.state_name, l.state_alpha,
       l.state_fips_code AS state_fips, l.short_desc, l.unit_desc, l."Value" AS value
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
