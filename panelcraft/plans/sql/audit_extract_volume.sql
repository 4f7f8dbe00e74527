-- Landed rows per spec and level, with empty and oversized marks.
SELECT g.spec_id, g.agg_level_desc, CAST(coalesce(c.n_rows, 0) AS BIGINT) AS n_rows,
       CASE WHEN coalesce(c.n_rows, 0) = 0 THEN 'empty'
            WHEN c.n_rows > 50000 THEN 'oversized' ELSE 'ok' END AS status
FROM (SELECT spec_id, unnest(['STATE', 'NATIONAL']) AS agg_level_desc FROM series_specs) AS g
LEFT JOIN (SELECT spec_id, agg_level_desc, count(*) AS n_rows FROM extract_series
           GROUP BY spec_id, agg_level_desc) AS c
  ON g.spec_id = c.spec_id AND g.agg_level_desc = c.agg_level_desc
