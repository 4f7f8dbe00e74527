-- Closest landed label for each spec without rows.
SELECT w.spec_id, w.short_desc, b.matched_short_desc, b.similarity
FROM (SELECT * FROM series_specs WHERE spec_id NOT IN (SELECT spec_id FROM extract_series)) AS w
LEFT JOIN (
    SELECT spec_id, arg_max(candidate, (similarity, candidate)) AS matched_short_desc, max(similarity) AS similarity
    FROM (
        SELECT w2.spec_id, c.short_desc AS candidate,
               1.0 - levenshtein(w2.short_desc, c.short_desc)::DOUBLE
                     / greatest(length(w2.short_desc), length(c.short_desc)) AS similarity
        FROM (SELECT * FROM series_specs WHERE spec_id NOT IN (SELECT spec_id FROM extract_series)) AS w2
        JOIN (SELECT DISTINCT sector_desc, group_desc, commodity_desc, statisticcat_desc, class_desc, short_desc
              FROM union_geo_levels) AS c
          ON c.sector_desc = w2.sector_desc AND c.group_desc = w2.group_desc
         AND c.commodity_desc = w2.commodity_desc AND c.statisticcat_desc = w2.statisticcat_desc
         AND (w2.class_desc IS NULL OR c.class_desc = w2.class_desc)
    ) AS scored
    WHERE similarity >= 0.4
    GROUP BY spec_id
) AS b ON w.spec_id = b.spec_id
