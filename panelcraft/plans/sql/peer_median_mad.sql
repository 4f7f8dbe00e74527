-- Exact median and median absolute deviation of annual yield per year.
SELECT e.year, m.median_milk_per_cow_lb,
       median(abs(e.annual_milk_per_cow_lb - m.median_milk_per_cow_lb)) AS mad_milk_per_cow_lb
FROM eligible_peers AS e
JOIN (SELECT year, median(annual_milk_per_cow_lb) AS median_milk_per_cow_lb
      FROM eligible_peers GROUP BY year) AS m ON e.year = m.year
GROUP BY e.year, m.median_milk_per_cow_lb
